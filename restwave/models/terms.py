"""Model terms and named specifications.

A fixed term is a product of base columns of the model frame; the intercept is
always included. ``t`` is the frame number ``time``, ``s`` the 0/1 ``sleepy``
indicator, ``e`` the 0/1 ``eyes_closed`` phase flag and ``fd`` the framewise
displacement. Random effects are grouped by subject ``id``: either one
intercept per subject, or a correlated intercept and ``sleepy`` slope.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

INTERCEPT = "(Intercept)"

# Fixed terms by name, as products of base columns.
TERM_FACTORS: dict[str, tuple[str, ...]] = {
    "time": ("time",),
    "sleepy": ("sleepy",),
    "fd": ("fd",),
    "eyes_closed": ("eyes_closed",),
    "time2": ("time", "time"),
    "time3": ("time", "time", "time"),
    "time:sleepy": ("time", "sleepy"),
    "time:eyes_closed": ("time", "eyes_closed"),
    "sleepy:eyes_closed": ("sleepy", "eyes_closed"),
    "time:sleepy:eyes_closed": ("time", "sleepy", "eyes_closed"),
    "time2:eyes_closed": ("time", "time", "eyes_closed"),
}

# Order in which terms are tested for being combinations of earlier ones.
TERM_ORDER = (
    "time", "sleepy", "fd", "time2", "time3", "eyes_closed", "time:sleepy", "time:eyes_closed", "time2:eyes_closed",
    "sleepy:eyes_closed", "time:sleepy:eyes_closed",
)

RANDOM_INTERCEPT = "intercept"
RANDOM_SLOPE = "slope"


def term_column(name: str) -> Column:
    """The column expression of a fixed term (double)."""
    factors = TERM_FACTORS[name]
    expr = F.col(factors[0]).cast("double")
    for f in factors[1:]:
        expr = expr * F.col(f).cast("double")
    return expr


def base_columns(terms: list[str]) -> list[str]:
    out: list[str] = []
    for t in terms:
        for f in TERM_FACTORS[t]:
            if f not in out:
                out.append(f)
    return out


@dataclass(frozen=True)
class ModelSpec:
    """Response, fixed terms (intercept implied) and random structure of one model."""

    name: str
    response: str
    terms: tuple[str, ...]
    random: str = RANDOM_SLOPE
    slope: str = "sleepy"
    group: str = "id"
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def n_random_params(self) -> int:
        return 2 if self.random == RANDOM_INTERCEPT else 4


# The twelve-model ladder for the global signal, in model-number order.
LADDER_TERMS: dict[str, tuple[str, ...]] = {}
LADDER_TERMS["m0"] = ("fd",)
LADDER_TERMS["m1"] = ("time", "fd")
LADDER_TERMS["m2"] = ("time", "sleepy", "fd")
LADDER_TERMS["m3"] = LADDER_TERMS["m2"] + ("time:sleepy",)
LADDER_TERMS["m4"] = LADDER_TERMS["m3"] + ("eyes_closed",)
LADDER_TERMS["m5"] = LADDER_TERMS["m4"] + ("time:eyes_closed",)
LADDER_TERMS["m6"] = LADDER_TERMS["m5"] + ("sleepy:eyes_closed",)
LADDER_TERMS["m7"] = LADDER_TERMS["m6"] + ("time:sleepy:eyes_closed",)
LADDER_TERMS["m8"] = LADDER_TERMS["m3"] + ("time2",)
LADDER_TERMS["m9"] = LADDER_TERMS["m8"] + ("eyes_closed",)
LADDER_TERMS["m10"] = LADDER_TERMS["m9"] + ("sleepy:eyes_closed",)
LADDER_TERMS["m11"] = LADDER_TERMS["m10"] + ("time2:eyes_closed",)

INTERCEPT_ONLY_LADDER = {"m0", "m1"}


def ladder_specs(response: str = "global_signal") -> list[ModelSpec]:
    return [
        ModelSpec(name, response, terms, RANDOM_INTERCEPT if name in INTERCEPT_ONLY_LADDER else RANDOM_SLOPE)
        for name, terms in LADDER_TERMS.items()
    ]


# Named fixed-term sets of the model catalog.
CATALOG_FIXED: dict[str, tuple[str, ...]] = {
    "null": (),
    "m1": LADDER_TERMS["m6"],
    "full_threeway": LADDER_TERMS["m7"],
    "square": LADDER_TERMS["m8"],
    "qube": ("time", "sleepy", "time:sleepy", "fd", "time2", "time3"),
    "square2": LADDER_TERMS["m11"],
}

# The selected cubic model: catalog set 'qube' with a random sleepy slope.
CUBIC_TERMS = CATALOG_FIXED["qube"]


def catalog_spec(response: str, fixed: str, random: str = RANDOM_SLOPE) -> ModelSpec:
    return ModelSpec(f"{response}~{fixed}|{random}", response, CATALOG_FIXED[fixed], random)
