"""Condition coding of the crossover design and small value screens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from restwave.config import LABEL_FULL_SLEEP, LABEL_SLEEP_DEPRIVED


def crossover_condition(session: Column, order: Column) -> Column:
    """1 when the session was recorded after sleep deprivation, else 0, in three-valued logic.

    ``order`` is 1 when full sleep came first and 2 when sleep deprivation came
    first. Session 1 of an order-2 subject and session 2 of an order-1 subject are
    deprived. An unknown order leaves sessions 1 and 2 unknown (NULL); any other
    session is 0 because both comparisons are false.
    """
    return (((session == 1) & (order == 2)) | ((session == 2) & (order == 1))).cast("int")


def condition_label(sleepy: Column) -> Column:
    """'sleep deprived' for 1, 'full sleep' for 0, NULL otherwise."""
    return F.when(sleepy == 1, F.lit(LABEL_SLEEP_DEPRIVED)).when(
        sleepy == 0, F.lit(LABEL_FULL_SLEEP)
    )


def within(x: Column, lo: float, hi: float) -> Column:
    """True when ``x`` lies in ``[lo, hi]``."""
    return (x >= F.lit(lo)) & (x <= F.lit(hi))


def mask_outside(x: Column, lo: float, hi: float) -> Column:
    """``x`` when it lies in ``[lo, hi]``, else NULL."""
    return F.when(within(x, lo, hi), x)


def positive_log(x: Column) -> Column:
    """Natural log, NULL for NULL or non-positive input."""
    return F.when(x > 0, F.log(x))


def lenient_number(text: Column) -> Column:
    """Text read as a double after trimming white space; 'n/a', junk and NULL give NULL."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(F.lower(trimmed) == "n/a", F.lit(None).cast("double")).otherwise(
        finite(trimmed.try_cast("double"))
    )


def finite(x: Column) -> Column:
    """``x`` unless it is NaN or infinite."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def normalise_space(text: Column) -> Column:
    """Trim leading and trailing white space (tabs included)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
