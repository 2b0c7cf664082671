"""Pattern matches with their places in a text, computed with built-in functions only.

A span is a struct (start, kind, end, value): code points with exclusive end,
and the number of its kind in the caller's list of kinds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from restwave.llm.common import let

SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
SHORTEST_RUN = 16


def in_runs(items: Column) -> Column:
    """``items`` cut into runs of about as many items as there are runs.

    Arrays that grow item by item, and searches for every item, then cover a run
    instead of the whole array, so texts with very many matches stay cheap.
    """
    def cut(xs: Column) -> Column:
        width = F.greatest(F.lit(SHORTEST_RUN), F.ceil(F.sqrt(F.size(xs))).cast("int"))
        starts = F.sequence(F.lit(1), F.greatest(F.size(xs), F.lit(1)), width)
        return F.transform(starts, lambda at: F.slice(xs, at, width))

    return let(items, cut)


def carried(runs: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What each run starts from: 0 for the first, then ``add(start, run)`` of the run before."""
    return F.aggregate(
        runs,
        F.array(F.lit(0)).cast("array<int>"),
        lambda done, run: F.concat(done, F.array(add(F.element_at(done, -1), run))),
    )


def match_spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text``, in order.

    The text between matches comes from ``split`` and the matches from
    ``regexp_extract_all``; their running lengths give the places.
    """
    steps = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("width"), match.alias("value")),
    )

    def span(start: Column, end: Column, value: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + x["width"]
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span(start, end, x["value"]))).alias("spans"))

    def placed(runs: Column) -> Column:
        return let(
            carried(runs, lambda at, run: at + run["at"]),
            lambda offsets: F.flatten(
                F.transform(
                    runs,
                    lambda run, i: F.transform(
                        run["spans"], lambda s: span(s["start"] + offsets[i], s["end"] + offsets[i], s["value"])
                    ),
                )
            ),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    # The last piece of text has no match after it.
    matched = F.filter(steps, lambda x: x["width"].isNotNull())
    found = let(F.transform(in_runs(matched), lambda run: F.aggregate(run, start, step)), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column, kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, ordered by start and then by kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.concat_ws(
        ",",
        F.transform(
            ordered,
            lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")),
        ),
    )


def overlaps_any(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def near(run: Column, others: Column) -> Column:
    """Those of ``others`` that reach into the stretch from the first to the last of the spans in ``run``."""
    start = F.array_min(F.transform(run, lambda s: s["start"]))
    end = F.array_max(F.transform(run, lambda s: s["end"]))
    return let(
        F.struct(start.alias("start"), end.alias("end")),
        lambda all_of_run: F.filter(others, lambda o: (o["start"] < all_of_run["end"]) & (all_of_run["start"] < o["end"])),
    )


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``."""
    def kept(run: Column) -> Column:
        return let(near(run, others), lambda found: F.filter(run, lambda s: ~overlaps_any(s, found)))

    return F.flatten(F.transform(in_runs(spans), kept))
