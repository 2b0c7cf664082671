"""Quality rules: fixed limits, and robust outliers among texts of one language and source.

Every text is described by a few statistics. Within each language and source a
minimum-covariance-determinant estimate finds the centre and spread of the bulk
of the texts: it starts from medians and repeatedly re-estimates from the three
quarters of texts that lie nearest. Texts far outside that bulk, by Mahalanobis
distance, are rejected.

Small groups borrow from all texts: each estimate is averaged with the overall one
as if ``PRIOR_ROWS`` rows of it belonged to the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.llm.common import BLANKS, let, read_table, stored, text_or_empty
from restwave.operators.joins import join_lookup

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

GROUP = ["lang", "source"]
AXES = ["length", "word_length", "symbols", "repeats"]
# Share of a group that an estimate rests on, and the chi-square quantile (4 degrees) of that share.
BULK, BULK_DISTANCE = 0.75, 5.385
STEPS = 3
PRIOR_ROWS = 50
# Least spread along each axis, so that a statistic which most texts have at zero doesn't reject the rest.
LEAST_SPREAD = {"length": 0.3, "word_length": 0.08, "symbols": 0.5, "repeats": 0.6}
MAX_DISTANCE = 60.0


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of ``words`` inside windows of ``window`` words that occur twice or more."""
    def hashes(w: Column) -> Column:
        coded = F.transform(w, lambda x: F.xxhash64(x))
        return let(coded, lambda c: F.transform(F.sequence(F.lit(1), F.size(c) - window + 1), lambda i: F.xxhash64(F.slice(c, i, window))))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])))
        places = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.sequence(x["i"], x["i"] + window - 1))))
        return F.size(places)

    repeated = let(hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) <= window, 0).otherwise(repeated).cast("long")


def text_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text``."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, BLANKS), "")
    return let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )


def described(documents: DataFrame) -> DataFrame:
    """``documents`` (lang, source, text) as (row, lang, source, stats, base_failed, one column per axis)."""
    s = F.col("stats")
    per_word = F.greatest(s["n_words"], F.lit(1))
    return (
        documents.select(
            F.struct("*").alias("row"), *[F.coalesce(c, F.lit("")).alias(c) for c in GROUP], text_statistics(text_or_empty()).alias("stats")
        )
        .withColumn("base_failed", (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"]))
        .withColumn("length", F.log1p(s["n_words"]))
        .withColumn("word_length", F.log1p(s["word_chars"] / per_word))
        .withColumn("symbols", F.log1p(100 * s["n_symbols"] / per_word))
        .withColumn("repeats", F.log1p(100 * (s["n_repeat_words"] + s["n_dup_lines"]) / per_word))
    )


def distance(centre: str = "m", factor: str = "l") -> Column:
    """Squared Mahalanobis distance of a row from the centre and Cholesky factor columns joined to it."""
    solved: list[Column] = []
    for i, axis in enumerate(AXES):
        rest = F.col(axis) - F.col(f"{centre}{i}")
        for j in range(i):
            rest = rest - F.col(f"{factor}{i}{j}") * solved[j]
        solved.append(rest / F.col(f"{factor}{i}{i}"))
    return sum((y * y for y in solved), F.lit(0.0))


def moments() -> list[Column]:
    """Row count, sums and sums of products of the axes."""
    pairs = [(i, j) for i in range(len(AXES)) for j in range(i + 1)]
    return [
        F.count(F.lit(1)).alias("n"),
        *[F.sum(a).alias(f"s{i}") for i, a in enumerate(AXES)],
        *[F.sum(F.col(AXES[i]) * F.col(AXES[j])).alias(f"q{i}{j}") for i, j in pairs],
    ]


def estimates(rows: DataFrame) -> DataFrame:
    """Centre (m0..) and Cholesky factor (l00..) of the axes for each group of ``rows``."""
    out = stored(rows.groupBy(*GROUP).agg(*moments()), "quality-moments")
    sums = [c for c in out.columns if c not in GROUP]
    overall = out.agg(*[F.sum(c).alias(c) for c in sums]).first()
    for c in sums:
        out = out.withColumn(c, F.col(c) + F.lit(PRIOR_ROWS * float(overall[c] or 0) / (overall["n"] or 1)))
    for i in range(len(AXES)):
        out = out.withColumn(f"m{i}", F.col(f"s{i}") / F.col("n"))
    for i, axis in enumerate(AXES):
        for j in range(i + 1):
            value = F.col(f"q{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")
            if i == j:
                value = F.greatest(value, F.lit(0.0)) + LEAST_SPREAD[axis] ** 2
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l{j}{j}"))
    return out.select(*GROUP, *[c for c in out.columns if c[0] in "ml" and c[1:].isdigit()])


def starting_estimates(rows: DataFrame) -> DataFrame:
    """Medians and unscaled least spreads, from which the first bulk is chosen."""
    n = len(AXES)
    return rows.groupBy(*GROUP).agg(
        *[F.percentile_approx(a, 0.5).alias(f"m{i}") for i, a in enumerate(AXES)],
        *[F.lit(LEAST_SPREAD[AXES[i]] if i == j else 0.0).alias(f"l{i}{j}") for i in range(n) for j in range(i + 1)],
    )


def fit_groups(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """Centre, factor and ``bulk`` (distance that holds the bulk) of every group in ``rows``."""
    fitted = starting_estimates(rows)
    for _ in range(steps + 1):
        fitted = stored(fitted, "quality-estimates")
        placed = join_lookup(rows, fitted, GROUP).withColumn("distance", distance())
        bulk = placed.groupBy(*GROUP).agg(F.percentile_approx("distance", BULK).alias("bulk"))
        last = fitted.join(bulk, GROUP)
        fitted = estimates(join_lookup(placed, stored(bulk, "quality-estimates"), GROUP).where("distance <= bulk"))
    return stored(last, "quality-estimates")


def judge(rows: DataFrame, fitted: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """``rows`` of ``described`` with ``distance``, scaled to a chi-square of the bulk, and ``kept``."""
    scale = F.greatest(F.col("bulk") / BULK_DISTANCE, F.lit(1.0))
    scored = join_lookup(rows, fitted, GROUP, "left").withColumn("distance", distance() / scale)
    # One condition, since a part of it that needs no estimates would be moved ahead of the join and computed again there.
    limit = F.when(F.col("base_failed"), F.lit(-1.0)).otherwise(F.lit(float(max_distance)))
    return scored.withColumn("kept", F.coalesce("distance", F.lit(0.0)) <= limit)


def keep_good(documents: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Rows of ``documents`` (lang, source, text, others) that pass the limits and are no outliers.

    A null text counts as empty and fails; null languages and sources form groups
    of their own. Repeated rows are judged alike and all kept or all rejected.
    """
    rows = described(documents)
    # Only the statistics are written; texts are read a second time instead.
    fitted = fit_groups(stored(rows.drop("row", "stats"), "quality").where("not base_failed"))
    return judge(rows, fitted, max_distance).where("kept").select("row.*")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    documents = read_table(spark, data_dir, "documents")
    rows = stored(described(documents.select("doc_id", "lang", "source", "text")).withColumn("row", F.struct("row.doc_id")), "quality")
    judged = judge(rows, fit_groups(rows.where("not base_failed")))
    return judged.select(
        "row.doc_id",
        *[F.col(f"stats.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed",
        "kept",
        "distance",
    )
