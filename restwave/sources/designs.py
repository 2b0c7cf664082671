"""Condition-order lists of the crossover design.

Two lists code the same thing differently. The pilot list gives a numeric id and
an order (1 = full sleep first, 2 = sleep deprived first). The main list gives a
prefixed, zero-padded id text and the first condition as a word. Both are
entered by hand, so they carry blanks, slips, repeats and conflicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.functions.conditions import normalise_space
from restwave.sources.tables import read_table

PILOT_ORDER_COLUMN = "order_1fullsleepfirst_2sleepdeprivedfirst"

# Main-list ids: everything after the last '_' or '-' must be digits.
MAIN_ID_PATTERN = r"^.*[_-]([0-9]+)\z"

# First-condition words of the main list and the order they mean.
CONDITION_ORDER = {"fullsleep": 1, "sleepdeprived": 2}


def pilot_lines(pilot: DataFrame) -> DataFrame:
    """Pilot lines as (id, randomization, list); orders other than 1 and 2 become NULL."""
    order = F.col(PILOT_ORDER_COLUMN)
    return pilot.select(
        F.col("id").cast("bigint").alias("id"),
        F.when(order.isin(1, 2), order.cast("int")).alias("randomization"),
        F.lit("pilot").alias("list"),
    )


def main_lines_all(main: DataFrame) -> DataFrame:
    """Main lines with the parsed id (NULL when unusable), the raw id and the order."""
    raw = F.col("id")
    parsed = F.when(raw.rlike(MAIN_ID_PATTERN), F.regexp_extract(raw, MAIN_ID_PATTERN, 1))
    word = F.lower(normalise_space(F.col("first_condition")))
    order = F.lit(None).cast("int")
    for text, value in CONDITION_ORDER.items():
        order = F.when(word == text, F.lit(value)).otherwise(order)
    return main.select(
        parsed.try_cast("bigint").alias("id"),
        raw.alias("raw_id"),
        order.alias("randomization"),
        F.lit("main").alias("list"),
    )


def design_lines(pilot: DataFrame, main: DataFrame) -> DataFrame:
    """All usable lines of both lists: (id, randomization, list)."""
    usable_main = main_lines_all(main).where(F.col("id").isNotNull()).drop("raw_id")
    return pilot_lines(pilot).unionByName(usable_main)


def harmonise(pilot: DataFrame, main: DataFrame) -> DataFrame:
    """One order per subject: (id, randomization, source, n_lines).

    ``randomization`` is the common value when every usable line of the id, in
    both lists and repeats included, holds the same non-NULL value, else NULL.
    """
    lines = design_lines(pilot, main)
    agg = lines.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("randomization").alias("n_valued"),
        F.min("randomization").alias("lo"),
        F.max("randomization").alias("hi"),
        F.max(F.when(F.col("list") == "pilot", 1).otherwise(0)).alias("in_pilot"),
        F.max(F.when(F.col("list") == "main", 1).otherwise(0)).alias("in_main"),
    )
    agreed = (F.col("n_valued") == F.col("n_lines")) & (F.col("lo") == F.col("hi"))
    source = (
        F.when((F.col("in_pilot") == 1) & (F.col("in_main") == 1), F.lit("both"))
        .when(F.col("in_pilot") == 1, F.lit("pilot"))
        .otherwise(F.lit("main"))
    )
    return agg.select(
        "id",
        F.when(agreed, F.col("lo")).alias("randomization"),
        source.alias("source"),
        "n_lines",
    )


def pilot_orders(pilot: DataFrame) -> DataFrame:
    """Order per pilot id, known only when all its lines hold one value, 1 or 2."""
    lines = pilot_lines(pilot)
    agg = lines.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("randomization").alias("n_valued"),
        F.min("randomization").alias("lo"),
        F.max("randomization").alias("hi"),
    )
    agreed = (F.col("n") == F.col("n_valued")) & (F.col("lo") == F.col("hi"))
    return agg.select("id", F.when(agreed, F.col("lo")).alias("order"))


def design_conflicts(pilot: DataFrame, main: DataFrame) -> DataFrame:
    """Subjects whose order is missing, invalid, contradictory or listed twice, and unusable lines."""
    lines = design_lines(pilot, main)
    agg = lines.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("randomization").alias("n_values"),
        (F.count(F.lit(1)) > F.count("randomization")).alias("has_null"),
        (F.count_distinct("list") > 1).alias("in_both"),
    )
    flagged = agg.where(
        (F.col("n_values") != 1) | F.col("has_null") | F.col("in_both")
    ).select("id", F.lit(None).cast("string").alias("raw_id"), "n_lines", "n_values", "has_null", "in_both")
    unusable = main_lines_all(main).where(F.col("id").isNull()).select(
        F.lit(None).cast("bigint").alias("id"),
        "raw_id",
        F.lit(1).cast("bigint").alias("n_lines"),
        F.lit(0).cast("bigint").alias("n_values"),
        F.lit(True).alias("has_null"),
        F.lit(False).alias("in_both"),
    )
    return flagged.unionByName(unusable)


def read_designs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The pilot and main lists of one data folder."""
    return read_table(spark, base_dir, "pilot_design"), read_table(spark, base_dir, "main_design")


def harmonised_design(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged order per subject of one data folder, ordered by id."""
    pilot, main = read_designs(spark, base_dir)
    return harmonise(pilot, main).orderBy("id")
