"""Equal-width histograms as tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def equal_bins(x: Column, lo: float, hi: float, n: int) -> Column:
    """Bin k (1..n) holds lo + (k-1)w <= x < lo + kw with w = (hi - lo)/n, edges in double precision.

    The bin from the scaled value is corrected by one where rounding of the
    product disagrees with the edges themselves.
    """
    width = (hi - lo) / n
    guess = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + F.lit(1)
    edge_lo = F.lit(float(lo)) + (guess - 1).cast("double") * F.lit(float(hi - lo)) / F.lit(float(n))
    edge_hi = F.lit(float(lo)) + guess.cast("double") * F.lit(float(hi - lo)) / F.lit(float(n))
    return F.when(x < edge_lo, guess - 1).when(x >= edge_hi, guess + 1).otherwise(guess)


def histogram(spark: SparkSession, values: DataFrame, column: str, lo: float, hi: float, n: int) -> DataFrame:
    """Counts of ``column`` in ``[lo, hi)`` over ``n`` equal bins, empty bins included."""
    x = F.col(column)
    inside = values.where(x.isNotNull() & (x >= F.lit(lo)) & (x < F.lit(hi)))
    counts = inside.groupBy(equal_bins(x, lo, hi, n).alias("bin")).agg(F.count(F.lit(1)).alias("n_frames"))
    bins = spark.range(1, n + 1).select(F.col("id").cast("int").alias("bin"))
    edges = {
        "bin_lo": F.lit(float(lo)) + (F.col("bin") - 1).cast("double") * F.lit(float(hi - lo)) / F.lit(float(n)),
        "bin_hi": F.lit(float(lo)) + F.col("bin").cast("double") * F.lit(float(hi - lo)) / F.lit(float(n)),
    }
    return bins.join(counts, "bin", "left").select(
        "bin", edges["bin_lo"].alias("bin_lo"), edges["bin_hi"].alias("bin_hi"),
        F.coalesce("n_frames", F.lit(0)).cast("bigint").alias("n_frames"),
    )
