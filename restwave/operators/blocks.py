"""Cutting recordings into sample blocks so that long recordings spread over many tasks.

A recording is ordered by sample index. Instead of putting a whole recording in
one window partition, events are keyed by ``block = (epoch - 1) div B``. Lookups
that reach back a bounded number of samples copy the rows they need from
earlier blocks ("halo" rows); lookups that reach back an unbounded number of
events (the previous event, the one before it) are carried across blocks with a
small per-block summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` together, in as many tasks as the session sets for shuffles.

    The number is stated because adaptive execution would join parts up to a size that it
    measures compressed, while a task that sorts or groups their rows holds many times that.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def block_of(epoch: str, block_samples: int) -> Column:
    """Block number of the 1-based sample index in column ``epoch``."""
    return F.expr(f"(`{epoch}` - 1) div {int(block_samples)}")


def block_start(block: str, block_samples: int) -> Column:
    """First sample index of the block in column ``block``."""
    return F.col(block) * F.lit(int(block_samples)) + F.lit(1)


def halo_blocks(block: str, next_epoch: str, reach: int, block_samples: int) -> Column:
    """Later blocks that need an event as a halo row, as an array (possibly empty).

    Block ``b`` needs the ``reach`` samples just before its first sample. An event
    is needed when the samples it covers (from its own index to the one before
    the next event) overlap that stretch: it then either lies in the stretch or is
    the last event before it, whose value carries into it. The last event of a
    recording (no next event) is needed by no later block.
    """
    hi = F.expr(f"(`{next_epoch}` + {int(reach)} - 2) div {int(block_samples)}")
    lo = F.col(block) + F.lit(1)
    return F.when(F.col(next_epoch).isNotNull() & (hi >= lo), F.sequence(lo, hi)).otherwise(
        F.array().cast("array<bigint>")
    )


def bounded_halo_blocks(block: str, epoch: str, reach: int, block_samples: int) -> Column:
    """Later blocks whose ``reach`` samples before their start contain this row, as an array."""
    hi = F.expr(f"(`{epoch}` + {int(reach)} - 1) div {int(block_samples)}")
    lo = F.col(block) + F.lit(1)
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
