"""Instantaneous rates from event sample indices.

For consecutive events of one recording: ``time = epoch / hz`` (divided first,
then differenced), ``time_delta`` is the time since the previous event,
``bpm = 60 / time_delta`` is the rate in events per minute, ``bpm_auc_epoch``
is the trapezoid area under the rate since the previous event and
``bpm_auc_1sec`` is that area per second.

The previous two events are found per sample block (see ``blocks``) and carried
across block borders from a one-row-per-block summary, so a recording of any
length is ordered in many tasks rather than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restwave.config import DEFAULT_BLOCK_SAMPLES
from restwave.operators.blocks import block_of, spread

RECORDING = ["modality", "id", "session"]


def event_neighbours(
    events: DataFrame, keys: list[str] = RECORDING, block_samples: int = DEFAULT_BLOCK_SAMPLES
) -> DataFrame:
    """Add ``block``, ``prev1``, ``prev2`` (previous two events) and ``next_epoch`` to distinct events.

    ``events`` may repeat an event; repeats are dropped. Rows are shuffled and sorted once,
    by recording and block: equal events then follow each other, so they are dropped
    without a table of all events in memory.
    """
    ev = events.select(*keys, "epoch").withColumn("block", block_of("epoch", block_samples))
    # Stated explicitly so both uses of ``ev`` below plan the same shuffle and
    # Spark runs it once.
    ev = ev.where(F.col("block").isNotNull())
    w = Window.partitionBy(*keys, "block").orderBy("epoch")
    ev = spread(ev, *keys, "block").withColumn("before", F.lag("epoch").over(w))
    ev = ev.where(F.col("before").isNull() | (F.col("before") != F.col("epoch")))
    whole_block = Window.partitionBy(*keys, "block")
    ev = ev.select(
        *keys, "block", "epoch",
        F.lag("epoch", 1).over(w).alias("p1"),
        F.lag("epoch", 2).over(w).alias("p2"),
        F.lead("epoch", 1).over(w).alias("n1"),
        F.min("epoch").over(whole_block).alias("head"),
    )
    # The last event of each block carries the block's summary: its first
    # event, its last event and the one before.
    per_block = ev.where(F.col("n1").isNull()).select(
        *keys, "block", "head", F.col("epoch").alias("tail1"), F.col("p1").alias("tail2")
    )
    wb = Window.partitionBy(*keys).orderBy("block")
    carry = per_block.select(
        *keys, "block",
        F.lag("tail1", 1).over(wb).alias("c1"),
        F.coalesce(F.lag("tail2", 1).over(wb), F.lag("tail1", 2).over(wb)).alias("c2"),
        F.lead("head", 1).over(wb).alias("cn"),
    )
    # Every block of ``ev`` has its summary row, so an inner join keeps all events.
    joined = ev.join(carry, [*keys, "block"])
    prev2 = (
        F.when(F.col("p1").isNull(), F.col("c2"))
        .when(F.col("p2").isNull(), F.col("c1"))
        .otherwise(F.col("p2"))
    )
    return joined.select(
        *keys, "block", "epoch",
        F.coalesce("p1", "c1").alias("prev1"),
        prev2.alias("prev2"),
        F.coalesce("n1", "cn").alias("next_epoch"),
    )


def rates_from_neighbours(df: DataFrame, hz: int) -> DataFrame:
    """Rate columns from ``epoch``, ``prev1`` and ``prev2``."""
    hzl = F.lit(float(hz))
    time = F.col("epoch") / hzl
    prev_time = F.col("prev1") / hzl
    dt = time - prev_time
    prev_dt = prev_time - F.col("prev2") / hzl
    bpm = F.try_divide(F.lit(60.0), dt)
    prev_bpm = F.try_divide(F.lit(60.0), prev_dt)
    area = dt * (bpm + prev_bpm) / F.lit(2.0)
    return df.withColumns(
        {
            "time": time,
            "time_delta": dt,
            "bpm": bpm,
            "bpm_auc_epoch": area,
            "bpm_auc_1sec": F.try_divide(area, dt),
        }
    )


def event_rates(
    events: DataFrame, hz: int, keys: list[str] = RECORDING, block_samples: int = DEFAULT_BLOCK_SAMPLES
) -> DataFrame:
    """Rates per distinct event ``keys + epoch`` of one signal sampled at ``hz``.

    Returns ``keys, block, epoch, prev_epoch, next_epoch, time, time_delta, bpm,
    bpm_auc_epoch, bpm_auc_1sec``.
    """
    nb = event_neighbours(events, keys, block_samples)
    return rates_from_neighbours(nb, hz).withColumnRenamed("prev1", "prev_epoch").drop("prev2")
