"""Caller-supplied reducers and transforms per recording, against brute force, across block borders."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F


def _rows(seed=1):
    rng = random.Random(seed)
    rows = []
    for rid in range(5):
        e = 0
        for _ in range(rng.randint(1, 40)):
            e += rng.randint(1, 9)
            v = None if rng.random() < 0.1 else rng.uniform(0, 100)
            rows.append(("c", rid, 2, e, v))
    return rows



@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_apply_per_recording_job_counts_each_distinct_event_once(spark, data_root, folder):
    """The job gives one row per distinct event, counted as a built-in range window counts."""
    import os

    from pyspark.sql import Window

    from restwave.config import SIGNALS
    from restwave.plans import events

    base = os.path.join(data_root, folder)
    keys = ["modality", "id", "session", "epoch"]
    got = events.apply_per_recording(spark, base)
    rates = events.event_rates(spark, base).select(*keys)
    by_rec = Window.partitionBy("modality", "id", "session").orderBy("epoch")
    want = None
    for s in SIGNALS:
        part = rates.where(F.col("modality") == s.modality).withColumn(
            "n_events_30s", F.count(F.lit(1)).over(by_rec.rangeBetween(-(s.window - 1), 0))
        )
        want = part if want is None else want.unionByName(part)
    assert got.count() == rates.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
