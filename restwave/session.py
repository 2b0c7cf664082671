"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, if any."""
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder.

    Jobs that write tables put them here when the caller names no output folder,
    so every executor can read what another one wrote.
    """
    base = shared_dir(spark)
    if base is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an output folder or configure a shared folder"
        )
    return f"{base.rstrip('/')}/restwave/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and return it with a short lineage.

    Uses ``checkpoint()``, which writes to ``spark.checkpoint.dir``, so a lost
    executor does not force the whole chain to be recomputed.
    """
    spark = df.sparkSession
    if shared_dir(spark) is None:
        raise RuntimeError("spark.checkpoint.dir is not set; cannot checkpoint")
    return df.checkpoint(eager=True)
