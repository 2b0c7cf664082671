"""Helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.session import run_dir

# Space and the control characters from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


# Tables that ``stored`` has written for steps still under way.
intermediate: list[str] = []


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back.

    Later steps read the table instead of repeating the work, also after an
    executor is lost.
    """
    return _written(df, run_dir(df.sparkSession, job))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``written`` as an intermediate table, which ``remove_intermediate`` removes."""
    path = run_dir(df.sparkSession, job)
    intermediate.append(path)
    return _written(df, path)


def remove_intermediate(spark: SparkSession) -> None:
    """Remove the tables that ``stored`` has written so far; results that rest on them must be written by now."""
    while intermediate:
        path = spark._jvm.org.apache.hadoop.fs.Path(intermediate.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def numbered(documents: DataFrame) -> DataFrame:
    """``documents`` as (row_id, row, text), written to the shared folder so that the numbers stay.

    ``row`` holds all columns, so their names never clash with those of an operator.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row"), "text")
    return stored(rows, "documents")
