"""Reading folders of delivered text files into the landed-table layout.

Event files are one-column TSVs (quoted header, CRLF line ends) named by
recording; confound files are wide TSVs whose header may differ from file to
file in order and case; the two design lists are a semicolon-separated list
and a quoted CSV. The readers return the same columns as the landed tables:
``file_name``, ``line_no`` (1-based position among the data lines of its file),
the values, and ``landed_at`` (the file's modification time).

Line numbers come from the file order of rows without ever ordering a whole
file in one task: rows are ranked within each input split (by their position
in the split), and each split is offset by the rows of the earlier splits of
the same file, found from a one-row-per-split count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restwave.config import Signal
from restwave.operators.joins import join_lookup
from restwave.session import cut_lineage
from restwave.sources.frames import FRAME_VALUES


def _trimmed(column: str):
    return F.regexp_replace(F.col(column), r"^\s+|\s+$", "")


def _decimal(column: str):
    """Text with a decimal comma or point, trimmed, ready to cast."""
    return F.translate(_trimmed(column), ",", ".")


def _positioned(df: DataFrame) -> DataFrame:
    """Add file name, split start, row position, and landing time from the scan's metadata."""
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.monotonically_increasing_id().alias("_pos"),
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Add ``line_no``: the rank of each row within its file, in file order."""
    in_split = Window.partitionBy("_path", "_split").orderBy("_pos")
    ranked = df.withColumn("_rank", F.row_number().over(in_split))
    counts = df.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_path", "_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    out = ranked.join(offsets, ["_path", "_split"])
    return out.withColumn("line_no", (F.col("_offset") + F.col("_rank")).cast("bigint")).drop("_rank", "_offset")


def read_event_folder(spark: SparkSession, path: str, signal: Signal) -> DataFrame:
    """A folder of one-column event TSVs as landed rows (file_name, line_no, value column, landed_at).

    Read as text, because a blank value is an empty line, which a CSV reader
    would skip. The first line of each file is its header.
    """
    raw = spark.read.text(path)
    numbered = number_lines(_positioned(raw))
    value = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "").try_cast("bigint")
    return numbered.where(F.col("line_no") > 1).select(
        F.col("_file").alias("file_name"), (F.col("line_no") - 1).alias("line_no"), value.alias(signal.value_column),
        F.col("_mtime").cast("timestamp_ntz").alias("landed_at"),
    )


def read_frame_folder(spark: SparkSession, path: str, numeric: list[str] | None = None) -> DataFrame:
    """A folder of wide confound TSVs as landed rows, matching columns by lower-cased header name.

    All files are read in one scan. A file's header, its first line, gives the place of
    every column in that file, so reordered, extra or upper-case columns land in the right
    place and absent ones are NULL. ``framewise_displacement`` stays text (it holds 'n/a');
    the ``numeric`` columns are read as doubles, junk as NULL.
    """
    numeric = numeric if numeric is not None else [c for c in FRAME_VALUES if c != "framewise_displacement"]
    lines = number_lines(_positioned(spark.read.text(path)))
    cells = F.transform(F.split(F.col("value"), "\t"), lambda c: F.regexp_replace(c, r'^\s*"?|"?\s*$', ""))
    lines = lines.select("_file", "_path", "_mtime", "line_no", cells.alias("_cells"))
    names = F.transform("_cells", F.lower)
    places = F.struct(*[F.array_position(names, c).cast("int").alias(c) for c in FRAME_VALUES])
    # One row per file, kept so that the join below never reads the files again.
    headers = cut_lineage(lines.where("line_no = 1").select("_path", places.alias("_places")))
    rows = join_lookup(lines.where("line_no > 1"), headers, "_path")
    found = {c: F.when(F.col("_places")[c] > 0, F.get("_cells", F.col("_places")[c] - 1)) for c in FRAME_VALUES}
    values = [(v.try_cast("double") if c in numeric else F.nullif(v, F.lit(""))).alias(c) for c, v in found.items()]
    return rows.select(
        F.col("_file").alias("file_name"), (F.col("line_no") - 1).alias("line_no"), *values,
        F.col("_mtime").cast("timestamp_ntz").alias("landed_at"),
    )


def read_pilot_design(spark: SparkSession, path: str) -> DataFrame:
    """The semicolon-separated pilot list (decimal commas allowed) as (id, order)."""
    raw = spark.read.option("header", True).option("sep", ";").csv(path)
    cols = raw.columns
    return raw.select(
        _decimal(cols[0]).try_cast("double").cast("bigint").alias("id"),
        _decimal(cols[1]).try_cast("double").cast("int").alias("order_1fullsleepfirst_2sleepdeprivedfirst"),
    )


def read_main_design(spark: SparkSession, path: str) -> DataFrame:
    """The quoted main list as (id, first_condition) text."""
    raw = spark.read.option("header", True).option("quote", '"').csv(path)
    cols = raw.columns
    return raw.select(F.col(cols[0]).alias("id"), F.col(cols[1]).alias("first_condition"))
