"""Joins of large tables with lookup tables, broadcasting only a lookup of checked size.

Lookup tables here (parsed file names, design lists, rejection keys) are small
in practice but grow with the data, so their size is checked before they are
copied to every task: the lookup is counted up to the limit, which is cheap
because it is a small scan or an already materialised table. A lookup above the
limit is joined with a shuffle; adaptive execution then splits partitions of the
large side that one hot key (such as one long recording) makes skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restwave.config import BROADCAST_MAX_ROWS


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows, reading no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_lookup(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(lookup) if has_at_most(lookup, max_rows) else lookup


def join_lookup(
    big: DataFrame, lookup: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """``big.join(lookup, on, how)``, broadcasting ``lookup`` only under the checked size."""
    return big.join(sized_lookup(lookup, max_rows), on, how)
