"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension-like side is shipped to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` holds at most ``rows`` rows.

    Runs ``limit(rows + 1).count()``: a scan stops once it has seen one row
    too many, so the check stays cheap however large ``df`` is.
    """
    return df.limit(rows + 1).count() <= rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    size_probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if its size is proven small.

    ``size_probe`` is what gets counted (default ``small``); pass the raw table
    that bounds ``small`` when counting ``small`` itself would be costly. Above
    the bound the join is a shuffle join, where AQE splits skewed partitions.
    """
    probe = small if size_probe is None else size_probe
    side = F.broadcast(small) if has_at_most(probe, max_rows) else small
    return big.join(side, on, how)
