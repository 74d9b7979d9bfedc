"""Bounded samples of rows for fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows of ``rows``, never more: those with the lowest hashes of ``key``.

    The same rows come back on every run. A table of up to ``size`` rows is taken whole.
    """
    total = rows.count()
    if total > size:
        rows = rows.where(F.pmod(F.xxhash64(key), F.lit(STEPS)) < int(0.95 * STEPS * size / total))
    return rows.limit(size)
