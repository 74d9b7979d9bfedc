"""Whole texts in Python, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4_000_000


def limit_batches() -> None:
    """Let the session hand rows to Python in batches of about ``BATCH_BYTES``.

    Spark's own limit counts up to 64 MB, of which a task holds several copies.
    A single longer text still comes whole.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_udf(returns: str) -> Callable:
    """Like ``pandas_udf``, for functions of whole texts: batches are limited by :func:`limit_batches`."""
    limit_batches()
    return F.pandas_udf(returns)
