"""Console output: the operator's preview of a batch or a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

# Rows a console preview prints, as Spark's console sink does.
PREVIEW_ROWS = 20


def preview(df: DataFrame, rows: int = PREVIEW_ROWS, truncate: bool = False) -> None:
    """Print the first ``rows`` rows of a batch, values in full when ``truncate`` is False."""
    df.show(rows, truncate=truncate)


def console_stream_writer(stream: DataFrame, truncate: bool = False) -> DataStreamWriter:
    """Append-mode console sink for a stream (a debugging aid, not a result sink)."""
    return stream.writeStream.format("console").option("truncate", truncate).outputMode("append")
