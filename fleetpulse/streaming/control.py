"""Running streaming queries: to the end of the available input, or stopping after a batch."""

from __future__ import annotations

import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the source limits allow), then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_batches(writer: DataStreamWriter, batches: int) -> StreamingQuery:
    """Run until ``batches`` micro-batches have completed (or the input runs out), then stop.

    A batch still running when the query stops is redone on restart from the
    checkpoint; the sinks of this package are idempotent per batch, so nothing
    is lost or written twice.
    """
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while True:
            if query.exception() is not None:
                raise query.exception()
            done = {p["batchId"] for p in query.recentProgress if p.get("batchId") is not None}
            if len(done) >= batches or not query.isActive:
                break
            status = query.status
            if done and not status["isDataAvailable"] and not status["isTriggerActive"]:
                break
            time.sleep(0.2)
    finally:
        query.stop()
    return query
