"""Publish a topic again without redelivered messages, as a stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetpulse.sources.topics import Topic, as_message_rows, read_topic_stream, write_topic
from fleetpulse.sources.versions import VersionedTable

LONGEST_DELAY_SECONDS = 600


def _spans(messages: DataFrame, delay: int) -> DataFrame:
    """When each message came: ``first`` and ``last`` time per span of ``delay`` microseconds.

    Copies within such a span are never further apart than the delay, so they are one
    delivery. They are combined before the shuffle, however many there are.
    """
    timed = messages.select("key", "value", F.unix_micros("timestamp").alias("at"))
    spans = timed.groupBy("key", "value", F.floor(F.col("at") / F.lit(delay)).alias("span"))
    return spans.agg(F.min("at").alias("first"), F.max("at").alias("last")).drop("span")


@dataclass
class RepeatFilter:
    """Publish each batch's messages to ``topic``, but for those that came at most the delay before.

    Messages are equal if key and value are; each copy starts the delay anew. ``state`` holds
    the messages of the last ``delay_seconds`` and when each came last; older ones are forgotten.
    Batch N reads what batch N - 1 left, so a retried batch decides as before, and replaces
    its part of a folder topic. Kafka may get a retried batch twice.
    """

    topic: Topic
    state: str
    delay_seconds: int = LONGEST_DELAY_SECONDS

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, delay = batch.sparkSession, self.delay_seconds * 1_000_000
        state = VersionedTable(self.state, keep=2)
        spans = _spans(batch, delay).withColumn("new", F.lit(True))
        if batch_id:
            spans = spans.unionByName(state.read(spark, batch_id - 1).withColumn("new", F.lit(False)))
        spans = spans.persist()
        try:
            earlier = Window.partitionBy("key", "value").orderBy("first", "new").rowsBetween(Window.unboundedPreceding, -1)
            since = F.col("first") - F.max("last").over(earlier)
            fresh = spans.withColumn("since", since).where(F.col("new") & (F.col("since").isNull() | (F.col("since") > delay)))
            if self.topic.is_kafka:
                write_topic(fresh.select("key", "value"), self.topic)
            else:
                as_message_rows(fresh, self.topic).write.mode("overwrite").parquet(f"{self.topic.folder}/batch={batch_id}")
            newest = spans.agg(F.max("last")).first()[0]
            recent = spans.where(F.col("last") >= F.lit(newest).cast("long") - delay)
            state.write(recent.groupBy("key", "value").agg(F.max("first").alias("first"), F.max("last").alias("last")), batch_id)
        finally:
            spans.unpersist()


def unrepeated_writer(
    spark: SparkSession, messages: Topic, out: Topic, run: str, delay_seconds: int = LONGEST_DELAY_SECONDS
) -> DataStreamWriter:
    """Publish ``messages`` to ``out`` without repeats. Folder ``run`` keeps the checkpoint and the recent messages."""
    sink = RepeatFilter(out, f"{run}/recent", delay_seconds)
    return read_topic_stream(spark, messages).writeStream.foreachBatch(sink).option("checkpointLocation", f"{run}/checkpoint")
