"""Message validation: why a raw reading message cannot be enriched."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.json import decode_values
from fleetpulse.operators.joins import DEFAULT_BROADCAST_ROWS, join_small
from fleetpulse.schemas import READING_FIELDS, READING_SCHEMA

# Validation outcomes, in the order they are checked; the first failing one wins.
REASONS = ("no_value", "bad_json", "no_car", "unknown_car", "null_field")
OK = "ok"


def _outcome() -> Column:
    fields = [F.col(f) for f in READING_FIELDS]
    no_value = F.col("value").isNull() | (F.length(F.col("value")) == 0)
    bad_json = ~reduce(or_, [f.isNotNull() for f in fields])
    null_field = reduce(or_, [F.col(f).isNull() for f in ("event_id", "event_time", "speed", "rpm", "gear")])
    return (
        F.when(no_value, F.lit("no_value"))
        .when(bad_json, F.lit("bad_json"))
        .when(F.col("car_id").isNull(), F.lit("no_car"))
        .when(~F.col("_known_car"), F.lit("unknown_car"))
        .when(null_field, F.lit("null_field"))
        .otherwise(F.lit(OK))
    )


def classify_messages(messages: DataFrame, cars: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every message with ``outcome``: the first failing check, or ``ok``.

    The fleet lookup joins against the distinct known car ids (a left join, so
    every message stays); the ids are broadcast when the fleet is proven small.
    """
    decoded = decode_values(messages, READING_SCHEMA, keep=("partition", "offset", "key", "value"))
    known = cars.where(F.col("car_id").isNotNull()).select("car_id").distinct().withColumn("_known", F.lit(True))
    looked_up = join_small(decoded, known, "car_id", "left", max_rows=max_broadcast_rows, size_probe=cars)
    looked_up = looked_up.withColumn("_known_car", F.coalesce(F.col("_known"), F.lit(False)))
    return looked_up.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        _outcome().alias("outcome"),
    )


def quarantine(messages: DataFrame, cars: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Messages that fail a check, each with its reason."""
    return (
        classify_messages(messages, cars, max_broadcast_rows)
        .where(F.col("outcome") != F.lit(OK))
        .withColumnRenamed("outcome", "reason")
    )


def quality_counts(messages: DataFrame, cars: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Message count per outcome; the counts sum to the message count."""
    return classify_messages(messages, cars, max_broadcast_rows).groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))


# Delay bands of message_lateness, in seconds after the event: within the stream
# watermark, within a minute, or later.
WATERMARK_SECONDS = 10
LATE_SECONDS = 60


def lateness_by_hour(messages: DataFrame) -> DataFrame:
    """Delivery delay (producer time minus event time) of decoded readings, per UTC hour of event time.

    ``early``: produced before its event time; ``on_time``: within the
    10-second watermark; ``late``: within a minute; ``very_late``: later.
    Readings without an event time are left out.
    """
    decoded = decode_values(messages, READING_SCHEMA, keep=("timestamp",))
    delay = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    timed = decoded.where(F.col("event_time").isNotNull()).select(
        F.window("event_time", "1 hour").start.alias("hour_start"), delay.alias("delay")
    )
    return timed.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("early"),
        F.count(F.when((F.col("delay") >= 0) & (F.col("delay") <= WATERMARK_SECONDS), 1)).alias("on_time"),
        F.count(F.when((F.col("delay") > WATERMARK_SECONDS) & (F.col("delay") <= LATE_SECONDS), 1)).alias("late"),
        F.count(F.when(F.col("delay") > LATE_SECONDS, 1)).alias("very_late"),
        F.max("delay").alias("max_delay_seconds"),
    )


def repeats_by_partition(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, exact copies, and redeliveries.

    Rows equal in (partition, offset) are copies of one message;
    ``exact_copies`` counts the extra rows. A redelivery is a message whose
    key and value already appeared at a lower offset of the same partition
    (messages without a value are not matched). Both counts group on keys
    that are unique or nearly so, with partial aggregation before each shuffle.
    """
    per_partition = messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count(F.lit(1)) - F.countDistinct("offset")).alias("exact_copies"),
    )
    delivered = messages.where(F.col("value").isNotNull()).select("partition", "offset", "key", "value").dropDuplicates(
        ["partition", "offset"]
    )
    redeliveries = (
        delivered.groupBy("partition", "key", "value")
        .agg((F.count(F.lit(1)) - 1).alias("extra"))
        .groupBy("partition")
        .agg(F.sum("extra").alias("redeliveries"))
    )
    return per_partition.join(redeliveries, "partition", "left").select(
        "partition", "messages", "exact_copies", F.coalesce("redeliveries", F.lit(0)).cast("long").alias("redeliveries")
    )
