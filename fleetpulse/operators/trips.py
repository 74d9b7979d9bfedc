"""Trips: a car's readings split wherever the car is silent for more than a minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.alerts import DEFAULT_LIMITS, DrivingLimits, alert_rule
from fleetpulse.operators.lag import DEFAULT_BUCKET_SECONDS

# A gap longer than this between two readings of a car starts a new trip.
TRIP_GAP_SECONDS = 60


def car_key() -> list[Column]:
    """Columns ``_null_rank`` and ``_key``, never NULL, that tell cars apart; NULL is one car."""
    return [
        F.when(F.col("car_id").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("_null_rank"),
        F.coalesce(F.col("car_id"), F.lit(0).cast("long")).alias("_key"),
    ]


def run_starts(
    timed: DataFrame, keys: list[str], gap_seconds: int, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Add ``_start``: when the run of rows that a row belongs to began.

    Rows with equal ``keys`` (never NULL) are taken in order of ``_t``, in
    microseconds; a gap of more than ``gap_seconds`` begins a new run.

    One window pass per (keys, hour bucket) finds the starts inside each
    bucket and, for every row, the latest of them at or before it. Whether
    a bucket's first row starts a run, and which run the rows before the
    bucket's first inner start belong to, depends on the earlier buckets: a
    table with one row per (keys, bucket) settles that, and is joined back on
    the columns the data is already partitioned by. No step holds all rows of
    one key in one task.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    group = [*keys, "_bucket"]
    bucket = F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000))
    in_bucket = Window.partitionBy(*group).orderBy("_t")
    so_far = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        timed.withColumn("_bucket", F.coalesce(bucket, F.lit(0).cast("long")))
        .withColumn("_prev", F.lag("_t").over(in_bucket))
        # Starts after the bucket's first row; the first row is settled below.
        .withColumn("_inner", F.when(F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") > gap), F.col("_t")))
        .withColumn("_latest_inner", F.max("_inner").over(so_far))
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    buckets = (
        local.groupBy(*group)
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max("_inner").alias("_last_inner"))
        .withColumn("_prev_last", F.lag("_last").over(across))
        .withColumn(
            "_first_start",
            F.when(F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap), F.col("_first")),
        )
        # The latest start up to each bucket's end; the carry is that of the buckets before.
        .withColumn("_latest", F.coalesce("_last_inner", "_first_start"))
        .withColumn("_carry", F.max("_latest").over(across.rowsBetween(Window.unboundedPreceding, -1)))
        .select(*group, "_first_start", "_carry")
    )
    start = F.coalesce("_latest_inner", "_first_start", "_carry").alias("_start")
    return local.join(buckets, group).select(*timed.columns, start)


def trip_summaries(
    readings: DataFrame,
    gap_seconds: int = TRIP_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    limits: DrivingLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """One row per trip: start, end, readings, average and top speed, and threshold alerts.

    Per car (NULL car_id is one car), readings with an event time are taken in
    time order; the car's first reading, and every reading more than
    ``gap_seconds`` after the one before, starts a trip. Readings at the same
    time stay in one trip; repeated messages count each time. The split is that of :func:`run_starts`,
    and the per-trip totals aggregate partially before their shuffle.
    """
    timed = readings.where(F.col("event_time").isNotNull()).select(
        "car_id",
        "event_time",
        "speed",
        alert_rule(limits).alias("_alert"),
        F.unix_micros("event_time").alias("_t"),
        *car_key(),
    )
    assigned = run_starts(timed, ["_null_rank", "_key"], gap_seconds, bucket_seconds).withColumnRenamed("_start", "_trip")
    totals = assigned.groupBy("car_id", "_trip").agg(
        F.max("event_time").alias("trip_end"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.count(F.when(F.col("_alert"), 1)).alias("alerts"),
    )
    return totals.select(
        "car_id", F.timestamp_micros("_trip").alias("trip_start"), "trip_end", "readings", "avg_speed", "max_speed", "alerts"
    )
