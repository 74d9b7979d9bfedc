"""Distance and driving time per car and day, from readings of speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.lag import DEFAULT_BUCKET_SECONDS

# A speed holds until the car's next reading if that comes within this time.
HOLD_SECONDS = 60
MAX_INT = 2**31 - 1


def with_time_covered(moments: DataFrame, hold_seconds: int, bucket_seconds: int) -> DataFrame:
    """Add ``_covered``: microseconds until the car's next moment, or 0 if that is more than ``hold_seconds`` away.

    ``moments`` has one row per ``car_id`` and ``_t`` in epoch microseconds.
    """
    width, hold = bucket_seconds * 1_000_000, hold_seconds * 1_000_000
    own = F.floor(F.col("_t") / F.lit(width))
    opens = F.floor((F.col("_t") - F.lit(hold)) / F.lit(width))
    shown = moments.withColumn("_own", own).withColumn("_bucket", F.explode(F.array_distinct(F.array(own, opens))))
    following = F.lead("_t").over(Window.partitionBy("car_id", "_bucket").orderBy("_t")) - F.col("_t")
    held = shown.withColumn("_gap", following).where("_bucket = _own")
    return held.withColumn("_covered", F.when(F.col("_gap") <= hold, F.col("_gap")).otherwise(0).cast("double"))


def daily_mileage(
    readings: DataFrame, hold_seconds: int = HOLD_SECONDS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Per car and UTC day: kilometres, seconds driven and top speed.

    Speeds are km/h without their sign. Readings of one car at one time count as
    one, the fastest. Time covered across midnight belongs to the day it began in.
    Rows without car, time or speed are left out.

    Each reading needs only the next one, and that only if it is close. So cars are
    split by time bucket, and the readings that open a bucket are also shown to the
    bucket before; a busy car is spread over many tasks.
    """
    usable = readings.where("car_id IS NOT NULL AND event_time IS NOT NULL AND speed IS NOT NULL")
    moments = usable.groupBy("car_id", F.unix_micros("event_time").alias("_t")).agg(
        F.max(F.abs(F.col("speed").cast("long"))).alias("_speed")
    )
    return (
        with_time_covered(moments, hold_seconds, bucket_seconds)
        .groupBy("car_id", F.to_date(F.timestamp_micros("_t")).alias("day"))
        .agg(
            (F.sum(F.col("_speed") * F.col("_covered")) / F.lit(3.6e9)).alias("distance_km"),
            (F.sum(F.when(F.col("_speed") != 0, F.col("_covered")).otherwise(0.0)) / F.lit(1e6)).alias("driving_seconds"),
            F.least(F.max("_speed"), F.lit(MAX_INT)).cast("int").alias("top_speed"),
        )
    )
