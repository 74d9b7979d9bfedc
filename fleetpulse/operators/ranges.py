"""Each car's usual speed and rpm range, from small daily summaries that can be added up."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.plans.publish import materialize
from fleetpulse.sources.tables import folder_exists

MEASURES = ("speed", "rpm")
# A quantile sketch of this size misses a share by less than half a percent, however many values it has seen.
SKETCH_SIZE = 800
SHARES = {"low": 0.05, "median": 0.5, "high": 0.95}


def daily_summaries(readings: DataFrame) -> DataFrame:
    """One quantile sketch per car, measure and UTC day; rows without car or time are left out."""
    usable = readings.where("car_id IS NOT NULL AND event_time IS NOT NULL").select("car_id", F.to_date("event_time").alias("day"), *MEASURES)
    values = usable.unpivot(["car_id", "day"], list(MEASURES), "measure", "value").where("value IS NOT NULL")
    return values.groupBy("car_id", "measure", "day").agg(F.kll_sketch_agg_bigint(F.col("value").cast("bigint"), SKETCH_SIZE).alias("sketch"))


def add_summaries(readings: DataFrame, location: str) -> None:
    """Add readings to the summaries at ``location``, a table split by day; other days are not rewritten."""
    spark = readings.sparkSession
    new = materialize(daily_summaries(readings), "summaries")
    if folder_exists(spark, location):
        days = [row[0] for row in new.select("day").distinct().collect()]
        both = new.unionByName(read_summaries(spark, location).where(F.col("day").isin(days)))
        new = materialize(both.groupBy("car_id", "measure", "day").agg(F.kll_merge_agg_bigint("sketch").alias("sketch")), "summaries")
    out = new.repartitionByRange("day", "car_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    out.partitionBy("day").parquet(location)


def read_summaries(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema("car_id bigint, measure string, sketch binary, day date").parquet(location)


def usual_ranges(summaries: DataFrame, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """Per car and measure: the number of readings, and the values below which 5, 50 and 95 % of them lie.

    Days are included at both ends; without one, the range is open.
    """
    days = summaries
    if first_day:
        days = days.where(F.col("day") >= F.lit(first_day))
    if last_day:
        days = days.where(F.col("day") <= F.lit(last_day))
    merged = days.groupBy("car_id", "measure").agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int").alias(name) for name, share in SHARES.items()]
    return merged.select("car_id", "measure", F.kll_sketch_get_n_bigint("sketch").alias("readings"), *quantiles)
