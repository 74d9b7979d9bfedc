"""The fleet over time: which driver, model and color a car had when."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.columns import expected_gear
from fleetpulse.operators.dimensions import DIMENSION_ROWS
from fleetpulse.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most, join_small
from fleetpulse.schemas import CARS_SCHEMA, ENRICHED_FIELDS
from fleetpulse.sources.tables import folder_exists
from fleetpulse.sources.versions import VersionedTable

FLEET = CARS_SCHEMA.fieldNames()
SECONDS_A_DAY = 86400


def with_fleet(history: DataFrame, fleet: DataFrame, since: datetime) -> DataFrame:
    """``history`` after the fleet table was replaced by ``fleet`` at ``since``.

    A fleet row that stays keeps its period, a new one begins one, and one that is
    gone ends it. NULLs equal each other. Only open periods are compared, in one
    shuffle by whole rows. The same fleet again changes nothing.
    """
    now, never = F.lit(since).cast("timestamp"), F.lit(None).cast("timestamp")
    known = history.where("valid_to IS NULL").select(*FLEET, "valid_from", F.lit(False).alias("_now"))
    merged = known.unionByName(fleet.select(*FLEET, never.alias("valid_from"), F.lit(True).alias("_now")))
    periods = merged.groupBy(*FLEET).agg(F.min("valid_from").alias("valid_from"), F.bool_or("_now").alias("_now"))
    open_or_ended = periods.select(*FLEET, F.coalesce("valid_from", now).alias("valid_from"), F.when(~F.col("_now"), now).alias("valid_to"))
    return history.where("valid_to IS NOT NULL").unionByName(open_or_ended)


def record_fleet(spark: SparkSession, fleet: DataFrame, since: datetime, location: str) -> None:
    """Take the fleet table in force from ``since`` on into the history at ``location``, which may be new."""
    table, version = VersionedTable(location), 0
    history = spark.createDataFrame([], ", ".join(f"{c} bigint" for c in FLEET) + ", valid_from timestamp, valid_to timestamp")
    if folder_exists(spark, location):
        version = table.current(spark) + 1
        history = table.read(spark)
    table.write(with_fleet(history, fleet, since), version)


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """Periods ``valid_from`` (included) to ``valid_to`` (excluded; NULL: until now) of every fleet row."""
    return VersionedTable(location).read(spark)


def in_force(rows: DataFrame, periods: DataFrame, key: str, time: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, parts: int = 32) -> DataFrame:
    """Join ``rows`` with the ``periods`` of their ``key`` that were in force at ``time``, once for each.

    Periods are broadcast if there are few. Otherwise days are dealt out in
    ``parts``, each with a copy of the periods, so a busy key is spread over as many tasks.
    """
    at = F.col(time)
    during = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    if has_at_most(periods, max_broadcast_rows):
        return rows.join(F.broadcast(periods), key).where(during)
    dealt = rows.where(at.isNotNull()).withColumn("_part", F.pmod(F.floor(F.unix_seconds(at) / SECONDS_A_DAY), F.lit(parts)).cast("int"))
    copies = periods.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [key, "_part"]).where(during).drop("_part")


def enrich_as_of(
    readings: DataFrame, history: DataFrame, models: DataFrame, colors: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Enrich readings with the driver, model and color that their car had when they were taken.

    Readings without a time, and those from when the car was not in the fleet, drop out, like
    those with an unknown model or color.
    """
    named = join_small(history, colors.select("color_id", "color_name"), "color_id", max_rows=DIMENSION_ROWS)
    brands = models.select(F.col("model_id").alias("car_model"), F.col("car_brand").alias("brand_name"), F.col("car_model").alias("model_name"))
    named = join_small(named, brands, "car_model", max_rows=DIMENSION_ROWS).drop("car_model", "color_id")
    found = in_force(readings, named, "car_id", "event_time", max_broadcast_rows)
    return found.withColumn("expected_gear", expected_gear("speed")).select(*ENRICHED_FIELDS)
