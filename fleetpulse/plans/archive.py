"""Readings kept in tables that other jobs can read, split by day."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.json import decode_values
from fleetpulse.operators.enrich import enrich
from fleetpulse.plans import inputs
from fleetpulse.plans.inputs import DECODED_READINGS_SQL, READING_COLUMNS_SQL, output
from fleetpulse.plans.publish import materialize
from fleetpulse.schemas import ENRICHED_FIELDS, READING_FIELDS, READING_SCHEMA
from fleetpulse.session import fresh_folder
from fleetpulse.sources.tables import append_new_rows, folder_exists, read_written, replace_parts, write_table


def archive_readings(messages: DataFrame, location: str) -> None:
    """Add the readings among ``messages`` that the table at ``location`` lacks, split by UTC day.

    Copies and redelivered messages leave one row; messages without any reading field none.
    Runs may overlap and come in any order.
    """
    decoded = decode_values(messages, READING_SCHEMA).dropna("all")
    dated = decoded.withColumn("event_date", F.to_date("event_time")).select(*READING_FIELDS, "event_date")
    append_new_rows(materialize(dated, "readings"), location, "event_date", ["car_id", "event_time"])


def dated_enriched(readings: DataFrame, cars: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """Enriched readings with the UTC day of each, by which they are stored."""
    return enrich(readings, cars, models, colors).withColumn("event_date", F.to_date("event_time")).select(*ENRICHED_FIELDS, "event_date")


def backfill_days(
    readings: DataFrame, cars: DataFrame, models: DataFrame, colors: DataFrame, location: str, first: date, last: date
) -> None:
    """Enrich the readings of the days from ``first`` to ``last`` anew, and put them in place of those days in a stored table.

    The table at ``location`` is one that :func:`dated_enriched` rows were written to by
    ``event_date``. Other days are neither read nor written. A day without readings becomes empty. After
    a stop in mid-write, run it again.
    """
    spark = readings.sparkSession
    end = datetime.combine(last + timedelta(days=1), time(), timezone.utc)
    chosen = readings.where((F.col("event_time") >= datetime.combine(first, time(), timezone.utc)) & (F.col("event_time") < end))
    rows = materialize(dated_enriched(chosen, cars, models, colors), "backfill")
    replace_parts(rows, location, "event_date", ["car_id", "event_time"])
    filled = {row[0] for row in rows.select("event_date").distinct().collect()}
    for day in (first + timedelta(days=n) for n in range((last - first).days + 1)):
        if day not in filled and folder_exists(spark, f"{location}/event_date={day}"):
            write_table(rows.drop("event_date").limit(0), f"{location}/event_date={day}")


def readings_archive(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Keep every reading of the readings topic exactly once in a table split by day, and read it back.

    ``location`` names the table: a new one by default. Pass an earlier one to add to it.
    """
    inputs.start(spark)
    location = location or fresh_folder(spark, "readings-archive")
    archive_readings(inputs.reading_messages(spark, folder), location)
    return output(read_written(spark, location).select("event_date", *READING_FIELDS))


READINGS_ARCHIVE_SQL = f"""
SELECT DISTINCT CAST(event_time AS DATE) AS event_date, {READING_COLUMNS_SQL} FROM ({DECODED_READINGS_SQL})
WHERE coalesce(event_id, CAST(event_time AS VARCHAR), CAST(car_id AS VARCHAR), CAST(speed AS VARCHAR), CAST(rpm AS VARCHAR),
               CAST(gear AS VARCHAR)) IS NOT NULL
"""
