"""Jobs over the raw readings topic: decoding, encoding, checks and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.json import decode_values, encode_rows
from fleetpulse.operators.alerts import threshold_alerts
from fleetpulse.operators.enrich import enrich, with_event_check, with_expected_gear
from fleetpulse.operators.quality import lateness_by_hour, quality_counts, quarantine, repeats_by_partition
from fleetpulse.plans import inputs
from fleetpulse.plans.inputs import (
    DECODED_ENRICHED_SQL,
    DECODED_READINGS_SQL,
    ENRICHED_COLUMNS_SQL,
    READING_COLUMNS_SQL,
    output,
)
from fleetpulse.plans.publish import publish_and_keep, run_topic
from fleetpulse.schemas import ALERT_TOPIC, ENRICHED_TOPIC, READING_SCHEMA
from fleetpulse.session import fresh_folder
from fleetpulse.sources.tables import read_written, write_table
from fleetpulse.sources.topics import read_topic, write_topic


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reading messages as typed readings, one row per message."""
    inputs.start(spark)
    return output(inputs.decoded_readings(spark, folder))


DECODE_MESSAGES_SQL = f"SELECT {READING_COLUMNS_SQL} FROM ({DECODED_READINGS_SQL})"


def decode_enriched_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched messages as typed enriched readings, one row per message."""
    inputs.start(spark)
    return output(inputs.decoded_enriched(spark, folder))


DECODE_ENRICHED_MESSAGES_SQL = f"SELECT {ENRICHED_COLUMNS_SQL} FROM ({DECODED_ENRICHED_SQL})"


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded readings re-encoded as keyed JSON messages, as they are published."""
    inputs.start(spark)
    return encode_rows(inputs.decoded_readings(spark, folder), "event_id")


def topic_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish decoded readings to a new topic, read it back from the start and decode."""
    inputs.start(spark)
    topic = run_topic(spark, "readings-roundtrip")
    write_topic(encode_rows(inputs.decoded_readings(spark, folder), "event_id"), topic)
    return output(decode_values(read_topic(spark, topic), READING_SCHEMA))


# Round trip cuts event_time to milliseconds.
TOPIC_ROUNDTRIP_SQL = (
    "SELECT event_id, CAST(date_trunc('millisecond', event_time) AS TIMESTAMP) AS event_time, "
    f"car_id, speed, rpm, gear FROM ({DECODED_READINGS_SQL})"
)


def event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's event id recomputed from car and time, checked against the carried one."""
    inputs.start(spark)
    return output(with_event_check(inputs.decoded_readings(spark, folder)))


EVENT_IDS_SQL = f"""
SELECT event_id, car_id, event_time,
       CAST(car_id AS VARCHAR) || '_' || CAST(epoch(date_trunc('second', event_time)) AS BIGINT) AS computed_id,
       (CAST(car_id AS VARCHAR) || '_' || CAST(epoch(date_trunc('second', event_time)) AS BIGINT)) = event_id AS matches
FROM ({DECODED_READINGS_SQL})
"""


def expected_gear(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's expected gear, ``trunc(|speed| / 30)``."""
    inputs.start(spark)
    return output(with_expected_gear(inputs.decoded_readings(spark, folder)))


EXPECTED_GEAR_SQL = f"""
SELECT event_id, speed, gear, CAST(abs(speed) // 30 AS INTEGER) AS expected_gear FROM ({DECODED_READINGS_SQL})
"""


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(
        inputs.decoded_readings(spark, folder),
        inputs.cars(spark, folder),
        inputs.models(spark, folder),
        inputs.colors(spark, folder),
    )


def enrich_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decode raw readings, join fleet, models and colors, publish to the enriched topic."""
    inputs.start(spark)
    enriched = publish_and_keep(_enriched(spark, folder), "event_id", run_topic(spark, ENRICHED_TOPIC))
    return output(enriched)


ENRICH_READINGS_SQL = f"""
WITH r AS ({DECODED_READINGS_SQL}),
fleet AS (SELECT DISTINCT car_id, driver_id, car_model, color_id FROM cars)
SELECT r.event_id, r.event_time, r.car_id, r.speed, r.rpm, r.gear, f.driver_id,
       m.car_brand AS brand_name, m.car_model AS model_name, c.color_name,
       CAST(abs(r.speed) // 30 AS INTEGER) AS expected_gear
FROM r
JOIN fleet f ON r.car_id = f.car_id
JOIN car_colors c ON f.color_id = c.color_id
JOIN car_models m ON f.car_model = m.model_id
"""


def readings_to_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment then threshold alerts, end to end; publishes both results."""
    inputs.start(spark)
    enriched = publish_and_keep(_enriched(spark, folder), "event_id", run_topic(spark, ENRICHED_TOPIC))
    alerts = publish_and_keep(threshold_alerts(enriched), "event_id", run_topic(spark, ALERT_TOPIC))
    return output(alerts)


READINGS_TO_ALERTS_SQL = f"""
SELECT * FROM ({ENRICH_READINGS_SQL}) WHERE speed > 120 OR gear <> expected_gear OR rpm > 6000
"""


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages that enrichment cannot use, each with the first failing reason; written to a table."""
    inputs.start(spark)
    destination = fresh_folder(spark, "quarantine")
    write_table(quarantine(inputs.reading_messages(spark, folder), inputs.cars(spark, folder)), destination)
    return read_written(spark, destination)


_CLASSIFIED_SQL = f"""
SELECT d."partition", d."offset", decode(d.key) AS key,
  CASE
    WHEN d.value IS NULL OR octet_length(d.value) = 0 THEN 'no_value'
    WHEN d.event_id IS NULL AND d.event_time IS NULL AND d.car_id IS NULL AND d.speed IS NULL
         AND d.rpm IS NULL AND d.gear IS NULL THEN 'bad_json'
    WHEN d.car_id IS NULL THEN 'no_car'
    WHEN d.car_id NOT IN (SELECT car_id FROM cars WHERE car_id IS NOT NULL) THEN 'unknown_car'
    WHEN d.event_id IS NULL OR d.event_time IS NULL OR d.speed IS NULL OR d.rpm IS NULL
         OR d.gear IS NULL THEN 'null_field'
    ELSE 'ok'
  END AS outcome
FROM ({DECODED_READINGS_SQL}) d
"""

MESSAGE_QUARANTINE_SQL = f"""
SELECT "partition", "offset", key, outcome AS reason FROM ({_CLASSIFIED_SQL}) WHERE outcome <> 'ok'
"""


def message_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw message count per validation outcome (``ok`` or the first failing reason)."""
    inputs.start(spark)
    return quality_counts(inputs.reading_messages(spark, folder), inputs.cars(spark, folder))


MESSAGE_QUALITY_COUNTS_SQL = f"""
SELECT outcome, CAST(count(*) AS BIGINT) AS messages FROM ({_CLASSIFIED_SQL}) GROUP BY outcome
"""

def message_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delay of reading messages per hour of event time, against the stream watermark."""
    inputs.start(spark)
    return output(lateness_by_hour(inputs.reading_messages(spark, folder)))


MESSAGE_LATENESS_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS early,
       CAST(count(*) FILTER (WHERE delay >= 0 AND delay <= 10) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE delay > 10 AND delay <= 60) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE delay > 60) AS BIGINT) AS very_late,
       max(delay) AS max_delay_seconds
FROM (SELECT event_time, (epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0e0 AS delay
      FROM ({DECODED_READINGS_SQL}) WHERE event_time IS NOT NULL)
GROUP BY 1
"""


def message_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition of the readings topic: messages, exact copies and redeliveries."""
    inputs.start(spark)
    return repeats_by_partition(inputs.reading_messages(spark, folder))


MESSAGE_REPEATS_SQL = """
WITH per_partition AS (
  SELECT "partition", CAST(count(*) AS BIGINT) AS messages,
         CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS exact_copies
  FROM sensor_messages GROUP BY 1),
delivered AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", key, value
              FROM sensor_messages WHERE value IS NOT NULL),
redeliveries AS (
  SELECT "partition", sum(n - 1) AS redeliveries
  FROM (SELECT "partition", key, value, count(*) AS n FROM delivered GROUP BY ALL) GROUP BY 1)
SELECT p."partition", p.messages, p.exact_copies, CAST(coalesce(r.redeliveries, 0) AS BIGINT) AS redeliveries
FROM per_partition p LEFT JOIN redeliveries r ON p."partition" = r."partition"
"""

__all__ = [
    "decode_enriched_messages",
    "decode_messages",
    "encode_messages",
    "enrich_readings",
    "event_ids",
    "expected_gear",
    "message_lateness",
    "message_quality_counts",
    "message_repeats",
    "message_quarantine",
    "readings_to_alerts",
    "topic_roundtrip",
]
