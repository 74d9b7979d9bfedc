"""Jobs over the enriched topic: threshold alerts and alert reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import alerts as ops
from fleetpulse.plans import inputs
from fleetpulse.plans.inputs import DECODED_ENRICHED_SQL, ENRICHED_COLUMNS_SQL, output

ALERT_WHERE_SQL = "speed > 120 OR gear <> expected_gear OR rpm > 6000"


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched readings breaking a driving rule: speed over 120, wrong gear, or rpm over 6000."""
    inputs.start(spark)
    return output(ops.threshold_alerts(inputs.decoded_enriched(spark, folder)))


THRESHOLD_ALERTS_SQL = f"SELECT {ENRICHED_COLUMNS_SQL} FROM ({DECODED_ENRICHED_SQL}) WHERE {ALERT_WHERE_SQL}"


def alert_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: readings, readings per rule, and alerts."""
    inputs.start(spark)
    return ops.alert_rule_counts(inputs.decoded_enriched(spark, folder))


ALERT_RULE_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE speed > 120) AS BIGINT) AS speed_rule,
       CAST(count(*) FILTER (WHERE gear <> expected_gear) AS BIGINT) AS gear_rule,
       CAST(count(*) FILTER (WHERE rpm > 6000) AS BIGINT) AS rpm_rule,
       CAST(count(*) FILTER (WHERE {ALERT_WHERE_SQL}) AS BIGINT) AS alerts
FROM ({DECODED_ENRICHED_SQL})
"""


def alert_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 alerts in car then time order, as the console preview shows them."""
    inputs.start(spark)
    return output(ops.alert_preview(inputs.decoded_enriched(spark, folder)))


def alerts_per_car(spark: SparkSession, folder: str) -> DataFrame:
    """Per car: alerts in total and per rule."""
    inputs.start(spark)
    return ops.alerts_per_car(inputs.decoded_enriched(spark, folder))


ALERTS_PER_CAR_SQL = f"""
SELECT car_id, CAST(count(*) AS BIGINT) AS alerts,
       CAST(count(*) FILTER (WHERE speed > 120) AS BIGINT) AS speed_alerts,
       CAST(count(*) FILTER (WHERE gear <> expected_gear) AS BIGINT) AS gear_alerts,
       CAST(count(*) FILTER (WHERE rpm > 6000) AS BIGINT) AS rpm_alerts
FROM ({THRESHOLD_ALERTS_SQL}) GROUP BY car_id
"""


def alerts_per_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver: alerts and distinct cars alerting."""
    inputs.start(spark)
    return ops.alerts_per_driver(inputs.decoded_enriched(spark, folder))


ALERTS_PER_DRIVER_SQL = f"""
SELECT driver_id, CAST(count(*) AS BIGINT) AS alerts, CAST(count(DISTINCT car_id) AS BIGINT) AS cars
FROM ({THRESHOLD_ALERTS_SQL}) GROUP BY driver_id
"""


def alerts_per_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand and model name as stored: readings, alerts and alert rate."""
    inputs.start(spark)
    return ops.alert_rates(inputs.decoded_enriched(spark, folder), ["brand_name", "model_name"])


ALERTS_PER_MODEL_SQL = f"""
SELECT brand_name, model_name, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE {ALERT_WHERE_SQL}) AS BIGINT) AS alerts,
       CAST(count(*) FILTER (WHERE {ALERT_WHERE_SQL}) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS alert_rate
FROM ({DECODED_ENRICHED_SQL}) GROUP BY brand_name, model_name
"""


def alerts_per_color(spark: SparkSession, folder: str) -> DataFrame:
    """Per color name as stored: readings, alerts and alert rate."""
    inputs.start(spark)
    return ops.alert_rates(inputs.decoded_enriched(spark, folder), ["color_name"])


ALERTS_PER_COLOR_SQL = f"""
SELECT color_name, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE {ALERT_WHERE_SQL}) AS BIGINT) AS alerts,
       CAST(count(*) FILTER (WHERE {ALERT_WHERE_SQL}) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS alert_rate
FROM ({DECODED_ENRICHED_SQL}) GROUP BY color_name
"""


def hourly_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per UTC hour of event time, with the distinct cars alerting."""
    inputs.start(spark)
    return output(ops.hourly_alert_counts(inputs.decoded_enriched(spark, folder)))


HOURLY_ALERT_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, CAST(count(*) AS BIGINT) AS alerts,
       CAST(count(DISTINCT car_id) AS BIGINT) AS cars
FROM ({THRESHOLD_ALERTS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1
"""
