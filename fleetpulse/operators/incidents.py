"""Incidents: alerts and jumps of one car and rule that follow each other closely, as one event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.alerts import gear_rule, rpm_rule, speed_rule
from fleetpulse.operators.anomalies import gear_jump, rpm_jump, speed_jump
from fleetpulse.operators.trips import car_key, run_starts

# Occurrences further apart than this belong to different incidents.
INCIDENT_GAP_SECONDS = 10


def _occurrences(rows: DataFrame, time: str, rules: dict[str, Column]) -> DataFrame:
    """How often each car met each rule at each time."""
    met = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    each = rows.where(F.col(time).isNotNull()).select("car_id", F.unix_micros(time).alias("_t"), F.explode(met).alias("rule"))
    return each.groupBy("car_id", "rule", "_t").agg(F.count(F.lit(1)).alias("_times"))


def incidents(readings: DataFrame, lagged: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS) -> DataFrame:
    """One row per incident: car, rule, first and last time, and how many alerts or jumps it has.

    ``readings`` are enriched readings, checked against the driving rules at
    their event time; ``lagged`` are sliding windows with the car's previous
    averages, checked for jumps at their start. An incident may last any length.
    NULL is one car; repeated messages count each time.
    """
    alerts = _occurrences(readings, "event_time", {"speed": speed_rule(), "gear": gear_rule(), "rpm": rpm_rule()})
    jumps = _occurrences(lagged, "window_start", {"gear_jump": gear_jump(), "speed_jump": speed_jump(), "rpm_jump": rpm_jump()})
    found = alerts.unionByName(jumps).select("*", *car_key())
    runs = run_starts(found, ["_null_rank", "_key", "rule"], gap_seconds)
    totals = runs.groupBy("car_id", "rule", "_start").agg(F.max("_t").alias("_end"), F.sum("_times").alias("occurrences"))
    return totals.select(
        "car_id", "rule", F.timestamp_micros("_start").alias("first_time"), F.timestamp_micros("_end").alias("last_time"), "occurrences"
    )
