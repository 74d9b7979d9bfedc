"""Threshold alerts on enriched readings, and the reports built on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DrivingLimits:
    """Driving rules; thresholds are strict (the limit itself does not alert)."""

    max_speed: int = 120
    max_rpm: int = 6000


DEFAULT_LIMITS = DrivingLimits()


def speed_rule(limits: DrivingLimits = DEFAULT_LIMITS) -> Column:
    return F.col("speed") > F.lit(limits.max_speed)


def gear_rule() -> Column:
    return F.col("gear") != F.col("expected_gear")


def rpm_rule(limits: DrivingLimits = DEFAULT_LIMITS) -> Column:
    return F.col("rpm") > F.lit(limits.max_rpm)


def alert_rule(limits: DrivingLimits = DEFAULT_LIMITS) -> Column:
    """Any rule broken, in three-valued logic: a NULL disables only the rules reading it."""
    return speed_rule(limits) | gear_rule() | rpm_rule(limits)


def threshold_alerts(enriched: DataFrame, limits: DrivingLimits = DEFAULT_LIMITS) -> DataFrame:
    """Enriched readings that break a driving rule; ``expected_gear`` is used as given."""
    return enriched.where(alert_rule(limits))


def _count_if(cond: Column) -> Column:
    # count() skips NULLs, so a NULL rule outcome is not counted; 0 when nothing matches.
    return F.count(F.when(cond, F.lit(1)))


def alert_rule_counts(enriched: DataFrame, limits: DrivingLimits = DEFAULT_LIMITS) -> DataFrame:
    """One row: readings, readings per rule, and readings breaking any rule."""
    return enriched.agg(
        F.count(F.lit(1)).alias("readings"),
        _count_if(speed_rule(limits)).alias("speed_rule"),
        _count_if(gear_rule()).alias("gear_rule"),
        _count_if(rpm_rule(limits)).alias("rpm_rule"),
        _count_if(alert_rule(limits)).alias("alerts"),
    )


def alerts_per_car(enriched: DataFrame, limits: DrivingLimits = DEFAULT_LIMITS) -> DataFrame:
    """Per car with alerts: total alerts and alerts per rule.

    Grouping by car is skew-safe: partial aggregation folds each task's rows per
    car before the shuffle, so the hot car sends one row per task.
    """
    return (
        threshold_alerts(enriched, limits)
        .groupBy("car_id")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            _count_if(speed_rule(limits)).alias("speed_alerts"),
            _count_if(gear_rule()).alias("gear_alerts"),
            _count_if(rpm_rule(limits)).alias("rpm_alerts"),
        )
    )


def alerts_per_driver(enriched: DataFrame, limits: DrivingLimits = DEFAULT_LIMITS) -> DataFrame:
    """Per driver with alerts: alert count and distinct cars alerting."""
    return (
        threshold_alerts(enriched, limits)
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("car_id").alias("cars"))
    )


def alert_rates(enriched: DataFrame, by: list[str], limits: DrivingLimits = DEFAULT_LIMITS) -> DataFrame:
    """Readings, alerts and alert rate per value of ``by`` (NULL is a group of its own)."""
    return (
        enriched.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("readings"), _count_if(alert_rule(limits)).alias("alerts"))
        .withColumn("alert_rate", F.col("alerts").cast("double") / F.col("readings").cast("double"))
    )


def hourly_alert_counts(enriched: DataFrame, limits: DrivingLimits = DEFAULT_LIMITS) -> DataFrame:
    """Alerts per whole UTC hour of event time, with the distinct cars alerting."""
    hour = F.window("event_time", "1 hour")
    return (
        threshold_alerts(enriched, limits)
        .where(F.col("event_time").isNotNull())
        .groupBy(hour.start.alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("car_id").alias("cars"))
    )


def sort_for_display(alerts: DataFrame) -> DataFrame:
    """Alerts in car then time order, ascending with NULLs first."""
    return alerts.orderBy(F.col("car_id").asc_nulls_first(), F.col("event_time").asc_nulls_first())


def alert_preview(enriched: DataFrame, rows: int = 20, limits: DrivingLimits = DEFAULT_LIMITS) -> DataFrame:
    """The first ``rows`` alerts in car then time order (a distributed top-k, not a full sort)."""
    return sort_for_display(threshold_alerts(enriched, limits)).limit(rows)
