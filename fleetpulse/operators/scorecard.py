"""Compare drivers by the time they spend breaking driving rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.alerts import DEFAULT_LIMITS, DrivingLimits, gear_rule, rpm_rule, speed_rule
from fleetpulse.operators.mileage import with_time_covered

HOLD_SECONDS = 60
BUCKET_SECONDS = 3600
RULES = ("speed", "gear", "rpm")


def driver_scorecard(readings: DataFrame, limits: DrivingLimits = DEFAULT_LIMITS) -> DataFrame:
    """Per driver: seconds observed, seconds breaking each rule, and the share breaking any.

    A reading holds until the car's next one, whoever drives then, if that comes within a minute.
    Readings of one driver, car and time count as one, which breaks a rule if any of
    them does; so repeated messages and frequent reports change nothing. Rows without driver,
    car or time are left out. A busy car is spread over many tasks.
    """
    usable = readings.where("driver_id IS NOT NULL AND car_id IS NOT NULL AND event_time IS NOT NULL")
    rules = dict(zip(RULES, (speed_rule(limits), gear_rule(), rpm_rule(limits)), strict=True))
    breaks = [F.coalesce(F.bool_or(rule), F.lit(False)).alias(name) for name, rule in rules.items()]
    each = usable.groupBy("driver_id", "car_id", F.unix_micros("event_time").alias("_t")).agg(*breaks)
    moments = each.groupBy("car_id", "_t").agg(F.collect_list(F.struct("driver_id", *RULES)).alias("_drivers"))
    driven = with_time_covered(moments, HOLD_SECONDS, BUCKET_SECONDS).select("_covered", F.inline("_drivers"))

    def seconds(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_covered")).otherwise(0.0)) / F.lit(1e6)

    totals = driven.groupBy("driver_id").agg(
        seconds(F.lit(True)).alias("observed_seconds"),
        *[seconds(F.col(rule)).alias(f"{rule}_seconds") for rule in RULES],
        seconds(F.col("speed") | F.col("gear") | F.col("rpm")).alias("_any"),
    )
    share = F.when(F.col("observed_seconds") > 0, F.col("_any") / F.col("observed_seconds"))
    return totals.withColumn("breach_share", share).drop("_any")
