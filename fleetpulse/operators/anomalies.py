"""Jump anomalies: sliding-window averages rising sharply over the previous window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JumpLimits:
    """Rise thresholds. All comparisons are strict and in double precision."""

    gear_rise: float = 1.0
    speed_factor: float = 1.1
    min_speed: float = 30.0
    rpm_factor: float = 1.2
    min_rpm: float = 500.0


DEFAULT_JUMPS = JumpLimits()


def gear_jump(limits: JumpLimits = DEFAULT_JUMPS) -> Column:
    return (F.col("avg_gear") - F.col("lag_avg_gear")) > F.lit(limits.gear_rise)


def speed_jump(limits: JumpLimits = DEFAULT_JUMPS) -> Column:
    return (F.col("avg_speed") > F.lit(limits.speed_factor) * F.col("lag_avg_speed")) & (
        F.col("avg_speed") > F.lit(limits.min_speed)
    )


def rpm_jump(limits: JumpLimits = DEFAULT_JUMPS) -> Column:
    return (F.col("avg_rpm") > F.lit(limits.rpm_factor) * F.col("lag_avg_rpm")) & (
        F.col("avg_rpm") > F.lit(limits.min_rpm)
    )


def jump_rule(limits: JumpLimits = DEFAULT_JUMPS) -> Column:
    """Any jump, three-valued: a NULL lag disables the rules reading it."""
    return gear_jump(limits) | speed_jump(limits) | rpm_jump(limits)


def anomalies(lagged: DataFrame, limits: JumpLimits = DEFAULT_JUMPS) -> DataFrame:
    """Lagged windows meeting at least one jump rule. A window without predecessor never does."""
    return lagged.where(jump_rule(limits))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def anomaly_rule_counts(lagged: DataFrame, limits: JumpLimits = DEFAULT_JUMPS) -> DataFrame:
    """One row: windows, windows per jump rule, and windows meeting any rule."""
    return lagged.agg(
        F.count(F.lit(1)).alias("windows"),
        _count_if(gear_jump(limits)).alias("gear_jumps"),
        _count_if(speed_jump(limits)).alias("speed_jumps"),
        _count_if(rpm_jump(limits)).alias("rpm_jumps"),
        _count_if(jump_rule(limits)).alias("anomalies"),
    )


def anomalies_per_car(found: DataFrame) -> DataFrame:
    """Per car with anomalies: how many, and the first and last anomalous window start."""
    return found.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("anomalies"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )


def top_anomalous_cars(found: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cars with the most anomalous windows, ties by car_id; rank 1..k without gaps.

    Counting is a partial-then-final aggregation; the cut is a distributed
    top-k, and only the ``k`` surviving rows are ranked in one task.
    """
    counts = found.where(F.col("car_id").isNotNull()).groupBy("car_id").agg(F.count(F.lit(1)).alias("anomalies"))
    top = counts.orderBy(F.col("anomalies").desc(), F.col("car_id").asc()).limit(k)
    ranking = Window.orderBy(F.col("anomalies").desc(), F.col("car_id").asc())
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"), "car_id", "anomalies")
