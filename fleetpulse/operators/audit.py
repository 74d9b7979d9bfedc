"""Faults in the fleet table that make enrichment drop or double readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.dimensions import distinct_cars


def fleet_audit(cars: DataFrame, models: DataFrame, colors: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per distinct fleet row and problem, with the number of readings of its car.

    Without a known color or model (``no_color``, ``unknown_color``, ``no_model``,
    ``unknown_model``) a car's readings are dropped; a car number on several fleet
    rows (``shared_id``) doubles them. A NULL car number is never shared and has no readings.
    """
    fleet = distinct_cars(cars)
    known_colors = colors.select("color_id", F.lit(True).alias("_color")).distinct()
    known_models = models.select(F.col("model_id").alias("car_model"), F.lit(True).alias("_model")).distinct()
    shared = fleet.groupBy("car_id").agg((F.count(F.lit(1)) > 1).alias("_shared"))
    counts = readings.groupBy("car_id").agg(F.count(F.lit(1)).alias("_readings"))
    checked = fleet.join(known_colors, "color_id", "left").join(known_models, "car_model", "left").join(shared, "car_id", "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("color_id").isNull(), "no_color").when(F.col("_color").isNull(), "unknown_color"),
            F.when(F.col("car_model").isNull(), "no_model").when(F.col("_model").isNull(), "unknown_model"),
            F.when(F.col("_shared"), "shared_id"),
        )
    )
    found = checked.select("car_id", "driver_id", "car_model", "color_id", F.explode(problems).alias("problem"))
    return found.join(counts, "car_id", "left").select(*found.columns, F.coalesce("_readings", F.lit(0)).alias("readings"))
