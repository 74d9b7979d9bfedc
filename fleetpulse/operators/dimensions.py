"""Fleet and dimension operators: literal tables, distinct fleet, car dimension, outer join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.operators.joins import DEFAULT_BROADCAST_ROWS, join_small
from fleetpulse.schemas import CAR_COLORS_SCHEMA, CAR_MODELS_SCHEMA, READING_FIELDS

# Rows up to which a model or color dimension is broadcast; both usually are small fixed lists.
DIMENSION_ROWS = 10_000

# The standard seven models and seven colors, as (model_id, car_brand, car_model)
# and (color_id, color_name). Model names are text, so "3" and "6" are strings.
STANDARD_MODELS = [
    (1, "Mazda", "3"),
    (2, "Mazda", "6"),
    (3, "Toyota", "Corolla"),
    (4, "Hyundai", "i20"),
    (5, "Kia", "Sportage"),
    (6, "Kia", "Rio"),
    (7, "Kia", "Picanto"),
]
STANDARD_COLORS = [
    (1, "Black"),
    (2, "Red"),
    (3, "Gray"),
    (4, "White"),
    (5, "Green"),
    (6, "Blue"),
    (7, "Pink"),
]


def typed_table(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A table from literal rows with a declared schema (possibly empty)."""
    return spark.createDataFrame(list(rows), schema)


def standard_models(spark: SparkSession) -> DataFrame:
    """The seven-model dimension as a typed table."""
    return typed_table(spark, STANDARD_MODELS, CAR_MODELS_SCHEMA)


def standard_colors(spark: SparkSession) -> DataFrame:
    """The seven-color dimension as a typed table."""
    return typed_table(spark, STANDARD_COLORS, CAR_COLORS_SCHEMA)


def literal_table(spark: SparkSession, values: Sequence, column: str) -> DataFrame:
    """A one-column table named ``column`` whose type Spark infers from ``values``."""
    return spark.createDataFrame([(v,) for v in values], [column])


def distinct_cars(cars: DataFrame) -> DataFrame:
    """Fleet rows without whole-row repeats; NULLs equal NULLs. A car_id may stay on two rows."""
    return cars.select("car_id", "driver_id", "car_model", "color_id").dropDuplicates()


def car_dimension(cars: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """One denormalized row per distinct fleet row with a known color and model.

    ``brand_name`` is the model's brand and ``model_name`` the model's name, as
    stored. Both dimensions are small and size-checked before broadcast.
    """
    fleet = distinct_cars(cars)
    colors_side = colors.select("color_id", "color_name")
    models_side = models.select(
        F.col("model_id"),
        F.col("car_brand").alias("brand_name"),
        F.col("car_model").alias("model_name"),
    )
    with_color = join_small(fleet, colors_side, "color_id", max_rows=DIMENSION_ROWS)
    with_model = join_small(with_color, models_side, with_color["car_model"] == models_side["model_id"], max_rows=DIMENSION_ROWS)
    return with_model.select("car_id", "driver_id", "model_id", "color_id", "brand_name", "model_name", "color_name")


def fleet_outer_join(readings: DataFrame, cars: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every distinct fleet row with its readings; fleet rows without readings get NULLs.

    Equivalent to ``readings RIGHT JOIN fleet ON car_id`` but planned as an inner
    join plus the fleet rows with no reading, so the hot car's readings never
    sit in one join task: the inner join broadcasts a size-checked fleet (or
    leaves skew splitting to AQE), and the unmatched part only needs the
    distinct reading car_ids, which partial aggregation collapses before the shuffle.
    """
    fleet = distinct_cars(cars)
    reading_cols = [c for c in READING_FIELDS if c != "car_id"]
    matched = join_small(readings.where(F.col("car_id").isNotNull()), fleet, "car_id", max_rows=max_rows, size_probe=cars)
    seen = readings.where(F.col("car_id").isNotNull()).select("car_id").distinct()
    unmatched = fleet.join(seen, "car_id", "left_anti").select(
        "car_id", "driver_id", "car_model", "color_id", *[F.lit(None).alias(c) for c in reading_cols]
    )
    matched = matched.select("car_id", "driver_id", "car_model", "color_id", *reading_cols)
    unmatched = unmatched.select(
        *[
            (F.col(c).cast(matched.schema[c].dataType) if c in reading_cols else F.col(c))
            for c in matched.columns
        ]
    )
    return matched.unionByName(unmatched)
