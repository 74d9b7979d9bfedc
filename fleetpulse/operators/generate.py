"""Reproducible fleet and reading generation, distributed over Spark.

Every random value is a hash of ``(seed, field, row key)`` (see
:func:`fleetpulse.functions.columns.uniform_draw`), so output does not depend on
partitioning, task retries or the clock.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import uniform_draw
from fleetpulse.operators.dimensions import DIMENSION_ROWS
from fleetpulse.operators.joins import join_small

DEFAULT_SEED = 42
DEFAULT_FLEET_SIZE = 20
DEFAULT_TICKS = 3
DEFAULT_START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _scaled(u, scale: float, shift: float = 0.0):
    # (0.9u + 0.1) * scale + shift: draws stay off the bottom tenth of the range.
    return (F.lit(0.9) * u + F.lit(0.1)) * F.lit(float(scale)) + F.lit(float(shift))


def _ranked(dim: DataFrame, id_col: str) -> tuple[DataFrame, int]:
    """``(rank, id)`` for a dimension, and its row count."""
    size = dim.count()
    # Dimensions are small beside the fleet: one task orders their ids.
    ranked = dim.select(F.row_number().over(Window.orderBy(id_col)).alias("_rank"), F.col(id_col).alias("_id"))
    return ranked, size


def generate_fleet(
    spark: SparkSession,
    models: DataFrame,
    colors: DataFrame,
    n: int = DEFAULT_FLEET_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """``n`` random cars: 7-digit car id, 9-digit driver id, model and color drawn over the dimensions.

    Model and color are the k-th smallest ids with ``k = trunc((0.9u + 0.1) * size + 1)``,
    so the smallest id is rarer than the rest. Repeated rows are removed, then a
    car_id drawn twice keeps the row of its lowest range id.
    """
    ranked_models, n_models = _ranked(models, "model_id")
    ranked_colors, n_colors = _ranked(colors, "color_id")
    r = F.col("id")
    draws = spark.range(n).select(
        r.alias("r"),
        _scaled(uniform_draw(seed, "car_id", r), 1e7).cast("int").alias("car_id"),
        _scaled(uniform_draw(seed, "driver_id", r), 1e9).cast("int").alias("driver_id"),
        _scaled(uniform_draw(seed, "car_model", r), n_models, 1.0).cast("int").alias("_model_rank"),
        _scaled(uniform_draw(seed, "color_id", r), n_colors, 1.0).cast("int").alias("_color_rank"),
    )
    with_model = join_small(draws, ranked_models, F.col("_model_rank") == F.col("_rank"), max_rows=DIMENSION_ROWS).select(
        "r", "car_id", "driver_id", F.col("_id").cast("int").alias("car_model"), "_color_rank"
    )
    with_color = join_small(with_model, ranked_colors, F.col("_color_rank") == F.col("_rank"), max_rows=DIMENSION_ROWS).select(
        "r", "car_id", "driver_id", "car_model", F.col("_id").cast("int").alias("color_id")
    )
    first = with_color.groupBy("car_id").agg(F.min_by(F.struct("driver_id", "car_model", "color_id"), "r").alias("_row"))
    return first.select("car_id", "_row.driver_id", "_row.car_model", "_row.color_id")


def generate_readings(
    cars: DataFrame,
    ticks: int = DEFAULT_TICKS,
    start: datetime = DEFAULT_START,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One random reading per distinct car_id per tick, ``tick`` seconds after ``start``.

    speed in 0..199, rpm in 0..7999, gear in 1..7; the event id is
    ``<car_id>_<epoch seconds>``. Ticks fan out with ``explode``, not a join.
    """
    if ticks < 1:
        raise ValueError("ticks must be at least 1")
    start_seconds = int(start.timestamp())
    if start_seconds != start.timestamp():
        raise ValueError("start must be a whole second")
    tick = F.col("tick")
    second = F.lit(start_seconds).cast("long") + tick.cast("long")
    per_tick = (
        cars.where(F.col("car_id").isNotNull())
        .select(F.col("car_id").cast("long").alias("car_id"))
        .distinct()
        .select("car_id", F.explode(F.sequence(F.lit(0), F.lit(ticks - 1))).alias("tick"))
    )
    return per_tick.select(
        F.concat(F.col("car_id").cast("string"), F.lit("_"), second.cast("string")).alias("event_id"),
        F.timestamp_seconds(second).alias("event_time"),
        "car_id",
        (uniform_draw(seed, "speed", "car_id", tick) * F.lit(200.0)).cast("int").alias("speed"),
        (uniform_draw(seed, "rpm", "car_id", tick) * F.lit(8000.0)).cast("int").alias("rpm"),
        (uniform_draw(seed, "gear", "car_id", tick) * F.lit(7.0) + F.lit(1.0)).cast("int").alias("gear"),
    )
