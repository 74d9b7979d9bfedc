"""Enrichment: readings joined to car, driver, model and color."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import event_id_of, expected_gear
from fleetpulse.operators.dimensions import car_dimension
from fleetpulse.operators.joins import DEFAULT_BROADCAST_ROWS, join_small
from fleetpulse.schemas import ENRICHED_FIELDS


def enrich(
    readings: DataFrame,
    cars: DataFrame,
    models: DataFrame,
    colors: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add driver, brand, model, color and expected gear to decoded readings.

    Inner joins throughout: readings of unknown or NULL cars, and cars with an
    unknown model or color, drop out. A car_id on two distinct fleet rows
    doubles its readings. The join is stateless, so the same function serves a
    batch and a stream (stream-static join).

    The car dimension is broadcast when the raw fleet is proven to hold at most
    ``max_broadcast_rows`` rows. A larger fleet is shuffle-joined; AQE's skew
    join then splits the hot car's partition across tasks.
    """
    return add_car(readings, car_dimension(cars, models, colors), max_broadcast_rows, size_probe=cars)


def add_car(
    readings: DataFrame, dimension: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, size_probe: DataFrame | None = None
) -> DataFrame:
    """The same from a finished car dimension; ``size_probe`` is counted in its place to tell whether it is small."""
    dim = dimension.drop("model_id", "color_id")
    joined = join_small(readings, dim, "car_id", max_rows=max_broadcast_rows, size_probe=size_probe)
    return joined.select(
        *[c for c in ENRICHED_FIELDS if c != "expected_gear"],
        expected_gear("speed").alias("expected_gear"),
    )


def with_expected_gear(readings: DataFrame) -> DataFrame:
    """event_id, speed and gear of each reading with the gear its speed calls for."""
    return readings.select("event_id", "speed", "gear", expected_gear("speed").alias("expected_gear"))


def with_event_check(readings: DataFrame) -> DataFrame:
    """Each reading's id recomputed from car and time, and whether it matches the carried id."""
    computed = event_id_of("car_id", "event_time")
    return readings.select(
        "event_id",
        "car_id",
        "event_time",
        computed.alias("computed_id"),
        (computed == F.col("event_id")).alias("matches"),
    )
