"""Jobs over the fleet and its dimensions: publishing, round trips, joins and generators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import dimensions as dims
from fleetpulse.operators import generate as gen
from fleetpulse.operators.alerts import threshold_alerts
from fleetpulse.operators.enrich import enrich
from fleetpulse.plans import inputs
from fleetpulse.plans.inputs import DECODED_READINGS_SQL, output
from fleetpulse.plans.publish import publish_and_keep, run_topic
from fleetpulse.schemas import READINGS_TOPIC
from fleetpulse.session import table_folder
from fleetpulse.sources.tables import read_written, write_table


def publish_dimension(spark: SparkSession, table: DataFrame, destination: str) -> DataFrame:
    """Write a dimension as one Parquet file, replacing the destination whole; return it read back."""
    write_table(table, destination, single_file=True)
    return read_written(spark, destination)


def publish_car_models(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Publish the car model dimension from its source table, as given, replacing what was published before."""
    inputs.start(spark)
    models = inputs.models(spark, folder).select("model_id", "car_brand", "car_model")
    return publish_dimension(spark, models, destination or table_folder(spark, "car_models"))


PUBLISH_CAR_MODELS_SQL = "SELECT model_id, car_brand, car_model FROM car_models"


def publish_car_colors(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Publish the car color dimension from its source table, as given, replacing what was published before."""
    inputs.start(spark)
    colors = inputs.colors(spark, folder).select("color_id", "color_name")
    return publish_dimension(spark, colors, destination or table_folder(spark, "car_colors"))


PUBLISH_CAR_COLORS_SQL = "SELECT color_id, color_name FROM car_colors"


def dimension_roundtrip(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Write fleet, models and colors (replacing old content) and read the fleet back."""
    inputs.start(spark)
    root = destination or table_folder(spark, "dimensions")
    publish_dimension(spark, inputs.models(spark, folder), f"{root}/car_models")
    publish_dimension(spark, inputs.colors(spark, folder), f"{root}/car_colors")
    write_table(inputs.cars(spark, folder), f"{root}/cars")
    return read_written(spark, f"{root}/cars")


DIMENSION_ROUNDTRIP_SQL = "SELECT car_id, driver_id, car_model, color_id FROM cars"


def literal_table(spark: SparkSession, folder: str) -> DataFrame:
    """The color names as a one-column table ``my_col``."""
    inputs.start(spark)
    return inputs.colors(spark, folder).select(F.col("color_name").alias("my_col"))


LITERAL_TABLE_SQL = "SELECT color_name AS my_col FROM car_colors"


def distinct_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet rows without whole-row repeats."""
    inputs.start(spark)
    return dims.distinct_cars(inputs.cars(spark, folder))


DISTINCT_CARS_SQL = "SELECT DISTINCT car_id, driver_id, car_model, color_id FROM cars"


def car_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One denormalized row per distinct fleet row with its color and model names."""
    inputs.start(spark)
    return dims.car_dimension(inputs.cars(spark, folder), inputs.models(spark, folder), inputs.colors(spark, folder))


CAR_DIMENSION_SQL = """
SELECT f.car_id, f.driver_id, m.model_id, c.color_id, m.car_brand AS brand_name, m.car_model AS model_name,
       c.color_name
FROM (SELECT DISTINCT car_id, driver_id, car_model, color_id FROM cars) f
JOIN car_colors c ON f.color_id = c.color_id
JOIN car_models m ON f.car_model = m.model_id
"""


def fleet_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct fleet row with its decoded readings, keeping cars without readings."""
    inputs.start(spark)
    return output(dims.fleet_outer_join(inputs.decoded_readings(spark, folder), inputs.cars(spark, folder)))


FLEET_OUTER_JOIN_SQL = f"""
SELECT f.car_id, f.driver_id, f.car_model, f.color_id, r.event_id, r.event_time, r.speed, r.rpm, r.gear
FROM ({DECODED_READINGS_SQL}) r
RIGHT JOIN (SELECT DISTINCT car_id, driver_id, car_model, color_id FROM cars) f ON r.car_id = f.car_id
"""


def generate_fleet(
    spark: SparkSession,
    folder: str,
    n: int = gen.DEFAULT_FLEET_SIZE,
    seed: int = gen.DEFAULT_SEED,
    destination: str | None = None,
) -> DataFrame:
    """Generate a reproducible fleet over the dimensions and write it as the fleet table."""
    inputs.start(spark)
    fleet = gen.generate_fleet(spark, inputs.models(spark, folder), inputs.colors(spark, folder), n, seed)
    destination = destination or table_folder(spark, "generated_cars")
    write_table(fleet, destination)
    return read_written(spark, destination)


def _draw_sql(field: str, key_sql: str, seed: int = gen.DEFAULT_SEED) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:{field}:' || {key_sql}), 1, 8)) AS UBIGINT) / 4294967296e0"


def _ranked_sql(table: str, id_col: str) -> str:
    return f"(SELECT row_number() OVER (ORDER BY {id_col}) AS k, {id_col} AS id FROM {table})"


GENERATE_FLEET_SQL = f"""
WITH draws AS (
  SELECT r,
         CAST(trunc((0.9e0 * {_draw_sql('car_id', 'CAST(r AS VARCHAR)')} + 0.1e0) * 1e7) AS INTEGER) AS car_id,
         CAST(trunc((0.9e0 * {_draw_sql('driver_id', 'CAST(r AS VARCHAR)')} + 0.1e0) * 1e9) AS INTEGER) AS driver_id,
         CAST(trunc((0.9e0 * {_draw_sql('car_model', 'CAST(r AS VARCHAR)')} + 0.1e0) * (SELECT count(*) FROM car_models) + 1e0) AS INTEGER) AS mk,
         CAST(trunc((0.9e0 * {_draw_sql('color_id', 'CAST(r AS VARCHAR)')} + 0.1e0) * (SELECT count(*) FROM car_colors) + 1e0) AS INTEGER) AS ck
  FROM range(0, {gen.DEFAULT_FLEET_SIZE}) t(r)),
rows AS (
  SELECT d.r, d.car_id, d.driver_id, CAST(m.id AS INTEGER) AS car_model, CAST(c.id AS INTEGER) AS color_id
  FROM draws d JOIN {_ranked_sql('car_models', 'model_id')} m ON d.mk = m.k
  JOIN {_ranked_sql('car_colors', 'color_id')} c ON d.ck = c.k)
SELECT car_id, driver_id, car_model, color_id FROM rows
QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY r) = 1
"""


def generate_readings(
    spark: SparkSession,
    folder: str,
    ticks: int = gen.DEFAULT_TICKS,
    seed: int = gen.DEFAULT_SEED,
) -> DataFrame:
    """One reproducible reading per fleet car per tick, published to the readings topic."""
    inputs.start(spark)
    readings = gen.generate_readings(inputs.cars(spark, folder), ticks, gen.DEFAULT_START, seed)
    return output(publish_and_keep(readings, "event_id", run_topic(spark, READINGS_TOPIC)))


def generate_readings_sql(cars_sql: str, ticks: int = gen.DEFAULT_TICKS, start_seconds: int = int(gen.DEFAULT_START.timestamp())) -> str:
    """DuckDB SQL of the generated readings for the cars of ``cars_sql``."""
    key = "CAST(car_id AS VARCHAR) || ':' || CAST(t AS VARCHAR)"
    return f"""
SELECT CAST(car_id AS VARCHAR) || '_' || CAST({start_seconds} + t AS VARCHAR) AS event_id,
       make_timestamp(CAST({start_seconds} + t AS BIGINT) * 1000000) AS event_time,
       CAST(car_id AS BIGINT) AS car_id,
       CAST(trunc({_draw_sql('speed', key)} * 200e0) AS INTEGER) AS speed,
       CAST(trunc({_draw_sql('rpm', key)} * 8000e0) AS INTEGER) AS rpm,
       CAST(trunc({_draw_sql('gear', key)} * 7e0 + 1e0) AS INTEGER) AS gear
FROM (SELECT DISTINCT car_id FROM ({cars_sql}) WHERE car_id IS NOT NULL), range(0, {ticks}) g(t)
"""


GENERATE_READINGS_SQL = generate_readings_sql("SELECT car_id FROM cars")


def generated_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a fleet and its readings, enrich them and keep the threshold alerts."""
    inputs.start(spark)
    models, colors = inputs.models(spark, folder), inputs.colors(spark, folder)
    fleet = gen.generate_fleet(spark, models, colors)
    readings = gen.generate_readings(fleet)
    return output(threshold_alerts(enrich(readings, fleet, models, colors)))


GENERATED_ALERTS_SQL = f"""
WITH fleet AS ({GENERATE_FLEET_SQL}), r AS ({generate_readings_sql('SELECT car_id FROM fleet')})
SELECT r.event_id, r.event_time, r.car_id, r.speed, r.rpm, r.gear, f.driver_id, m.car_brand AS brand_name,
       m.car_model AS model_name, c.color_name, CAST(abs(r.speed) // 30 AS INTEGER) AS expected_gear
FROM r JOIN fleet f ON r.car_id = f.car_id JOIN car_colors c ON f.color_id = c.color_id
JOIN car_models m ON f.car_model = m.model_id
WHERE r.speed > 120 OR r.gear <> CAST(abs(r.speed) // 30 AS INTEGER) OR r.rpm > 6000
"""

__all__ = [
    "car_dimension",
    "dimension_roundtrip",
    "distinct_cars",
    "fleet_outer_join",
    "generate_fleet",
    "generate_readings",
    "generated_alerts",
    "literal_table",
    "publish_car_colors",
    "publish_car_models",
]
