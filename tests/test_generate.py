"""Reproducible fleet and reading generation."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from fleetpulse.functions.columns import uniform_draw
from fleetpulse.operators.dimensions import standard_colors, standard_models
from fleetpulse.operators.generate import generate_fleet, generate_readings
from fleetpulse.plans.fleet import literal_table, publish_car_models


def test_uniform_draw_is_md5_prefix(spark):
    df = spark.range(5).select(uniform_draw(42, "car_id", F.col("id")).alias("u"), "id")
    for row in df.collect():
        digest = hashlib.md5(f"42:car_id:{row.id}".encode()).hexdigest()
        assert row.u == int(digest[:8], 16) / 2**32


def test_fleet_ranges_and_unique_ids(spark):
    fleet = generate_fleet(spark, standard_models(spark), standard_colors(spark), n=3000, seed=7)
    rows = fleet.collect()
    assert len({r.car_id for r in rows}) == len(rows)
    assert 2900 < len(rows) <= 3000  # a few colliding draws are merged
    assert all(1_000_000 <= r.car_id < 10_000_000 for r in rows)
    assert all(100_000_000 <= r.driver_id < 1_000_000_000 for r in rows)
    assert {r.car_model for r in rows} == set(range(1, 8))
    assert {r.color_id for r in rows} == set(range(1, 8))
    # The first id is drawn from the narrow band at the bottom of the range only.
    share_of_first = sum(r.car_model == 1 for r in rows) / len(rows)
    assert 0.02 < share_of_first < 0.08


def test_fleet_is_the_same_however_the_work_is_split(spark):
    models, colors = standard_models(spark), standard_colors(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, generate_fleet(spark, models, colors, n=500).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, generate_fleet(spark, models, colors, n=500).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_readings_one_per_car_and_tick(spark):
    cars = spark.createDataFrame(
        [(1000001, 1, 1, 1), (1000001, 2, 2, 2), (1000002, 3, 3, 3)], "car_id long, driver_id long, car_model long, color_id long"
    )
    rows = generate_readings(cars, ticks=4).collect()
    assert len(rows) == 8
    assert len({r.event_id for r in rows}) == 8
    assert all(0 <= r.speed < 200 and 0 <= r.rpm < 8000 and 1 <= r.gear <= 7 for r in rows)
    first = [r for r in rows if r.car_id == 1000001 and r.event_id.endswith("_1772323200")]
    assert len(first) == 1


def test_large_dimensions(spark, tmp_path):
    models = spark.range(1, 12_001).selectExpr("id AS model_id", "'b' AS car_brand", "'m' AS car_model")
    colors = spark.range(1, 11_001).selectExpr("id AS color_id", "concat('c', id) AS color_name")
    assert generate_fleet(spark, models, colors, 50).count() == 50
    colors.write.parquet(str(tmp_path / "car_colors.parquet"))
    assert literal_table(spark, str(tmp_path)).count() == 11_000


def test_publishing_again_leaves_one_copy(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = publish_car_models(spark, folder)
    again = publish_car_models(spark, folder)
    assert first.inputFiles() != again.inputFiles() and again.count() == 13
    assert len(again.inputFiles()) == 1
