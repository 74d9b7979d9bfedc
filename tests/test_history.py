"""The fleet's history and joins with it, against a look at every fleet table."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fleetpulse.operators.history import enrich_as_of, read_history, record_fleet

from helpers import at, rows_of


@pytest.fixture
def fleets():
    """Made-up fleet tables in force from seconds 0, 100, ..., with NULLs, repeated rows and rows that come back."""
    rng = random.Random(4)
    rows = [(car, driver, model, 1) for car in (1, 2, 3) for driver in (10, None) for model in (1, 2)]
    return [[rng.choice(rows) for _ in range(rng.randint(0, 8))] for _ in range(8)]


def test_history_and_enrichment_follow_every_fleet_table(spark, tmp_path, fleets):
    location = str(tmp_path / "history")
    schema = "car_id long, driver_id long, car_model long, color_id long"
    for k, fleet in enumerate(fleets):
        record_fleet(spark, spark.createDataFrame(fleet, schema), at(100 * k), location)
    history = read_history(spark, location)
    before = rows_of(history)
    record_fleet(spark, spark.createDataFrame(fleets[-1], schema), at(900), location)
    assert rows_of(read_history(spark, location)) == before and max(before.values()) == 1

    times = [-5, 0, 99.999, 100, 250, 399, 400, 777, 5000, None]
    readings = spark.createDataFrame(
        [(f"{car}", None if t is None else at(t), car, 60, 1, 2) for car in (1, 2, 3, 4) for t in times * 2],
        "event_id string, event_time timestamp, car_id long, speed int, rpm int, gear int",
    )
    models = spark.createDataFrame([(1, "B", "M")], "model_id long, car_brand string, car_model string")
    colors = spark.createDataFrame([(1, "C")], "color_id long, color_name string")
    want = Counter(
        (car, at(t).replace(tzinfo=None), driver)
        for car in (1, 2, 3, 4)
        for t in times * 2
        if t is not None and t >= 0
        for owner, driver, model, _ in set(fleets[min(int(t // 100), 7)])
        if owner == car and model == 1
    )
    assert len(want) > 5
    for max_broadcast_rows in (1000, 0):
        found = enrich_as_of(readings, history, models, colors, max_broadcast_rows)
        assert Counter((r.car_id, r.event_time, r.driver_id) for r in found.collect()) == want
