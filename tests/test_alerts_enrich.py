"""Threshold alerts and enrichment joins on small made-up tables."""

from __future__ import annotations

from fleetpulse.functions.json import decode_values
from fleetpulse.operators import alerts as ops
from fleetpulse.operators.dimensions import car_dimension, distinct_cars, fleet_outer_join
from fleetpulse.operators.enrich import enrich
from fleetpulse.schemas import CAR_COLORS_SCHEMA, CAR_MODELS_SCHEMA, CARS_SCHEMA, READING_SCHEMA

from helpers import at, iso, messages

ENRICHED_DDL = (
    "event_id string, event_time timestamp, car_id long, speed int, rpm int, gear int, driver_id long, "
    "brand_name string, model_name string, color_name string, expected_gear int"
)

# (speed, rpm, gear, expected_gear, alerts?)
THRESHOLD_CASES = [
    (120, 6000, 4, 4, False),  # thresholds are strict
    (121, 6000, 4, 4, True),  # speed
    (120, 6001, 4, 4, True),  # rpm
    (59, 1000, 1, 1, False),  # truncation, not rounding
    (29, 1000, 1, 0, True),  # expected gear can be 0
    (-45, 1000, 1, 1, False),  # absolute value
    (None, 1000, 3, None, False),  # the predicate is NULL
    (None, 7000, 3, None, True),  # one true rule is enough
]


def enriched_rows(spark, cases):
    rows = [
        (f"e{i}", at(i), 1, speed, rpm, gear, 9, "B", "M", "C", eg) for i, (speed, rpm, gear, eg, _) in enumerate(cases)
    ]
    return spark.createDataFrame(rows, ENRICHED_DDL)


def test_threshold_edge_cases(spark):
    got = {r.event_id for r in ops.threshold_alerts(enriched_rows(spark, THRESHOLD_CASES)).collect()}
    want = {f"e{i}" for i, case in enumerate(THRESHOLD_CASES) if case[-1]}
    assert got == want


def test_rule_counts_count_each_rule(spark):
    (row,) = ops.alert_rule_counts(enriched_rows(spark, THRESHOLD_CASES)).collect()
    assert row.asDict() == {"readings": 8, "speed_rule": 1, "gear_rule": 1, "rpm_rule": 2, "alerts": 4}


def test_rule_counts_are_zero_not_null_on_empty_input(spark):
    (row,) = ops.alert_rule_counts(enriched_rows(spark, [])).collect()
    assert row.asDict() == {"readings": 0, "speed_rule": 0, "gear_rule": 0, "rpm_rule": 0, "alerts": 0}


def test_preview_takes_first_twenty_in_car_time_order(spark):
    rows = [(f"e{i}", at(100 - i), i % 3 if i % 5 else None, 200, 0, 1, 1, "B", "M", "C", 6) for i in range(40)]
    df = spark.createDataFrame(rows, ENRICHED_DDL)
    got = [(r.car_id, r.event_time) for r in ops.alert_preview(df).collect()]
    everything = sorted(((r.car_id, r.event_time) for r in df.collect()), key=lambda k: (k[0] is not None, k[0] or 0, k[1]))
    assert got == everything[:20]


def dims(spark):
    models = spark.createDataFrame([(1, "Altessa ", "5"), (2, None, "Lumo")], CAR_MODELS_SCHEMA)
    colors = spark.createDataFrame([(1, " White"), (2, None)], CAR_COLORS_SCHEMA)
    cars = spark.createDataFrame(
        [
            (10, 100, 1, 1),
            (10, 100, 1, 1),  # whole-row repeat
            (11, 110, 2, 2),
            (11, 111, 1, 1),  # same car_id, another row
            (12, 120, 9, 1),  # unknown model
            (13, 130, 1, None),  # NULL color
            (14, 140, 1, 1),  # no readings
        ],
        CARS_SCHEMA,
    )
    return cars, models, colors


def test_distinct_and_car_dimension(spark):
    cars, models, colors = dims(spark)
    assert distinct_cars(cars).count() == 6
    got = sorted(tuple(r) for r in car_dimension(cars, models, colors).collect())
    assert got == [
        (10, 100, 1, 1, "Altessa ", "5", " White"),
        (11, 110, 2, 2, None, "Lumo", None),
        (11, 111, 1, 1, "Altessa ", "5", " White"),
        (14, 140, 1, 1, "Altessa ", "5", " White"),
    ]


def readings(spark):
    # Made-up readings for the test, including a corrupted message and an unknown car.
    values = [
        {"event_id": "a", "event_time": iso(1), "car_id": 10, "speed": 61, "rpm": 1, "gear": 2},
        {"event_id": "b", "event_time": iso(2), "car_id": 11, "speed": "12", "rpm": 1, "gear": 2},
        {"event_id": "c", "event_time": iso(3), "car_id": 12, "speed": 1, "rpm": 1, "gear": 2},
        {"event_id": "d", "event_time": iso(4), "car_id": 99, "speed": 1, "rpm": 1, "gear": 2},
        {"event_id": "e", "event_time": None, "car_id": None, "speed": 1, "rpm": 1, "gear": 2},
        "{broken",
    ]
    return decode_values(messages(spark, values), READING_SCHEMA)


def test_enrich_drops_unknown_and_doubles_colliding_cars(spark):
    cars, models, colors = dims(spark)
    got = sorted(
        (r.event_id, r.driver_id, r.brand_name, r.model_name, r.color_name, r.speed, r.expected_gear)
        for r in enrich(readings(spark), cars, models, colors).collect()
    )
    assert got == [
        ("a", 100, "Altessa ", "5", " White", 61, 2),
        ("b", 110, None, "Lumo", None, None, None),
        ("b", 111, "Altessa ", "5", " White", None, None),
    ]


def test_enrich_shuffle_path_matches_broadcast_path(spark):
    cars, models, colors = dims(spark)
    broadcast = enrich(readings(spark), cars, models, colors)
    shuffled = enrich(readings(spark), cars, models, colors, max_broadcast_rows=1)
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, shuffled.collect()))


def test_fleet_outer_join_keeps_cars_without_readings(spark):
    cars, _, _ = dims(spark)
    got = sorted((r.car_id, r.driver_id, r.event_id) for r in fleet_outer_join(readings(spark), cars).collect())
    assert got == [
        (10, 100, "a"),
        (11, 110, "b"),
        (11, 111, "b"),
        (12, 120, "c"),
        (13, 130, None),
        (14, 140, None),
    ]
