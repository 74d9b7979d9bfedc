"""Incidents, mileage and fleet faults on small inputs with results worked out by hand."""

from __future__ import annotations

from datetime import date

from fleetpulse.operators.audit import fleet_audit
from fleetpulse.operators.incidents import incidents
from fleetpulse.operators.mileage import daily_mileage

from helpers import at

READING = "car_id long, event_time timestamp, speed int, rpm int, gear int, expected_gear int"
LAGGED = (
    "car_id long, window_start timestamp, avg_gear double, avg_speed double, avg_rpm double, "
    "lag_avg_gear double, lag_avg_speed double, lag_avg_rpm double"
)
HOUR, DAY = 3600, 86400


def test_incidents_chain_across_hours_and_split_after_ten_seconds(spark):
    fast = [(1, at(t), 130, 100, 1, 1) for t in (HOUR - 8, HOUR + 2, HOUR + 2, HOUR + 12, HOUR + 22.001)]
    others = [(None, at(5), 130, 7000, 1, 1), (2, at(5), 120, 6000, 1, 1), (2, None, 130, 100, 1, 1)]
    jumps = [(1, at(HOUR), 3.0, 20.0, 400.0, 1.5, 1.0, 1.0), (1, at(HOUR + 1), 3.0, 20.0, 400.0, None, None, None)]
    found = incidents(spark.createDataFrame(fast + others, READING), spark.createDataFrame(jumps, LAGGED))
    seen = {(r.car_id, r.rule, r.first_time.timestamp(), r.last_time.timestamp(), r.occurrences) for r in found.collect()}

    def row(car, rule, first, last, times):
        return car, rule, at(first).timestamp(), at(last).timestamp(), times

    assert seen == {
        row(1, "speed", HOUR - 8, HOUR + 12, 4),
        row(1, "speed", HOUR + 22.001, HOUR + 22.001, 1),
        row(1, "gear_jump", HOUR, HOUR, 1),
        row(None, "speed", 5, 5, 1),
        row(None, "rpm", 5, 5, 1),
    }


def test_mileage_holds_a_speed_for_a_minute_and_over_midnight(spark):
    # Car, second and km/h.
    speeds = [
        (1, 0, 60), (1, 60, -120), (1, 60, 90), (1, 120.001, 0),
        (1, HOUR - 30, 36), (1, HOUR + 30, 0), (1, HOUR + 40, 0),
        (1, DAY - 10, 360), (1, DAY + 10, 10),
        (None, 0, 50), (2, 0, None),
    ]
    readings = spark.createDataFrame([(c, at(t), s, 0, 1, 1) for c, t, s in speeds], READING)
    rows = {(r.car_id, r.day): (round(r.distance_km, 9), r.driving_seconds, r.top_speed) for r in daily_mileage(readings).collect()}
    assert rows == {
        # 60 km/h and 36 km/h for a minute each, and 360 km/h for 20 seconds.
        (1, date(2024, 1, 1)): (1 + 0.6 + 2, 140.0, 360),
        (1, date(2024, 1, 2)): (0.0, 0.0, 10),
    }


def test_fleet_audit_lists_every_problem_of_a_row(spark):
    fleet = [(1, 10, 1, 1), (1, 10, 1, 1), (2, 10, 9, None), (2, 11, 1, 1), (3, 12, None, 8), (None, 1, 1, 1), (None, 2, 1, 1)]
    cars = spark.createDataFrame(fleet, "car_id long, driver_id long, car_model long, color_id long")
    models = spark.createDataFrame([(1, "a", "b")], "model_id long, car_brand string, car_model string")
    colors = spark.createDataFrame([(1, "red")], "color_id long, color_name string")
    readings = spark.createDataFrame([(2,), (2,), (1,), (None,)], "car_id long")
    found = {(r.car_id, r.driver_id, r.problem, r.readings) for r in fleet_audit(cars, models, colors, readings).collect()}
    assert found == {
        (2, 10, "no_color", 2),
        (2, 10, "unknown_model", 2),
        (2, 10, "shared_id", 2),
        (2, 11, "shared_id", 2),
        (3, 12, "no_model", 0),
        (3, 12, "unknown_color", 0),
    }
