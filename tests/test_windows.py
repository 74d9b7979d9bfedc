"""Sliding and trailing windows, lags and anomalies, against worked examples and brute force."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.operators import anomalies as jumps
from fleetpulse.operators.lag import global_lag, lag_values
from fleetpulse.operators.trips import trip_summaries
from fleetpulse.operators.windows import lagged_averages, sliding_averages, trailing_averages, tumbling_averages

from helpers import EPOCH_2024, at

READINGS_DDL = "car_id long, event_time timestamp, speed int, rpm int, gear int"


def example(spark):
    # Car 1 speeds up over three seconds; car 2 reads once.
    rows = [
        (1, at(0), 40, 1000, 1),
        (1, at(1), 80, 1000, 2),
        (1, at(2), 120, 4000, 6),
        (2, at(0), 150, 7000, 5),
    ]
    return spark.createDataFrame(rows, READINGS_DDL)


def start_second(ts):
    return int((ts.replace(tzinfo=EPOCH_2024.tzinfo) - EPOCH_2024).total_seconds())


def test_worked_example_windows_and_both_lags(spark):
    windows = sliding_averages(example(spark))
    assert windows.count() == 22
    per_car = {(r.car_id, start_second(r.window_start)) for r in jumps.anomalies(lagged_averages(windows, "car")).collect()}
    assert per_car == {(1, -8), (1, -7), (1, 1), (1, 2)}
    global_ = {(r.car_id, start_second(r.window_start)) for r in jumps.anomalies(lagged_averages(windows, "global")).collect()}
    assert global_ == {(1, -8), (1, -7), (1, 1), (1, 2), (2, -9)}
    avgs = {start_second(r.window_start): (r.avg_gear, r.avg_speed, r.avg_rpm) for r in windows.where("car_id = 1").collect()}
    assert avgs[-9] == (1.0, 40.0, 1000.0)
    assert avgs[-8] == (1.5, 60.0, 1000.0)
    assert avgs[1] == (4.0, 100.0, 2500.0)


def test_windows_are_half_open_and_skip_null_times(spark):
    rows = [(1, at(10), 10, 0, 1), (1, None, 99, 0, 1)]
    windows = sliding_averages(spark.createDataFrame(rows, READINGS_DDL))
    starts = sorted(start_second(r.window_start) for r in windows.collect())
    assert starts == list(range(1, 11))
    assert {r.avg_speed for r in windows.collect()} == {10.0}


def test_windows_are_made_once_from_sorted_seconds(spark):
    """No table of windows is built up in a task; made-up readings with gaps, over several stretches of time."""
    rng = random.Random(6)
    rows = [(rng.choice((1, 2, None)), rng.choice((0, 590, 1195)) + rng.randrange(30), rng.choice((None, 50, 90))) for _ in range(60)]
    windows = sliding_averages(spark.createDataFrame([(car, at(s), speed, 1000, 1) for car, s, speed in rows], READINGS_DDL))
    want = {}
    for car, start in {(car, s - k) for car, s, _ in rows for k in range(10)}:
        speeds = [v for c, s, v in rows if c == car and start <= s < start + 10 and v is not None]
        want[car, start] = sum(speeds) / len(speeds) if speeds else None
    got = [(r.car_id, start_second(r.window_start), r.avg_speed) for r in windows.collect()]
    assert len(got) == len(want) and {(car, start): speed for car, start, speed in got} == want
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.rindex("Generate explode(sequence")]


def test_tumbling_minutes(spark):
    rows = [(1, at(59.999), 10, 0, 1), (1, at(60), 20, 0, 1), (None, at(61), 30, 0, 1)]
    got = sorted(
        ((r.car_id or 0), start_second(r.window_start), r.readings, r.avg_speed)
        for r in tumbling_averages(spark.createDataFrame(rows, READINGS_DDL)).collect()
    )
    assert got == [(0, 60, 1, 30.0), (1, 0, 1, 10.0), (1, 60, 1, 20.0)]


def random_readings(seed, cars=4, n=400, span=600):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        car = rng.choice([1, 2, 3, None][:cars])
        t = rng.choice([rng.uniform(0, span), float(rng.randrange(0, span))])  # exact seconds too
        rows.append((car, at(t), rng.choice([None, rng.randrange(-10, 200)]), rng.randrange(0, 8000), rng.randrange(1, 8)))
    rows += rows[:20]  # repeated readings
    return rows


def test_trailing_averages_match_brute_force_across_buckets(spark):
    rows = [(str(i), *r) for i, r in enumerate(random_readings(7))]
    df = spark.createDataFrame(rows, "event_id string, " + READINGS_DDL)
    got = {r.event_id: r.avg_speed for r in trailing_averages(df, seconds=10, bucket_seconds=30).collect()}
    pdf = pd.DataFrame(rows, columns=["event_id", "car_id", "event_time", "speed", "rpm", "gear"])
    pdf["car_key"] = pdf.car_id.fillna(-1)
    assert len(got) == len(rows)
    for r in pdf.itertuples():
        same = pdf[pdf.car_key == r.car_key]
        frame = same[(same.event_time >= r.event_time - pd.Timedelta(seconds=10)) & (same.event_time <= r.event_time)]
        want = frame.speed.mean() if frame.speed.notna().any() else None
        if want is None:
            assert got[r.event_id] is None
        else:
            assert abs(got[r.event_id] - want) < 1e-9


def plain_lags(df, scope):
    """The textbook single-window lag, for comparison."""
    spec = Window.partitionBy("car_id").orderBy("window_start") if scope == "car" else Window.orderBy(
        F.col("car_id").asc_nulls_first(), "window_start"
    )
    return df.select(
        "car_id",
        "window_start",
        *[F.lag(c).over(spec).alias(f"lag_{c}") for c in ("avg_gear", "avg_speed", "avg_rpm")],
    )


def test_bucketed_lag_equals_plain_lag_with_many_bucket_edges(spark):
    windows = sliding_averages(spark.createDataFrame(random_readings(11, span=3000), READINGS_DDL))
    for scope in ("car", "global"):
        fast = lag_values(
            windows, "car_id", "window_start", ["avg_gear", "avg_speed", "avg_rpm"],
            ["lag_avg_gear", "lag_avg_speed", "lag_avg_rpm"], scope, bucket_seconds=7,
        ).select("car_id", "window_start", "lag_avg_gear", "lag_avg_speed", "lag_avg_rpm")
        assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, plain_lags(windows, scope).collect()), key=str)


def test_global_lag_over_many_range_partitions(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("k"))
    got = global_lag(df, ["k"], F.col("k") * 10, "prev", partitions=9).collect()
    assert {r.k: r.prev for r in got} == {k: (None if k == 0 else (k - 1) * 10) for k in range(500)}


def test_anomaly_rules_are_strict_and_rises_only(spark):
    rows = [
        # gear rise of exactly 1 is not a jump; above 1 is
        (1, at(0), 1.0, 40.0, 1000.0, 0.0, 40.0, 1000.0),
        (1, at(1), 2.5, 40.0, 1000.0, 1.0, 40.0, 1000.0),
        # speed 33 over 30 is not a rise of more than 10 %; 33.1 is
        (1, at(2), 1.0, 33.0, 1000.0, 1.0, 30.0, 1000.0),
        (1, at(3), 1.0, 33.1, 1000.0, 1.0, 30.0, 1000.0),
        # below the speed floor never counts
        (1, at(4), 1.0, 30.0, 1000.0, 1.0, 10.0, 1000.0),
        # rpm rise over 20 % and above 500
        (1, at(5), 1.0, 10.0, 601.0, 1.0, 10.0, 500.0),
        # falls never count; NULL lags disable the rules
        (1, at(6), 0.0, 10.0, 100.0, 5.0, 100.0, 9000.0),
        (1, at(7), 9.0, 199.0, 7999.0, None, None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "car_id long, window_start timestamp, avg_gear double, avg_speed double, avg_rpm double, "
        "lag_avg_gear double, lag_avg_speed double, lag_avg_rpm double",
    )
    got = sorted(start_second(r.window_start) for r in jumps.anomalies(df).collect())
    assert got == [1, 3, 5]
    (counts,) = jumps.anomaly_rule_counts(df).collect()
    assert counts.asDict() == {"windows": 8, "gear_jumps": 1, "speed_jumps": 1, "rpm_jumps": 1, "anomalies": 3}


def test_top_cars_rank_without_gaps(spark):
    rows = [(c, at(s)) for c, n in [(5, 3), (3, 3), (9, 1), (None, 7)] for s in range(n)]
    found = spark.createDataFrame(rows, "car_id long, window_start timestamp")
    got = [tuple(r) for r in jumps.top_anomalous_cars(found, 2).collect()]
    assert got == [(1, 3, 3), (2, 5, 3)]


@pytest.mark.parametrize("gap,bucket,seed", [(5, 20, 5), (3, 7, 6), (30, 10, 7), (1, 1, 8)])
def test_trips_match_brute_force_across_bucket_edges(spark, gap, bucket, seed):
    rng = random.Random(seed)
    rows = []
    for car in (1, 2, None):
        t = 0.0
        for _ in range(120):
            t += rng.choice([0.0, 0.5, 1.0, 3.0, 7.5, 40.0])  # ties, short and long silences
            rows.append((car, at(t), rng.choice([None, rng.randrange(0, 200)]), 1000, 1, 0))
    rows.append((1, None, 5, 1000, 1, 0))  # no time: in no trip
    df = spark.createDataFrame(rows, "car_id long, event_time timestamp, speed int, rpm int, gear int, expected_gear int")
    got = sorted(
        ((r.car_id or 0), r.trip_start, r.trip_end, r.readings, r.max_speed)
        for r in trip_summaries(df, gap_seconds=gap, bucket_seconds=bucket).collect()
    )
    want = []
    for car in (1, 2, None):
        times = sorted(((t, s) for c, t, s, *_ in rows if c == car and t is not None), key=lambda ts: ts[0])
        trips, last = [], None
        for t, s in times:
            if last is None or (t - last).total_seconds() > gap:
                trips.append([])
            trips[-1].append((t, s))
            last = t
        for trip in trips:
            speeds = [s for _, s in trip if s is not None]
            want.append(((car or 0), trip[0][0].replace(tzinfo=None), trip[-1][0].replace(tzinfo=None), len(trip), max(speeds) if speeds else None))
    assert got == sorted(want)
    assert len(want) > 3


def test_global_lag_does_not_depend_on_shared_shuffles(spark):
    rows = spark.range(400_000).selectExpr(
        "id % 40000 AS car_id", "timestamp_seconds(1700000000 + id * 7919 % 1000003) AS t", "id AS v"
    )
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = lag_values(rows, "car_id", "t", ["v"], ["before"], scope="global")
        seen, distinct, first = got.selectExpr("count(*)", "count(DISTINCT v)", "count_if(before IS NULL)").first()
        assert (seen, distinct, first) == (400_000, 400_000, 1)
        assert got.selectExpr("count(DISTINCT before)").first()[0] == 399_999
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
