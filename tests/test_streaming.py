"""Streaming: late data, finalized windows against batch results, and restarts from checkpoints."""

from __future__ import annotations

import time
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetpulse.functions.json import decode_values
from fleetpulse.operators.anomalies import anomalies
from fleetpulse.operators.windows import lagged_averages, sliding_averages
from fleetpulse.plans.streams import stream_enrich
from fleetpulse.schemas import ENRICHED_SCHEMA
from fleetpulse.sources.tables import read_written
from fleetpulse.sources.topics import Topic, read_topic, write_topic
from fleetpulse.streaming import queries as sq
from fleetpulse.streaming.control import run_available, run_batches

from helpers import EPOCH_2024, at, iso, messages, rows_of


def enriched_value(car, second, speed=50, rpm=1000, gear=1):
    return {
        "event_id": f"{car}_{second}",
        "event_time": iso(second),
        "car_id": car,
        "speed": speed,
        "rpm": rpm,
        "gear": gear,
        "driver_id": 7,
        "brand_name": "B",
        "model_name": "M",
        "color_name": "C",
        "expected_gear": speed // 30,
    }


def append_files(spark, folder, batches):
    """Write each list of messages as one file, oldest first (a file per micro-batch)."""
    for values in batches:
        messages(spark, values).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)  # distinct modification times keep the files in order


def start_second(ts):
    return int((ts.replace(tzinfo=EPOCH_2024.tzinfo) - EPOCH_2024).total_seconds())


def test_late_readings_are_dropped_after_the_watermark(spark, tmp_path):
    src = str(tmp_path / "topic")
    append_files(
        spark,
        src,
        [[enriched_value(1, s) for s in (0, 1, 2)], [enriched_value(1, s) for s in (40, 41)], [enriched_value(1, 60)],
         [enriched_value(1, s) for s in (3, 61)]],
    )
    out = str(tmp_path / "windows")
    decoded = sq.decoded_enriched_stream(spark, Topic("t", folder=src), files_per_batch=1)
    counts = (
        decoded.withWatermark("event_time", "10 seconds")
        .groupBy("car_id", F.window("event_time", "10 seconds", "1 second"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("car_id", F.col("window.end").alias("window_end"), "n")
    )
    run_available(
        counts.writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", str(tmp_path / "cp")).outputMode("append")
    )
    got = read_written(spark, out).collect()
    assert len(got) == 23
    assert max(start_second(r.window_end) for r in got) == 51
    assert max(r.n for r in got) == 3


def test_stream_windows_and_anomalies_equal_batch_on_in_order_input(spark, tmp_path):
    values = []
    for car, speeds in [(1, [40, 80, 120, 20, 90, 150, 160]), (2, [150, 10, 100]), (3, [60])]:
        for i, sp in enumerate(speeds):
            values.append(enriched_value(car, i * 3 + car, sp, 800 + 900 * (i % 3), 1 + i % 6))
    values.sort(key=lambda v: v["event_time"])
    src = str(tmp_path / "topic")
    append_files(spark, src, [values[:3], values[3:5], values[5:7], values[7:9], values[9:]])
    topic = Topic("t", folder=src)

    batch = decode_values(read_topic(spark, topic), ENRICHED_SCHEMA)
    last = max(r[0] for r in batch.select("event_time").collect())
    final = F.col("window_end") <= F.lit(last) - F.expr("INTERVAL 10 SECONDS")
    want_windows = rows_of(sliding_averages(batch).where(final))
    want_anomalies = rows_of(anomalies(lagged_averages(sliding_averages(batch), "car")).where(final))

    windows_out = str(tmp_path / "windows")
    run_available(
        sq.stream_window_averages(sq.decoded_enriched_stream(spark, topic, files_per_batch=1))
        .writeStream.format("parquet").option("path", windows_out)
        .option("checkpointLocation", str(tmp_path / "cp-w")).outputMode("append")
    )
    assert rows_of(read_written(spark, windows_out)) == want_windows

    # A snapshot every second batch exercises both the snapshot and the delta lookups.
    sink = sq.AnomalySink(str(tmp_path / "anomalies"), str(tmp_path / "state"), compact_every=2)
    run_available(
        sq.anomaly_writer(
            sq.stream_window_averages(sq.decoded_enriched_stream(spark, topic, files_per_batch=1)),
            sink,
            str(tmp_path / "cp-a"),
        )
    )
    got = read_written(spark, sink.out).drop("batch")
    assert rows_of(got) == want_anomalies
    assert len(want_anomalies) > 0


def test_alert_stream_resumes_without_loss_or_repeats(spark, tmp_path):
    src = str(tmp_path / "topic")
    batches = [[enriched_value(c, s, speed=130 if s % 2 else 60) for c in (1, 2)] for s in range(6)]
    append_files(spark, src, batches)
    topic = Topic("t", folder=src)
    sink = sq.AlertSink(str(tmp_path / "alerts"))
    cp = str(tmp_path / "cp")

    def writer():
        return sq.alert_writer(sq.decoded_enriched_stream(spark, topic, files_per_batch=1), sink, cp)

    run_batches(writer(), 1)
    run_available(writer())
    got = rows_of(read_written(spark, sink.path).drop("batch"))
    want = rows_of(decode_values(read_topic(spark, topic), ENRICHED_SCHEMA).where("speed > 120 OR gear <> expected_gear OR rpm > 6000"))
    assert got == want
    assert sum(got.values()) == sum(want.values()) > 0


def test_enrichment_stream_publishes_each_message_once_across_restart(spark, tmp_path):
    readings_folder = str(tmp_path / "readings")
    batches = [[{"event_id": f"1_{s}", "event_time": iso(s), "car_id": 1, "speed": s, "rpm": 1, "gear": 1}] for s in range(4)]
    append_files(spark, readings_folder, batches)
    cars = spark.createDataFrame([(1, 10, 1, 1)], "car_id long, driver_id long, car_model long, color_id long")
    models = spark.createDataFrame([(1, "B", "M")], "model_id long, car_brand string, car_model string")
    colors = spark.createDataFrame([(1, "C")], "color_id long, color_name string")
    out = Topic("enriched", folder=str(tmp_path / "out"))
    cp = str(tmp_path / "cp")

    def writer(n):
        stream = sq.enriched_stream(
            spark, Topic("r", folder=readings_folder), cars, models, colors, str(tmp_path / f"fleet{n}"), files_per_batch=1
        )
        return sq.enrich_writer(stream, out, cp)

    run_batches(writer(0), 1)
    run_available(writer(1))
    got = decode_values(read_topic(spark, out), ENRICHED_SCHEMA)
    assert sorted(r.speed for r in got.collect()) == [0, 1, 2, 3]
    assert {r.brand_name for r in got.collect()} == {"B"}


def test_folder_topic_round_trip(spark, tmp_path):
    topic = Topic("t", folder=str(tmp_path / "t"))
    write_topic(spark.createDataFrame([("k", '{"a":1}'), (None, "{}")], "key string, value string"), topic)
    back = read_topic(spark, topic).selectExpr("CAST(key AS STRING) key", "CAST(value AS STRING) value", "topic")
    assert rows_of(back) == rows_of(spark.createDataFrame([("k", '{"a":1}', "t"), (None, "{}", "t")], "k string, v string, t string"))


def _window_batches(spark, count):
    """One window per batch of one car, whose speed keeps rising sharply."""
    for i in range(count):
        row = (1, at(10 * i), at(10 * i + 10), 1.0, 60.0 * i, 1000.0)
        yield spark.createDataFrame([row], "car_id long, window_start timestamp, window_end timestamp, avg_gear double, avg_speed double, avg_rpm double")


def test_anomaly_state_survives_a_new_interval_and_fails_when_missing(spark, tmp_path):
    out, state = str(tmp_path / "anomalies"), str(tmp_path / "state")
    for i, batch in enumerate(_window_batches(spark, 8)):
        sq.AnomalySink(out, state, compact_every=3 if i < 5 else 4)(batch, i)
    assert spark.read.parquet(out).count() == 7
    assert len(list(Path(state).glob("*/place=*"))) == 4  # two snapshots and two deltas, however many batches
    assert sq.AnomalySink(out, state).last_windows(spark).first().avg_speed == 60.0 * 7
    lost = Path(state) / "snapshot" / "place=0"
    lost.rename(tmp_path / "lost")
    with pytest.raises(AnalysisException):
        sq.AnomalySink(out, state)(next(_window_batches(spark, 1)), 8)


def test_enriching_twice_under_one_checkpoint_adds_nothing(spark, data_root, tmp_path):
    folder, run = f"{data_root}/sf0.001", str(tmp_path / "run")
    first = stream_enrich(spark, folder, run).count()
    assert first > 0 and stream_enrich(spark, folder, run).count() == first
