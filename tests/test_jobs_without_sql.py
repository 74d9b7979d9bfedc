"""Jobs whose result SQL cannot state, checked by round trips and brute-force recomputation."""

from __future__ import annotations

import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.json import decode_values
from fleetpulse.operators.alerts import threshold_alerts
from fleetpulse.operators.anomalies import anomalies
from fleetpulse.operators.dimensions import distinct_cars
from fleetpulse.operators.enrich import enrich
from fleetpulse.operators.windows import lagged_averages, sliding_averages
from fleetpulse.plans import alerts, enrichment, inputs, streams
from fleetpulse.schemas import ALERT_TOPIC, ANOMALY_TOPIC, ENRICHED_SCHEMA, READING_SCHEMA
from fleetpulse.sources.tables import read_written
from fleetpulse.sources.topics import Topic
from fleetpulse.streaming import queries as sq
from fleetpulse.streaming.control import run_available, run_batches

from helpers import iso, messages, rows_of

ANOMALY_SCHEMA = T.StructType(
    [
        T.StructField("car_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        *[T.StructField(c, T.DoubleType()) for c in ("avg_gear", "avg_speed", "avg_rpm", "lag_avg_gear", "lag_avg_speed", "lag_avg_rpm")],
    ]
)


def test_encoded_messages_decode_back_to_the_readings(spark, odd):
    encoded = enrichment.encode_messages(spark, odd)
    back = decode_values(encoded, READING_SCHEMA)
    assert rows_of(back) == rows_of(inputs.decoded_readings(spark, odd))
    keys = encoded.select("key").where(F.col("key").isNotNull()).count()
    assert keys == inputs.decoded_readings(spark, odd).where(F.col("event_id").isNotNull()).count()


def test_alert_preview_is_a_first_twenty_in_car_time_order(spark, odd):
    preview = alerts.alert_preview(spark, odd).collect()
    everything = alerts.threshold_alerts(spark, odd).collect()
    assert len(preview) == 20

    def order(r):
        return (r.car_id is not None, r.car_id or 0, r.event_time is not None, r.event_time or 0)

    cut = max(order(r) for r in preview)
    before_cut = [r for r in everything if order(r) < cut]
    assert len(before_cut) <= 20
    assert rows_of(spark.createDataFrame(before_cut, alerts.threshold_alerts(spark, odd).schema)) <= rows_of(
        spark.createDataFrame(preview, alerts.threshold_alerts(spark, odd).schema)
    )


def test_routed_messages_parse_back_to_alerts_and_anomalies(spark, odd):
    routed = streams.routed_messages(spark, odd)
    alert_msgs = routed.where(F.col("topic") == ALERT_TOPIC)
    anomaly_msgs = routed.where(F.col("topic") == ANOMALY_TOPIC)
    decoded = inputs.decoded_enriched(spark, odd)
    assert rows_of(decode_values(alert_msgs, ENRICHED_SCHEMA)) == rows_of(threshold_alerts(decoded))
    found = anomalies(lagged_averages(sliding_averages(decoded), "car"))
    assert rows_of(decode_values(anomaly_msgs, ANOMALY_SCHEMA)) == rows_of(found)
    keyed = anomaly_msgs.select("key", F.from_json("value", ANOMALY_SCHEMA).alias("a"))
    mismatched = keyed.where(
        F.col("key") != F.concat(F.col("a.car_id").cast("string"), F.lit("_"), F.unix_seconds("a.window_start").cast("string"))
    )
    assert mismatched.count() == 0


def enriched_value(car, second, speed):
    return {
        "event_id": f"{car}_{second}", "event_time": iso(second), "car_id": car, "speed": speed, "rpm": 900 + 40 * speed,
        "gear": 1 + speed // 40, "driver_id": 1, "brand_name": "B", "model_name": "M", "color_name": "C",
        "expected_gear": speed // 30,
    }


def write_files(spark, folder, batches):
    for values in batches:
        messages(spark, values).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def test_per_batch_detector_restarts_windows_in_each_batch(spark, tmp_path):
    first = [enriched_value(c, s, (s * 37 + c * 11) % 190) for c in (1, 2) for s in range(0, 20)]
    second = [enriched_value(c, s, (s * 53 + c * 7) % 190) for c in (1, 3) for s in range(15, 40)]
    src = str(tmp_path / "topic")
    write_files(spark, src, [first, second])
    sink = sq.PerBatchSink(str(tmp_path / "alerts"), str(tmp_path / "anomalies"), "global")
    run_available(sq.per_batch_writer(sq.decoded_enriched_stream(spark, Topic("t", folder=src), files_per_batch=1), sink, str(tmp_path / "cp")))
    want = rows_of(spark.createDataFrame([], ANOMALY_SCHEMA))
    for values in (first, second):
        batch = decode_values(messages(spark, values), ENRICHED_SCHEMA)
        want += rows_of(anomalies(lagged_averages(sliding_averages(batch), "global")))
    got = read_written(spark, sink.anomalies_path).drop("batch")
    assert rows_of(got) == want and sum(want.values()) > 0


def test_anomaly_stream_resume_equals_an_uninterrupted_run(spark, tmp_path):
    batches = [[enriched_value(c, s, (s * 29 + c * 13) % 190) for c in (1, 2, 3)] for s in range(0, 60, 3)]
    batches = [sum(batches[i:i + 4], []) for i in range(0, len(batches), 4)]
    src = str(tmp_path / "topic")
    write_files(spark, src, batches)
    topic = Topic("t", folder=src)

    def run(name, stop_after=None):
        sink = sq.AnomalySink(str(tmp_path / name / "out"), str(tmp_path / name / "state"), compact_every=2)
        cp = str(tmp_path / name / "cp")

        def writer():
            return sq.anomaly_writer(sq.stream_window_averages(sq.decoded_enriched_stream(spark, topic, files_per_batch=1)), sink, cp)

        if stop_after:
            run_batches(writer(), stop_after)
        run_available(writer())
        return rows_of(read_written(spark, sink.out).drop("batch"))

    whole = run("whole")
    assert sum(whole.values()) > 0
    assert run("resumed", stop_after=2) == whole


def test_fleet_refresh_joins_later_readings_to_the_new_fleet(spark, odd):
    got = streams.fleet_refresh_restart(spark, odd)
    msgs = inputs.reading_messages(spark, odd)
    middle = msgs.select(F.percentile_approx(F.unix_micros("timestamp"), 0.5, 10000)).first()[0]
    early = F.unix_micros("timestamp") <= F.lit(middle)
    cars, models, colors = inputs.cars(spark, odd), inputs.models(spark, odd), inputs.colors(spark, odd)
    refreshed = (
        distinct_cars(cars).groupBy("car_id")
        .agg(F.min_by(F.struct("driver_id", "car_model", "color_id"), "driver_id").alias("c"))
        .select("car_id", "c.*")
    )
    want = rows_of(enrich(decode_values(msgs.where(early), READING_SCHEMA), cars, models, colors)) + rows_of(
        enrich(decode_values(msgs.where(~early), READING_SCHEMA), refreshed, models, colors)
    )
    assert rows_of(got) == want
    # Colliding car ids double readings before the refresh only.
    assert sum(want.values()) < enrich(decode_values(msgs, READING_SCHEMA), cars, models, colors).count()
