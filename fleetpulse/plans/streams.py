"""Streaming jobs over the topic dumps of a table folder.

Each job streams a topic (the dump itself, or a folder topic loaded from it in
producer-time order when batch boundaries matter), runs under fresh
checkpoints in the session's checkpoint root, and returns what its sink holds
once the available input is processed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetpulse.functions.columns import window_key
from fleetpulse.functions.json import decode_values, encode_rows
from fleetpulse.operators.alerts import threshold_alerts
from fleetpulse.operators.dimensions import distinct_cars
from fleetpulse.operators.windows import lagged_averages, sliding_averages
from fleetpulse.operators.anomalies import anomalies
from fleetpulse.plans import inputs
from fleetpulse.plans.alerts import ALERT_WHERE_SQL, THRESHOLD_ALERTS_SQL
from fleetpulse.plans.enrichment import ENRICH_READINGS_SQL, READINGS_TO_ALERTS_SQL
from fleetpulse.plans.inputs import DECODED_ENRICHED_SQL, DECODED_READINGS_SQL, ENRICHED_COLUMNS_SQL, READING_COLUMNS_SQL, output
from fleetpulse.plans.publish import materialize, publish_and_keep, run_topic
from fleetpulse.plans.windows import ANOMALIES_SQL, SLIDING_AVERAGES_SQL
from fleetpulse.schemas import (
    ALERT_TOPIC,
    ANOMALY_TOPIC,
    ENRICHED_FIELDS,
    ENRICHED_SCHEMA,
    ENRICHED_TOPIC,
    LAG_FIELDS,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    READINGS_TOPIC,
    WINDOW_AVERAGE_FIELDS,
)
from fleetpulse.session import fresh_folder, table_folder
from fleetpulse.sources.tables import read_written, write_table
from fleetpulse.sources.topics import Topic, append_dump, dump_slices, read_topic, write_topic
from fleetpulse.streaming import queries as sq
from fleetpulse.streaming.board import board_writer, read_board
from fleetpulse.streaming.control import run_available
from fleetpulse.streaming.late import LateReadings, late_writer
from fleetpulse.streaming.repeats import LONGEST_DELAY_SECONDS, unrepeated_writer

# Parts in which a dump is replayed as a stream.
REPLAY_SLICES = 4


def _replay(spark: SparkSession, dump: DataFrame, name: str, writer: Callable[[Topic], DataStreamWriter]) -> None:
    """Stream a dump in producer-time order, stopping after each slice and going on from the checkpoint.

    ``writer`` defines the query over the topic anew, as a restarted program does.
    Each slice is appended in parallel and becomes a batch of its own.
    """
    topic = run_topic(spark, name)
    for part in dump_slices(dump, REPLAY_SLICES):
        append_dump(part, topic)
        run_available(writer(topic))


def _batch_rows(spark: SparkSession, path: str, columns) -> DataFrame:
    return read_written(spark, path).select(*columns)


# --- enrichment ---------------------------------------------------------------------


def _enrichment(spark: SparkSession, folder: str, run: str | None = None) -> tuple[Topic, Callable[[Topic], DataStreamWriter]]:
    """The enriched topic, and what defines the query that publishes to it under one checkpoint.

    ``run`` is the folder that keeps both; a new one by default.
    """
    run = run or fresh_folder(spark, "enrich")
    out = Topic(ENRICHED_TOPIC, folder=f"{run}/{ENRICHED_TOPIC}")

    def writer(readings: Topic) -> DataStreamWriter:
        tables = inputs.cars(spark, folder), inputs.models(spark, folder), inputs.colors(spark, folder)
        stream = sq.enriched_stream(spark, readings, *tables, fresh_folder(spark, "fleet"))
        return sq.enrich_writer(stream, out, f"{run}/checkpoint")

    return out, writer


def _published_enriched(spark: SparkSession, topic: Topic) -> DataFrame:
    return output(decode_values(read_topic(spark, topic), ENRICHED_SCHEMA))


def stream_enrich(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Enrich the readings topic as a stream, publishing enriched messages under a checkpoint.

    ``run`` is the folder of the published topic and the checkpoint: with the same
    one, the next call goes on where this one stopped. A new folder by default.
    """
    inputs.start(spark)
    out, writer = _enrichment(spark, folder, run)
    run_available(writer(inputs.readings_topic(folder)))
    return _published_enriched(spark, out)


STREAM_ENRICH_SQL = ENRICH_READINGS_SQL


def stream_enrich_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the enrichment stream between parts of its input and resume it from the checkpoint."""
    inputs.start(spark)
    out, writer = _enrichment(spark, folder)
    _replay(spark, inputs.reading_messages(spark, folder), READINGS_TOPIC, writer)
    return _published_enriched(spark, out)


def fleet_refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the fleet table between two runs of the enrichment stream.

    The first run enriches the readings produced up to the median producer
    time against the fleet as given. The fleet table is then replaced by a refreshed fleet with one
    row per car_id (the row of the lowest driver_id, so colliding ids no
    longer double readings) and the stream restarts from its checkpoint; the
    later readings join the new fleet.
    """
    inputs.start(spark)
    readings = run_topic(spark, READINGS_TOPIC)
    messages = inputs.reading_messages(spark, folder)
    fleet_path = fresh_folder(spark, "cars")
    write_table(inputs.cars(spark, folder), fleet_path)
    out = run_topic(spark, ENRICHED_TOPIC)
    checkpoint = fresh_folder(spark, "checkpoint-enrich")
    models, colors = inputs.models(spark, folder), inputs.colors(spark, folder)

    middle = messages.select(F.percentile_approx(F.unix_micros("timestamp"), 0.5, 10000)).first()[0]
    early = F.unix_micros("timestamp") <= F.lit(middle)
    append_dump(messages.where(early), readings)
    run_available(sq.enrich_writer(sq.enriched_stream(spark, readings, read_written(spark, fleet_path), models, colors, fresh_folder(spark, "fleet")), out, checkpoint))

    refreshed = (
        distinct_cars(read_written(spark, fleet_path))
        .groupBy("car_id")
        .agg(F.min_by(F.struct("driver_id", "car_model", "color_id"), "driver_id").alias("_c"))
        .select("car_id", "_c.*")
    )
    write_table(materialize(refreshed), fleet_path)
    append_dump(messages.where(~early), readings)
    run_available(sq.enrich_writer(sq.enriched_stream(spark, readings, read_written(spark, fleet_path), models, colors, fresh_folder(spark, "fleet")), out, checkpoint))
    return _published_enriched(spark, out)


# --- alerts -------------------------------------------------------------------------


def _alert_stream(spark: SparkSession) -> tuple[str, Callable[[Topic], DataStreamWriter]]:
    """Where alerts are written, and what defines the query that writes them."""
    rows, checkpoint = fresh_folder(spark, "alerts"), fresh_folder(spark, "checkpoint-alerts")
    sink = sq.AlertSink(rows, run_topic(spark, ALERT_TOPIC))
    return rows, lambda topic: sq.alert_writer(sq.decoded_enriched_stream(spark, topic), sink, checkpoint)


def _alerts(spark: SparkSession, enriched: Topic) -> DataFrame:
    rows, writer = _alert_stream(spark)
    run_available(writer(enriched))
    return output(_batch_rows(spark, rows, ENRICHED_FIELDS))


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold alerts of every micro-batch of the enriched topic, sorted within the batch."""
    inputs.start(spark)
    return _alerts(spark, inputs.enriched_topic(folder))


STREAM_ALERTS_SQL = THRESHOLD_ALERTS_SQL


def stream_alerts_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the alert stream between parts of its input and resume it from the checkpoint."""
    inputs.start(spark)
    rows, writer = _alert_stream(spark)
    _replay(spark, inputs.enriched_messages(spark, folder), ENRICHED_TOPIC, writer)
    return output(_batch_rows(spark, rows, ENRICHED_FIELDS))


def car_status(spark: SparkSession, folder: str, location: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Every car's newest enriched reading and whether it is an alert, kept as a board by a stream.

    The board lies at ``location``, by default the published table ``car_status``.
    Pass the same ``location`` and ``checkpoint`` to go on from an earlier run.
    """
    inputs.start(spark)
    location = location or table_folder(spark, "car_status")
    checkpoint = checkpoint or fresh_folder(spark, "checkpoint-car-status")
    run_available(board_writer(spark, inputs.enriched_topic(folder), location, checkpoint))
    return output(read_board(spark, location))


CAR_STATUS_SQL = f"""
SELECT {ENRICHED_COLUMNS_SQL}, coalesce({ALERT_WHERE_SQL}, false) AS alerting
FROM ({DECODED_ENRICHED_SQL}) WHERE car_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY event_time DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""


def stream_readings_to_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment stream publishing enriched messages, chained to an alert stream reading them."""
    inputs.start(spark)
    enriched, writer = _enrichment(spark, folder)
    run_available(writer(inputs.readings_topic(folder)))
    return _alerts(spark, enriched)


STREAM_READINGS_TO_ALERTS_SQL = READINGS_TO_ALERTS_SQL


# --- stateful windows and anomalies -------------------------------------------------


def _window_stream(spark: SparkSession, enriched: Topic) -> DataFrame:
    return sq.stream_window_averages(sq.decoded_enriched_stream(spark, enriched))


def _window_writer(spark: SparkSession, rows: str) -> Callable[[Topic], DataStreamWriter]:
    """What defines the query that writes final windows to ``rows``."""
    checkpoint = fresh_folder(spark, "checkpoint-windows")

    def writer(enriched: Topic) -> DataStreamWriter:
        sink = _window_stream(spark, enriched).writeStream.format("parquet").option("path", rows)
        return sink.option("checkpointLocation", checkpoint).outputMode("append")

    return writer


def stream_sliding_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding per-car averages kept across micro-batches, each emitted once when final."""
    inputs.start(spark)
    rows = fresh_folder(spark, "windows")
    run_available(_window_writer(spark, rows)(inputs.enriched_topic(folder)))
    return output(read_written(spark, rows).select(*WINDOW_AVERAGE_FIELDS))


_FINAL_WINDOW_SQL = f"""
window_end <= (SELECT max(event_time) FROM ({DECODED_ENRICHED_SQL}) WHERE event_time IS NOT NULL) - INTERVAL 10 SECOND
"""
STREAM_SLIDING_AVERAGES_SQL = f"SELECT * FROM ({SLIDING_AVERAGES_SQL}) WHERE {_FINAL_WINDOW_SQL}"


def _anomaly_stream(spark: SparkSession) -> tuple[str, Callable[[Topic], DataStreamWriter]]:
    """Where anomalies are written, and what defines the query that writes them."""
    out, checkpoint = fresh_folder(spark, "anomalies"), fresh_folder(spark, "checkpoint-anomalies")
    sink = sq.AnomalySink(out, fresh_folder(spark, "anomaly-state"), run_topic(spark, ANOMALY_TOPIC))
    return out, lambda topic: sq.anomaly_writer(_window_stream(spark, topic), sink, checkpoint)


def stream_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per-car jump anomalies over finalized windows, each car's last window kept across batches."""
    inputs.start(spark)
    out, writer = _anomaly_stream(spark)
    run_available(writer(inputs.enriched_topic(folder)))
    return output(_batch_rows(spark, out, [*WINDOW_AVERAGE_FIELDS, *LAG_FIELDS]))


STREAM_ANOMALIES_SQL = f"SELECT * FROM ({ANOMALIES_SQL}) WHERE {_FINAL_WINDOW_SQL}"


def stream_anomalies_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the anomaly stream between parts of its input and resume from its checkpoint and state."""
    inputs.start(spark)
    out, writer = _anomaly_stream(spark)
    _replay(spark, inputs.enriched_messages(spark, folder), ENRICHED_TOPIC, writer)
    return output(_batch_rows(spark, out, [*WINDOW_AVERAGE_FIELDS, *LAG_FIELDS]))


def anomaly_state_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Each car's last final window, as the anomaly stream keeps it over several runs.

    The enriched topic is fed in order of event time, and the state is compacted every other batch.
    """
    inputs.start(spark)
    state, checkpoint = fresh_folder(spark, "anomaly-state"), fresh_folder(spark, "checkpoint-anomalies")
    sink = sq.AnomalySink(fresh_folder(spark, "anomalies"), state, compact_every=2)
    topic = run_topic(spark, ENRICHED_TOPIC)
    columns = MESSAGE_SCHEMA.fieldNames()
    timed = decode_values(inputs.enriched_messages(spark, folder), ENRICHED_SCHEMA, keep=columns)
    for part in dump_slices(timed, REPLAY_SLICES, "event_time"):
        append_dump(part.select(*columns), topic)
        run_available(sq.anomaly_writer(_window_stream(spark, topic), sink, checkpoint))
    return output(sink.last_windows(spark))


ANOMALY_STATE_SQL = f"""
SELECT * FROM ({STREAM_SLIDING_AVERAGES_SQL}) QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY window_start DESC) = 1
"""


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding averages over the enriched topic replayed in producer order, late readings dropped.

    The dump is replayed in producer-time order over several micro-batches;
    readings that arrive after the watermark has passed their windows are dropped.
    """
    inputs.start(spark)
    rows = fresh_folder(spark, "late-windows")
    _replay(spark, inputs.enriched_messages(spark, folder), ENRICHED_TOPIC, _window_writer(spark, rows))
    return output(read_written(spark, rows).select(*WINDOW_AVERAGE_FIELDS))


def stream_anomalies_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy per-batch detector: alerts and global-lag anomalies within each micro-batch."""
    inputs.start(spark)
    sink = sq.PerBatchSink(
        fresh_folder(spark, "batch-alerts"),
        fresh_folder(spark, "batch-anomalies"),
        "global",
        run_topic(spark, ALERT_TOPIC),
        run_topic(spark, ANOMALY_TOPIC),
    )
    checkpoint = fresh_folder(spark, "checkpoint-batch")

    def writer(enriched: Topic) -> DataStreamWriter:
        return sq.per_batch_writer(sq.decoded_enriched_stream(spark, enriched), sink, checkpoint)

    _replay(spark, inputs.enriched_messages(spark, folder), ENRICHED_TOPIC, writer)
    return output(_batch_rows(spark, sink.anomalies_path, [*WINDOW_AVERAGE_FIELDS, *LAG_FIELDS]))


# --- repeats and late readings ------------------------------------------------------


def deduplicated_readings(
    spark: SparkSession, folder: str, out: Topic | None = None, run: str | None = None, delay_seconds: int = LONGEST_DELAY_SECONDS
) -> DataFrame:
    """The readings topic published again without redelivered messages, so that each reading counts once.

    A message is a redelivery if the same key and value came at most ``delay_seconds`` before.
    ``out`` is the topic to publish to and ``run`` the folder of checkpoint and state, both new by
    default. The topic is replayed in parts, with a restart between them.
    """
    inputs.start(spark)
    out = out or run_topic(spark, f"{READINGS_TOPIC}-unrepeated")
    run = run or fresh_folder(spark, "unrepeated")
    writer = partial(unrepeated_writer, spark, out=out, run=run, delay_seconds=delay_seconds)
    _replay(spark, inputs.reading_messages(spark, folder), READINGS_TOPIC, writer)
    published = decode_values(read_topic(spark, out), READING_SCHEMA, keep=["key"])
    return output(published.withColumn("key", F.col("key").cast("string")))


DEDUPLICATED_READINGS_SQL = f"""
SELECT decode(key) AS key, {READING_COLUMNS_SQL} FROM ({DECODED_READINGS_SQL})
QUALIFY coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY key, value ORDER BY "timestamp") > INTERVAL 10 MINUTE, true)
"""


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected averages of the windows that readings came too late for, published to a topic of their own.

    The enriched topic is replayed in order of arrival, with restarts. Late readings are kept in a table.
    """
    inputs.start(spark)
    sink = LateReadings(fresh_folder(spark, "late-readings"))
    checkpoint = fresh_folder(spark, "checkpoint-late")
    _replay(spark, inputs.enriched_messages(spark, folder), ENRICHED_TOPIC, lambda topic: late_writer(spark, topic, sink, checkpoint))
    key = window_key("car_id", "window_start")
    return output(publish_and_keep(sink.corrections(spark), key, run_topic(spark, "corrected-averages")))


LATE_CORRECTIONS_SQL = f"""
WITH readings AS (SELECT *, date_trunc('hour', "timestamp") AS hour FROM ({DECODED_ENRICHED_SQL}) WHERE event_time IS NOT NULL),
hours AS (
  SELECT hour, max(max(event_time)) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
  FROM readings GROUP BY hour),
placed AS (
  SELECT r.*, w AS window_start, w + INTERVAL 10 SECOND AS window_end, coalesce(w + INTERVAL 10 SECOND <= watermark, false) AS missed
  FROM (SELECT *, date_trunc('second', event_time) - to_seconds(unnest(range(10))) AS w FROM readings) r JOIN hours USING (hour))
SELECT car_id, window_start, window_end, count(*) FILTER (WHERE missed) AS late_readings,
       avg(gear) FILTER (WHERE NOT missed) AS live_avg_gear, avg(speed) FILTER (WHERE NOT missed) AS live_avg_speed,
       avg(rpm) FILTER (WHERE NOT missed) AS live_avg_rpm, avg(gear) AS avg_gear, avg(speed) AS avg_speed, avg(rpm) AS avg_rpm
FROM placed GROUP BY ALL HAVING late_readings > 0
"""


# --- routing ------------------------------------------------------------------------


def routed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts to ``alert-data`` keyed by event id, anomalies to ``anomaly-alerts`` keyed by car and window."""
    inputs.start(spark)
    decoded = inputs.decoded_enriched(spark, folder)
    alerts = encode_rows(threshold_alerts(decoded), "event_id").withColumn("topic", F.lit(ALERT_TOPIC))
    found = anomalies(lagged_averages(sliding_averages(decoded), "car"))
    anomaly_messages = encode_rows(found, window_key("car_id", "window_start")).withColumn("topic", F.lit(ANOMALY_TOPIC))
    routed = materialize(alerts.unionByName(anomaly_messages).select("topic", "key", "value"))
    for name in (ALERT_TOPIC, ANOMALY_TOPIC):
        write_topic(routed.where(F.col("topic") == name).select("key", "value"), run_topic(spark, name))
    return routed
