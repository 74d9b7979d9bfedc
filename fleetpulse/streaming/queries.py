"""Streaming versions of the pipeline: enrichment, alerts, stateful windows and anomalies.

Every query runs under its own checkpoint. Sinks are exactly-once: the
streaming file sink for stateless enrichment, and per-batch folders
(``<out>/batch=<id>``, replaced whole when a batch is retried) for the
``foreachBatch`` sinks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetpulse.functions.columns import window_key
from fleetpulse.functions.json import decode_values, encode_rows
from fleetpulse.operators.alerts import DEFAULT_LIMITS, DrivingLimits, sort_for_display, threshold_alerts
from fleetpulse.operators.anomalies import DEFAULT_JUMPS, JumpLimits, anomalies
from fleetpulse.operators.dimensions import car_dimension
from fleetpulse.operators.enrich import add_car
from fleetpulse.operators.windows import WINDOW_SIZE, WINDOW_SLIDE, lagged_averages, sliding_averages
from fleetpulse.operators.windows import stream_window_averages as _windows_of_stream
from fleetpulse.schemas import AVERAGE_FIELDS, ENRICHED_FIELDS, ENRICHED_SCHEMA, READING_SCHEMA
from fleetpulse.sources.topics import Topic, as_message_rows, read_topic_stream, topic_stream_writer, write_topic

# Watermark delay: a window is final once event time has passed its end by this much.
WATERMARK_DELAY = "10 seconds"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent per-batch write: a retried batch replaces its own folder."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _publish_batch(rows: DataFrame, key, topic: Topic | None, batch_id: int) -> None:
    if topic is None:
        return
    messages = encode_rows(rows, key)
    if topic.is_kafka:
        write_topic(messages, topic)  # Kafka's batch sink is at-least-once.
    else:
        _write_batch(as_message_rows(messages, topic), topic.folder, batch_id)


# --- stateless: enrichment and alerts -------------------------------------------------


def frozen(table: DataFrame, snapshot: str) -> DataFrame:
    """Write a table read when a stream starts to ``snapshot``, and read that.

    The stream joins every batch against this snapshot, so replacing the source
    table while the query runs neither breaks nor changes it; restart the
    query to pick up a new one.
    """
    table.write.parquet(snapshot)
    return table.sparkSession.read.parquet(snapshot)


def enriched_stream(
    spark: SparkSession,
    readings: Topic,
    cars: DataFrame,
    models: DataFrame,
    colors: DataFrame,
    fleet_snapshot: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The readings topic as a stream of enriched readings (stream-static inner joins).

    The fleet with its models and colors is snapshotted to ``fleet_snapshot`` (a new folder) when the stream is defined.
    """
    decoded = decode_values(read_topic_stream(spark, readings, files_per_batch), READING_SCHEMA)
    return add_car(decoded, frozen(car_dimension(cars, models, colors), fleet_snapshot))


def enrich_writer(enriched: DataFrame, out: Topic, checkpoint: str) -> DataStreamWriter:
    """Publish enriched readings as keyed JSON messages to ``out`` under ``checkpoint``."""
    return topic_stream_writer(encode_rows(enriched, "event_id"), out, checkpoint)


def decoded_enriched_stream(spark: SparkSession, enriched_topic: Topic, files_per_batch: int | None = None) -> DataFrame:
    return decode_values(read_topic_stream(spark, enriched_topic, files_per_batch), ENRICHED_SCHEMA)


@dataclass
class AlertSink:
    """Where each batch's alerts go: rows to ``path``, messages to ``topic`` (optional)."""

    path: str
    topic: Topic | None = None
    limits: DrivingLimits = DEFAULT_LIMITS

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        alerts = sort_for_display(threshold_alerts(batch, self.limits)).persist()
        try:
            _write_batch(alerts, self.path, batch_id)
            _publish_batch(alerts, "event_id", self.topic, batch_id)
        finally:
            alerts.unpersist()


def alert_writer(decoded: DataFrame, sink: AlertSink, checkpoint: str) -> DataStreamWriter:
    """Threshold alerts of every micro-batch, in car and time order within the batch."""
    return decoded.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)


# --- stateful: watermark, sliding windows, lags across batches ------------------------


def stream_window_averages(
    decoded: DataFrame,
    delay: str = WATERMARK_DELAY,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Per-car sliding averages kept across micro-batches, final once the watermark passes.

    The watermark is the latest event time seen minus ``delay``; readings for
    windows already emitted are dropped as late. Run in append mode: each
    (car, window) row is emitted once, when it is final.
    """
    return _windows_of_stream(decoded.withWatermark("event_time", delay), size, slide)


@dataclass
class AnomalySink:
    """Per-car jump anomalies over finalized windows, with each car's last window kept across batches.

    State under ``state``: a delta holds the last window of each car that had
    windows in one batch, and every ``compact_every`` batches a snapshot holds the
    last window of every car seen so far. Batch N looks up the previous windows
    of its own cars in the latest snapshot plus the deltas after it, computes
    lags and anomalies, writes them to ``out/batch=N`` and then its own delta
    (or snapshot). A retried batch reads the same state and replaces the same
    folders, so its result is the same and each anomaly is written once. Per
    batch, the work grows with the batch and the deltas, not with the whole
    fleet, except at a snapshot.

    Stored versions stay bounded: a delta takes the place of the one ``compact_every`` batches
    before it, which the snapshot since then holds, and two snapshots take turns. So
    versions of earlier runs on the same checkpoint go too, but none that a retry reads.
    """

    out: str
    state: str
    topic: Topic | None = None
    limits: JumpLimits = DEFAULT_JUMPS
    compact_every: int = 20

    def _interval(self, spark: SparkSession, batch_id: int) -> int:
        """Batches between snapshots, as the first batch recorded it: a later setting would look for other snapshots."""
        path = f"{self.state}/interval"
        if batch_id == 0:
            spark.range(self.compact_every, self.compact_every + 1).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).first()[0]

    def _known(self, spark: SparkSession, batch_id: int, interval: int, cols: list[str]) -> DataFrame | None:
        """Last window per car as of the end of batch ``batch_id - 1``; fails if any part of the state is missing."""
        if batch_id == 0:
            return None
        base = (batch_id - 1) // interval * interval
        parts = [spark.read.parquet(self._version(b, interval)).select(*cols) for b in range(base, batch_id)]
        return reduce(DataFrame.unionByName, parts)

    def _version(self, batch_id: int, interval: int) -> str:
        """Where a batch leaves its last windows."""
        if batch_id % interval == 0:
            return f"{self.state}/snapshot/place={batch_id // interval % 2}"
        return f"{self.state}/delta/place={batch_id % interval}"

    def last_windows(self, spark: SparkSession) -> DataFrame:
        """Each car's last window so far."""
        cols = ["car_id", "window_start", "window_end", *AVERAGE_FIELDS]
        return self._last_per_car(spark.read.parquet(f"{self.state}/*/place=*").select(*cols), cols)

    @staticmethod
    def _last_per_car(rows: DataFrame, cols: list[str]) -> DataFrame:
        last = rows.groupBy("car_id").agg(F.max_by(F.struct(*cols[1:]), "window_start").alias("_w"))
        return last.select("car_id", "_w.*")

    def __call__(self, windows: DataFrame, batch_id: int) -> None:
        spark = windows.sparkSession
        cols = ["car_id", "window_start", "window_end", *AVERAGE_FIELDS]
        # This batch's finalized windows are read several times below: compute them once.
        new = windows.select(*cols).persist()
        try:
            interval = self._interval(spark, batch_id)
            known = self._known(spark, batch_id, interval, cols)
            both = new.withColumn("_new", F.lit(True))
            if known is not None:
                cars = new.select("car_id").distinct()
                mine = known.join(cars, known["car_id"].eqNullSafe(cars["car_id"]), "left_semi")
                both = both.unionByName(mine.withColumn("_new", F.lit(False)))
            found = anomalies(lagged_averages(both, "car").where("_new"), self.limits).drop("_new").persist()
            _write_batch(found, self.out, batch_id)
            _publish_batch(found, window_key("car_id", "window_start"), self.topic, batch_id)
            found.unpersist()
            kept = new if known is None or batch_id % interval else new.unionByName(known)
            self._last_per_car(kept, cols).write.mode("overwrite").parquet(self._version(batch_id, interval))
        finally:
            new.unpersist()


def anomaly_writer(windows: DataFrame, sink: AnomalySink, checkpoint: str) -> DataStreamWriter:
    """Run :class:`AnomalySink` over the windows a stateful aggregation emits (append mode)."""
    return windows.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)


@dataclass
class PerBatchSink:
    """The legacy detector's per-batch behavior: windows and lags restart in each micro-batch.

    Nothing is kept between batches, so results depend on batch boundaries.
    ``lag_scope="global"`` compares a car's first window with the previous
    car's last, as the legacy detector did; ``"car"`` keeps lags within a car.
    """

    alerts_path: str
    anomalies_path: str
    lag_scope: str = "global"
    alert_topic: Topic | None = None
    anomaly_topic: Topic | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*ENRICHED_FIELDS).persist()
        try:
            alerts = sort_for_display(threshold_alerts(batch))
            _write_batch(alerts, self.alerts_path, batch_id)
            _publish_batch(alerts, "event_id", self.alert_topic, batch_id)
            found = anomalies(lagged_averages(sliding_averages(batch), self.lag_scope))
            _write_batch(found, self.anomalies_path, batch_id)
            _publish_batch(found, window_key("car_id", "window_start"), self.anomaly_topic, batch_id)
        finally:
            batch.unpersist()


def per_batch_writer(decoded: DataFrame, sink: PerBatchSink, checkpoint: str) -> DataStreamWriter:
    return decoded.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
