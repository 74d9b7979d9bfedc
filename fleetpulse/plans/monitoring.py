"""Watch the readings topic: publish enriched readings, alerts and anomalies as they come in."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from fleetpulse.functions.json import decode_values
from fleetpulse.plans import inputs
from fleetpulse.plans.enrichment import ENRICH_READINGS_SQL, READINGS_TO_ALERTS_SQL
from fleetpulse.plans.fleet import publish_dimension
from fleetpulse.plans.inputs import output
from fleetpulse.plans.windows import READINGS_TO_ANOMALIES_SQL
from fleetpulse.schemas import ALERT_TOPIC, ANOMALY_TOPIC, ENRICHED_TOPIC
from fleetpulse.session import fresh_folder
from fleetpulse.sources.tables import folder_exists, read_written, write_table
from fleetpulse.sources.topics import Topic, read_topic
from fleetpulse.streaming import queries as sq
from fleetpulse.streaming.control import run_available


def publish_fleet(cars: DataFrame, models: DataFrame, colors: DataFrame, tables: str) -> None:
    """Publish the three tables that enrichment needs in the folder ``tables``, replacing them whole."""
    spark = cars.sparkSession
    publish_dimension(spark, models, f"{tables}/car_models")
    publish_dimension(spark, colors, f"{tables}/car_colors")
    write_table(cars, f"{tables}/cars")


@dataclass(frozen=True)
class Monitoring:
    """Three streams: readings to enriched readings, and those to threshold alerts and to anomalies.

    ``tables`` is where :func:`publish_fleet` put the fleet. ``state`` keeps the
    checkpoints: with the same one, a new start goes on where the last one stopped,
    with the fleet as it is then. It also keeps the alerts and anomalies as tables.
    """

    readings: Topic
    enriched: Topic
    alerts: Topic
    anomalies: Topic
    tables: str
    state: str

    def enrichment(self, spark: SparkSession) -> DataStreamWriter:
        fleet = (read_written(spark, f"{self.tables}/{name}") for name in ("cars", "car_models", "car_colors"))
        stream = sq.enriched_stream(spark, self.readings, *fleet, fresh_folder(spark, "fleet"))
        return sq.enrich_writer(stream, self.enriched, f"{self.state}/checkpoint-enriched").queryName("enrichment")

    def alerting(self, spark: SparkSession) -> DataStreamWriter:
        sink = sq.AlertSink(f"{self.state}/alerts", self.alerts)
        return sq.alert_writer(self._enriched(spark), sink, f"{self.state}/checkpoint-alerts").queryName("alerts")

    def anomaly_detection(self, spark: SparkSession) -> DataStreamWriter:
        sink = sq.AnomalySink(f"{self.state}/anomalies", f"{self.state}/last-windows", self.anomalies)
        windows = sq.stream_window_averages(self._enriched(spark))
        return sq.anomaly_writer(windows, sink, f"{self.state}/checkpoint-anomalies").queryName("anomalies")

    @staticmethod
    def _ready(spark: SparkSession, topic: Topic) -> Topic:
        """The topic, which can be read before anything is published to it."""
        if not topic.is_kafka:
            folder_exists(spark, topic.folder, create=True)
        return topic

    def _enriched(self, spark: SparkSession) -> DataFrame:
        return sq.decoded_enriched_stream(spark, self._ready(spark, self.enriched))

    def catch_up(self, spark: SparkSession) -> None:
        """Process what is there now, then stop."""
        for stream in (self.enrichment, self.alerting, self.anomaly_detection):
            run_available(stream(spark))

    def watch(self, spark: SparkSession, interval: str = "10 seconds", enrich_only: bool = False) -> None:
        """Take in new readings every ``interval`` until a stream is stopped or fails; then stop the others too."""
        streams = [self.enrichment] if enrich_only else [self.enrichment, self.alerting, self.anomaly_detection]
        running = []
        spark.streams.resetTerminated()
        try:
            for stream in streams:
                running.append(stream(spark).trigger(processingTime=interval).start())
            spark.streams.awaitAnyTermination()
        finally:
            for query in running:
                query.stop()

    def published(self, spark: SparkSession) -> DataFrame:
        """One row per message in the three result topics; for anomalies, the window's start and averages."""
        values = ("speed", "rpm", "gear")
        parts = [(self.enriched, "event_time", values), (self.alerts, "event_time", values)]
        parts.append((self.anomalies, "window_start", [f"avg_{c}" for c in values]))
        found = []
        for topic, time, averages in parts:
            schema = T.StructType.fromDDL(f"car_id bigint, {time} timestamp, {', '.join(f'{c} double' for c in averages)}")
            rows = decode_values(read_topic(spark, self._ready(spark, topic)), schema, keep=("topic", "key"))
            found.append(rows.withColumn("key", F.col("key").cast("string")).toDF("topic", "key", "car_id", "event_time", *values))
        return reduce(DataFrame.unionByName, found)


def live_monitoring(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Publish the fleet, read the readings topic to its end, and return what the three result topics hold.

    ``run`` is the folder of tables, topics and checkpoints: with the same one, the next call goes
    on where this one stopped. A new folder by default.
    """
    inputs.start(spark)
    run = run or fresh_folder(spark, "monitoring")
    publish_fleet(inputs.cars(spark, folder), inputs.models(spark, folder), inputs.colors(spark, folder), f"{run}/tables")
    results = (Topic(name, folder=f"{run}/{name}") for name in (ENRICHED_TOPIC, ALERT_TOPIC, ANOMALY_TOPIC))
    monitoring = Monitoring(inputs.readings_topic(folder), *results, f"{run}/tables", f"{run}/state")
    monitoring.catch_up(spark)
    return output(monitoring.published(spark))


_MESSAGE_SQL = """SELECT '{topic}' AS topic, {key} AS key, car_id, CAST(date_trunc('millisecond', {time}) AS TIMESTAMP) AS event_time,
       CAST({prefix}speed AS DOUBLE) AS speed, CAST({prefix}rpm AS DOUBLE) AS rpm, CAST({prefix}gear AS DOUBLE) AS gear FROM ({rows})"""
LIVE_MONITORING_SQL = " UNION ALL ".join(
    [
        _MESSAGE_SQL.format(topic=ENRICHED_TOPIC, key="event_id", time="event_time", prefix="", rows=ENRICH_READINGS_SQL),
        _MESSAGE_SQL.format(topic=ALERT_TOPIC, key="event_id", time="event_time", prefix="", rows=READINGS_TO_ALERTS_SQL),
        _MESSAGE_SQL.format(
            topic=ANOMALY_TOPIC,
            key="CAST(car_id AS VARCHAR) || '_' || CAST(CAST(epoch(window_start) AS BIGINT) AS VARCHAR)",
            time="window_start",
            prefix="avg_",
            rows=READINGS_TO_ANOMALIES_SQL,
        )
        + f" WHERE window_end <= (SELECT max(event_time) FROM ({ENRICH_READINGS_SQL})) - INTERVAL 10 SECOND",
    ]
)
