"""A live board with every car's newest reading, kept by a stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetpulse.functions.json import decode_values
from fleetpulse.operators.alerts import alert_rule
from fleetpulse.schemas import ENRICHED_FIELDS, ENRICHED_SCHEMA
from fleetpulse.sources.topics import Topic, read_topic_stream
from fleetpulse.sources.versions import VersionedTable

# What makes a reading newer, in this order: its event time, then its message.
MESSAGE_ORDER = ["timestamp", "partition", "offset", "topic"]


def newest_readings(readings: DataFrame) -> DataFrame:
    """The newest reading per car, whole; rows without car or event time are left out.

    The order of rows and repeats make no difference, so results of parts can be merged.
    """
    rest = [c for c in ENRICHED_FIELDS if c != "car_id"]
    usable = readings.where("car_id IS NOT NULL AND event_time IS NOT NULL")
    newest = F.max_by(F.struct(*rest, *MESSAGE_ORDER), F.struct("event_time", *MESSAGE_ORDER))
    return usable.groupBy("car_id").agg(newest.alias("_r")).select("car_id", "_r.*")


@dataclass
class BoardSink:
    """Merge every batch into the board at ``location``, which has one row per car.

    Every batch writes a new version from the one before it, so a retried batch finds its
    input unchanged, a stop in mid-write loses no car, and other jobs can read the
    board at any time. The first batch of a new checkpoint begins a new board.
    """

    location: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        board = VersionedTable(self.location)
        newest = newest_readings(batch)
        if batch_id:
            newest = newest_readings(newest.unionByName(board.read(batch.sparkSession, batch_id - 1)))
        board.write(newest, batch_id)


def board_writer(spark: SparkSession, topic: Topic, location: str, checkpoint: str) -> DataStreamWriter:
    """Keep the board at ``location`` up to date with the enriched readings of ``topic``."""
    readings = decode_values(read_topic_stream(spark, topic), ENRICHED_SCHEMA, keep=MESSAGE_ORDER)
    return readings.writeStream.foreachBatch(BoardSink(location)).option("checkpointLocation", checkpoint)


def read_board(spark: SparkSession, location: str) -> DataFrame:
    """The board: every car's newest reading, and whether it breaks a driving rule (``alerting``)."""
    return VersionedTable(location).read(spark).select(*ENRICHED_FIELDS, F.coalesce(alert_rule(), F.lit(False)).alias("alerting"))
