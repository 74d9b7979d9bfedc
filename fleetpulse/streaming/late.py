"""Readings that come too late for the live averages: set aside by a stream, and made good afterwards.

The live averages are final once the watermark has passed a window's end. The
watermark moves once per period of arrival: readings that arrive in one hour, say, are
measured against what had arrived before that hour. So it doesn't depend on how the
stream is cut into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetpulse.functions.json import decode_values
from fleetpulse.operators.windows import pane_sum, windows_of_panes
from fleetpulse.schemas import ENRICHED_FIELDS, ENRICHED_SCHEMA
from fleetpulse.sources.topics import Topic, read_topic_stream
from fleetpulse.sources.versions import VersionedTable

SECOND = 1_000_000
PERIOD_SECONDS = 3600
DELAY_SECONDS = 10
# Windows as in the live averages.
SIZE_SECONDS = 10
FIELDS = ("gear", "speed", "rpm")


@dataclass
class LateReadings:
    """Set aside the readings of each batch that missed a window, and keep sums of all readings.

    Under ``location``, ``late`` has every reading that missed a window, with the
    ``watermark`` it missed it by. ``panes`` has sums per car, second and watermark, from which
    :meth:`corrections` are made. ``newest`` has the greatest event time of the last periods. Batch N
    reads what batch N - 1 left there and replaces its own parts, so a retried batch sets nothing aside twice.
    """

    location: str
    period_seconds: int = PERIOD_SECONDS
    delay_seconds: int = DELAY_SECONDS

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = VersionedTable(f"{self.location}/newest", keep=2)
        arrived = batch.where("event_time IS NOT NULL").withColumn("at", F.unix_micros("event_time"))
        arrived = arrived.withColumn("period", F.floor(F.unix_micros("timestamp") / F.lit(self.period_seconds * SECOND))).persist()
        try:
            periods = arrived.groupBy("period").agg(F.max("at").alias("newest"))
            if batch_id:
                periods = periods.unionByName(newest.read(spark, batch_id - 1)).groupBy("period").agg(F.max("newest").alias("newest"))
            # One row per period: few enough for one task, and to send to all.
            earlier = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
            watermark = F.max("newest").over(earlier) - self.delay_seconds * SECOND
            marked = arrived.join(F.broadcast(periods.withColumn("watermark", watermark).drop("newest")), "period")

            second = F.col("at") - F.pmod("at", F.lit(SECOND))
            late = marked.where(second + SECOND <= F.col("watermark"))
            late = late.select(*ENRICHED_FIELDS, F.timestamp_micros("watermark").alias("watermark"))
            late.write.mode("overwrite").parquet(f"{self.location}/late/batch={batch_id}")
            sums = [*[F.sum(c).alias(c) for c in FIELDS], *[F.count(c).alias(f"n_{c}") for c in FIELDS]]
            panes = marked.groupBy("car_id", second.alias("_pane"), "watermark").agg(F.count("*").alias("readings"), *sums)
            panes.write.mode("overwrite").parquet(f"{self.location}/panes/batch={batch_id}")

            # The last period may go on in the next batch; those before it count together.
            last = F.col("period") == F.max("period").over(Window.partitionBy())
            left = periods.withColumn("last", last).groupBy("last").agg(F.max("period").alias("period"), F.max("newest").alias("newest"))
            newest.write(left.drop("last"), batch_id)
        finally:
            arrived.unpersist()

    def late(self, spark: SparkSession) -> DataFrame:
        """Every reading set aside so far, and the watermark that had passed a window of it."""
        return spark.read.parquet(f"{self.location}/late").drop("batch")

    def corrections(self, spark: SparkSession) -> DataFrame:
        """Each car's windows that readings missed: how many did, and the averages without and with them."""
        windows = windows_of_panes(spark.read.parquet(f"{self.location}/panes").drop("batch"), SIZE_SECONDS * SECOND, SECOND)
        end = F.col("_start") + SIZE_SECONDS * SECOND

        def missed(pane: Column) -> Column:
            return F.coalesce(end <= pane["watermark"], F.lit(False))

        columns = [*FIELDS, *[f"n_{c}" for c in FIELDS]]
        sums = [*[pane_sum(windows, c).alias(c) for c in columns], *[pane_sum(windows, c, lambda p: ~missed(p)).alias(f"live_{c}") for c in columns]]
        found = windows.select("car_id", "_start", pane_sum(windows, "readings", missed).alias("late_readings"), *sums).where("late_readings > 0")
        return found.select(
            "car_id",
            F.timestamp_micros("_start").alias("window_start"),
            F.timestamp_micros(end).alias("window_end"),
            "late_readings",
            *[F.try_divide(f"live_{c}", f"live_n_{c}").alias(f"live_avg_{c}") for c in FIELDS],
            *[F.try_divide(c, f"n_{c}").alias(f"avg_{c}") for c in FIELDS],
        )


def late_writer(spark: SparkSession, enriched: Topic, sink: LateReadings, checkpoint: str) -> DataStreamWriter:
    """Feed the enriched readings of a topic, in order of arrival, to ``sink``."""
    readings = decode_values(read_topic_stream(spark, enriched), ENRICHED_SCHEMA, keep=["timestamp"])
    return readings.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
