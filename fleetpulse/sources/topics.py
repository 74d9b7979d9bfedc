"""Topics: keyed messages on Kafka or in a file-backed folder.

Both transports expose the same columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``), so the operators never see which
one is used. Kafka needs the ``spark-sql-kafka-0-10`` package on the
classpath; a folder topic needs nothing and is what tests and backfills use.
A folder topic stores each append as new Parquet files; reading it "from the
earliest offset" reads every file.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetpulse.schemas import MESSAGE_SCHEMA


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``servers`` set: a Kafka topic ``name`` on those bootstrap servers.
    Otherwise a folder topic at ``folder``; ``glob`` restricts which files of
    the folder belong to it (for a dump stored as ``<name>.parquet``).
    """

    name: str
    folder: str | None = None
    servers: str | None = None
    glob: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None


def dump_topic(folder: str, table: str, name: str) -> Topic:
    """A topic dump stored as the Parquet table ``<folder>/<table>.parquet``.

    The table may be one file or a folder of files. A file stream needs a
    folder or a glob, so the path is given as a glob matching just that table
    (its last character written as a one-character class).
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    return Topic(name=name, folder=f"{path[:-1]}[{path[-1]}]")


def _kafka_reader(reader, topic: Topic):
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", topic.servers)
        .option("subscribe", topic.name)
        .option("startingOffsets", "earliest")
    )
    for key, value in topic.options.items():
        reader = reader.option(key, value)
    return reader


def _kafka_writer(writer, topic: Topic):
    """Connection settings (``kafka.*``, such as security) hold for writers too; the other options are the reader's."""
    writer = writer.format("kafka").option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name)
    for key, value in topic.options.items():
        if key.startswith("kafka."):
            writer = writer.option(key, value)
    return writer


def _folder_reader(reader, topic: Topic):
    reader = reader.format("parquet").schema(MESSAGE_SCHEMA)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    for key, value in topic.options.items():
        reader = reader.option(key, value)
    return reader


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of a topic, from the earliest offset, as a batch."""
    if topic.is_kafka:
        return _kafka_reader(spark.read, topic).option("endingOffsets", "latest").load()
    # Per-batch appends sit in sub-folders; only the message columns are returned.
    return _folder_reader(spark.read, topic).load(topic.folder).select(*MESSAGE_SCHEMA.fieldNames())


def read_topic_stream(spark: SparkSession, topic: Topic, files_per_batch: int | None = None) -> DataFrame:
    """A topic as a stream, starting at the earliest message.

    ``files_per_batch`` caps how many files of a folder topic one micro-batch takes.
    """
    if topic.is_kafka:
        return _kafka_reader(spark.readStream, topic).load()
    reader = _folder_reader(spark.readStream, topic)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(topic.folder).select(*MESSAGE_SCHEMA.fieldNames())


def as_message_rows(messages: DataFrame, topic: Topic) -> DataFrame:
    """Shape ``(key, value)`` rows as topic messages (binary key and value)."""
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def write_topic(messages: DataFrame, topic: Topic) -> None:
    """Append keyed messages ``(key, value)`` to a topic (batch)."""
    if topic.is_kafka:
        _kafka_writer(messages.select(F.col("key").cast("string"), F.col("value").cast("string")).write, topic).save()
    else:
        as_message_rows(messages, topic).write.mode("append").parquet(topic.folder)


def topic_stream_writer(messages: DataFrame, topic: Topic, checkpoint: str, mode: str = "append") -> DataStreamWriter:
    """A streaming writer that publishes keyed messages to a topic under ``checkpoint``.

    ``mode`` is the output mode; for a stateless stream ``"update"`` emits the
    same rows as ``"append"``. A folder topic (Parquet sink) takes ``"append"`` only.
    """
    if topic.is_kafka:
        rows = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        return _kafka_writer(rows.writeStream, topic).option("checkpointLocation", checkpoint).outputMode(mode)
    if mode != "append":
        raise ValueError("a folder topic accepts append mode only")
    return (
        as_message_rows(messages, topic)
        .writeStream.format("parquet")
        .option("path", topic.folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def dump_slices(messages: DataFrame, slices: int, time: str = "timestamp") -> list[DataFrame]:
    """A topic dump in ``slices`` parts by producer time or another ``time``, earliest first; messages without a time come first.

    Each slice is a filtered scan of the dump.
    """
    micros = F.unix_micros(time)
    shares = [i / slices for i in range(1, slices)]
    bounds = (messages.select(F.percentile_approx(micros, shares, 10000)).first()[0] or []) if shares else []
    part = F.lit(0)
    for bound in bounds:
        part = part + F.coalesce((micros > bound).cast("int"), F.lit(0))
    return [messages.where(part == i) for i in range(len(bounds) + 1)]


def append_dump(messages: DataFrame, topic: Topic) -> None:
    """Append messages to a folder topic as they are, with their offsets and times."""
    if topic.is_kafka:
        raise ValueError("append_dump loads folder topics; publish to Kafka with write_topic")
    messages.write.mode("append").parquet(topic.folder)
