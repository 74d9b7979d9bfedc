"""Where the named jobs publish their results when no destination is given.

Each run gets fresh folders under the session's checkpoint root, so reruns
never mix with earlier output. Pass a :class:`Topic` (Kafka or folder) to the
operators directly to publish elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.json import encode_rows, json_value
from fleetpulse.schemas import MESSAGE_SCHEMA
from fleetpulse.session import fresh_folder
from fleetpulse.sources.topics import Topic, write_topic


def run_topic(spark: SparkSession, name: str) -> Topic:
    """A new, empty folder topic called ``name`` for this run."""
    return Topic(name=name, folder=fresh_folder(spark, name))


def materialize(df: DataFrame, name: str = "result") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the checkpoint root and read it back.

    Used where a job both publishes a result and returns it, so the result is
    computed once; the lineage is cut at the written table. (A reliable
    ``checkpoint()`` would run the plan twice: once for the action, once to
    write the checkpoint.)
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def publish_rows(rows: DataFrame, key, topic: Topic) -> None:
    """Append ``rows`` to ``topic`` as keyed JSON messages (NULL fields omitted)."""
    write_topic(encode_rows(rows, key), topic)


def publish_and_keep(rows: DataFrame, key, topic: Topic) -> DataFrame:
    """Publish ``rows`` to ``topic`` as keyed JSON messages and return the rows, computing them once.

    For a folder topic both go out in one write: each file holds the
    message columns next to the row's own columns. Topic readers read only the
    message columns, and the returned table only the row columns, so the
    folder must be a new topic (as :func:`run_topic` makes). A Kafka topic
    gets the rows written to a table first, then published from it.
    """
    if topic.is_kafka:
        kept = materialize(rows)
        publish_rows(kept, key, topic)
        return kept
    columns = rows.columns
    clash = set(columns) & set(MESSAGE_SCHEMA.fieldNames())
    if clash:
        raise ValueError(f"row columns {sorted(clash)} collide with message columns")
    key_col = F.col(key) if isinstance(key, str) else key
    both = rows.select(
        *columns,
        key_col.cast("string").cast("binary").alias("key"),
        json_value(columns).cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    both.write.mode("append").parquet(topic.folder)
    return rows.sparkSession.read.parquet(topic.folder).select(*columns)
