"""Inputs and outputs shared by the named jobs.

A table folder holds ``car_models``, ``car_colors`` and ``cars`` as Parquet
tables, and the two topic dumps ``sensor_messages`` (raw readings) and
``enriched_messages`` (enriched readings) with Kafka's message columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.json import decode_values
from fleetpulse.schemas import ENRICHED_SCHEMA, ENRICHED_TOPIC, READING_SCHEMA, READINGS_TOPIC
from fleetpulse.session import use_utc
from fleetpulse.sources.tables import read_table
from fleetpulse.sources.topics import Topic, dump_topic


def start(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings (UTC, AQE) to the session a job runs in."""
    return use_utc(spark)


def models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_models")


def colors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_colors")


def cars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cars")


def readings_topic(folder: str) -> Topic:
    """The raw readings topic, as dumped in a table folder."""
    return dump_topic(folder, "sensor_messages", READINGS_TOPIC)


def enriched_topic(folder: str) -> Topic:
    """The enriched readings topic, as dumped in a table folder."""
    return dump_topic(folder, "enriched_messages", ENRICHED_TOPIC)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has task slots.

    JSON decoding is the costly step, and a topic dump stored as a few large
    row groups scans as a handful of tasks. Such an input is hash-partitioned
    on the message identity (topic partition and offset; deterministic, so a
    retried task gets the same rows, and only these two small columns are read
    besides the value) over the default parallelism before decoding. A large
    input already scans as many partitions as there are slots, and is left alone.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, F.col("partition"), F.col("offset"))


def reading_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "sensor_messages"))


def enriched_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "enriched_messages"))


def decoded_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reading messages decoded to the six reading fields."""
    return decode_values(reading_messages(spark, folder), READING_SCHEMA)


def decoded_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched messages decoded to the eleven enriched fields."""
    return decode_values(enriched_messages(spark, folder), ENRICHED_SCHEMA)


def output(df: DataFrame) -> DataFrame:
    """Result columns as handed to callers: instants become UTC wall-clock ``timestamp_ntz``.

    Inside the library times stay ``timestamp`` (watermarks and windows need
    it); the result is independent of the reader's time zone. The cast uses the
    UTC session zone that :func:`start` sets; Spark fixes it when the plan is analyzed.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.col(f.name).cast(T.TimestampNTZType()).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


# DuckDB SQL for the decoded topics, used as the reference for the jobs' own
# tests: a field is NULL unless its JSON type matches (text for strings and
# times, an integer for numbers); a value that is not a JSON object decodes to
# all NULLs.
def _json_field_sql(name: str, kind: str) -> str:
    typed = f"json_type(j, '$.{name}')"
    if kind == "string":
        return f"CASE WHEN {typed} = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END AS {name}"
    if kind == "timestamp":
        return (
            f"CASE WHEN {typed} = 'VARCHAR' THEN coalesce("
            f"try_strptime(json_extract_string(j, '$.{name}'), '%Y-%m-%dT%H:%M:%S.%gZ'), "
            f"try_strptime(json_extract_string(j, '$.{name}'), '%Y-%m-%dT%H:%M:%SZ')) END AS {name}"
        )
    sql_type = {"int": "INTEGER", "bigint": "BIGINT"}[kind]
    return f"CASE WHEN {typed} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.{name}') AS {sql_type}) END AS {name}"


_READING_KINDS = [
    ("event_id", "string"),
    ("event_time", "timestamp"),
    ("car_id", "bigint"),
    ("speed", "int"),
    ("rpm", "int"),
    ("gear", "int"),
]
_ENRICHED_KINDS = _READING_KINDS + [
    ("driver_id", "bigint"),
    ("brand_name", "string"),
    ("model_name", "string"),
    ("color_name", "string"),
    ("expected_gear", "int"),
]


def _decoded_sql(table: str, kinds) -> str:
    fields = ",\n  ".join(_json_field_sql(n, k) for n, k in kinds)
    return (
        f'SELECT "partition", "offset", "timestamp", key, value,\n  {fields}\n'
        f"FROM (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) "
        f"AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j FROM {table})"
    )


DECODED_READINGS_SQL = _decoded_sql("sensor_messages", _READING_KINDS)
DECODED_ENRICHED_SQL = _decoded_sql("enriched_messages", _ENRICHED_KINDS)
READING_COLUMNS_SQL = "event_id, event_time, car_id, speed, rpm, gear"
ENRICHED_COLUMNS_SQL = READING_COLUMNS_SQL + ", driver_id, brand_name, model_name, color_name, expected_gear"
