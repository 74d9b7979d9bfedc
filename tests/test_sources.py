"""Tables and console output."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.json import decode_values
from fleetpulse.operators.dimensions import literal_table, standard_colors, standard_models, typed_table
from fleetpulse.plans.fleet import publish_dimension
from fleetpulse.plans.publish import publish_and_keep
from fleetpulse.schemas import CARS_SCHEMA, READING_SCHEMA
from fleetpulse.sources.console import console_stream_writer, preview
from fleetpulse.sources import topics
from fleetpulse.sources.topics import Topic, append_dump, dump_slices, read_topic, read_topic_stream, topic_stream_writer, write_topic
from fleetpulse.streaming.control import run_available

from helpers import at, messages, rows_of


def test_publishing_twice_replaces_the_table(spark, tmp_path):
    destination = str(tmp_path / "car_models")
    models = standard_models(spark)
    publish_dimension(spark, models, destination)
    again = publish_dimension(spark, models, destination)
    assert rows_of(again) == rows_of(models)
    assert len([p for p in (tmp_path / "car_models").iterdir() if p.name.endswith(".parquet")]) == 1


def test_typed_table_keeps_its_schema_even_when_empty(spark):
    empty = typed_table(spark, [], CARS_SCHEMA)
    assert empty.count() == 0 and empty.schema == CARS_SCHEMA
    assert standard_models(spark).count() == 7 and standard_colors(spark).count() == 7


def test_literal_table_infers_string_and_keeps_nulls(spark):
    df = literal_table(spark, ["one", None, " two", "Crème"], "my_col")
    assert df.dtypes == [("my_col", "string")]
    assert [r.my_col for r in df.collect()] == ["one", None, " two", "Crème"]


def test_preview_prints_full_values(spark, capsys):
    preview(standard_colors(spark).selectExpr("repeat(color_name, 8) AS long_name"))
    out = capsys.readouterr().out
    assert "BlackBlackBlackBlackBlackBlackBlackBlack" in out


def test_console_stream_sink_runs(spark, tmp_path):
    topic = Topic("t", folder=str(tmp_path / "t"))
    write_topic(spark.createDataFrame([("k", "{}")], "key string, value string"), topic)
    writer = console_stream_writer(read_topic_stream(spark, topic).selectExpr("CAST(key AS STRING) AS key"))
    query = run_available(writer.option("checkpointLocation", str(tmp_path / "cp")))
    assert query.lastProgress["numInputRows"] == 1


def test_publish_and_keep_writes_rows_and_messages_once(spark, tmp_path):
    rows = spark.createDataFrame(
        [("a", at(1.5), 1, 10, 100, 1), (None, None, None, None, None, None)],
        "event_id string, event_time timestamp, car_id long, speed int, rpm int, gear int",
    )
    topic = Topic("readings", folder=str(tmp_path / "readings"))
    kept = publish_and_keep(rows, "event_id", topic)
    assert rows_of(kept) == rows_of(rows)
    messages = read_topic(spark, topic)
    assert messages.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
    assert rows_of(decode_values(messages, READING_SCHEMA)) == rows_of(rows)
    assert sorted(r.key for r in messages.selectExpr("CAST(key AS STRING) AS key").collect() if r.key) == ["a"]


def test_dump_slices_follow_producer_time(spark, tmp_path):
    dump = messages(spark, [{"n": i} for i in range(30)])  # producer time grows with n
    dump = dump.withColumn("timestamp", F.when(F.col("offset") > 0, F.col("timestamp")))
    topic = Topic("replay", folder=str(tmp_path / "replay"))
    slices = dump_slices(dump.orderBy(F.rand(3)), 3)
    spans = [part.agg(F.min("timestamp"), F.max("timestamp")).first() for part in slices]
    assert len(spans) == 3 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    for part in slices:
        append_dump(part, topic)
    assert rows_of(read_topic(spark, topic).select("value")) == rows_of(dump.select("value"))


class StandIn:
    """Takes the place of Spark's readers and writers and notes what they are told."""

    def __init__(self):
        self.told = {}

    def __getattr__(self, name):
        def note(*args):
            if name == "option":
                self.told[args[0]] = args[1]
            else:
                self.told[name] = args[0] if args else True
            return self

        return note


def test_kafka_readers_and_writers_are_told_where_and_how():
    secured = {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "10"}
    topic = Topic("sensors", servers="broker:9092", options=secured)
    reader, writer = StandIn(), StandIn()
    topics._kafka_reader(reader, topic)
    assert reader.told == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "sensors",
        "startingOffsets": "earliest",
        **secured,
    }
    topics._kafka_writer(writer, topic)
    assert writer.told == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "sensors",
        "kafka.security.protocol": "SSL",
    }


def test_folder_topic_stream_sink_takes_append_only(spark, tmp_path):
    source = Topic("in", folder=str(tmp_path / "in"))
    write_topic(spark.createDataFrame([("k", "{}")], "key string, value string"), source)
    stream = read_topic_stream(spark, source).select("key", "value")
    with pytest.raises(ValueError):
        topic_stream_writer(stream, Topic("out", folder=str(tmp_path / "out")), str(tmp_path / "cp"), mode="update")
