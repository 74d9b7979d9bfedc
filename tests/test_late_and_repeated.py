"""Redelivered and late messages, also where a stream is cut into batches and where a batch is retried.

The messages are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.types import StructField, StructType, TimestampType

from fleetpulse.schemas import ENRICHED_SCHEMA, MESSAGE_SCHEMA
from fleetpulse.sources.topics import Topic, read_topic
from fleetpulse.sources.versions import VersionedTable
from fleetpulse.streaming.late import LateReadings
from fleetpulse.streaming.repeats import RepeatFilter

from helpers import at

# Text and second of arrival; with a delay of 10 seconds, "a" comes anew at 35 alone, though its copies span 20 seconds.
ARRIVALS = [("a", 0), ("b", 0), ("b", 0), ("a", 8), (None, 9), ("a", 16), (None, 17), ("a", 20), ("b", 11), ("a", 35), ("c", 35)]
PUBLISHED = Counter({"a": 2, "b": 2, None: 1, "c": 1})


def arrived(spark, rows):
    return spark.createDataFrame([(None, t and t.encode(), "made-up", 0, i, at(s)) for i, (t, s) in enumerate(rows)], MESSAGE_SCHEMA)


@pytest.mark.parametrize("size", [1, 3, 11])
def test_repeats_are_recognized_however_batches_are_cut(spark, tmp_path, size):
    topic = Topic("unrepeated", folder=str(tmp_path / "out"))
    rows = sorted(ARRIVALS, key=lambda row: row[1])
    for batch_id, begin in enumerate(range(0, len(rows), size)):
        part = arrived(spark, rows[begin : begin + size])
        for _ in range(2):  # as if each batch had to be retried
            RepeatFilter(topic, str(tmp_path / "recent"), 10)(part, batch_id)
    assert Counter(r.value and bytes(r.value).decode() for r in read_topic(spark, topic).collect()) == PUBLISHED
    recent = VersionedTable(str(tmp_path / "recent"), keep=2).read(spark)
    assert {bytes(r.value).decode() for r in recent.collect()} == {"a", "c"}


def enriched(spark, rows):
    """Readings of (car, second of event, second of arrival, speed)."""
    schema = StructType([*ENRICHED_SCHEMA.fields, StructField("timestamp", TimestampType())])
    made = [{"car_id": c, "event_time": None if e is None else at(e), "speed": v, "timestamp": at(a)} for c, e, a, v in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in made], schema)


@pytest.mark.parametrize("cuts", [(), (2,), (1, 2, 3, 4, 5)])
def test_late_readings_are_kept_and_made_good(spark, tmp_path, cuts):
    """One reading of the second minute comes late and misses three windows of its car; another misses all ten."""
    rows = [(1, 20, 21, 10), (1, 40, 41, 20), (1, 27, 61, 60), (None, 5, 62, 7), (1, None, 63, 5), (1, 70, 71, 30)]
    sink = LateReadings(str(tmp_path), period_seconds=60)
    bounds = [0, *cuts, len(rows)]
    for batch_id, (begin, end) in enumerate(zip(bounds, bounds[1:])):
        for _ in range(2):  # as if each batch had to be retried
            sink(enriched(spark, rows[begin:end]), batch_id)
    late = {(r.car_id, r.speed): r.watermark.timestamp() - at(0).timestamp() for r in sink.late(spark).collect()}
    assert late == {(1, 60): 30, (None, 7): 30} and sink.late(spark).count() == 2
    found = {(r.car_id, int(r.window_start.timestamp() - at(0).timestamp())): r for r in sink.corrections(spark).collect()}
    assert set(found) == {(1, s) for s in range(18, 21)} | {(None, s) for s in range(-4, 6)}
    assert all((r.late_readings, r.live_avg_speed, r.avg_speed) == (1, 10, 35) for (car, _), r in found.items() if car)
    assert all((r.late_readings, r.live_avg_speed, r.avg_speed) == (1, None, 7) for (car, _), r in found.items() if car is None)
