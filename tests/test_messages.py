"""Decoding and encoding of JSON messages, on made-up messages with every kind of defect."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from fleetpulse.functions.columns import event_id_of, expected_gear
from fleetpulse.functions.json import decode_values, encode_rows
from fleetpulse.plans.enrichment import decode_messages
from fleetpulse.schemas import ENRICHED_SCHEMA, READING_SCHEMA

from helpers import at, iso, messages

# A made-up clean reading; the tests derive defective variants from it.
GOOD = {"event_id": "7_1704067200", "event_time": "2024-01-01T00:00:00.123Z", "car_id": 7, "speed": 63, "rpm": 1514, "gear": 2}


def decoded(spark, values):
    return [r.asDict() for r in decode_values(messages(spark, values), READING_SCHEMA).collect()]


def test_clean_value_decodes_every_field(spark):
    (row,) = decoded(spark, [GOOD])
    assert row == {
        "event_id": "7_1704067200",
        "event_time": at(0.123).replace(tzinfo=None),
        "car_id": 7,
        "speed": 63,
        "rpm": 1514,
        "gear": 2,
    }


def test_mistyped_or_missing_field_is_null_alone(spark):
    variants = [
        {**GOOD, "speed": "12"},
        {**GOOD, "speed": 12.5},
        {k: v for k, v in GOOD.items() if k != "speed"},
        {**GOOD, "speed": None},
        {**{k: v for k, v in GOOD.items() if k != "speed"}, "Speed": 12},
    ]
    for row in decoded(spark, variants):
        assert row["speed"] is None
        assert row["rpm"] == 1514 and row["gear"] == 2 and row["car_id"] == 7


def test_extra_fields_are_ignored(spark):
    (row,) = decoded(spark, [{**GOOD, "fw": "1.2.3", "note": "ünïcødé " * 100}])
    assert row["speed"] == 63 and row["event_id"] == "7_1704067200"


def test_bad_values_give_all_nulls(spark):
    # Deliberately corrupted values, made up for the test.
    truncated = json.dumps(GOOD)[:40]
    for row in decoded(spark, [None, "", truncated, "not json", "{"]):
        assert all(v is None for v in row.values())


def test_only_standard_json_is_read(spark):
    """Single quotes and NaN aren't JSON, so nothing of such a message is kept."""
    rows = decoded(spark, ["{'car_id':1,'speed':5}", '{"car_id":1,"speed":NaN}', '{"car_id":1,"speed":-Infinity}', '{"car_id":01}'])
    assert all(value is None for row in rows for value in row.values())


def test_negative_speed_and_null_time(spark):
    (row,) = decoded(spark, [{**GOOD, "speed": -45, "event_time": None}])
    assert row["speed"] == -45 and row["event_time"] is None


def test_names_kept_exactly(spark):
    value = {**GOOD, "driver_id": 1, "brand_name": "Altessa ", "model_name": "5", "color_name": " Crème", "expected_gear": 2}
    (row,) = decode_values(messages(spark, [value]), ENRICHED_SCHEMA).collect()
    assert (row.brand_name, row.model_name, row.color_name) == ("Altessa ", "5", " Crème")


def test_expected_gear_truncates(spark):
    speeds = [120, 29, 59, -45, 199, 0, None]
    df = spark.createDataFrame([(s,) for s in speeds], "speed int")
    got = [r[0] for r in df.select(expected_gear("speed")).collect()]
    assert got == [4, 0, 1, 1, 6, 0, None]


def test_event_id_from_car_and_time(spark):
    df = spark.createDataFrame(
        [(4821337, at(5.064)), (None, at(1)), (1, None), (2, at(-0.5))],
        "car_id long, event_time timestamp",
    )
    got = [r[0] for r in df.select(event_id_of()).collect()]
    assert got == ["4821337_1704067205", None, None, "2_1704067199"]


def test_encode_omits_nulls_and_writes_milliseconds(spark):
    df = decode_values(messages(spark, [GOOD, {**GOOD, "speed": None}, None]), READING_SCHEMA)
    got = [(r.key, r.value) for r in encode_rows(df, "event_id").collect()]
    assert got[0] == ("7_1704067200", json.dumps(GOOD, separators=(",", ":")))
    assert '"speed"' not in got[1][1]
    assert got[2] == (None, "{}")


def test_encode_decode_round_trip_cuts_to_milliseconds(spark):
    df = spark.createDataFrame(
        [("a", at(1.123456), 1, 2, 3, 4)], "event_id string, event_time timestamp, car_id long, speed int, rpm int, gear int"
    )
    back = decode_values(encode_rows(df, "event_id").withColumnRenamed("value", "value"), READING_SCHEMA)
    (row,) = back.collect()
    assert row.event_time == at(1.123).replace(tzinfo=None)
    assert iso(1.123) in encode_rows(df, "event_id").first().value
    assert back.where(F.col("car_id") == 1).count() == 1


def test_every_mistyped_field_is_null_alone(spark):
    # Deliberately mistyped values, made up for the test.
    values = [
        {**GOOD, "event_id": 5},  # a number where text is expected
        {**GOOD, "event_id": {"a": 1}},
        {**GOOD, "event_time": 12345},  # a number where a time is expected
        {**GOOD, "speed": True},
        {**GOOD, "speed": 3000000000},  # out of the int range
        {**GOOD, "speed": 1e2},
    ]
    rows = [r.asDict() for r in decode_values(messages(spark, values), READING_SCHEMA).collect()]
    assert rows[0]["event_id"] is None and rows[1]["event_id"] is None
    assert rows[2]["event_time"] is None
    assert [r["speed"] for r in rows[3:]] == [None, None, None]
    assert all(r["rpm"] == 1514 and r["car_id"] == 7 for r in rows)


def test_only_a_single_object_is_a_reading(spark):
    # Deliberately malformed values, made up for the test; the last two are good.
    good = json.dumps(GOOD)
    number = json.dumps({**GOOD, "event_id": 5})
    values = [f"{good} x", f"{good}{good}", f"{good},{good}", f"[{good}]", f"{number} x", f"{number},{{}}", "5", "null", good[:-5], "", good, f" {good}\n"]
    rows = [tuple(r) for r in decode_values(messages(spark, values), READING_SCHEMA).collect()]
    assert rows[:-2] == [(None,) * 6] * (len(values) - 2)
    assert all(r[2] == 7 and r[0] == GOOD["event_id"] for r in rows[-2:])


def test_decoding_through_a_job(spark, tmp_path):
    # Deliberately malformed values, made up for the test.
    values = [{**GOOD, "event_id": 5}, {**GOOD, "event_time": 12345}, json.dumps(GOOD) + " x"]
    messages(spark, values).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    rows = decode_messages(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(r.event_id, r.event_time is None, r.rpm) for r in rows] == [(None, False, 1514), (GOOD["event_id"], True, 1514), (None, True, None)]
