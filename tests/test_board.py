"""The live board: one row per car, whatever the order of messages and the cut into batches."""

from __future__ import annotations

from fleetpulse.plans import inputs, streams
from fleetpulse.plans.publish import run_topic
from fleetpulse.schemas import ENRICHED_TOPIC
from fleetpulse.session import fresh_folder
from fleetpulse.sources.topics import append_dump
from fleetpulse.sources.versions import VersionedTable
from fleetpulse.streaming.board import board_writer, read_board
from fleetpulse.streaming.control import run_available

from helpers import duck_connection, duck_rows, rows_of


def test_board_holds_the_newest_readings_and_resumes(spark, odd):
    location, checkpoint = fresh_folder(spark, "board"), fresh_folder(spark, "checkpoint-board")
    want = duck_rows(duck_connection(odd, ("enriched_messages",)), streams.CAR_STATUS_SQL)
    assert len(want) > 1
    assert rows_of(streams.car_status(spark, odd, location, checkpoint)) == want
    assert rows_of(streams.car_status(spark, odd, location, checkpoint)) == want


def test_late_and_repeated_messages_change_nothing(spark, odd):
    dump = inputs.enriched_messages(inputs.start(spark), odd)
    half = dump.selectExpr("percentile(unix_micros(timestamp), 0.5)").first()[0]
    location, checkpoint, topic = fresh_folder(spark, "board"), fresh_folder(spark, "checkpoint-board"), run_topic(spark, ENRICHED_TOPIC)
    for part in (dump.where(f"unix_micros(timestamp) > {half}"), dump.where(f"unix_micros(timestamp) <= {half}"), dump):
        append_dump(part, topic)
        run_available(board_writer(spark, topic, location, checkpoint))
    got = rows_of(inputs.output(read_board(spark, location)))
    assert got == duck_rows(duck_connection(odd, ("enriched_messages",)), streams.CAR_STATUS_SQL)


def test_a_version_can_be_read_while_newer_ones_are_written(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "table"), keep=3)
    for version in range(5):
        table.write(spark.range(version, version + 1), version)
        if version == 2:
            reader = table.read(spark)
    assert reader.first()[0] == 2 and table.read(spark).first()[0] == 4
    assert len(list((tmp_path / "table").glob("place=*"))) == 3
