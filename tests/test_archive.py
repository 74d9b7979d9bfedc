"""The readings archive: the same table however the topic is cut into runs."""

from __future__ import annotations

from datetime import date, timedelta

from fleetpulse.plans import inputs
from fleetpulse.plans.archive import READINGS_ARCHIVE_SQL, archive_readings, backfill_days, dated_enriched, readings_archive
from fleetpulse.plans.inputs import output
from fleetpulse.schemas import READING_FIELDS
from fleetpulse.sources.tables import read_written, replace_parts

from helpers import duck_connection, duck_rows, rows_of


def test_overlapping_runs_in_any_order_leave_one_table(spark, odd, tmp_path):
    messages = inputs.reading_messages(inputs.start(spark), odd)
    want = duck_rows(duck_connection(odd, ("sensor_messages",)), READINGS_ARCHIVE_SQL)
    location = str(tmp_path / "archive")
    for part in ("offset % 3 = 1", "offset % 2 = 0", "true", "value IS NULL"):
        archive_readings(messages.where(part), location)
    assert rows_of(output(read_written(spark, location).select("event_date", *READING_FIELDS))) == want
    files = sorted((tmp_path / "archive").rglob("*.parquet"))
    assert rows_of(readings_archive(spark, odd, location)) == want
    assert sorted(f for f in (tmp_path / "archive").rglob("*.parquet")) == files


def test_backfill_replaces_the_chosen_days_alone(spark, odd, tmp_path):
    location = str(tmp_path / "enriched")
    readings = inputs.decoded_readings(inputs.start(spark), odd)
    fleet = inputs.cars(spark, odd), inputs.models(spark, odd), inputs.colors(spark, odd)
    replace_parts(dated_enriched(readings, *fleet), location, "event_date", ["car_id"])
    before = rows_of(read_written(spark, location))
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "enriched").rglob("*.parquet")}

    # The third day has no readings any more, and the second has those of even cars.
    first = date(2026, 3, 5)
    days = [str(first + timedelta(days=n)) for n in range(3)]
    left = readings.where(f"NOT (to_date(event_time) = '{days[2]}' OR (to_date(event_time) = '{days[1]}' AND car_id % 2 = 1))")
    for _ in range(2):
        backfill_days(left, *fleet, location, first, first + timedelta(days=2))
        after = rows_of(read_written(spark, location))
        gone = before - after
        assert not after - before and {str(row[-1]) for row in gone} == set(days[1:])
        assert all(str(row[-1]) == days[2] or row[2] % 2 == 1 for row in gone.elements())
        assert days[2] not in {str(row[-1]) for row in after}
    untouched = {f: t for f, t in files.items() if not any(day in str(f) for day in days)}
    assert untouched and all(f.stat().st_mtime_ns == t for f, t in untouched.items())
