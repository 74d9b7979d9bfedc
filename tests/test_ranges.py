"""Usual ranges from daily summaries, against all values."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import pytest

from fleetpulse.operators.ranges import SHARES, add_summaries, read_summaries, usual_ranges

from helpers import at

DAY = 86400


@pytest.mark.parametrize("days", [(None, None), (date(2024, 1, 2), date(2024, 1, 3))])
def test_ranges_over_any_days_come_from_the_summaries(spark, tmp_path, days):
    """Made-up readings of a busy and a quiet car over four days, added in three runs."""
    rng = random.Random(9)
    rows = [(car, at(rng.random() * 4 * DAY), rng.choice([None, int(rng.gauss(60, 20))]), rng.randint(0, 8000)) for car in [1] * 9000 + [2] * 15]
    rows += [(None, at(1), 1, 1), (1, None, 1, 1), (3, at(1), None, None)]
    for part in range(3):
        add_summaries(spark.createDataFrame(rows[part::3], "car_id long, event_time timestamp, speed int, rpm int"), str(tmp_path / "ranges"))
    values = defaultdict(list)
    for car, time, speed, rpm in rows:
        if car and time and (not days[0] or days[0] <= time.date() <= days[1]):
            for measure, value in (("speed", speed), ("rpm", rpm)):
                if value is not None:
                    values[car, measure].append(value)
    summaries = read_summaries(spark, str(tmp_path / "ranges"))
    assert summaries.count() == summaries.select("car_id", "measure", "day").distinct().count()
    found = {(r.car_id, r.measure): r for r in usual_ranges(summaries, *days).collect()}
    assert found.keys() == values.keys()
    for key, known in values.items():
        assert found[key].readings == len(known)
        for name, share in SHARES.items():
            value = found[key][name]
            assert value in known
            assert sum(v < value for v in known) <= (share + 0.02) * len(known)
            assert sum(v <= value for v in known) >= (share - 0.02) * len(known)
