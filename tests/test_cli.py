"""The command line runs a named job and writes its result."""

from __future__ import annotations

from fleetpulse.cli import JOBS, main


def test_cli_writes_a_job_result(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "alerts")
    main(["alert_rule_counts", sf001, "--output", out, "--show", "1", "--master", "local[2]"])
    (row,) = spark.read.parquet(out).collect()
    assert row.readings > 0 and row.alerts > 0
    assert "speed_rule" in capsys.readouterr().out


def test_cli_knows_every_job():
    assert {"threshold_alerts", "car_trips", "stream_anomalies", "routed_messages"} <= set(JOBS)
