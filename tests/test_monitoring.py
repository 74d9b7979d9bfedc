"""Live monitoring: three topics from one, without repeats after a restart, and until stopped."""

from __future__ import annotations

import os
import signal
import subprocess
import sys
import threading
import time

from fleetpulse.functions.json import encode_rows
from fleetpulse.plans import inputs
from fleetpulse.plans.monitoring import Monitoring, live_monitoring, publish_fleet
from fleetpulse.schemas import ALERT_TOPIC, ANOMALY_TOPIC, ENRICHED_TOPIC, READINGS_TOPIC
from fleetpulse.sources.topics import Topic, append_dump, dump_slices, write_topic

from helpers import rows_of


def monitoring_in(folder):
    topics = [Topic(name, folder=f"{folder}/{name}") for name in (READINGS_TOPIC, ENRICHED_TOPIC, ALERT_TOPIC, ANOMALY_TOPIC)]
    return Monitoring(*topics, f"{folder}/tables", f"{folder}/state")


def test_starting_again_publishes_nothing(spark, data_root, tmp_path):
    first = rows_of(live_monitoring(spark, f"{data_root}/sf0.001", str(tmp_path)))
    assert {row[0] for row in first} == {ENRICHED_TOPIC, ALERT_TOPIC, ANOMALY_TOPIC}
    assert rows_of(live_monitoring(spark, f"{data_root}/sf0.001", str(tmp_path))) == first


def test_watching_takes_in_new_readings_until_stopped(spark, data_root, tmp_path):
    """Readings come in two parts, the second while the streams run; both are published as in one run."""
    folder = f"{data_root}/sf0.001"
    whole = rows_of(live_monitoring(inputs.start(spark), folder, str(tmp_path / "whole")))
    monitoring = monitoring_in(tmp_path / "live")
    publish_fleet(inputs.cars(spark, folder), inputs.models(spark, folder), inputs.colors(spark, folder), monitoring.tables)
    parts = dump_slices(inputs.reading_messages(spark, folder), 2)
    append_dump(parts[0], monitoring.readings)
    program = threading.Thread(target=monitoring.watch, args=(spark, "1 second"))
    program.start()

    def readings():
        return {topic: n for topic, n in monitoring.published(spark).groupBy("topic").count().collect() if topic != ANOMALY_TOPIC}

    def wait_for(topic, least):
        until = time.time() + 120
        while readings().get(topic, 0) < least and time.time() < until:
            time.sleep(1)

    wait_for(ALERT_TOPIC, 1)
    append_dump(parts[1], monitoring.readings)
    expected = {topic: sum(n for row, n in whole.items() if row[0] == topic) for topic in (ENRICHED_TOPIC, ALERT_TOPIC)}
    wait_for(ALERT_TOPIC, expected[ALERT_TOPIC])
    found = readings()
    assert len(spark.streams.active) == 3
    spark.streams.active[0].stop()
    program.join(60)
    assert not program.is_alive() and not spark.streams.active
    assert found == expected


def test_command_enriches_until_it_is_stopped(spark, data_root, tmp_path):
    monitoring = monitoring_in(tmp_path / "topics")
    car = inputs.cars(spark, f"{data_root}/sf0.001").where("car_model BETWEEN 1 AND 10 AND color_id BETWEEN 1 AND 10").first()
    reading = spark.createDataFrame([("made-up", car.car_id, 50)], "event_id string, car_id long, speed int")
    write_topic(encode_rows(reading, "event_id"), monitoring.readings)
    command = [sys.executable, "-m", "fleetpulse.monitor", str(tmp_path / "fleet"), "--state", str(tmp_path / "state"), "--master", "local[2]"]
    command += ["--topics", str(tmp_path / "topics"), "--publish-from", f"{data_root}/sf0.001", "--interval", "1 second", "--enrich-only"]
    path = os.pathsep.join(p for p in sys.path if p)
    program = subprocess.Popen(command, env={**os.environ, "PYTHONPATH": path}, stdout=subprocess.PIPE, stderr=subprocess.DEVNULL, text=True)
    until = time.time() + 120
    while not list((tmp_path / "topics" / ENRICHED_TOPIC / "_spark_metadata").glob("[0-9]*")) and time.time() < until:
        time.sleep(1)
    assert program.poll() is None
    program.send_signal(signal.SIGTERM)
    assert "stopped" in program.communicate(timeout=60)[0]
    assert monitoring.published(spark).first().speed == 50
