"""Command line: watch the readings topic until stopped.

    python -m fleetpulse.monitor hdfs:///fleet --state hdfs:///monitoring --servers broker:9092
    python -m fleetpulse.monitor /data/fleet --state /data/monitoring --topics /data/topics --enrich-only

The first argument is the folder with the tables cars, car_models and car_colors.
``--publish-from`` replaces them first by those of a table folder. Topics lie on Kafka or,
with ``--topics``, in sub-folders by their names. Stop the command with Ctrl-C or SIGTERM;
started again with the same ``--state``, it goes on where it stopped.
"""

from __future__ import annotations

import argparse
import signal

from fleetpulse.plans import inputs
from fleetpulse.plans.monitoring import Monitoring, publish_fleet
from fleetpulse.schemas import ALERT_TOPIC, ANOMALY_TOPIC, ENRICHED_TOPIC, READINGS_TOPIC
from fleetpulse.session import build_session
from fleetpulse.sources.topics import Topic


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetpulse.monitor", description="Enrich readings and detect alerts and anomalies until stopped.")
    parser.add_argument("tables", help="folder of the tables cars, car_models and car_colors")
    parser.add_argument("--state", required=True, help="folder of the checkpoints")
    parser.add_argument("--publish-from", metavar="FOLDER", help="table folder whose fleet replaces the tables first")
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--servers", help="Kafka servers of the topics")
    place.add_argument("--topics", help="folder of the topics")
    parser.add_argument("--readings", default=READINGS_TOPIC, help="name of the readings topic")
    parser.add_argument("--interval", default="10 seconds", help="how often new readings are taken in")
    parser.add_argument("--enrich-only", action="store_true", help="publish enriched readings only")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    args = parser.parse_args(argv)

    def topic(name: str) -> Topic:
        return Topic(name, servers=args.servers) if args.servers else Topic(name, folder=f"{args.topics}/{name}")

    spark = inputs.start(build_session(args.master, "fleetpulse-monitor"))
    if args.publish_from:
        publish_fleet(*(read(spark, args.publish_from) for read in (inputs.cars, inputs.models, inputs.colors)), args.tables)
    topics = (topic(name) for name in (args.readings, ENRICHED_TOPIC, ALERT_TOPIC, ANOMALY_TOPIC))
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        Monitoring(*topics, args.tables, args.state).watch(spark, args.interval, args.enrich_only)
    except KeyboardInterrupt:
        print("stopped")


if __name__ == "__main__":
    main()
