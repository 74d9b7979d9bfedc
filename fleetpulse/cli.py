"""Command line: run one named job on a table folder.

    python -m fleetpulse threshold_alerts /data/telemetry --show 20
    python -m fleetpulse anomalies /data/telemetry --output /data/out/anomalies

Jobs that publish (topics, tables) write under the session's
``spark.checkpoint.dir``; ``--output`` writes the job's result as Parquet,
replacing earlier content.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans import alerts, archive, enrichment, fleet, monitoring, reports, streams, windows
from fleetpulse.session import build_session

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "threshold_alerts": alerts.threshold_alerts,
    "alert_rule_counts": alerts.alert_rule_counts,
    "alert_preview": alerts.alert_preview,
    "alerts_per_car": alerts.alerts_per_car,
    "alerts_per_driver": alerts.alerts_per_driver,
    "alerts_per_model": alerts.alerts_per_model,
    "alerts_per_color": alerts.alerts_per_color,
    "hourly_alert_counts": alerts.hourly_alert_counts,
    "decode_messages": enrichment.decode_messages,
    "decode_enriched_messages": enrichment.decode_enriched_messages,
    "encode_messages": enrichment.encode_messages,
    "topic_roundtrip": enrichment.topic_roundtrip,
    "event_ids": enrichment.event_ids,
    "expected_gear": enrichment.expected_gear,
    "enrich_readings": enrichment.enrich_readings,
    "readings_to_alerts": enrichment.readings_to_alerts,
    "message_quarantine": enrichment.message_quarantine,
    "message_quality_counts": enrichment.message_quality_counts,
    "message_lateness": enrichment.message_lateness,
    "message_repeats": enrichment.message_repeats,
    "publish_car_models": fleet.publish_car_models,
    "publish_car_colors": fleet.publish_car_colors,
    "dimension_roundtrip": fleet.dimension_roundtrip,
    "literal_table": fleet.literal_table,
    "distinct_cars": fleet.distinct_cars,
    "car_dimension": fleet.car_dimension,
    "fleet_outer_join": fleet.fleet_outer_join,
    "generate_fleet": fleet.generate_fleet,
    "generate_readings": fleet.generate_readings,
    "generated_alerts": fleet.generated_alerts,
    "sliding_averages": windows.sliding_averages,
    "lagged_averages": windows.lagged_averages,
    "lagged_averages_global": windows.lagged_averages_global,
    "anomalies": windows.anomalies,
    "anomalies_global_lag": windows.anomalies_global_lag,
    "anomaly_rule_counts": windows.anomaly_rule_counts,
    "trailing_averages": windows.trailing_averages,
    "tumbling_averages": windows.tumbling_averages,
    "anomalies_per_car": windows.anomalies_per_car,
    "top_anomalous_cars": windows.top_anomalous_cars,
    "readings_to_anomalies": windows.readings_to_anomalies,
    "car_trips": windows.car_trips,
    "incidents": reports.incidents,
    "daily_mileage": reports.daily_mileage,
    "fleet_audit": reports.fleet_audit,
    "driver_scorecard": reports.driver_scorecard,
    "usual_ranges": reports.usual_ranges,
    "readings_archive": archive.readings_archive,
    "live_monitoring": monitoring.live_monitoring,
    "anomaly_state_compaction": streams.anomaly_state_compaction,
    "stream_enrich": streams.stream_enrich,
    "stream_enrich_resume": streams.stream_enrich_resume,
    "fleet_refresh_restart": streams.fleet_refresh_restart,
    "stream_alerts": streams.stream_alerts,
    "car_status": streams.car_status,
    "stream_alerts_resume": streams.stream_alerts_resume,
    "stream_readings_to_alerts": streams.stream_readings_to_alerts,
    "stream_sliding_averages": streams.stream_sliding_averages,
    "stream_anomalies": streams.stream_anomalies,
    "stream_anomalies_resume": streams.stream_anomalies_resume,
    "stream_late_data": streams.stream_late_data,
    "stream_anomalies_per_batch": streams.stream_anomalies_per_batch,
    "routed_messages": streams.routed_messages,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetpulse", description="Run one telemetry job on a table folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder with car_models, car_colors, cars, sensor_messages, enriched_messages")
    parser.add_argument("--output", help="write the result here as Parquet (replacing earlier content)")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    args = parser.parse_args(argv)

    spark = build_session(args.master, f"fleetpulse-{args.job}")
    result = JOBS[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
