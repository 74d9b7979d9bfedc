"""Each batch job against its DuckDB reference SQL, on the tables with nulls, repeats and junk.

The ``odd`` folder holds the telemetry tables with NULL fields, repeated rows,
repeated keys, malformed messages and unknown cars.
"""

from __future__ import annotations

import pytest

from fleetpulse.plans import alerts, archive, enrichment, fleet, monitoring, reports, streams, windows

from helpers import duck_connection, duck_rows, rows_of

TABLES = ("car_models", "car_colors", "cars", "sensor_messages", "enriched_messages")

CASES = [
    (alerts.threshold_alerts, alerts.THRESHOLD_ALERTS_SQL),
    (alerts.alert_rule_counts, alerts.ALERT_RULE_COUNTS_SQL),
    (alerts.alerts_per_car, alerts.ALERTS_PER_CAR_SQL),
    (alerts.alerts_per_driver, alerts.ALERTS_PER_DRIVER_SQL),
    (alerts.alerts_per_model, alerts.ALERTS_PER_MODEL_SQL),
    (alerts.alerts_per_color, alerts.ALERTS_PER_COLOR_SQL),
    (alerts.hourly_alert_counts, alerts.HOURLY_ALERT_COUNTS_SQL),
    (enrichment.decode_messages, enrichment.DECODE_MESSAGES_SQL),
    (enrichment.decode_enriched_messages, enrichment.DECODE_ENRICHED_MESSAGES_SQL),
    (enrichment.event_ids, enrichment.EVENT_IDS_SQL),
    (enrichment.expected_gear, enrichment.EXPECTED_GEAR_SQL),
    (enrichment.enrich_readings, enrichment.ENRICH_READINGS_SQL),
    (enrichment.readings_to_alerts, enrichment.READINGS_TO_ALERTS_SQL),
    (enrichment.message_quarantine, enrichment.MESSAGE_QUARANTINE_SQL),
    (enrichment.message_quality_counts, enrichment.MESSAGE_QUALITY_COUNTS_SQL),
    (enrichment.topic_roundtrip, enrichment.TOPIC_ROUNDTRIP_SQL),
    (enrichment.message_lateness, enrichment.MESSAGE_LATENESS_SQL),
    (enrichment.message_repeats, enrichment.MESSAGE_REPEATS_SQL),
    (fleet.car_dimension, fleet.CAR_DIMENSION_SQL),
    (fleet.distinct_cars, fleet.DISTINCT_CARS_SQL),
    (fleet.fleet_outer_join, fleet.FLEET_OUTER_JOIN_SQL),
    (fleet.dimension_roundtrip, fleet.DIMENSION_ROUNDTRIP_SQL),
    (fleet.publish_car_models, fleet.PUBLISH_CAR_MODELS_SQL),
    (fleet.publish_car_colors, fleet.PUBLISH_CAR_COLORS_SQL),
    (fleet.literal_table, fleet.LITERAL_TABLE_SQL),
    (fleet.generate_fleet, fleet.GENERATE_FLEET_SQL),
    (fleet.generate_readings, fleet.GENERATE_READINGS_SQL),
    (fleet.generated_alerts, fleet.GENERATED_ALERTS_SQL),
    (windows.sliding_averages, windows.SLIDING_AVERAGES_SQL),
    (windows.lagged_averages, windows.LAGGED_AVERAGES_SQL),
    (windows.lagged_averages_global, windows.LAGGED_AVERAGES_GLOBAL_SQL),
    (windows.anomalies, windows.ANOMALIES_SQL),
    (windows.anomalies_global_lag, windows.ANOMALIES_GLOBAL_LAG_SQL),
    (windows.anomaly_rule_counts, windows.ANOMALY_RULE_COUNTS_SQL),
    (windows.trailing_averages, windows.TRAILING_AVERAGES_SQL),
    (windows.tumbling_averages, windows.TUMBLING_AVERAGES_SQL),
    (windows.anomalies_per_car, windows.ANOMALIES_PER_CAR_SQL),
    (windows.top_anomalous_cars, windows.TOP_ANOMALOUS_CARS_SQL),
    (windows.readings_to_anomalies, windows.READINGS_TO_ANOMALIES_SQL),
    (windows.car_trips, windows.CAR_TRIPS_SQL),
    (reports.incidents, reports.INCIDENTS_SQL),
    (reports.daily_mileage, reports.DAILY_MILEAGE_SQL),
    (reports.fleet_audit, reports.FLEET_AUDIT_SQL),
    (reports.driver_scorecard, reports.DRIVER_SCORECARD_SQL),
    (archive.readings_archive, archive.READINGS_ARCHIVE_SQL),
    (monitoring.live_monitoring, monitoring.LIVE_MONITORING_SQL),
    (streams.anomaly_state_compaction, streams.ANOMALY_STATE_SQL),
    (streams.deduplicated_readings, streams.DEDUPLICATED_READINGS_SQL),
    (streams.late_corrections, streams.LATE_CORRECTIONS_SQL),
]


@pytest.fixture(scope="module")
def con(odd):
    return duck_connection(odd, TABLES)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, odd, con, job, sql):
    got = rows_of(job(spark, odd))
    want = duck_rows(con, sql)
    assert sum(want.values()) > 0
    assert got == want
