"""Jobs over the enriched topic: sliding averages, lags, anomalies and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import anomalies as jumps
from fleetpulse.operators import windows as win
from fleetpulse.operators.trips import trip_summaries
from fleetpulse.operators.enrich import enrich
from fleetpulse.plans import inputs
from fleetpulse.plans.enrichment import ENRICH_READINGS_SQL
from fleetpulse.plans.inputs import DECODED_ENRICHED_SQL, output
from fleetpulse.plans.publish import publish_and_keep, run_topic
from fleetpulse.functions.columns import window_key
from fleetpulse.schemas import ANOMALY_TOPIC, ENRICHED_TOPIC


def _sliding(spark: SparkSession, folder: str) -> DataFrame:
    return win.sliding_averages(inputs.decoded_enriched(spark, folder))


def _anomalies(spark: SparkSession, folder: str, scope: str = "car") -> DataFrame:
    return jumps.anomalies(win.lagged_averages(_sliding(spark, folder), scope))


def sliding_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per-car averages over 10-second windows sliding by 1 second."""
    inputs.start(spark)
    return output(_sliding(spark, folder))


def sliding_averages_sql(readings_sql: str) -> str:
    """DuckDB SQL of the per-car 10 s / 1 s sliding averages over a readings query."""
    return f"""
SELECT car_id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 10) * 1000000) AS window_end,
       avg(gear) AS avg_gear, avg(speed) AS avg_speed, avg(rpm) AS avg_rpm
FROM (SELECT car_id, gear, speed, rpm,
             CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT) - k AS s
      FROM ({readings_sql}) r, range(0, 10) t(k)
      WHERE event_time IS NOT NULL)
GROUP BY car_id, s
"""


def lagged_sql(windows_sql: str, scope: str = "car") -> str:
    """DuckDB SQL attaching the previous window's averages, per car or in one global order."""
    over = (
        "PARTITION BY car_id ORDER BY window_start"
        if scope == "car"
        else "ORDER BY car_id NULLS FIRST, window_start"
    )
    return f"""
SELECT *, lag(avg_gear) OVER w AS lag_avg_gear, lag(avg_speed) OVER w AS lag_avg_speed,
       lag(avg_rpm) OVER w AS lag_avg_rpm
FROM ({windows_sql}) WINDOW w AS ({over})
"""


JUMP_WHERE_SQL = (
    "(avg_gear - lag_avg_gear) > 1 OR (avg_speed > 1.1e0 * lag_avg_speed AND avg_speed > 30) "
    "OR (avg_rpm > 1.2e0 * lag_avg_rpm AND avg_rpm > 500)"
)


def anomalies_sql(windows_sql: str, scope: str = "car") -> str:
    """DuckDB SQL of the jump anomalies over a windows query."""
    return f"SELECT * FROM ({lagged_sql(windows_sql, scope)}) WHERE {JUMP_WHERE_SQL}"


SLIDING_AVERAGES_SQL = sliding_averages_sql(DECODED_ENRICHED_SQL)


def lagged_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Each sliding window with the same car's previous window averages."""
    inputs.start(spark)
    return output(win.lagged_averages(_sliding(spark, folder), "car"))


LAGGED_AVERAGES_SQL = lagged_sql(SLIDING_AVERAGES_SQL, "car")


def lagged_averages_global(spark: SparkSession, folder: str) -> DataFrame:
    """Each sliding window with the previous window in one global car-then-time order."""
    inputs.start(spark)
    return output(win.lagged_averages(_sliding(spark, folder), "global"))


LAGGED_AVERAGES_GLOBAL_SQL = lagged_sql(SLIDING_AVERAGES_SQL, "global")


def anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose averages jump over the same car's previous window; published keyed by car and window."""
    inputs.start(spark)
    found = publish_and_keep(_anomalies(spark, folder, "car"), window_key("car_id", "window_start"), run_topic(spark, ANOMALY_TOPIC))
    return output(found)


ANOMALIES_SQL = anomalies_sql(SLIDING_AVERAGES_SQL, "car")


def anomalies_global_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Jump anomalies against the previous window in one global car-then-time order (legacy comparison)."""
    inputs.start(spark)
    return output(_anomalies(spark, folder, "global"))


ANOMALIES_GLOBAL_LAG_SQL = anomalies_sql(SLIDING_AVERAGES_SQL, "global")


def anomaly_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: windows, windows per jump rule, and anomalies (per-car lags)."""
    inputs.start(spark)
    return jumps.anomaly_rule_counts(win.lagged_averages(_sliding(spark, folder), "car"))


def anomaly_rule_counts_sql(windows_sql: str) -> str:
    """DuckDB SQL counting windows per jump rule with per-car lags."""
    return f"""
SELECT CAST(count(*) AS BIGINT) AS windows,
       CAST(count(*) FILTER (WHERE (avg_gear - lag_avg_gear) > 1) AS BIGINT) AS gear_jumps,
       CAST(count(*) FILTER (WHERE avg_speed > 1.1e0 * lag_avg_speed AND avg_speed > 30) AS BIGINT) AS speed_jumps,
       CAST(count(*) FILTER (WHERE avg_rpm > 1.2e0 * lag_avg_rpm AND avg_rpm > 500) AS BIGINT) AS rpm_jumps,
       CAST(count(*) FILTER (WHERE {JUMP_WHERE_SQL}) AS BIGINT) AS anomalies
FROM ({lagged_sql(windows_sql, "car")})
"""


ANOMALY_RULE_COUNTS_SQL = anomaly_rule_counts_sql(SLIDING_AVERAGES_SQL)


def trailing_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Each enriched reading with its car's averages over the 10 seconds up to it."""
    inputs.start(spark)
    return output(win.trailing_averages(inputs.decoded_enriched(spark, folder)))


TRAILING_AVERAGES_SQL = f"""
SELECT event_id, car_id, event_time, gear, speed, rpm,
       avg(gear) OVER w AS avg_gear, avg(speed) OVER w AS avg_speed, avg(rpm) OVER w AS avg_rpm
FROM ({DECODED_ENRICHED_SQL}) WHERE event_time IS NOT NULL
WINDOW w AS (PARTITION BY car_id ORDER BY epoch_us(event_time) RANGE BETWEEN 10000000 PRECEDING AND CURRENT ROW)
"""


def tumbling_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per car and UTC minute: reading count and averages."""
    inputs.start(spark)
    return output(win.tumbling_averages(inputs.decoded_enriched(spark, folder)))


TUMBLING_AVERAGES_SQL = f"""
SELECT car_id, date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS readings, avg(gear) AS avg_gear, avg(speed) AS avg_speed, avg(rpm) AS avg_rpm
FROM ({DECODED_ENRICHED_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""


def anomalies_per_car(spark: SparkSession, folder: str) -> DataFrame:
    """Per car: anomalous windows, first and last."""
    inputs.start(spark)
    return output(jumps.anomalies_per_car(_anomalies(spark, folder, "car")))


ANOMALIES_PER_CAR_SQL = f"""
SELECT car_id, CAST(count(*) AS BIGINT) AS anomalies, min(window_start) AS first_window,
       max(window_start) AS last_window
FROM ({ANOMALIES_SQL}) GROUP BY car_id
"""


def top_anomalous_cars(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cars with the most anomalous windows."""
    inputs.start(spark)
    return jumps.top_anomalous_cars(_anomalies(spark, folder, "car"), 10)


TOP_ANOMALOUS_CARS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY anomalies DESC, car_id) AS INTEGER) AS rank, car_id, anomalies
FROM (SELECT car_id, CAST(count(*) AS BIGINT) AS anomalies FROM ({ANOMALIES_SQL})
      WHERE car_id IS NOT NULL GROUP BY car_id)
ORDER BY anomalies DESC, car_id LIMIT 10
"""


def readings_to_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment, sliding averages, per-car lags and jump rules end to end; publishes both results."""
    inputs.start(spark)
    enriched = publish_and_keep(
        enrich(
            inputs.decoded_readings(spark, folder),
            inputs.cars(spark, folder),
            inputs.models(spark, folder),
            inputs.colors(spark, folder),
        ),
        "event_id",
        run_topic(spark, ENRICHED_TOPIC),
    )
    found = publish_and_keep(
        jumps.anomalies(win.lagged_averages(win.sliding_averages(enriched), "car")),
        window_key("car_id", "window_start"),
        run_topic(spark, ANOMALY_TOPIC),
    )
    return output(found)


READINGS_TO_ANOMALIES_SQL = anomalies_sql(sliding_averages_sql(ENRICH_READINGS_SQL), "car")


def car_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per car, trips split at silences of more than a minute, with their totals and alerts."""
    inputs.start(spark)
    return output(trip_summaries(inputs.decoded_enriched(spark, folder)))


CAR_TRIPS_SQL = f"""
WITH r AS (SELECT car_id, event_time, speed,
                  (speed > 120 OR gear <> expected_gear OR rpm > 6000) AS alert
           FROM ({DECODED_ENRICHED_SQL}) WHERE event_time IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 60000000 THEN 1 END AS new_trip
      FROM r WINDOW w AS (PARTITION BY car_id ORDER BY event_time)),
s AS (SELECT *, max(CASE WHEN new_trip = 1 THEN event_time END) OVER (
                  PARTITION BY car_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_start
      FROM f)
SELECT car_id, trip_start, max(event_time) AS trip_end, CAST(count(*) AS BIGINT) AS readings,
       avg(speed) AS avg_speed, max(speed) AS max_speed, CAST(count(*) FILTER (WHERE alert) AS BIGINT) AS alerts
FROM s GROUP BY car_id, trip_start
"""
