"""Reports for people who run the fleet: incidents, mileage, drivers, usual ranges and faults in the fleet table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import audit, incidents as inc, mileage, ranges, scorecard
from fleetpulse.operators import windows as win
from fleetpulse.plans import inputs
from fleetpulse.plans.inputs import DECODED_ENRICHED_SQL, DECODED_READINGS_SQL, output
from fleetpulse.plans.windows import LAGGED_AVERAGES_SQL
from fleetpulse.session import fresh_folder


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and jumps of one car and rule at most 10 seconds apart, merged into incidents to follow up."""
    inputs.start(spark)
    readings = inputs.decoded_enriched(spark, folder)
    return output(inc.incidents(readings, win.lagged_averages(win.sliding_averages(readings), "car")))


INCIDENTS_SQL = f"""
WITH r AS ({DECODED_ENRICHED_SQL}), w AS ({LAGGED_AVERAGES_SQL}),
o AS (SELECT car_id, 'speed' AS rule, event_time AS t FROM r WHERE speed > 120
      UNION ALL SELECT car_id, 'gear', event_time FROM r WHERE gear <> expected_gear
      UNION ALL SELECT car_id, 'rpm', event_time FROM r WHERE rpm > 6000
      UNION ALL SELECT car_id, 'gear_jump', window_start FROM w WHERE avg_gear - lag_avg_gear > 1
      UNION ALL SELECT car_id, 'speed_jump', window_start FROM w WHERE avg_speed > 1.1e0 * lag_avg_speed AND avg_speed > 30
      UNION ALL SELECT car_id, 'rpm_jump', window_start FROM w WHERE avg_rpm > 1.2e0 * lag_avg_rpm AND avg_rpm > 500),
f AS (SELECT *, coalesce(epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY car_id, rule ORDER BY t) > 10000000, true) AS first
      FROM o WHERE t IS NOT NULL),
n AS (SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY car_id, rule ORDER BY t ROWS UNBOUNDED PRECEDING) AS i FROM f)
SELECT car_id, rule, min(t) AS first_time, max(t) AS last_time, CAST(count(*) AS BIGINT) AS occurrences
FROM n GROUP BY car_id, rule, i
"""


def daily_mileage(spark: SparkSession, folder: str) -> DataFrame:
    """Each car's distance, driving time and top speed per UTC day, for service intervals and billing."""
    inputs.start(spark)
    return mileage.daily_mileage(inputs.decoded_enriched(spark, folder))


DAILY_MILEAGE_SQL = f"""
WITH m AS (SELECT car_id, event_time, max(abs(CAST(speed AS BIGINT))) AS speed FROM ({DECODED_ENRICHED_SQL})
           WHERE car_id IS NOT NULL AND event_time IS NOT NULL AND speed IS NOT NULL GROUP BY car_id, event_time),
g AS (SELECT *, epoch_us(lead(event_time) OVER (PARTITION BY car_id ORDER BY event_time)) - epoch_us(event_time) AS gap FROM m),
c AS (SELECT *, CASE WHEN gap <= 60000000 THEN gap ELSE 0 END AS covered FROM g)
SELECT car_id, CAST(event_time AS DATE) AS day, sum(speed * covered) / 3.6e9 AS distance_km,
       sum(CASE WHEN speed <> 0 THEN covered ELSE 0 END) / 1e6 AS driving_seconds, CAST(max(speed) AS INTEGER) AS top_speed
FROM c GROUP BY 1, 2
"""


def fleet_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet rows that make enrichment drop or double readings, with the reason and the readings affected."""
    inputs.start(spark)
    tables = (table(spark, folder) for table in (inputs.cars, inputs.models, inputs.colors, inputs.decoded_readings))
    return audit.fleet_audit(*tables)


FLEET_AUDIT_SQL = f"""
WITH f AS (SELECT DISTINCT car_id, driver_id, car_model, color_id FROM cars),
n AS (SELECT car_id, count(*) AS readings FROM ({DECODED_READINGS_SQL}) GROUP BY car_id),
p AS (SELECT *, 'no_color' AS problem FROM f WHERE color_id IS NULL
      UNION ALL SELECT *, 'unknown_color' FROM f WHERE color_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM car_colors c WHERE c.color_id = f.color_id)
      UNION ALL SELECT *, 'no_model' FROM f WHERE car_model IS NULL
      UNION ALL SELECT *, 'unknown_model' FROM f WHERE car_model IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM car_models m WHERE m.model_id = f.car_model)
      UNION ALL SELECT *, 'shared_id' FROM f WHERE car_id IN (SELECT car_id FROM f GROUP BY car_id HAVING count(*) > 1))
SELECT p.car_id, driver_id, car_model, color_id, problem, CAST(coalesce(readings, 0) AS BIGINT) AS readings
FROM p LEFT JOIN n ON p.car_id = n.car_id
"""


def driver_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver, the time observed and the share of it spent breaking each driving rule."""
    inputs.start(spark)
    return output(scorecard.driver_scorecard(inputs.decoded_enriched(spark, folder)))


DRIVER_SCORECARD_SQL = f"""
WITH r AS (SELECT driver_id, car_id, event_time, coalesce(bool_or(speed > 120), false) AS s, coalesce(bool_or(gear <> expected_gear), false) AS g,
                  coalesce(bool_or(rpm > 6000), false) AS m
           FROM ({DECODED_ENRICHED_SQL}) WHERE driver_id IS NOT NULL AND car_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
t AS (SELECT car_id, event_time, epoch_us(lead(event_time) OVER (PARTITION BY car_id ORDER BY event_time)) - epoch_us(event_time) AS gap
      FROM (SELECT DISTINCT car_id, event_time FROM r)),
c AS (SELECT r.*, CASE WHEN gap <= 60000000 THEN gap / 1e6 ELSE 0 END AS secs FROM r JOIN t USING (car_id, event_time))
SELECT driver_id, sum(secs) AS observed_seconds, sum(CASE WHEN s THEN secs ELSE 0 END) AS speed_seconds,
       sum(CASE WHEN g THEN secs ELSE 0 END) AS gear_seconds, sum(CASE WHEN m THEN secs ELSE 0 END) AS rpm_seconds,
       CASE WHEN sum(secs) > 0 THEN sum(CASE WHEN s OR g OR m THEN secs ELSE 0 END) / sum(secs) END AS breach_share
FROM c GROUP BY driver_id
"""


def usual_ranges(
    spark: SparkSession, folder: str, location: str | None = None, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Add the enriched topic to the daily summaries at ``location``, and read each car's usual ranges over some days from them.

    The summaries are a new table by default.
    """
    inputs.start(spark)
    location = location or fresh_folder(spark, "daily-ranges")
    ranges.add_summaries(inputs.decoded_enriched(spark, folder), location)
    return ranges.usual_ranges(ranges.read_summaries(spark, location), first_day, last_day)
