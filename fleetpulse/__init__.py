"""fleetpulse: vehicle-telemetry analytics on Apache Spark.

The library turns raw sensor messages (keyed JSON readings on a topic) into
enriched readings, threshold alerts, sliding-window averages and jump
anomalies, in batch and under Structured Streaming.

Layout:

* ``schemas``      -- the fixed record layouts (readings, enriched readings, dimensions).
* ``functions``    -- column expressions: JSON decode/encode, event ids, expected gear,
                      reproducible random draws, rule predicates.
* ``sources``      -- Parquet tables, topics (Kafka or a file-backed folder) and console output.
* ``operators``    -- DataFrame -> DataFrame building blocks (enrichment, alerts,
                      windows, lags, anomalies, reports, generators, message checks).
* ``plans``        -- named jobs that read a table folder and return a DataFrame.
* ``streaming``    -- the same operators as checkpointed streaming queries.
"""

__version__ = "0.1.0"
