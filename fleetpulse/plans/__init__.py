"""Named jobs: each reads a table folder and returns a DataFrame.

``alerts`` (threshold alerts and alert reports), ``windows`` (sliding,
tumbling and trailing averages, lags, anomalies and their reports),
``enrichment`` (decoding, encoding, message checks, enrichment), ``fleet``
(dimensions, fleet joins, generators) and ``streams`` (the streaming jobs).
Jobs that publish write under the session's checkpoint folder. Next to each
job sits DuckDB SQL stating the same result, which the tests compare against.
"""
