"""DataFrame -> DataFrame operators of the telemetry pipeline.

Modules: ``dimensions`` (literal tables, distinct fleet, car dimension, outer
join), ``enrich``, ``alerts``, ``windows`` (sliding, tumbling, trailing),
``lag`` (skew-safe previous-row lookups), ``anomalies``, ``quality`` (message
checks), ``generate`` (reproducible fleet and readings) and ``joins``
(size-checked broadcast). Operators work unchanged on a batch or a stream
where the semantics allow it (decode, enrich, alerts).
"""
