"""Column expressions built from Spark's own functions (no Python UDFs)."""

from fleetpulse.functions.columns import (
    epoch_seconds,
    event_id_of,
    expected_gear,
    uniform_draw,
    window_key,
)
from fleetpulse.functions.json import decode_values, encode_rows, json_value

__all__ = [
    "decode_values",
    "encode_rows",
    "epoch_seconds",
    "event_id_of",
    "expected_gear",
    "json_value",
    "uniform_draw",
    "window_key",
]
