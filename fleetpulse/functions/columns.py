"""Scalar column expressions of the telemetry domain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gear the speed calls for: one gear per 30 km/h, truncated toward zero.
GEAR_STEP_KMH = 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expected_gear(speed="speed") -> Column:
    """``trunc(|speed| / 30)`` as an int; NULL when speed is NULL. 29 -> 0, 59 -> 1, -45 -> 1."""
    return F.abs(_col(speed) / F.lit(GEAR_STEP_KMH)).cast("int")


def epoch_seconds(ts="event_time") -> Column:
    """Whole epoch seconds of a timestamp, rounded down, as a 64-bit integer."""
    return F.unix_seconds(_col(ts))


def event_id_of(car_id="car_id", ts="event_time") -> Column:
    """Event id ``<car_id>_<epoch seconds>``; NULL when either part is NULL."""
    return F.concat(_col(car_id).cast("string"), F.lit("_"), epoch_seconds(ts).cast("string"))


def window_key(car_id="car_id", window_start="window_start") -> Column:
    """Message key of a window row: ``<car_id>_<window start in epoch seconds>``."""
    return F.concat(_col(car_id).cast("string"), F.lit("_"), epoch_seconds(window_start).cast("string"))


def uniform_draw(seed: int, field: str, *key_parts) -> Column:
    """A reproducible uniform draw in [0, 1).

    MD5 of the text ``<seed>:<field>:<key parts joined by ':'>``; its first eight
    hex digits read as an integer and divided by 2**32. The draw depends only on
    its inputs, never on partitioning or task retries.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), *[_col(p).cast("string") for p in key_parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(float(2**32))
