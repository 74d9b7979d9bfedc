"""Per-car event-time windows: sliding, tumbling and trailing averages."""

from __future__ import annotations

from collections.abc import Callable
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.lag import DEFAULT_BUCKET_SECONDS, lag_values
from fleetpulse.schemas import AVERAGE_FIELDS, LAG_FIELDS

# The detector's sliding windows: 10 seconds long, one starting every second.
WINDOW_SIZE = "10 seconds"
WINDOW_SLIDE = "1 second"
# Window starts of one car that are computed together.
STRETCH_SLIDES = 600
TRAILING_SECONDS = 10
# Trailing frames are computed per car and time bucket; rows in a bucket's last
# TRAILING_SECONDS are copied into the next bucket as context.
DEFAULT_TRAILING_BUCKET_SECONDS = 300


def _averages():
    return [
        F.avg("gear").alias("avg_gear"),
        F.avg("speed").alias("avg_speed"),
        F.avg("rpm").alias("avg_rpm"),
    ]


def _duration_micros(duration: str) -> int:
    """Microseconds of a duration such as ``"10 seconds"`` or ``"1 minute"``."""
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(float(amount) * scale * 1_000_000)


def _begin(time: str, step: int) -> Column:
    """Where the span of ``step`` that holds ``time`` begins."""
    return F.col(time) - F.pmod(time, F.lit(step))


def windows_of_panes(panes: DataFrame, size_us: int, slide_us: int) -> DataFrame:
    """A row (``car_id, _start, _panes``) for each window with panes, which it lists.

    The panes (``car_id, _pane`` and more) are dealt by car and ``_stretch`` of time; one near a border goes
    to both stretches. There they are sorted, and each window is made at the first of its panes
    and streamed out, so a task holds panes, not the many more windows.
    """
    stretch_us = max(STRETCH_SLIDES * slide_us, size_us)
    last = _begin("_pane", slide_us)
    first = F.col("_pane") + F.lit(slide_us - size_us)
    first -= F.pmod(first, F.lit(slide_us))
    stretches = F.array_distinct(F.array(*[F.floor(start / F.lit(stretch_us)) for start in (last, first)]))
    dealt = panes.withColumn("_stretch", F.explode(stretches)).repartition("car_id", "_stretch")
    in_order = Window.partitionBy("car_id", "_stretch").orderBy("_pane")
    ahead = F.collect_list(F.struct(*[c for c in panes.columns if c != "car_id"])).over(in_order.rangeBetween(0, size_us - 1))
    listed = dealt.select("car_id", "_stretch", "_pane", F.lag("_pane").over(in_order).alias("_before"), ahead.alias("_ahead"))
    # Windows that start up to the pane before are made there.
    new = F.greatest(first, _begin("_before", slide_us) + F.lit(slide_us))
    starts = listed.where(new <= last).withColumn("_start", F.explode(F.sequence(new, last, F.lit(slide_us))))
    inside = F.filter("_ahead", lambda pane: pane["_pane"] < F.col("_start") + F.lit(size_us))
    return starts.where(F.floor(F.col("_start") / F.lit(stretch_us)) == F.col("_stretch")).select(
        "car_id", "_start", F.when(F.size("_ahead") == 1, F.col("_ahead")).otherwise(inside).alias("_panes")
    )


def pane_sum(windows: DataFrame, column: str, where: Callable[[Column], Column] | None = None) -> Column:
    """Sum of ``column`` over the panes of each window, or over those that meet ``where``; 0 without values."""
    zero = F.lit(0).cast(windows.schema["_panes"].dataType.elementType[column].dataType)

    def value(pane: Column) -> Column:
        return F.coalesce(pane[column] if where is None else F.when(where(pane), pane[column]), zero)

    # Most windows of cars that seldom report have a single pane, which needs no loop.
    several = F.aggregate("_panes", zero, lambda total, pane: total + value(pane))
    return F.when(F.size("_panes") == 1, value(F.col("_panes")[0])).otherwise(several)


def window_averages(
    readings: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
    with_count: bool = False,
) -> DataFrame:
    """Average gear, speed and rpm per car and event-time window (batch).

    Windows are epoch-aligned and half-open ``[start, start + size)``; with
    a ``slide`` each reading falls in ``size / slide`` windows, without one in
    exactly one (tumbling). A reading with a NULL event time falls in none;
    empty windows give no row; averages skip NULLs.

    Readings are first summed per car and pane, the longest span of which windows
    are made (a second, for the defaults), so about one row per car and
    second is shuffled, however often a car reports. Panes are then dealt by car
    and stretch of time, where they are combined into windows. So the hot car is spread over many tasks.
    """
    size_us = _duration_micros(size)
    slide_us = _duration_micros(slide) if slide else size_us
    fields = ("gear", "speed", "rpm")
    timed = readings.where(F.col("event_time").isNotNull()).withColumn("_micros", F.unix_micros("event_time"))
    sums = [*[F.sum(c).alias(c) for c in fields], *[F.count(c).alias(f"n_{c}") for c in fields]]
    counted = ["readings"] if with_count else []
    sums += [F.count(F.lit(1)).alias(c) for c in counted]

    if slide_us >= size_us:
        inside = timed.where(F.pmod("_micros", F.lit(slide_us)) < size_us)
        windows = inside.groupBy("car_id", _begin("_micros", slide_us).alias("_start")).agg(*sums)
    else:
        panes = timed.groupBy("car_id", _begin("_micros", gcd(size_us, slide_us)).alias("_pane")).agg(*sums)
        windows = windows_of_panes(panes, size_us, slide_us)
        columns = (*counted, *fields, *[f"n_{c}" for c in fields])
        windows = windows.select("car_id", "_start", *[pane_sum(windows, c).alias(c) for c in columns])
    return windows.select(
        "car_id",
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
        *counted,
        *[F.try_divide(c, f"n_{c}").alias(f"avg_{c}") for c in fields],
    )


def stream_window_averages(
    readings: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
) -> DataFrame:
    """The same windows for a stream, via ``F.window`` so the watermark can finalize them."""
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return (
        readings.select("car_id", "event_time", "gear", "speed", "rpm")
        .groupBy("car_id", window.alias("window"))
        .agg(*_averages())
        .select(
            "car_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *AVERAGE_FIELDS,
        )
    )


def sliding_averages(readings: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per-car averages over 10-second windows sliding by 1 second."""
    return window_averages(readings, size, slide)


def tumbling_averages(readings: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per-car reading count and averages over tumbling windows of ``size``."""
    return window_averages(readings, size, None, with_count=True)


def lagged_averages(
    windows: DataFrame,
    scope: str = "car",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Each window with the averages of the previous window.

    ``scope="car"``: the same car's previous existing window (NULL lags for a
    car's first window). ``scope="global"``: the window just before in one
    car-then-time order over all cars, as the legacy detector compared them.
    """
    return lag_values(windows, "car_id", "window_start", AVERAGE_FIELDS, LAG_FIELDS, scope, bucket_seconds)


def trailing_averages(
    readings: DataFrame,
    seconds: int = TRAILING_SECONDS,
    bucket_seconds: int = DEFAULT_TRAILING_BUCKET_SECONDS,
) -> DataFrame:
    """For each reading, averages of the same car's readings in ``[t - seconds, t]``.

    Both ends are inclusive at microsecond precision; rows with the same time
    and repeated rows are all in the frame. Readings with a NULL event time are
    left out.

    The range frame is evaluated per (car, time bucket) instead of per car, so
    the hot car is spread over many tasks. Readings within ``seconds`` of the
    end of a bucket are also copied into the next bucket as context rows: they
    take part in that bucket's frames but are not output there, which makes the
    result exact. The copy costs ``seconds / bucket_seconds`` extra rows.
    """
    if bucket_seconds < seconds:
        raise ValueError("bucket_seconds must be at least the frame length")
    frame = seconds * 1_000_000
    width = bucket_seconds * 1_000_000
    micros = F.unix_micros("event_time")
    home = F.floor(micros / F.lit(width))
    near_end = micros >= (home + 1) * F.lit(width) - F.lit(frame)
    spread = (
        readings.where(F.col("event_time").isNotNull())
        .select("event_id", "car_id", "event_time", "gear", "speed", "rpm", micros.alias("_micros"), home.alias("_home"))
        .withColumn(
            "_bucket",
            F.explode(F.when(near_end, F.array("_home", F.col("_home") + 1)).otherwise(F.array("_home"))),
        )
    )
    frame_spec = Window.partitionBy("car_id", "_bucket").orderBy("_micros").rangeBetween(-frame, 0)
    return (
        spread.select(
            "event_id",
            "car_id",
            "event_time",
            "gear",
            "speed",
            "rpm",
            (F.col("_bucket") == F.col("_home")).alias("_own"),
            *[F.avg(c).over(frame_spec).alias(f"avg_{c}") for c in ("gear", "speed", "rpm")],
        )
        .where("_own")
        .drop("_own")
    )
