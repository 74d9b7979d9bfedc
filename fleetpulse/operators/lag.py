"""Previous-row lookups ("lag") that never put one car, or everything, in one task.

A plain ``lag() OVER (PARTITION BY car_id ORDER BY window_start)`` sorts each
car's windows in a single task, so a hot car becomes one huge task; without a
partition (the legacy global order), every row goes to one task. Here the lag is
computed in two levels:

1. Rows are split into time buckets per car (``bucket_seconds``), and the lag
   is taken inside each (car, bucket) with a window function, which also marks
   each bucket's first and last row.
2. Only those boundary rows (at most two per bucket) go through a second lag,
   ordered by bucket then time: the row before a bucket's first row is the
   last row of the previous non-empty bucket of the same car
   (``scope="car"``), or of the previous (car, bucket) in one global
   car-then-time order (``scope="global"``).
3. The corrected first rows are put back with the other rows by a union; no
   join, and both branches read the same shuffle of step 1.

A bucket holds at most ``bucket_seconds`` rows of one car, and step 2 sees at
most two rows per bucket, so no task grows with the hot car's volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.plans.publish import materialize

# Default time bucket: one hour of windows per car and task group.
DEFAULT_BUCKET_SECONDS = 3600

_NULL_RANK = "_lag_null_rank"
_KEY = "_lag_key"
_BUCKET = "_lag_bucket"
_PREV_ORDER = "_lag_prev_order"
_LAST = "_lag_last"
_IS_LAST = "_lag_is_last"


def global_lag(
    df: DataFrame,
    order_cols: Sequence[str],
    value: Column,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row in the global order of ``order_cols``.

    ``order_cols`` must be non-NULL and unique together. The rows are range
    partitioned on the order and the lag is taken inside each range partition.
    The first row of a partition needs the last row of the previous non-empty
    partition: only the first and last row of each partition (at most two per
    partition, a table bounded by the partition count) are ordered in a single
    task to find it, and the corrected first rows are put back by a union.
    """
    order = [F.col(c) for c in order_cols]
    # Without a fixed count, AQE may merge neighbouring range partitions, which keeps their order.
    valued = df.withColumn("_gl_value", value)
    ranged = (valued.repartitionByRange(partitions, *order) if partitions else valued.repartitionByRange(*order)).withColumn(
        "_gl_pid", F.spark_partition_id()
    )
    in_part = Window.partitionBy("_gl_pid").orderBy(*order)
    local = (
        ranged.withColumn(out, F.lag("_gl_value").over(in_part))
        .withColumn("_gl_first", F.lag(order_cols[0]).over(in_part).isNull())
        .withColumn("_gl_last", F.lead(order_cols[0]).over(in_part).isNull())
    )
    # Range partitions come from a sample, so they are computed once and kept:
    # another sample would cut the rows elsewhere.
    local = materialize(local, "ranges")
    ends = local.where(F.col("_gl_first") | F.col("_gl_last"))
    # At most two rows per range partition: bounded by the partition count.
    fixed = ends.withColumn(out, F.lag("_gl_value").over(Window.orderBy("_gl_pid", *order)))
    result = local.where(~F.col("_gl_first")).unionByName(fixed.where(F.col("_gl_first")))
    return result.drop("_gl_value", "_gl_pid", "_gl_first", "_gl_last")


def lag_values(
    rows: DataFrame,
    key: str,
    order: str,
    values: Sequence[str],
    out_names: Sequence[str],
    scope: str = "car",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Attach the previous row's ``values`` (as ``out_names``) in ``(key, order)`` order.

    ``scope="car"``: the previous row with the same ``key`` (NULL keys are one
    group); a key's first row gets NULLs. ``scope="global"``: the previous row
    in the order of all rows by ``key`` (NULLs first) then ``order``, crossing
    from key to key; only the very first row gets NULLs. ``order`` is a
    non-NULL timestamp. "Previous" means the previous row that exists, however
    long the gap. With ``scope="car"``, rows tied on ``order`` may see each
    other in either order (so ties suit lags of ``order`` itself); with
    ``scope="global"`` ``order`` must be unique within a key.
    """
    if scope not in ("car", "global"):
        raise ValueError("scope must be 'car' or 'global'")
    keyed = (
        rows.withColumn(_NULL_RANK, F.when(F.col(key).isNull(), F.lit(0)).otherwise(F.lit(1)))
        .withColumn(_KEY, F.coalesce(F.col(key), F.lit(0).cast(rows.schema[key].dataType)))
        # Non-nullable keys: no inferred null filters, so both branches below
        # keep identical plans and share the window's shuffle.
        .withColumn(_BUCKET, F.coalesce(F.floor(F.unix_seconds(F.col(order)) / F.lit(bucket_seconds)), F.lit(0).cast("long")))
    )
    group = [_NULL_RANK, _KEY, _BUCKET]
    in_bucket = Window.partitionBy(*group).orderBy(order)
    local = keyed.withColumn(_PREV_ORDER, F.lag(order).over(in_bucket)).withColumn(
        _IS_LAST, F.lead(order).over(in_bucket).isNull()
    )
    for v, o in zip(values, out_names):
        local = local.withColumn(o, F.lag(v).over(in_bucket))

    if scope == "global":
        # The global order is computed from a table; keep these rows too instead of computing them twice.
        local = materialize(local, "lags")
    first = F.col(_PREV_ORDER).isNull()
    # Boundary rows: the first and last row of each (key, bucket), at most two per bucket.
    # Ordered by (bucket, order), the row before a bucket's first row is the last
    # row of the previous non-empty bucket.
    boundary = local.where(first | F.col(_IS_LAST))
    if scope == "car":
        # Within a tie, a bucket's first row sorts before its last row, so it
        # always sees the previous bucket.
        across = Window.partitionBy(_NULL_RANK, _KEY).orderBy(_BUCKET, order, F.col(_PREV_ORDER).isNotNull())
        fixed = boundary
        for v, o in zip(values, out_names):
            fixed = fixed.withColumn(o, F.lag(v).over(across))
    else:
        fixed = global_lag(boundary, [_NULL_RANK, _KEY, _BUCKET, order], F.struct(*[F.col(v) for v in values]), _LAST)
        for v, o in zip(values, out_names):
            fixed = fixed.withColumn(o, F.col(f"{_LAST}.{v}"))
        fixed = fixed.drop(_LAST)
    result = local.where(~first).unionByName(fixed.where(first))
    return result.drop(_NULL_RANK, _KEY, _BUCKET, _PREV_ORDER, _IS_LAST)
