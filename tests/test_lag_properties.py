"""Property test: the bucketed two-level lag equals a single-window lag on any input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.operators.lag import lag_values

from helpers import at

# (car or None, second, value or None); seconds are unique per car after deduplication.
rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 400), st.one_of(st.none(), st.floats(-1e6, 1e6))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bucket=st.integers(1, 90), scope=st.sampled_from(["car", "global"]))
def test_bucketed_lag_matches_plain_lag(spark, rows, bucket, scope):
    unique = {(car, second): value for car, second, value in rows}
    df = spark.createDataFrame([(c, at(s), v) for (c, s), v in unique.items()], "car_id long, t timestamp, v double")
    got = lag_values(df, "car_id", "t", ["v"], ["lag_v"], scope, bucket_seconds=bucket)
    spec = (
        Window.partitionBy("car_id").orderBy("t")
        if scope == "car"
        else Window.orderBy(F.col("car_id").asc_nulls_first(), "t")
    )
    want = df.withColumn("lag_v", F.lag("v").over(spec))
    assert sorted(map(tuple, got.select("car_id", "t", "lag_v").collect()), key=str) == sorted(
        map(tuple, want.select("car_id", "t", "lag_v").collect()), key=str
    )
