"""Physical-plan checks: no Python in the hot path, pushdown, pruning, no single-task windows."""

from __future__ import annotations

from fleetpulse.operators import alerts as alert_ops
from fleetpulse.operators.enrich import enrich
from fleetpulse.operators.windows import lagged_averages, sliding_averages, trailing_averages
from fleetpulse.plans import inputs


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_default_paths(spark, sf001):
    inputs.start(spark)
    enriched = inputs.decoded_enriched(spark, sf001)
    plans = [
        executed_plan(alert_ops.threshold_alerts(enriched)),
        executed_plan(lagged_averages(sliding_averages(enriched), "car")),
        executed_plan(trailing_averages(enriched)),
        executed_plan(
            enrich(
                inputs.decoded_readings(spark, sf001),
                inputs.cars(spark, sf001),
                inputs.models(spark, sf001),
                inputs.colors(spark, sf001),
            )
        ),
    ]
    for plan in plans:
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_messages_are_parsed_once(spark, sf001):
    """However often filters and columns use the decoded fields."""
    inputs.start(spark)
    alerts = alert_ops.threshold_alerts(inputs.decoded_enriched(spark, sf001))
    plan = alerts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_windows_shuffle_sums_of_seconds(spark):
    """Twenty readings a second of one car are shuffled as one row."""
    readings = spark.sql("""SELECT timestamp_seconds(id div 20) AS event_time, 1L AS car_id, 1 AS gear, 2 AS speed, 3 AS rpm
                            FROM range(0, 20000, 1, 1)""")
    windows = sliding_averages(readings)
    assert windows.count() == 1009
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 4  # two, each shown in the initial and the final plan


def test_per_car_lag_has_no_single_partition_step(spark, sf001):
    inputs.start(spark)
    plan = executed_plan(lagged_averages(sliding_averages(inputs.decoded_enriched(spark, sf001)), "car"))
    assert "SinglePartition" not in plan
    # The boundary-row branch reuses the window shuffle instead of rescanning the topic.
    assert "ReusedExchange" in plan


def test_fleet_scan_prunes_columns_and_pushes_filters(spark, sf001):
    inputs.start(spark)
    df = enrich(
        inputs.decoded_readings(spark, sf001), inputs.cars(spark, sf001), inputs.models(spark, sf001), inputs.colors(spark, sf001)
    )
    plan = executed_plan(df)
    assert "PushedFilters: [IsNotNull(color_id), IsNotNull(car_model), IsNotNull(car_id)]" in plan
    message_scan = [line for line in plan.splitlines() if "sensor_messages" in line][0]
    assert "value:binary" in message_scan
    assert "key:binary" not in message_scan and "timestamp" not in message_scan.split("ReadSchema")[1]
    assert "BroadcastHashJoin" in plan


def test_hot_car_partition_is_split_when_the_fleet_is_shuffle_joined(spark, data_root):
    folder = f"{data_root}/sf0.1"
    inputs.start(spark)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = enrich(
            inputs.decoded_readings(spark, folder),
            inputs.cars(spark, folder),
            inputs.models(spark, folder),
            inputs.colors(spark, folder),
            max_broadcast_rows=10,  # force the shuffle join a large fleet would get
        )
        plan = executed_plan(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
