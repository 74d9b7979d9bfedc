"""Record layouts used across the library, each defined once."""

from __future__ import annotations

from pyspark.sql import types as T

# A sensor reading, as carried in the JSON value of a readings message.
READING_FIELDS = ("event_id", "event_time", "car_id", "speed", "rpm", "gear")
READING_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("car_id", T.LongType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("rpm", T.IntegerType()),
        T.StructField("gear", T.IntegerType()),
    ]
)

# A reading joined to its car, driver, model and color.
ENRICHED_FIELDS = READING_FIELDS + (
    "driver_id",
    "brand_name",
    "model_name",
    "color_name",
    "expected_gear",
)
ENRICHED_SCHEMA = T.StructType(
    list(READING_SCHEMA.fields)
    + [
        T.StructField("driver_id", T.LongType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("color_name", T.StringType()),
        T.StructField("expected_gear", T.IntegerType()),
    ]
)

# The columns of a topic message, as a Kafka source returns them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

CAR_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("car_brand", T.StringType()),
        T.StructField("car_model", T.StringType()),
    ]
)

CAR_COLORS_SCHEMA = T.StructType(
    [
        T.StructField("color_id", T.LongType()),
        T.StructField("color_name", T.StringType()),
    ]
)

CARS_SCHEMA = T.StructType(
    [
        T.StructField("car_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("car_model", T.LongType()),
        T.StructField("color_id", T.LongType()),
    ]
)

# Per-car sliding-window averages.
WINDOW_AVERAGE_FIELDS = ("car_id", "window_start", "window_end", "avg_gear", "avg_speed", "avg_rpm")
LAG_FIELDS = ("lag_avg_gear", "lag_avg_speed", "lag_avg_rpm")
AVERAGE_FIELDS = ("avg_gear", "avg_speed", "avg_rpm")

# Default topic names: raw readings, enriched readings, alerts, anomalies.
READINGS_TOPIC = "sensors-sample"
ENRICHED_TOPIC = "samples-enriched"
ALERT_TOPIC = "alert-data"
ANOMALY_TOPIC = "anomaly-alerts"
