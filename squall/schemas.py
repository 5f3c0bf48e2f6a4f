"""Record schemas and the fixed vocabularies of the alert classifier."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType(
    [T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
)

# A raw sensor reading as the producer sends it.
READING = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", LOCATION),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("alert", T.StringType()),
    ]
)

# An alert message: a reading whose sensor id has been replaced by its hash.
ALERT = T.StructType(
    [
        T.StructField("sensor_id_hash", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", LOCATION),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("alert", T.StringType()),
    ]
)

# An alert message after classification.
ENRICHED = T.StructType(
    ALERT.fields
    + [
        T.StructField("predicted_event", T.StringType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
    ]
)

# The stored predictions table, one row per classified alert.
PREDICTION_COLUMNS = [
    "sensor_id_hash",
    "event_time",
    "temperature",
    "humidity",
    "wind_speed",
    "alert",
    "predicted_event",
    "risk_level",
    "confidence",
    "lat",
    "lon",
]
PREDICTION = T.StructType(
    [
        T.StructField("sensor_id_hash", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("alert", T.StringType()),
        T.StructField("predicted_event", T.StringType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

# A message on a topic, as a stream source delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CITY = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("base_temp", T.DoubleType()),
    ]
)

# Candidate labels of the alert classifier, in their candidate order.
LABELS = ("heatwave", "cyclone", "flood", "storm", "normal weather")

# Risk rule: these events are HIGH risk, these MEDIUM, anything else LOW.
HIGH_RISK_EVENTS = ("cyclone", "flood", "storm")
MEDIUM_RISK_EVENTS = ("heatwave",)
RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")

# Dashboard defaults: all levels, confidence threshold, city box half-width.
DEFAULT_MIN_CONFIDENCE = 0.5
DEFAULT_CITY_RADIUS = 0.6

# A batch classification request: a list of texts.
REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("alerts", T.ArrayType(T.StringType())),
    ]
)

# A row of the label-cue lexicon: one cue (or none) of one label.
LABEL_CUE = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("label_pos", T.IntegerType()),
        T.StructField("prior", T.DoubleType()),
        T.StructField("cue", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

# Declared schemas of the stored tables, so reads never infer them.
TABLES = {
    "reading_messages": MESSAGE,
    "alert_messages": MESSAGE,
    "enriched_messages": MESSAGE,
    "predictions": PREDICTION,
    "cities": CITY,
    "label_cues": LABEL_CUE,
    "analyze_requests": REQUEST,
}
