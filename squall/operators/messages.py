"""Message-level operators: first arrivals, quarantine reasons, output validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall import schemas
from squall.functions.columns import risk_level, usable
from squall.operators import quality
from squall.operators.parsing import parse_document
from squall.operators.parsing import parse_readings as parse_reading_messages


def dedup_messages(messages: DataFrame) -> DataFrame:
    """First arrival of each distinct payload; null and empty payloads are dropped.

    Grouped by the raw bytes with a min over (kafka_ts, partition, offset),
    which combines map-side: a payload repeated many times shrinks before the
    shuffle instead of piling into one task.
    """
    value = F.col("value")
    first = F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("_first")
    return (
        messages.where(value.isNotNull() & (F.octet_length(value) > 0))
        .groupBy("value")
        .agg(first)
        .select("_first.kafka_partition", "_first.kafka_offset", "_first.kafka_ts", "value")
    )


def reading_problem(df: DataFrame) -> DataFrame:
    """Add `reason`: the first reason a parsed reading message is unusable, or null."""
    value = F.col("value")
    reason = (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("empty"))
        .when(F.col("is_corrupt"), F.lit("not_json"))
        .when(F.col("sensor_id").isNull(), F.lit("no_sensor"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(~usable(F.col("lat")) | ~usable(F.col("lon")), F.lit("no_location"))
        .when(quality.any_missing(), F.lit("bad_value"))
    )
    return df.withColumn("reason", reason)


_CHECKED_KEYS = ("sensor_id", "timestamp", "location", "temperature", "humidity", "wind_speed")


def split_reading_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined, passed): messages with a reason, and the others unchanged."""
    # Keep the raw bytes beside the parsed fields.
    staged = messages.withColumn("_raw", F.col("value"))
    parsed = reading_problem(parse_reading_messages(staged, keys=_CHECKED_KEYS).withColumnRenamed("_raw", "value"))
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "value", "reason"
    )
    good = parsed.where(F.col("reason").isNull()).select(*messages.columns)
    return bad, good


def enriched_problem(messages: DataFrame) -> DataFrame:
    """Add `reason`: the first output rule a classifier message breaks, or null.

    not_json, no_alert, bad_label (not one of the five labels), bad_risk (not
    the risk rule's level for its label), bad_confidence (null, NaN or outside
    0.2 to 1).
    """
    keys = ("alert", "predicted_event", "risk_level", "confidence")
    parsed = parse_document(messages, schemas.ENRICHED, keys=keys)
    event = F.col("predicted_event")
    conf = F.col("confidence")
    reason: Column = (
        F.when(F.col("is_corrupt"), F.lit("not_json"))
        .when(F.col("alert").isNull(), F.lit("no_alert"))
        .when(event.isNull() | ~event.isin(*schemas.LABELS), F.lit("bad_label"))
        .when(F.col("risk_level").isNull() | (F.col("risk_level") != risk_level(event)), F.lit("bad_risk"))
        .when(~usable(conf) | (conf < F.lit(0.2)) | (conf > F.lit(1.0)), F.lit("bad_confidence"))
    )
    return parsed.withColumn("reason", reason).drop(*keys, "is_corrupt")
