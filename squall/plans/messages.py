"""Queries over the alert and classifier-output topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import schemas
from squall.functions.columns import event_time_from_text
from squall.operators.messages import dedup_messages, enriched_problem
from squall.operators.parsing import parse_document
from squall.operators.sequence import seconds_between
from squall.session import run_folder, use_utc
from squall.sources.tables import append_run, read_table


def dedup_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert messages with replays removed, keeping the first arrival of each payload."""
    use_utc(spark)
    return dedup_messages(read_table(spark, data_dir, "alert_messages"))


def invalid_enriched_messages(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Classifier output messages that break the output rules, with the first broken rule.

    The invalid messages are added with their payload to a quarantine Parquet
    table (`quarantine` or a fresh folder under the work root), each run in a
    `run=...` partition of its own; only this run's are returned.
    """
    use_utc(spark)
    checked = enriched_problem(read_table(spark, data_dir, "enriched_messages"))
    bad = checked.where(F.col("reason").isNotNull()).select("kafka_partition", "kafka_offset", "value", "reason")
    stored = append_run(bad, quarantine or run_folder(spark, "quarantine-enriched"))
    return stored.select("kafka_partition", "kafka_offset", "reason")


def enrichment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of event time, how long readings took to come out of the classifier.

    Latency is the enriched message's broker arrival minus the reading's
    event time, in seconds: the whole path from sensor through alert routing
    and classification.  Messages without a readable event time are
    skipped.  Per hour: messages, mean, max and approximate 95th-percentile
    latency.
    """
    use_utc(spark)
    parsed = parse_document(read_table(spark, data_dir, "enriched_messages"), schemas.ENRICHED, keys=("timestamp",))
    timed = parsed.withColumn("event_time", event_time_from_text(F.col("timestamp"))).where(
        F.col("event_time").isNotNull()
    )
    latency = seconds_between(F.col("event_time"), F.col("kafka_ts"))
    return (
        timed.withColumn("latency", latency)
        .groupBy(F.window("event_time", "1 hour").start.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.avg("latency").alias("mean_latency_seconds"),
            F.max("latency").alias("max_latency_seconds"),
            F.percentile_approx("latency", 0.95, 10_000).alias("p95_latency_seconds"),
        )
    )
