"""Dashboard totals kept up to date by a stream, so that the dashboard reads a few rows instead of all alerts.

Spark keeps one running aggregate per panel and item; a micro-batch adds its
new messages only.  After every batch the totals are written as one small
file, which appears whole or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.operators.filters import dashboard_rows
from squall.operators.parsing import parse_enriched
from squall.operators.reports import count_level
from squall.schemas import DEFAULT_MIN_CONFIDENCE, RISK_LEVELS

TOTALS = "panel string, item string, alerts bigint, high bigint, medium bigint, mean_confidence double"


def dashboard_totals(enriched: DataFrame, levels=RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Classifier messages -> alerts, high, medium and mean confidence: in total, per risk level and per predicted event."""
    rows = dashboard_rows(parse_enriched(enriched, keys=("location", "predicted_event", "risk_level", "confidence")), levels, minimum)
    panels = [F.struct(F.lit(panel).alias("panel"), item.alias("item")) for panel, item in
              (("total", F.lit("all")), ("risk", F.col("risk_level")), ("event", F.col("predicted_event")))]
    items = rows.select("risk_level", "confidence", F.inline(F.array(*panels))).where("item IS NOT NULL")
    return items.groupBy("panel", "item").agg(
        F.count("*").alias("alerts"), count_level("HIGH").alias("high"), count_level("MEDIUM").alias("medium"), F.avg("confidence").alias("mean_confidence"))


def start_dashboard_totals(
    enriched: DataFrame, path: str, checkpoint: str, levels=RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE, trigger: dict | None = None
) -> StreamingQuery:
    """Write the totals after each micro-batch to `path`, one folder per batch; a batch that runs again after a failure adds a copy."""
    def publish(totals: DataFrame, batch: int) -> None:
        totals.coalesce(1).write.parquet(f"{path}/batch={batch}/run={uuid.uuid4().hex}")

    writer = dashboard_totals(enriched, levels, minimum).writeStream.outputMode("complete").foreachBatch(publish)
    writer = writer.option("checkpointLocation", checkpoint).queryName("dashboard_totals")
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals after the newest finished batch."""
    kept = spark.read.schema(f"{TOTALS}, batch bigint, run string").parquet(path).withColumn("version", F.struct("batch", "run"))
    return kept.join(kept.agg(F.max("version").alias("version")), "version").drop("version", "batch", "run")
