"""Report operators of the dashboard: counts, distributions, picks, trends, banners.

Each takes a DataFrame of prediction rows (usually the dashboard rows, see
`squall.operators.filters.dashboard_rows`) and returns a DataFrame, so the
same operator serves the whole table, one city, or a streaming frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.columns import format_double
from squall.operators import geo
from squall.operators.ranking import first_per_group, nulls_last, top_k
from squall.schemas import PREDICTION_COLUMNS


def count_level(level: str) -> Column:
    """Aggregate: rows whose risk_level is exactly `level`."""
    return F.count_if(F.col("risk_level") == F.lit(level))


def record_count(df: DataFrame) -> DataFrame:
    """One row: `records`, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("records"))


def risk_counts(df: DataFrame) -> DataFrame:
    """One row: `high` and `medium`, the HIGH and MEDIUM rows, in one pass."""
    return df.agg(count_level("HIGH").alias("high"), count_level("MEDIUM").alias("medium"))


def mean_confidence(df: DataFrame, digits: int | None = 2) -> DataFrame:
    """One row: `mean_confidence`, rounded to `digits` (None keeps it whole); null without rows."""
    mean = F.avg("confidence")
    return df.agg((F.round(mean, digits) if digits is not None else mean).alias("mean_confidence"))


def headline(df: DataFrame, by: list[str] | None = None, digits: int | None = 2) -> DataFrame:
    """records (or alerts when grouped), high, medium and mean_confidence, optionally per group."""
    mean = F.avg("confidence")
    aggs = [
        F.count(F.lit(1)).alias("alerts" if by else "records"),
        count_level("HIGH").alias("high"),
        count_level("MEDIUM").alias("medium"),
        (F.round(mean, digits) if digits is not None else mean).alias("mean_confidence"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def risk_distribution(df: DataFrame) -> DataFrame:
    """Rows per risk level present (`risk_level`, `count`); null levels give no row."""
    return df.where(F.col("risk_level").isNotNull()).groupBy("risk_level").agg(F.count(F.lit(1)).alias("count"))


def event_distribution(df: DataFrame) -> DataFrame:
    """Rows per predicted event present (`predicted_event`, `count`); null events give no row."""
    return (
        df.where(F.col("predicted_event").isNotNull())
        .groupBy("predicted_event")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def distinct_locations(df: DataFrame) -> DataFrame:
    """The distinct rounded 'lat, lon' labels (`location`)."""
    return geo.with_location_label(df).select("location").distinct()


def location_risk_counts(df: DataFrame) -> DataFrame:
    """Per rounded location label: alerts in total and per level."""
    return (
        geo.with_location_label(df)
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            count_level("HIGH").alias("high"),
            count_level("MEDIUM").alias("medium"),
            count_level("LOW").alias("low"),
        )
    )


def risk_heatmap(df: DataFrame, cell: float = 0.05) -> DataFrame:
    """Per grid cell (floor(lat/cell), floor(lon/cell)): alerts, confidence sum, HIGH count."""
    return (
        geo.grid_cell(df, cell)
        .groupBy("lat_cell", "lon_cell")
        .agg(F.count(F.lit(1)).alias("alerts"), F.sum("confidence").alias("weight"), count_level("HIGH").alias("high"))
    )


def records_per_minute(df: DataFrame, time: str = "event_time") -> DataFrame:
    """Rows per event-time minute (`minute_start`, `records`); rows without a time are skipped."""
    return (
        df.where(F.col(time).isNotNull())
        .groupBy(F.window(time, "1 minute").start.alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def city_top_alert(city_rows: DataFrame) -> DataFrame:
    """Per city, its most confident row (ties: earliest event time, then smallest id).

    The most confident alert need not be the most severe.
    """
    order = [-F.col("confidence"), *nulls_last(F.col("event_time")), *nulls_last(F.col("sensor_id_hash"))]
    return first_per_group(
        city_rows, ["city"], order, ["sensor_id_hash", "event_time", "risk_level", "alert", "confidence"]
    )


def location_first_alert(df: DataFrame, label: str | None = None) -> DataFrame:
    """Per rounded location label (or only `label`), its earliest row (ties: smallest id)."""
    rows = geo.with_location_label(df)
    if label is not None:
        rows = rows.where(F.col("location") == F.lit(label))
    order = [*nulls_last(F.col("event_time")), *nulls_last(F.col("sensor_id_hash"))]
    return first_per_group(
        rows, ["location"], order, ["event_time", "sensor_id_hash", "risk_level", "alert", "confidence"]
    )


def fetch_records(df: DataFrame, n: int = 1000) -> DataFrame:
    """The n newest rows: event time descending (nulls last), then id ascending."""
    order = [F.col("event_time").desc_nulls_last(), F.col("sensor_id_hash").asc_nulls_last()]
    return df.orderBy(*order).limit(n).select(*PREDICTION_COLUMNS)


def top_alerts(df: DataFrame, k: int = 20) -> DataFrame:
    """The k most confident rows ranked from 1 (ties: earliest, then smallest id)."""
    order = [
        F.col("confidence").desc(),
        F.col("event_time").asc_nulls_last(),
        F.col("sensor_id_hash").asc_nulls_last(),
    ]
    return top_k(df, k, order).select(
        "rank", "sensor_id_hash", "event_time", "alert", "predicted_event", "risk_level", "confidence", "lat", "lon"
    )


def _buckets(df: DataFrame, bucket: str) -> DataFrame:
    rows = df.where(F.col("event_time").isNotNull())
    return rows.withColumn("bucket_start", F.window("event_time", bucket).start)


def temperature_trend(df: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Per event-time bucket (aligned to the epoch): rows and mean temperature."""
    return _buckets(df, bucket).groupBy("bucket_start").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg("temperature").alias("mean_temperature")
    )


def confidence_trend(df: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Per event-time bucket: rows and mean, min and max confidence."""
    return _buckets(df, bucket).groupBy("bucket_start").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("confidence").alias("mean_confidence"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
    )


# Banner severity and heading per risk level; any other level reads as LOW.
BANNER = {
    "HIGH": ("error", "🚨 HIGH RISK"),
    "MEDIUM": ("warning", "⚠ MEDIUM RISK"),
    "LOW": ("success", "✅ LOW RISK"),
}


def risk_banner(df: DataFrame) -> DataFrame:
    """Add `severity` and `message` (heading, alert text, confidence) for each row."""
    level = F.col("risk_level")

    def pick(index: int) -> Column:
        return (
            F.when(level == "HIGH", F.lit(BANNER["HIGH"][index]))
            .when(level == "MEDIUM", F.lit(BANNER["MEDIUM"][index]))
            .otherwise(F.lit(BANNER["LOW"][index]))
        )

    message = F.concat(
        pick(1),
        F.lit("\n\n"),
        F.coalesce(F.col("alert"), F.lit("")),
        F.lit("\n\nConfidence: "),
        format_double(F.col("confidence")),
    )
    return df.withColumn("severity", pick(0)).withColumn("message", message)
