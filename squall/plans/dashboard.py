"""Dashboard queries over the stored predictions table.

Every panel starts from the *dashboard rows*: predictions whose risk level is
exactly HIGH, MEDIUM or LOW, whose confidence is at least 0.5 (never NaN) and
whose coordinates are usable.  The whole table is read; there is no fetch cap
except in `dashboard_fetch` and `top_alerts`, where the cap is the feature.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.functions.columns import interval_seconds, risk_level, usable
from squall.operators import filters, geo
from squall.operators import reports
from squall.operators.sequence import consecutive_pairs, seconds_between
from squall.schemas import DEFAULT_CITY_RADIUS, DEFAULT_MIN_CONFIDENCE, PREDICTION_COLUMNS, RISK_LEVELS
from squall.session import use_utc
from squall.sources.tables import read_table

# Dashboard rows, as SQL over a `predictions` view; shared by the oracles below.
DASHBOARD_ROWS_SQL = """
  SELECT * FROM predictions
  WHERE risk_level IN ('HIGH', 'MEDIUM', 'LOW')
    AND confidence >= 0.5 AND NOT isnan(confidence)
    AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
"""

# Dashboard rows tagged with every city whose ±0.6° box holds them.
CITY_ROWS_SQL = f"""
  SELECT d.*, c.city FROM ({DASHBOARD_ROWS_SQL}) d JOIN cities c
    ON d.lat BETWEEN c.lat - 0.6 AND c.lat + 0.6 AND d.lon BETWEEN c.lon - 0.6 AND c.lon + 0.6
"""


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "predictions")


def _dashboard(spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Rows that pass the dashboard's controls: chosen risk levels and the confidence threshold."""
    return filters.dashboard_rows(_predictions(spark, data_dir), levels, minimum)


def _city_rows(spark: SparkSession, data_dir: str, radius: float = DEFAULT_CITY_RADIUS, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    cities = read_table(spark, data_dir, "cities")
    return geo.assign_city(_dashboard(spark, data_dir, levels, minimum), cities, radius)


_count_level = reports.count_level


# -- filters --------------------------------------------------------------

def filter_risk(spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS) -> DataFrame:
    """Stored predictions whose risk level is exactly one of `levels`."""
    return filters.filter_risk(_predictions(spark, data_dir), levels)


FILTER_RISK_SQL = "SELECT * FROM predictions WHERE risk_level IN ('HIGH', 'MEDIUM', 'LOW')"


def filter_confidence(spark: SparkSession, data_dir: str, minimum: float = 0.5) -> DataFrame:
    """Stored predictions whose confidence reaches `minimum` (null and NaN never do)."""
    return filters.filter_confidence(_predictions(spark, data_dir), minimum)


FILTER_CONFIDENCE_SQL = "SELECT * FROM predictions WHERE confidence >= 0.5 AND NOT isnan(confidence)"


def drop_unlocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions with usable lat and lon."""
    return filters.drop_unlocated(_predictions(spark, data_dir))


DROP_UNLOCATED_SQL = (
    "SELECT * FROM predictions WHERE lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)"
)


def filter_city(
    spark: SparkSession, data_dir: str, city: str = "Belmora", radius: float = DEFAULT_CITY_RADIUS
) -> DataFrame:
    """Stored predictions inside one city's square box."""
    return filters.filter_city(
        _predictions(spark, data_dir), read_table(spark, data_dir, "cities"), city, radius
    )


FILTER_CITY_SQL = """
SELECT p.* FROM predictions p JOIN cities c ON c.city = 'Belmora'
 AND p.lat BETWEEN c.lat - 0.6 AND c.lat + 0.6 AND p.lon BETWEEN c.lon - 0.6 AND c.lon + 0.6
"""


def assign_city(spark: SparkSession, data_dir: str, radius: float = DEFAULT_CITY_RADIUS) -> DataFrame:
    """Every stored prediction tagged with each city whose box holds it."""
    return geo.assign_city(_predictions(spark, data_dir), read_table(spark, data_dir, "cities"), radius)


ASSIGN_CITY_SQL = """
SELECT p.*, c.city FROM predictions p JOIN cities c
  ON p.lat BETWEEN c.lat - 0.6 AND c.lat + 0.6 AND p.lon BETWEEN c.lon - 0.6 AND c.lon + 0.6
"""


# -- headline figures and distributions ----------------------------------

def dashboard_summary(spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Record count, HIGH and MEDIUM counts and mean confidence of the dashboard rows."""
    return reports.headline(_dashboard(spark, data_dir, levels, minimum))


DASHBOARD_SUMMARY_SQL = f"""
SELECT count(*) AS records, count(*) FILTER (WHERE risk_level = 'HIGH') AS high,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium, round(avg(confidence), 2) AS mean_confidence
FROM ({DASHBOARD_ROWS_SQL})
"""


def risk_distribution(spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Dashboard rows per risk level."""
    return reports.risk_distribution(_dashboard(spark, data_dir, levels, minimum))


RISK_DISTRIBUTION_SQL = f"SELECT risk_level, count(*) AS count FROM ({DASHBOARD_ROWS_SQL}) GROUP BY 1"


def event_distribution(spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Dashboard rows per non-null predicted event."""
    return reports.event_distribution(_dashboard(spark, data_dir, levels, minimum))


EVENT_DISTRIBUTION_SQL = f"""
SELECT predicted_event, count(*) AS count FROM ({DASHBOARD_ROWS_SQL})
WHERE predicted_event IS NOT NULL GROUP BY 1
"""


def city_risk_summary(spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Per city: dashboard alerts, HIGH and MEDIUM counts, mean confidence to 2 decimals."""
    return reports.headline(_city_rows(spark, data_dir, DEFAULT_CITY_RADIUS, levels, minimum), by=["city"])


CITY_RISK_SUMMARY_SQL = f"""
SELECT city, count(*) AS alerts, count(*) FILTER (WHERE risk_level = 'HIGH') AS high,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium, round(avg(confidence), 2) AS mean_confidence
FROM ({CITY_ROWS_SQL}) GROUP BY city
"""


def city_daily_risk(spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Per city and UTC day: dashboard alerts by level and mean confidence."""
    rows = _city_rows(spark, data_dir, DEFAULT_CITY_RADIUS, levels, minimum).where(F.col("event_time").isNotNull())
    return rows.groupBy("city", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        _count_level("HIGH").alias("high"),
        _count_level("MEDIUM").alias("medium"),
        _count_level("LOW").alias("low"),
        F.avg("confidence").alias("mean_confidence"),
    )


CITY_DAILY_RISK_SQL = f"""
SELECT city, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS alerts,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium,
       count(*) FILTER (WHERE risk_level = 'LOW') AS low, avg(confidence) AS mean_confidence
FROM ({CITY_ROWS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def distinct_locations(spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Distinct rounded 'lat, lon' labels among the dashboard rows."""
    return reports.distinct_locations(_dashboard(spark, data_dir, levels, minimum))


def location_risk_counts(spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Per rounded location label: dashboard alerts in total and per level."""
    return reports.location_risk_counts(_dashboard(spark, data_dir, levels, minimum))


def risk_heatmap(spark: SparkSession, data_dir: str, cell: float = 0.05, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Confidence-weighted alert density per lat/lon grid cell."""
    return reports.risk_heatmap(_dashboard(spark, data_dir, levels, minimum), cell)


RISK_HEATMAP_SQL = f"""
SELECT CAST(floor(lat / 0.05) AS BIGINT) AS lat_cell, CAST(floor(lon / 0.05) AS BIGINT) AS lon_cell,
       count(*) AS alerts, sum(confidence) AS weight, count(*) FILTER (WHERE risk_level = 'HIGH') AS high
FROM ({DASHBOARD_ROWS_SQL}) GROUP BY 1, 2
"""


def confidence_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of stored confidences in tenths, per risk level as stored."""
    c = F.col("confidence")
    rows = _predictions(spark, data_dir).where(usable(c) & (c >= 0.0) & (c <= 1.0))
    bucket = F.least(F.floor(c * F.lit(10.0)), F.lit(9)).cast("int")
    return rows.groupBy(bucket.alias("bucket"), F.col("risk_level")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


CONFIDENCE_DISTRIBUTION_SQL = """
SELECT CAST(least(floor(confidence * 10), 9) AS INTEGER) AS bucket, risk_level, count(*) AS row_count
FROM predictions WHERE confidence IS NOT NULL AND NOT isnan(confidence) AND confidence BETWEEN 0 AND 1
GROUP BY 1, 2
"""


# -- one row per group -----------------------------------------------------

def city_top_alert(spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Per city, its most confident dashboard alert (ties: earliest, then smallest id)."""
    return reports.city_top_alert(_city_rows(spark, data_dir, DEFAULT_CITY_RADIUS, levels, minimum))


CITY_TOP_ALERT_SQL = f"""
SELECT city, sensor_id_hash, event_time, risk_level, alert, confidence FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY confidence DESC, event_time ASC NULLS LAST,
                               sensor_id_hash ASC NULLS LAST) AS rn
  FROM ({CITY_ROWS_SQL})) WHERE rn = 1
"""


def risk_banner(df: DataFrame) -> DataFrame:
    """Add `severity` and `message` for rows with risk_level, alert and confidence."""
    return reports.risk_banner(df)


def city_risk_banner(spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Per city, a severity and banner message from its most confident dashboard alert."""
    return risk_banner(city_top_alert(spark, data_dir, levels, minimum)).select("city", "severity", "message")


def location_first_alert(spark: SparkSession, data_dir: str, label: str | None = None, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Per rounded location label, its earliest dashboard alert (optionally one label only)."""
    return reports.location_first_alert(_dashboard(spark, data_dir, levels, minimum), label)


# -- ordered fetches -------------------------------------------------------

def dashboard_fetch(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The n newest stored predictions (latest event time first, nulls last)."""
    return reports.fetch_records(_predictions(spark, data_dir), n)


def top_alerts(spark: SparkSession, data_dir: str, k: int = 20, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """The k most confident dashboard alerts, ranked from 1."""
    return reports.top_alerts(_dashboard(spark, data_dir, levels, minimum), k)


# -- trends ----------------------------------------------------------------

def _bucketed(spark: SparkSession, data_dir: str, bucket: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    rows = _dashboard(spark, data_dir, levels, minimum).where(F.col("event_time").isNotNull())
    return rows.withColumn("bucket_start", F.window("event_time", bucket).start)


def temperature_trend(spark: SparkSession, data_dir: str, bucket: str = "1 hour", levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Mean temperature of the dashboard rows per event-time bucket."""
    return reports.temperature_trend(_dashboard(spark, data_dir, levels, minimum), bucket)


def confidence_trend(spark: SparkSession, data_dir: str, bucket: str = "1 hour", levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Mean, min and max confidence of the dashboard rows per event-time bucket."""
    return reports.confidence_trend(_dashboard(spark, data_dir, levels, minimum), bucket)


CONFIDENCE_TREND_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS bucket_start, count(*) AS row_count,
       avg(confidence) AS mean_confidence, min(confidence) AS min_confidence, max(confidence) AS max_confidence
FROM ({DASHBOARD_ROWS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1
"""


def alert_volume_trend(spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Dashboard alerts per UTC hour and risk level."""
    rows = _bucketed(spark, data_dir, "1 hour", levels, minimum).withColumnRenamed("bucket_start", "hour_start")
    return rows.groupBy("hour_start", "risk_level").agg(F.count(F.lit(1)).alias("alerts"))


ALERT_VOLUME_TREND_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, risk_level, count(*) AS alerts
FROM ({DASHBOARD_ROWS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def high_risk_windows(spark: SparkSession, data_dir: str, min_alerts: int = 3, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Five-minute windows in which a city got at least `min_alerts` HIGH dashboard alerts."""
    rows = _city_rows(spark, data_dir, DEFAULT_CITY_RADIUS, levels, minimum).where(
        (F.col("risk_level") == "HIGH") & F.col("event_time").isNotNull()
    )
    return (
        rows.groupBy("city", F.window("event_time", "5 minutes").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("high"),
            F.count_distinct("sensor_id_hash").alias("sensors"),
            F.max("confidence").alias("max_confidence"),
        )
        .where(F.col("high") >= F.lit(min_alerts))
    )


HIGH_RISK_WINDOWS_SQL = f"""
SELECT city, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS high,
       count(DISTINCT sensor_id_hash) AS sensors, max(confidence) AS max_confidence
FROM ({CITY_ROWS_SQL}) WHERE risk_level = 'HIGH' AND event_time IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 3
"""


# -- per sensor and per text ---------------------------------------------

def sensor_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pseudonymized sensor: stored alerts, HIGH and MEDIUM counts, last alert, top confidence."""
    c = F.col("confidence")
    return (
        _predictions(spark, data_dir)
        .where(F.col("sensor_id_hash").isNotNull())
        .groupBy("sensor_id_hash")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            _count_level("HIGH").alias("high"),
            _count_level("MEDIUM").alias("medium"),
            F.max("event_time").alias("last_alert"),
            F.max(F.when(~F.isnan(c), c)).alias("max_confidence"),
        )
    )


SENSOR_ALERT_SUMMARY_SQL = """
SELECT sensor_id_hash, count(*) AS alerts, count(*) FILTER (WHERE risk_level = 'HIGH') AS high,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium, max(event_time) AS last_alert,
       max(confidence) FILTER (WHERE NOT isnan(confidence)) AS max_confidence
FROM predictions WHERE sensor_id_hash IS NOT NULL GROUP BY 1
"""


def alert_phrase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each alert text occurs, ignoring case and outer white space."""
    phrase = F.lower(F.regexp_replace(F.col("alert"), r"(?U)^\s+|\s+$", ""))
    rows = (
        _predictions(spark, data_dir)
        .where(F.col("alert").isNotNull())
        .withColumn("phrase", phrase)
        .where(F.length("phrase") > 0)
    )
    return rows.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("sensor_id_hash").alias("sensors"),
        _count_level("HIGH").alias("high"),
    )


def dedup_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions with repeated rows removed (null equals null, NaN equals NaN).

    A hash aggregate on all eleven columns; it combines map-side, so a row
    repeated a million times is reduced before the shuffle.
    """
    return _predictions(spark, data_dir).select(*PREDICTION_COLUMNS).dropDuplicates()


# -- further reports ---------------------------------------------------------

def sensor_alert_bursts(spark: SparkSession, data_dir: str, min_alerts: int = 3, size: str = "5 minutes") -> DataFrame:
    """Sensors that raised at least `min_alerts` stored alerts within one event-time window.

    A device (or a shared default id) flooding the alert feed shows up here
    before it skews the per-city figures.  Per (sensor_id_hash, window_start):
    alerts, high (HIGH rows) and max_confidence (NaN ignored).  Rows without
    a sensor id or event time are skipped.
    """
    c = F.col("confidence")
    rows = _predictions(spark, data_dir).where(F.col("sensor_id_hash").isNotNull() & F.col("event_time").isNotNull())
    return (
        rows.groupBy("sensor_id_hash", F.window("event_time", size).start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            _count_level("HIGH").alias("high"),
            F.max(F.when(~F.isnan(c), c)).alias("max_confidence"),
        )
        .where(F.col("alerts") >= F.lit(min_alerts))
    )


SENSOR_ALERT_BURSTS_SQL = """
SELECT sensor_id_hash, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS alerts,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high,
       max(confidence) FILTER (WHERE NOT isnan(confidence)) AS max_confidence
FROM predictions WHERE sensor_id_hash IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def label_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, each predicted event's row count and share of the day's labelled rows.

    A shift in these shares from one day to the next flags classifier drift
    (or a change in the weather).  Rows without an event time or label are
    skipped; the share's denominator is the day's rows with a label.
    """
    rows = _predictions(spark, data_dir).where(
        F.col("event_time").isNotNull() & F.col("predicted_event").isNotNull()
    )
    counts = rows.groupBy(F.to_date("event_time").alias("day"), "predicted_event").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    # At most (days x labels) rows, so the per-day total is a small window.
    day_total = F.sum("row_count").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("row_count") / day_total)


LABEL_DRIFT_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, predicted_event, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(timezone('UTC', event_time) AS DATE)) AS share
FROM predictions WHERE event_time IS NOT NULL AND predicted_event IS NOT NULL
GROUP BY 1, 2
"""


def city_risk_escalations(
    spark: SparkSession, data_dir: str, min_rise: float = 0.3, min_high: int = 2
, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """City-hours where the share of HIGH dashboard alerts jumps, as escalation triggers.

    Per city and UTC hour with dashboard rows: alerts, high, high_share
    (high / alerts) and previous_share, the same city's share in the hour
    just before (0 when that hour had no rows).  A row is kept when
    high_share - previous_share >= min_rise and high >= min_high.  The
    hour-over-hour step is a window over the per-(city, hour) table, at most
    one row per hour per city.
    """
    rows = _city_rows(spark, data_dir, DEFAULT_CITY_RADIUS, levels, minimum).where(F.col("event_time").isNotNull())
    hourly = rows.groupBy("city", F.window("event_time", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("alerts"), _count_level("HIGH").alias("high")
    )
    hourly = hourly.withColumn("high_share", F.col("high") / F.col("alerts"))
    by_hour = Window.partitionBy("city").orderBy("hour_start")
    prev_hour = F.lag("hour_start").over(by_hour)
    prev_share = F.lag("high_share").over(by_hour)
    adjacent = prev_hour == F.col("hour_start") - F.expr("INTERVAL 1 HOUR")
    flagged = hourly.withColumn("previous_share", F.when(adjacent, prev_share).otherwise(F.lit(0.0)))
    return flagged.where(
        (F.col("high_share") - F.col("previous_share") >= F.lit(min_rise)) & (F.col("high") >= F.lit(min_high))
    ).select("city", "hour_start", "alerts", "high", "high_share", "previous_share")


CITY_RISK_ESCALATIONS_SQL = f"""
WITH hourly AS (
  SELECT city, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, count(*) AS alerts,
         count(*) FILTER (WHERE risk_level = 'HIGH') AS high
  FROM ({CITY_ROWS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2),
shares AS (
  SELECT *, high / alerts AS high_share,
         lag(hour_start) OVER (PARTITION BY city ORDER BY hour_start) AS prev_hour,
         lag(high / alerts) OVER (PARTITION BY city ORDER BY hour_start) AS prev_share
  FROM hourly)
SELECT city, hour_start, alerts, high, high_share,
       CASE WHEN prev_hour = hour_start - INTERVAL 1 HOUR THEN prev_share ELSE 0.0 END AS previous_share
FROM shares
WHERE high_share - (CASE WHEN prev_hour = hour_start - INTERVAL 1 HOUR THEN prev_share ELSE 0.0 END) >= 0.3
  AND high >= 2
"""


def repeated_sensor_alerts(spark: SparkSession, data_dir: str, within: str = "30 minutes") -> DataFrame:
    """Alerts a sensor sent again, same text, within `within` of its previous copy.

    Tells re-sent alerts from new ones before they inflate the dashboard
    counts.  Stored rows with a sensor id, alert text (compared exactly) and
    event time are put in time order per (sensor, text); each row whose
    previous copy lies at most `within` earlier is a repeat.  Columns:
    sensor_id_hash, alert, previous_time, event_time, gap_seconds.  Built on
    the time-sliced consecutive pairs, so one chatty sensor does not sit in a
    single task.
    """
    rows = _predictions(spark, data_dir).where(
        F.col("sensor_id_hash").isNotNull() & F.col("alert").isNotNull() & F.col("event_time").isNotNull()
    )
    slim = rows.select("sensor_id_hash", "alert", "event_time")
    pairs = consecutive_pairs(slim, ["sensor_id_hash", "alert"], "event_time")
    gap = seconds_between(F.col("_prev"), F.col("event_time"))
    return (
        pairs.where(F.col("_prev").isNotNull())
        .select(
            "sensor_id_hash", "alert", F.col("_prev").alias("previous_time"), "event_time", gap.alias("gap_seconds")
        )
        .where(F.col("gap_seconds") <= F.lit(interval_seconds(within)))
    )


REPEATED_SENSOR_ALERTS_SQL = """
SELECT sensor_id_hash, alert, previous_time, event_time,
       (epoch_us(event_time) - epoch_us(previous_time)) / 1e6 AS gap_seconds
FROM (
  SELECT sensor_id_hash, alert, event_time,
         lag(event_time) OVER (PARTITION BY sensor_id_hash, alert ORDER BY event_time) AS previous_time
  FROM predictions
  WHERE sensor_id_hash IS NOT NULL AND alert IS NOT NULL AND event_time IS NOT NULL)
WHERE previous_time IS NOT NULL AND (epoch_us(event_time) - epoch_us(previous_time)) / 1e6 <= 1800
"""


def risk_rule_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC day, how often the stored risk level disagrees with the risk rule.

    A quality measure of the predictions table: stored rows with an event
    time and a predicted event, inside a city's box (usable coordinates,
    every city whose box holds them), count as rows; a row is mismatched
    when its risk_level is null or differs from the rule's level for its
    predicted event (HIGH for cyclone, flood, storm; MEDIUM for heatwave;
    LOW otherwise).  Columns: city, day, rows, mismatched, share.
    """
    rows = _predictions(spark, data_dir).where(
        F.col("event_time").isNotNull() & F.col("predicted_event").isNotNull()
    )
    located = geo.assign_city(rows, read_table(spark, data_dir, "cities"), DEFAULT_CITY_RADIUS)
    expected = risk_level(F.col("predicted_event"))
    wrong = F.col("risk_level").isNull() | (F.col("risk_level") != expected)
    return (
        located.groupBy("city", F.to_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(wrong).alias("mismatched"))
        .withColumn("share", F.col("mismatched") / F.col("rows"))
    )


RISK_RULE_MISMATCH_RATE_SQL = """
SELECT city, day, count(*) AS rows, count(*) FILTER (WHERE wrong) AS mismatched,
       count(*) FILTER (WHERE wrong) / count(*) AS share
FROM (
  SELECT c.city, CAST(timezone('UTC', p.event_time) AS DATE) AS day,
         p.risk_level IS NULL OR p.risk_level <> CASE
           WHEN p.predicted_event IN ('cyclone', 'flood', 'storm') THEN 'HIGH'
           WHEN p.predicted_event = 'heatwave' THEN 'MEDIUM'
           ELSE 'LOW' END AS wrong
  FROM predictions p JOIN cities c
    ON p.lat BETWEEN c.lat - 0.6 AND c.lat + 0.6 AND p.lon BETWEEN c.lon - 0.6 AND c.lon + 0.6
  WHERE p.event_time IS NOT NULL AND p.predicted_event IS NOT NULL
    AND NOT isnan(p.lat) AND NOT isnan(p.lon))
GROUP BY 1, 2
"""
