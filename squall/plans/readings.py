"""Queries over the raw reading messages: parsing, volume, weather, sensor health.

Every query decodes the payloads with one rule (see
`squall.operators.parsing`): UTF-8 JSON objects, wrong-typed values null,
unreadable payloads all-null; `event_time` is the ISO-8601 UTC timestamp
text.  Each query decodes only the payload keys it uses.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.functions.columns import interval_seconds, pseudonym, round2, usable
from squall.operators import geo, quality, reports, windows
from squall.operators.nearest import nearest_places
from squall.operators.messages import dedup_messages, split_reading_messages
from squall.operators.parsing import parse_readings as parse_reading_messages
from squall.operators.ranking import top_k
from squall.operators.sequence import (
    greatest_shift,
    consecutive_gaps,
    consecutive_pairs,
    long_gaps,
    longest_gap,
    running_max_before,
    seconds_between,
)
from squall.schemas import DEFAULT_CITY_RADIUS
from squall.session import run_folder, use_utc
from squall.sources.tables import append_run, read_table
from squall.sources.topics import publish_messages


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "reading_messages")


def _readings(spark: SparkSession, data_dir: str, keys=None) -> DataFrame:
    """Parsed reading messages; only `keys` of the payload are decoded."""
    return parse_reading_messages(_messages(spark, data_dir), keys=keys)


def _hashed(spark: SparkSession, data_dir: str, keys=("sensor_id", "timestamp")) -> DataFrame:
    """Readings with a sensor id, keyed by its pseudonym."""
    rows = _readings(spark, data_dir, keys).where(F.col("sensor_id").isNotNull())
    return rows.withColumn("sensor_id_hash", pseudonym(F.col("sensor_id")))


def _timed(spark: SparkSession, data_dir: str, keys=("timestamp",)) -> DataFrame:
    return _readings(spark, data_dir, keys).where(F.col("event_time").isNotNull())


def _in_cities(df: DataFrame, spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return geo.assign_city(df, read_table(spark, data_dir, "cities"), DEFAULT_CITY_RADIUS, extra)


def _mean_usable(name: str):
    c = F.col(name)
    return F.avg(F.when(usable(c), c))


def _min_usable(name: str):
    c = F.col(name)
    return F.min(F.when(usable(c), c))


def _max_usable(name: str):
    c = F.col(name)
    return F.max(F.when(usable(c), c))


# -- parsing and quarantine ------------------------------------------------

def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading message as a typed reading, with an `is_corrupt` flag."""
    return _readings(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "sensor_id", "timestamp", "event_time",
        "lat", "lon", "temperature", "humidity", "wind_speed", "alert", "is_corrupt",
    )


def bad_reading_messages(
    spark: SparkSession, data_dir: str, quarantine: str | None = None, passed: str | None = None
) -> DataFrame:
    """Quarantine reading messages that cannot yield a usable reading.

    The quarantined rows (partition, offset, raw bytes, first reason) are
    added to their own Parquet table - `quarantine`, or a fresh folder under
    the work root - each run in a `run=...` partition; only this run's are
    returned.  With `passed`, the remaining messages are appended unchanged to
    that folder-backed topic.
    """
    bad, good = split_reading_messages(_messages(spark, data_dir))
    stored = append_run(bad, quarantine or run_folder(spark, "quarantine-readings"))
    if passed:
        publish_messages(good, passed)
    return stored


def dedup_reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading messages with repeated deliveries removed, keeping the first arrival."""
    return dedup_messages(_messages(spark, data_dir))


# -- volume and lateness ---------------------------------------------------

def records_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per event-time minute."""
    return reports.records_per_minute(_timed(spark, data_dir))


def arrival_lag_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute: messages, timed messages and their mean and max lag in seconds."""
    rows = _readings(spark, data_dir, ("timestamp",)).withColumn(
        "lag", seconds_between(F.col("event_time"), F.col("kafka_ts"))
    )
    return rows.groupBy(F.window("kafka_ts", "1 minute").start.alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("lag").alias("timed"),
        F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def watermark_late_readings(spark: SparkSession, data_dir: str, delay: str = "2 minutes") -> DataFrame:
    """Per event-time hour: readings, and how many arrive more than `delay` behind the
    newest event time already seen (what a watermark of that delay would put at risk)."""
    delay_seconds = interval_seconds(delay)
    order = ["kafka_ts", "kafka_partition", "kafka_offset"]
    messages = _messages(spark, data_dir)
    rows = parse_reading_messages(messages, keys=("timestamp",)).where(F.col("event_time").isNotNull())
    seen = running_max_before(rows.select(*order, "event_time"), order, "event_time", "_newest", cuts_from=messages)
    lateness = seconds_between(F.col("event_time"), F.col("_newest"))
    return (
        seen.withColumn("lateness", lateness)
        .groupBy(F.window("event_time", "1 hour").start.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("lateness") > F.lit(delay_seconds)).alias("late"),
            F.max("lateness").alias("max_lateness_seconds"),
        )
    )


# -- windows of weather ----------------------------------------------------

_WEATHER_KEYS = ("timestamp", "temperature", "humidity", "wind_speed", "alert")


def window_aggregates(spark: SparkSession, data_dir: str, size: str = "5 minutes") -> DataFrame:
    """Tumbling event-time windows over all readings: counts and min/mean/max per measurement."""
    return window_summary(_timed(spark, data_dir, _WEATHER_KEYS), size)


def window_summary(readings: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Window counts and min/mean/max of each measurement (see `operators.windows`)."""
    return windows.window_aggregates(readings, size)


def city_window_aggregates(spark: SparkSession, data_dir: str, size: str = "5 minutes") -> DataFrame:
    """Per city and event-time window: readings, alerts, mean temperature, strongest wind."""
    keys = ("timestamp", "location", "temperature", "wind_speed", "alert")
    rows = _in_cities(_timed(spark, data_dir, keys), spark, data_dir)
    return rows.groupBy("city", F.window("event_time", size).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("alert").alias("alerts"),
        _mean_usable("temperature").alias("mean_temperature"),
        _max_usable("wind_speed").alias("max_wind_speed"),
    )


def city_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC hour: readings and mean temperature, humidity and wind speed."""
    keys = ("timestamp", "location", "temperature", "humidity", "wind_speed")
    rows = _in_cities(_timed(spark, data_dir, keys), spark, data_dir)
    return rows.groupBy("city", F.window("event_time", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        _mean_usable("temperature").alias("mean_temperature"),
        _mean_usable("humidity").alias("mean_humidity"),
        _mean_usable("wind_speed").alias("mean_wind_speed"),
    )


def _residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ("sensor_id", "timestamp", "location", "temperature")
    rows = _timed(spark, data_dir, keys).where(usable(F.col("temperature")))
    return quality.with_residual(_in_cities(rows, spark, data_dir, extra=("base_temp",)))


def diurnal_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's temperature minus its city's expected daily curve."""
    return _residuals(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "city", "event_time", "temperature", "expected", "residual"
    )


def temperature_spikes(spark: SparkSession, data_dir: str, threshold: float = 2.5) -> DataFrame:
    """Readings warmer than the city's expected curve by more than `threshold` °C."""
    return (
        _residuals(spark, data_dir)
        .where(F.col("residual") > F.lit(float(threshold)))
        .select("kafka_partition", "kafka_offset", "city", "sensor_id", "event_time", "temperature", "residual")
    )


def range_violations(spark: SparkSession, data_dir: str, bounds: dict | None = None) -> DataFrame:
    """Missing, below-range and above-range counts of humidity and wind speed."""
    readable = _readings(spark, data_dir, ("humidity", "wind_speed")).where(~F.col("is_corrupt"))
    return quality.range_violations(readable, bounds or quality.DEFAULT_BOUNDS)


def temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile temperature per city.

    percentile_approx keeps a bounded sketch per group (rank error 1/accuracy)
    and merges sketches map-side, so a city's readings are never sorted whole.
    """
    rows = _readings(spark, data_dir, ("location", "temperature")).where(usable(F.col("temperature")))
    q = F.percentile_approx("temperature", [0.5, 0.9, 0.99], accuracy)
    return (
        _in_cities(rows, spark, data_dir)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "city", "readings",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def approx_active_sensors(spark: SparkSession, data_dir: str, precision: int = 12) -> DataFrame:
    """Per city and UTC hour: exact reading count and approximate distinct sensors.

    A HyperLogLog sketch of 2**precision registers (standard error 1.6% at 12)
    per group starts small and grows with the group's sensors.
    """
    rows = _timed(spark, data_dir, ("sensor_id", "timestamp", "location")).where(F.col("sensor_id").isNotNull())
    return (
        _in_cities(rows, spark, data_dir)
        .groupBy("city", F.window("event_time", "1 hour").start.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.hll_sketch_estimate(F.hll_sketch_agg("sensor_id", precision)).alias("active_sensors"),
        )
    )


# -- sensor health ---------------------------------------------------------

def sensor_gaps(spark: SparkSession, data_dir: str, max_gap: str = "60 minutes") -> DataFrame:
    """Silences longer than `max_gap` between a sensor's consecutive readings."""
    rows = _hashed(spark, data_dir).where(F.col("event_time").isNotNull())
    return long_gaps(rows, "sensor_id_hash", "event_time", interval_seconds(max_gap))


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per sensor: counts, first/last event, longest silence, missing and out-of-range values.

    Everything comes out of one decode and one shuffle by (time slice, sensor),
    so the shared factory-default id is spread over many tasks.
    """
    messages = _messages(spark, data_dir)
    keys = ("sensor_id", "timestamp", "temperature", "humidity", "wind_speed", "alert")
    rows = parse_reading_messages(messages, keys=keys).where(F.col("sensor_id").isNotNull())
    rows = rows.withColumn("sensor_id_hash", pseudonym(F.col("sensor_id")))
    summaries = {
        "readings": (F.count(F.lit(1)), "sum"),
        "alerts": (F.count("alert"), "sum"),
        "first_event": (F.min("event_time"), "min"),
        "last_event": (F.max("event_time"), "max"),
        "missing_values": (F.count_if(quality.any_missing()), "sum"),
        "out_of_range": (F.count_if(quality.out_of_range()), "sum"),
    }
    health = longest_gap(rows, ["sensor_id_hash"], "event_time", cuts_from=messages, cuts_column="kafka_ts",
                         summaries=summaries)
    return health.select(
        "sensor_id_hash", "readings", "alerts", "first_event", "last_event", "max_gap_seconds",
        "missing_values", "out_of_range",
    )


def sensor_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's latest reading (ties: latest arrival, then highest partition and offset)."""
    rows = _hashed(spark, data_dir, None).where(F.col("event_time").isNotNull())
    payload = ["lat", "lon", "temperature", "humidity", "wind_speed", "alert"]
    latest = F.max(
        F.struct("event_time", "kafka_ts", "kafka_partition", "kafka_offset", *payload)
    ).alias("_latest")
    return rows.groupBy("sensor_id_hash").agg(latest).select(
        "sensor_id_hash", "_latest.event_time", *[f"_latest.{p}" for p in payload]
    )


def silent_sensors(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 6, 3, tzinfo=timezone.utc),
    silence: str = "2 hours",
) -> DataFrame:
    """Sensors whose last reading at or before `as_of` is older than `silence`."""
    cutoff = F.lit(as_of).cast("timestamp")
    rows = _hashed(spark, data_dir).where(F.col("event_time").isNotNull() & (F.col("event_time") <= cutoff))
    last = rows.groupBy("sensor_id_hash").agg(F.max("event_time").alias("last_event"))
    silent_for = seconds_between(F.col("last_event"), cutoff)
    return (
        last.withColumn("silent_seconds", silent_for)
        .where(F.col("silent_seconds") > F.lit(interval_seconds(silence)))
        .select("sensor_id_hash", "last_event", "silent_seconds")
    )


def roaming_sensor_ids(spark: SparkSession, data_dir: str, spread: float = 1.0) -> DataFrame:
    """Sensor ids reported from places more than `spread` degrees apart."""
    rows = _hashed(spark, data_dir, ("sensor_id", "location")).where(usable(F.col("lat")) & usable(F.col("lon")))
    spans = rows.groupBy("sensor_id_hash").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.max("lat") - F.min("lat")).alias("lat_span"),
        (F.max("lon") - F.min("lon")).alias("lon_span"),
    )
    return spans.where((F.col("lat_span") > F.lit(spread)) | (F.col("lon_span") > F.lit(spread)))


def clock_skew_sensors(spark: SparkSession, data_dir: str, slack: str = "1 minute") -> DataFrame:
    """Sensors with readings stamped later than their broker arrival by more than `slack`."""
    rows = _hashed(spark, data_dir).where(F.col("event_time").isNotNull())
    ahead = seconds_between(F.col("kafka_ts"), F.col("event_time"))
    is_ahead = ahead > F.lit(interval_seconds(slack))
    return (
        rows.groupBy("sensor_id_hash")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(is_ahead).alias("ahead"),
            F.max(F.when(is_ahead, ahead)).alias("max_ahead_seconds"),
        )
        .where(F.col("ahead") > 0)
    )


def busiest_sensors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k sensor ids with the most readings and their share of all readings."""
    rows = _readings(spark, data_dir, ("sensor_id",)).where(F.col("sensor_id").isNotNull())
    per_sensor = rows.groupBy(pseudonym(F.col("sensor_id")).alias("sensor_id_hash")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    total = per_sensor.select(F.sum("readings")).scalar()
    ranked = top_k(per_sensor, k, [F.col("readings").desc(), F.col("sensor_id_hash").asc()])
    return ranked.select(
        "rank", "sensor_id_hash", "readings", (F.col("readings") / total).alias("share")
    )


def sensor_reporting_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: how regularly it reports - intervals between consecutive readings.

    Sensors are meant to report every 10 to 30 minutes; a long median points
    at a sensor on the wrong schedule, a long 95th percentile at one that
    drops out.  Per sensor_id_hash with at least two timed readings: the
    number of intervals, the approximate median and 95th percentile
    (percentile_approx, accuracy 10,000) and the longest interval, in
    seconds.  Repeated times give intervals of zero.
    """
    messages = _messages(spark, data_dir)
    rows = _hashed(spark, data_dir).where(F.col("event_time").isNotNull())
    gaps = consecutive_gaps(rows, ["sensor_id_hash"], "event_time", cuts_from=messages, cuts_column="kafka_ts")
    q = F.percentile_approx("gap_seconds", [0.5, 0.95], 10_000)
    return (
        gaps.groupBy("sensor_id_hash")
        .agg(F.count(F.lit(1)).alias("intervals"), q.alias("_q"), F.max("gap_seconds").alias("max_interval_seconds"))
        .select(
            "sensor_id_hash", "intervals",
            F.col("_q")[0].alias("median_interval_seconds"),
            F.col("_q")[1].alias("p95_interval_seconds"),
            "max_interval_seconds",
        )
    )


def city_temperature_anomalies(spark: SparkSession, data_dir: str, z: float = 3.0) -> DataFrame:
    """Readings more than `z` standard deviations from their city-hour's mean temperature.

    A spike detector that assumes no daily curve: per city and UTC hour the
    mean and sample standard deviation of usable temperatures (fault codes
    included, as sent), then each reading is compared with its own
    city-hour.  The statistics are one row per city-hour and are joined back
    by (city, hour); groups with fewer than two readings or no spread give no
    anomalies.  The located temperatures are stored under the work root, so
    that both steps read them without decoding the payloads again.  Columns:
    kafka_partition, kafka_offset, city, hour_start, event_time, temperature,
    mean_temperature, stddev_temperature, z_score.
    """
    rows = _timed(spark, data_dir, ("timestamp", "location", "temperature")).where(usable(F.col("temperature")))
    placed = _in_cities(rows, spark, data_dir).select(
        "kafka_partition", "kafka_offset", "city", F.window("event_time", "1 hour").start.alias("hour_start"),
        "event_time", "temperature",
    )
    located = append_run(placed, run_folder(spark, "located-temperatures"))
    stats = located.groupBy("city", "hour_start").agg(
        F.avg("temperature").alias("mean_temperature"),
        F.stddev_samp("temperature").alias("stddev_temperature"),
    ).where(F.col("stddev_temperature") > 0)
    scored = located.join(stats, on=["city", "hour_start"], how="inner").withColumn(
        "z_score", (F.col("temperature") - F.col("mean_temperature")) / F.col("stddev_temperature")
    )
    return scored.where(F.abs(F.col("z_score")) > F.lit(z)).select(
        "kafka_partition", "kafka_offset", "city", "hour_start", "event_time", "temperature",
        "mean_temperature", "stddev_temperature", "z_score",
    )


def sensor_city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive readings of a sensor that fall in different city boxes.

    A relocated device, swapped coordinates or an id shared by devices in
    several cities show up as changes.  Each reading with a sensor id, event
    time and usable coordinates is labelled with the cities whose boxes hold
    it (sorted names joined by ', ', '' for none); readings are put in time
    order per sensor (equal times by label), and every consecutive pair whose
    labels differ is a change: sensor_id_hash, previous_time, event_time,
    from_cities, to_cities.
    """
    keys = ("sensor_id", "timestamp", "location")
    rows = _hashed(spark, data_dir, keys).where(
        F.col("event_time").isNotNull() & usable(F.col("lat")) & usable(F.col("lon"))
    )
    labelled = geo.with_city_label(
        rows.select("sensor_id_hash", "event_time", "lat", "lon"), read_table(spark, data_dir, "cities")
    )
    pairs = consecutive_pairs(
        labelled.select("sensor_id_hash", "event_time", "cities"), ["sensor_id_hash"], "event_time", carry=["cities"],
        cuts_from=_messages(spark, data_dir), cuts_column="kafka_ts",
    )
    return pairs.where(F.col("_prev").isNotNull() & (F.col("_prev_cities") != F.col("cities"))).select(
        "sensor_id_hash",
        F.col("_prev").alias("previous_time"),
        "event_time",
        F.col("_prev_cities").alias("from_cities"),
        F.col("cities").alias("to_cities"),
    )


# -- calibration -----------------------------------------------------------

# Air temperatures that a working sensor can report; others are fault codes.
PLAUSIBLE_TEMPERATURE = (-90.0, 60.0)


def sensor_temperature_bias(spark: SparkSession, data_dir: str, cell: float = 0.1) -> DataFrame:
    """How much warmer or cooler each sensor reads than the others of its grid cell in the same hour.

    Readings are summed per cell, hour and sensor first; the neighbours of a
    sensor's readings are then the cell's sum without its own.  Readings
    without neighbours are not compared.
    """
    finite = [usable(F.col(c)) & (F.abs(c) < F.lit(float("inf"))) for c in ("lat", "lon")]
    rows = _timed(spark, data_dir, ("sensor_id", "timestamp", "location", "temperature")).where(
        F.col("sensor_id").isNotNull() & finite[0] & finite[1] & F.col("temperature").between(*PLAUSIBLE_TEMPERATURE)
    )
    place = ["_hour", "lat_cell", "lon_cell"]
    own = geo.grid_cell(rows.withColumn("_hour", F.date_trunc("hour", "event_time")), cell).groupBy(*place, "sensor_id").agg(
        F.count("*").alias("_n"), F.sum("temperature").alias("_sum")
    )
    around = Window.partitionBy(*place)
    others = own.withColumn("_others", F.sum("_n").over(around) - F.col("_n")).withColumn("_others_sum", F.sum("_sum").over(around) - F.col("_sum"))
    per_sensor = others.where("_others > 0").groupBy("sensor_id").agg(
        F.sum("_n").alias("compared"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_temperature"),
        (F.sum(F.col("_n") * F.col("_others_sum") / F.col("_others")) / F.sum("_n")).alias("neighbour_temperature"),
    )
    return per_sensor.select(
        pseudonym(F.col("sensor_id")).alias("sensor_id_hash"), "compared", "mean_temperature", "neighbour_temperature",
        (F.col("mean_temperature") - F.col("neighbour_temperature")).alias("bias"),
    )


def fit_city_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's daily temperature curve, base + amplitude * sin(2 pi hour / 24), by least squares.

    Cities whose readings lie at fewer than two values of the sine have no
    curve.  `rmse` is the root of the mean squared residual; base, amplitude
    and rmse are rounded to 3 decimals.
    """
    rows = _timed(spark, data_dir, ("timestamp", "location", "temperature")).where(F.col("temperature").between(*PLAUSIBLE_TEMPERATURE))
    # Rounded, so that hours with the same true sine, such as 0 and 12, share one value.
    sine = F.round(F.sin(F.lit(2 * math.pi / 24) * F.hour("event_time")), 12)
    placed = _in_cities(rows, spark, data_dir).select("city", "temperature", sine.alias("_sine"))
    fits = placed.groupBy("city").agg(
        F.count("*").alias("readings"),
        F.regr_intercept("temperature", "_sine").alias("base"),
        F.regr_slope("temperature", "_sine").alias("amplitude"),
        F.regr_syy("temperature", "_sine").alias("_syy"),
        F.regr_sxx("temperature", "_sine").alias("_sxx"),
        (F.min("_sine") < F.max("_sine")).alias("_curved"),
    ).where("_curved")
    squares = F.greatest(F.col("_syy") - F.col("amplitude") * F.col("amplitude") * F.col("_sxx"), F.lit(0.0))
    return fits.select(
        "city", "readings", F.round("base", 3).alias("base"), F.round("amplitude", 3).alias("amplitude"),
        F.round(F.sqrt(squares / F.col("readings")), 3).alias("rmse"),
    )


def sensor_drift_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sensor, when its temperatures shifted most against the daily curve, by how much and how clearly.

    Temperatures outside -90 to 60 degrees are faults and left out.
    """
    readings = _hashed(spark, data_dir, ("sensor_id", "timestamp", "temperature"))
    sound = readings.where("sensor_id_hash IS NOT NULL AND event_time IS NOT NULL AND temperature BETWEEN -90 AND 60")
    deviation = sound.withColumn("deviation", F.col("temperature") - quality.expected_temperature(F.lit(0.0), F.col("event_time")))
    found = greatest_shift(deviation, "sensor_id_hash", ["event_time", "temperature"], "deviation", cuts_from=_messages(spark, data_dir), cuts_column="kafka_ts")
    return found.select("sensor_id_hash", F.col("n").alias("readings"), F.col("split_time").alias("drift_start"), "shift", "score")


def temperature_map(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Hourly temperatures on a grid of points over every city, each the mean of the `k` nearest places that reported.

    A place is a position rounded to two decimals, with its mean temperature in that hour.
    """
    readings = _timed(spark, data_dir, ("timestamp", "location", "temperature"))
    sound = readings.where("event_time IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND temperature BETWEEN -90 AND 60")
    stations = sound.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), round2(F.col("lat")).alias("lat"), round2(F.col("lon")).alias("lon")).agg(F.avg("temperature").alias("temperature"))
    stations = append_run(stations, run_folder(spark, "hourly-stations"))
    steps = F.sequence(F.lit(-6), F.lit(6))
    grid = read_table(spark, data_dir, "cities").select("city", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.explode(steps).alias("lat_step")).select("*", F.explode(steps).alias("lon_step"))
    points = grid.select("city", "lat_step", "lon_step", (F.col("_lat") + 0.1 * F.col("lat_step")).alias("lat"), (F.col("_lon") + 0.1 * F.col("lon_step")).alias("lon"))
    found = nearest_places(points, stations, "hour_start", k, ["temperature"])
    mean = F.aggregate("nearest", F.lit(0.0), lambda total, place: total + place["temperature"]) / F.size("nearest")
    return found.select("city", "hour_start", "lat_step", "lon_step", mean.alias("temperature"), F.element_at("nearest", -1)["km"].alias("reach_km"))


def fleet_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the sensor registry against the readings: silent devices, devices away from home, and sensors nobody registered.

    A reading belongs to its sensor's entry with the latest install date up to
    its own day (of several, the greatest registry_id).  One row per entry,
    and one per sensor with readings that belong to none.  `away` counts
    readings outside the boxes of all cities that the entry names.
    """
    readings = _timed(spark, data_dir, ("sensor_id", "timestamp", "location")).where("sensor_id IS NOT NULL AND event_time IS NOT NULL")
    # Sensors report from fixed spots, so few rows are left to match.
    spots = readings.groupBy("sensor_id", F.to_date("event_time").alias("day"), "lat", "lon").agg(F.count("*").alias("readings"), F.max("event_time").alias("last_event"))
    name = F.lower(F.trim("home_city"))
    homes = read_table(spark, data_dir, "cities").groupBy(F.lower(F.trim("city")).alias("_name")).agg(F.collect_list(F.struct("lat", "lon")).alias("_homes"))
    registry = read_table(spark, data_dir, "sensor_registry").join(homes, name == F.col("_name"), "left").drop("_name")
    later = Window.partitionBy("sensor_id").orderBy("installed_on", "registry_id")
    # An entry ends on the day of the next one; of entries with one date all but the last are empty.
    valid = registry.select("registry_id", F.col("sensor_id").alias("_sensor"), "installed_on", F.lead("installed_on").over(later).alias("_until"), "_homes")
    belongs = (F.col("sensor_id") == F.col("_sensor")) & (F.col("day") >= F.col("installed_on")) & (F.col("_until").isNull() | (F.col("day") < F.col("_until")))
    at_home = F.exists("_homes", lambda c: F.col("lat").between(c["lat"] - DEFAULT_CITY_RADIUS, c["lat"] + DEFAULT_CITY_RADIUS)
                       & F.col("lon").between(c["lon"] - DEFAULT_CITY_RADIUS, c["lon"] + DEFAULT_CITY_RADIUS))
    away = F.when(usable(F.col("lat")) & usable(F.col("lon")) & ~at_home, F.col("readings")).otherwise(0)
    matched = spots.join(valid, belongs, "left").groupBy("registry_id", F.when(F.col("registry_id").isNull(), F.col("sensor_id")).alias("sensor_id")).agg(
        F.sum("readings").alias("readings"), F.max("last_event").alias("last_event"), F.sum(away).alias("away"))
    known = registry.join(matched.drop("sensor_id"), "registry_id", "left").select(
        "registry_id", pseudonym(F.col("sensor_id")).alias("sensor_id_hash"), "home_city", "installed_on", F.coalesce("readings", F.lit(0)).alias("readings"), "last_event",
        F.when(F.col("_homes").isNotNull(), F.coalesce("away", F.lit(0))).alias("away"))
    unknown = matched.where("registry_id IS NULL").select(
        "registry_id", pseudonym(F.col("sensor_id")).alias("sensor_id_hash"), F.lit(None).cast("string").alias("home_city"), F.lit(None).cast("date").alias("installed_on"),
        "readings", "last_event", F.lit(None).cast("bigint").alias("away"))
    return known.unionByName(unknown)
