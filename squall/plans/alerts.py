"""Queries that follow alerts: as one series, through the stages, over time and against other sensors.

None of them puts a whole city, sensor or event into one task: times are cut
into buckets first, and only bucket summaries are put in order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.functions.columns import interval_seconds, pseudonym, usable
from squall.operators import filters, geo
from squall.operators.clusters import density_clusters
from squall.operators.parsing import parse_alerts, parse_enriched, parse_readings, pseudonymize
from squall.operators.reports import count_level
from squall.operators.sequence import latest_before, seconds_between
from squall.schemas import DEFAULT_MIN_CONFIDENCE, PREDICTION_COLUMNS, RISK_LEVELS
from squall.session import run_folder, use_utc
from squall.sources.tables import append_run, read_table

# Names of the stages an alert passes, in order.
STAGES = ("readings", "alerts", "enriched", "stored")


def _dashboard(spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    use_utc(spark)
    return filters.dashboard_rows(read_table(spark, data_dir, "predictions"), levels, minimum)


def _micros(interval: str) -> int:
    return int(round(interval_seconds(interval) * 1e6))


def _bucket(time: str, width: int) -> Column:
    """Number of the time bucket a row is in; rows that share one are less than `width` microseconds apart."""
    return F.floor(F.unix_micros(time) / F.lit(max(1, width)))


def alert_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard alert in time order, numbered from 0, with its temperature and confidence.

    Ties in time are ordered by sensor, temperature and confidence (NaN after
    numbers, nulls last).  Rows are sorted by ranges and stored; a row's
    position is its place in its range plus the sizes of the ranges before.
    """
    columns = ["event_time", "sensor_id_hash", "temperature", "confidence"]
    order = [F.col(c).asc_nulls_last() for c in columns]
    # The row's place in the table splits long runs of equal rows over several ranges.
    rows = _dashboard(spark, data_dir).select(*columns, F.monotonically_increasing_id().alias("_tie"))
    ranged = rows.repartitionByRange(*order, F.col("_tie")).sortWithinPartitions(*order, F.col("_tie"))
    placed = ranged.select(*columns, F.monotonically_increasing_id().alias("_id"))
    # A generated id holds the range's number above its 33 lowest bits and the place in the range in them.
    stored = append_run(placed, run_folder(spark, "alert-series")).withColumn("_range", F.shiftright("_id", 33))
    sizes = stored.groupBy("_range").agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(starts, "_range").select((F.col("_start") + place).alias("position"), *columns)


def dashboard_panels(
    spark: SparkSession, data_dir: str, levels: Iterable[str] = RISK_LEVELS, minimum: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """All count panels of the dashboard at once, for the chosen risk levels and confidence threshold.

    One row per panel (total, risk, event, city, hour) and item: alerts, high,
    medium, mean_confidence, mean_temperature.  The table is read once; every
    row counts towards each panel item that it belongs to.
    """
    rows = geo.with_city_names(_dashboard(spark, data_dir, levels, minimum), read_table(spark, data_dir, "cities"))
    hour = F.date_format("event_time", "yyyy-MM-dd'T'HH':00:00Z'")

    def item(panel: str, value: Column) -> Column:
        return F.struct(F.lit(panel).alias("panel"), value.alias("item"))

    single = F.array(item("total", F.lit("all")), item("risk", F.col("risk_level")), item("event", F.col("predicted_event")), item("hour", hour))
    items = F.concat(single, F.transform("cities", lambda city: item("city", city)))
    shown = rows.select("risk_level", "confidence", "temperature", F.explode(items).alias("_at")).where("_at.item is not null")
    return shown.groupBy("_at.panel", "_at.item").agg(
        F.count("*").alias("alerts"),
        count_level("HIGH").alias("high"),
        count_level("MEDIUM").alias("medium"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg(F.when(usable(F.col("temperature")), F.col("temperature"))).alias("mean_temperature"),
    )


def alert_stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour and stage: alert records, and those the next stage lost or the previous one never had.

    A record is (sensor pseudonym, event time, alert text).  All four stages
    are counted per record in one aggregation, so copies combine before the
    shuffle; what is lost or unexplained can then be read off the counts.
    """
    use_utc(spark)
    identity = ["sensor_id_hash", "event_time", "alert"]
    readings = parse_readings(read_table(spark, data_dir, "reading_messages"), keys=("sensor_id", "timestamp", "alert"))
    keys = ("sensor_id_hash", "timestamp", "alert")
    tables = [
        readings.withColumn("sensor_id_hash", pseudonym(F.col("sensor_id"))),
        parse_alerts(read_table(spark, data_dir, "alert_messages"), keys=keys),
        parse_enriched(read_table(spark, data_dir, "enriched_messages"), keys=keys),
        read_table(spark, data_dir, "predictions"),
    ]
    records = None
    for number, table in enumerate(tables):
        part = table.select(*identity, F.lit(number).alias("_stage")).dropna(subset=identity)
        records = part if records is None else records.unionAll(part)
    counts = [f"_n{k}" for k in range(len(STAGES))]
    seen = records.groupBy(*identity).agg(*[F.count_if(F.col("_stage") == k).alias(c) for k, c in enumerate(counts)])

    def absent(k: int) -> Column:
        return (F.col(counts[k]) == 0) if 0 <= k < len(STAGES) else F.lit(None).cast("boolean")

    at_stage = [
        F.when(F.col(c) > 0, F.struct(F.lit(k).alias("k"), F.lit(STAGES[k]).alias("stage"), F.col(c).alias("n"), absent(k + 1).alias("lost"), absent(k - 1).alias("new")))
        for k, c in enumerate(counts)
    ]
    rows = seen.select(F.date_trunc("hour", "event_time").alias("hour_start"), F.inline(F.array_compact(F.array(*at_stage))))
    return rows.groupBy("hour_start", "stage").agg(
        F.sum("n").alias("records"),
        F.count("*").alias("distinct_records"),
        F.sum(F.col("lost").cast("long")).alias("lost"),
        F.sum(F.col("new").cast("long")).alias("unexplained"),
    )


def stale_predictions(spark: SparkSession, data_dir: str, limit: str = "2 hours") -> DataFrame:
    """Stored predictions more than `limit` older than the newest reading of their sensor: too late to act on."""
    use_utc(spark)
    readings = parse_readings(read_table(spark, data_dir, "reading_messages"), keys=("sensor_id", "timestamp"))
    newest = readings.where("sensor_id is not null and event_time is not null").groupBy("sensor_id").agg(F.max("event_time").alias("newest_reading"))
    newest = newest.select(pseudonym(F.col("sensor_id")).alias("sensor_id_hash"), "newest_reading")
    behind = F.unix_micros("newest_reading") - F.unix_micros("event_time")
    return read_table(spark, data_dir, "predictions").join(newest, "sensor_id_hash").where(behind > F.lit(_micros(limit))).select(
        *PREDICTION_COLUMNS, "newest_reading", seconds_between(F.col("event_time"), F.col("newest_reading")).alias("behind_seconds")
    )


def _located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard rows with a time and an event, once for every city whose box holds them."""
    rows = _dashboard(spark, data_dir).where("event_time is not null and predicted_event is not null")
    return geo.assign_city(rows, read_table(spark, data_dir, "cities"))


def weather_episodes(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """A city's alerts for one kind of weather, joined into episodes that end when none follows within `gap`.

    Alerts in one time bucket as wide as the gap belong together, so only
    buckets are put in order: at most (time span / gap) rows per city and event.
    """
    width, series = _micros(gap), ["city", "predicted_event"]
    rows = _located_events(spark, data_dir).where("predicted_event <> 'normal weather'")
    sensors = rows.groupBy(*series, _bucket("event_time", width).alias("_bucket"), "sensor_id_hash").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.count("*").alias("_n"), F.max("confidence").alias("_top")
    )
    buckets = sensors.groupBy(*series, "_bucket").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    in_time = Window.partitionBy(*series).orderBy("_bucket")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_time))
    opened = buckets.withColumn("_opens", F.when(pause.isNull() | (pause > F.lit(width)), F.col("_first")))
    starts = opened.select(*series, "_bucket", F.last("_opens", ignorenulls=True).over(in_time).alias("episode_start"))
    per_sensor = sensors.join(starts, [*series, "_bucket"]).groupBy(*series, "episode_start", "sensor_id_hash").agg(
        F.max("_last").alias("_last"), F.sum("_n").alias("_n"), F.max("_top").alias("_top")
    )
    return per_sensor.groupBy(*series, "episode_start").agg(
        F.max("_last").alias("episode_end"), F.sum("_n").alias("alerts"), F.count("sensor_id_hash").alias("sensors"), F.max("_top").alias("max_confidence")
    )


def uncorroborated_alerts(spark: SparkSession, data_dir: str, window: str = "30 minutes") -> DataFrame:
    """HIGH alerts that no other sensor of the city backs up with the same event within `window`.

    Time is cut into buckets as wide as the window.  To know whether some
    other sensor reported in time, a row needs just the two latest sensors of
    its own and the previous bucket and the two earliest of the next one.
    """
    width, series = _micros(window), ["city", "predicted_event", "_bucket"]
    rows = _located_events(spark, data_dir).where("sensor_id_hash is not null").withColumn("_bucket", _bucket("event_time", width))
    sensors = rows.groupBy(*series, "sensor_id_hash").agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"))

    def two(time: str, order: Column, buckets: list[int]) -> DataFrame:
        """The two sensors that come first by `order`, as witnesses for the buckets so far away."""
        rank = F.row_number().over(Window.partitionBy(*series).orderBy(order))
        best = sensors.withColumn("_rank", rank).where("_rank <= 2")
        target = F.explode(F.array(*[F.col("_bucket") + F.lit(k) for k in buckets]))
        return best.select("city", "predicted_event", target.alias("_bucket"), F.struct(F.col(time).alias("at"), "sensor_id_hash").alias("_witness"))

    witnesses = two("_last", F.desc("_last"), [0, 1]).unionAll(two("_first", F.asc("_first"), [-1]))
    near = witnesses.groupBy(*series).agg(F.collect_list("_witness").alias("_near"))
    backed = F.exists("_near", lambda w: (w["sensor_id_hash"] != F.col("sensor_id_hash"))
                      & (F.abs(F.unix_micros(w["at"]) - F.unix_micros("event_time")) <= F.lit(width)))
    return rows.where("risk_level = 'HIGH'").join(near, series).where(~backed).select(
        "city", "sensor_id_hash", "event_time", "alert", "predicted_event", "confidence"
    )


def mine_label_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that mark a predicted event, by log odds ratio: candidates for new lexicon cues in any language.

    Words are the pieces of the lower-cased alert between Unicode white space,
    counted once per row.  Equal alerts are counted together before they are
    cut into words.
    """
    texts = read_table(spark, data_dir, "predictions").where("alert is not null and predicted_event is not null")
    texts = texts.groupBy("predicted_event", F.lower("alert").alias("_text")).agg(F.count("*").alias("_n"))
    events = texts.groupBy("predicted_event").agg(F.sum("_n").alias("_event_rows"))
    words = F.explode(F.array_distinct(F.split("_text", r"(?U)\s+")))
    pairs = texts.select("predicted_event", words.alias("word"), "_n").where("word <> ''").groupBy("predicted_event", "word").agg(F.sum("_n").alias("together"))
    totals = pairs.groupBy("word").agg(F.sum("together").alias("word_rows"))
    a, half = F.col("together"), F.lit(0.5)
    b, c = F.col("_event_rows") - a, F.col("word_rows") - a
    d = events.select(F.sum("_event_rows")).scalar() - a - b - c
    return pairs.join(totals, "word").join(events, "predicted_event").select(
        "predicted_event", "word", "together", "word_rows", F.round(F.log((a + half) * (d + half) / ((b + half) * (c + half))), 4).alias("weight")
    )


def weather_before_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored alert with the last weather that its sensor reported before it, to see how conditions were changing.

    The reading may be of any age, and its missing or absurd values stay as
    they are.  An alert without an earlier reading gets nulls.
    """
    use_utc(spark)
    messages = read_table(spark, data_dir, "reading_messages")
    readings = pseudonymize(parse_readings(messages, keys=("sensor_id", "timestamp", "location", "temperature", "humidity", "wind_speed")))
    alerts = read_table(spark, data_dir, "predictions").select(*PREDICTION_COLUMNS)
    values = ["time", "temperature", "humidity", "wind_speed", "lat", "lon"]
    return latest_before(alerts, readings.withColumn("time", F.col("event_time")), "sensor_id_hash", "event_time", ["kafka_ts", "kafka_partition", "kafka_offset"], values,
                         cuts_from=messages, cuts_column="kafka_ts")


def storm_cells(spark: SparkSession, data_dir: str, radius: float = 0.05, gap: str = "30 minutes", min_alerts: int = 3) -> DataFrame:
    """Groups of high-risk alerts that are dense in space and time, wherever they lie and whatever their shape.

    An alert with at least `min_alerts` alerts, itself included, within
    `radius` degrees and `gap` is dense; chains of such alerts form a cell,
    together with the alerts beside them.  Repeated rows count once.
    """
    use_utc(spark)
    rows = filters.dashboard_rows(read_table(spark, data_dir, "predictions").select(*PREDICTION_COLUMNS), ["HIGH"]).where("event_time IS NOT NULL").distinct()
    found = density_clusters(rows, "lat", "lon", "event_time", radius, _micros(gap), min_alerts)
    return found.groupBy("cluster").agg(
        F.min("event_time").alias("cell_start"), F.max("event_time").alias("cell_end"), F.count_if("dense").alias("dense_alerts"), F.count("*").alias("alerts"),
        F.countDistinct("sensor_id_hash").alias("sensors"), *[how(c).alias(f"{name}_{c}") for c in ("lat", "lon") for name, how in (("min", F.min), ("max", F.max))]).drop("cluster")
