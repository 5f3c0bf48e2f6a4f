"""Streaming jobs: each is a DataFrame transform plus a `start_*` that runs it.

The transforms are the same operators the batch queries use, so a stream and
a batch over the same messages give the same rows.  Every sink is
checkpointed; a restart on the same checkpoint resumes after the last
committed micro-batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.operators import classify, inference, windows
from squall.operators.parsing import filter_alerts, parse_alerts, parse_enriched, parse_readings, pseudonymize
from squall.schemas import LABELS, PREDICTION_COLUMNS
from squall.sources import predictions, topics

# JSON text of timestamps in messages: ISO-8601 UTC with all six fraction digits.
MESSAGE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_DOUBLE_KEYS = ("temperature", "humidity", "wind_speed", "confidence", "lat", "lon")


def encode_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pack the columns of each row into one JSON `value`; null fields are left out.

    Timestamps keep microseconds, and NaN / Infinity are written as bare
    tokens (NaN), which the readers accept, rather than as strings.
    """
    cols = columns or df.columns
    text = F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": MESSAGE_TIMESTAMP_FORMAT})
    keys = "|".join(k for k in _DOUBLE_KEYS if k in cols or (k in ("lat", "lon") and "location" in cols))
    if keys:
        text = F.regexp_replace(text, f'"({keys})":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return df.select(text.alias("value"))


def _location(df: DataFrame) -> Column:
    return F.when(
        F.col("lat").isNotNull() | F.col("lon").isNotNull(), F.struct("lat", "lon")
    ).alias("location")


# -- raw readings -> alert messages -----------------------------------------

def alert_records(messages: DataFrame) -> DataFrame:
    """Reading messages -> pseudonymized alert records (flat lat/lon, event_time).

    Readings without an alert text are dropped; the raw sensor id is hashed
    and removed before anything else sees the row.
    """
    readings = pseudonymize(parse_readings(messages))
    return filter_alerts(readings).select(
        "sensor_id_hash", "timestamp", "event_time", "lat", "lon", "temperature", "humidity",
        "wind_speed", "alert",
    )


def alert_messages(messages: DataFrame) -> DataFrame:
    """Alert records encoded as alert-topic JSON messages (location as a struct)."""
    records = alert_records(messages)
    shaped = records.select(
        "sensor_id_hash", "timestamp", _location(records), "temperature", "humidity", "wind_speed",
        "alert", "event_time",
    )
    return encode_messages(shaped)


def start_route_alerts(messages: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                       kafka: str | None = None) -> StreamingQuery:
    """Run raw readings -> alert topic (a folder of JSON lines, or a topic of the `kafka` servers)."""
    return topics.write_topic(alert_messages(messages), sink, checkpoint, trigger, "route_alerts", kafka)


# -- alert messages -> enriched messages ------------------------------------

def enriched_records(alerts: DataFrame, scorer: classify.LexiconScorer) -> DataFrame:
    """Alert messages -> alert fields plus predicted_event, risk_level, confidence.

    Every alert is scored on arrival; nothing waits for a full group.
    """
    parsed = filter_alerts(parse_alerts(alerts))
    fields = parsed.select(
        "sensor_id_hash", "timestamp", "event_time", "lat", "lon", "temperature", "humidity",
        "wind_speed", "alert",
    )
    return classify.enrich_alerts(fields, scorer)


def enriched_messages(records: DataFrame) -> DataFrame:
    """Enriched records encoded as enriched-topic JSON messages."""
    shaped = records.select(
        "sensor_id_hash", "timestamp", _location(records), "temperature", "humidity", "wind_speed",
        "alert", "event_time", "predicted_event", "risk_level", "confidence",
    )
    return encode_messages(shaped)


def start_enrich(
    alerts: DataFrame, scorer: classify.LexiconScorer, sink: str, checkpoint: str, trigger: dict | None = None,
    kafka: str | None = None
) -> StreamingQuery:
    """Run alert topic -> enriched topic with a lexicon scorer."""
    out = enriched_messages(enriched_records(alerts, scorer))
    return topics.write_topic(out, sink, checkpoint, trigger, "enrich_alerts", kafka)


def model_enriched_records(
    alerts: DataFrame, load_model, labels=LABELS, batch_size: int = 32, max_chars: int | None = None
) -> DataFrame:
    """Alert messages -> enriched records scored by a model on the executors."""
    parsed = filter_alerts(parse_alerts(alerts))
    fields = parsed.select(
        "sensor_id_hash", "timestamp", "event_time", "lat", "lon", "temperature", "humidity",
        "wind_speed", "alert",
    )
    return inference.enrich_with_model(fields, load_model, labels, "alert", batch_size, max_chars)


def start_model_enrich(
    alerts: DataFrame, load_model, sink: str, checkpoint: str, trigger: dict | None = None, batch_size: int = 32,
    kafka: str | None = None
) -> StreamingQuery:
    """Run alert topic -> enriched topic with a model (loaded once per worker process)."""
    out = enriched_messages(model_enriched_records(alerts, load_model, batch_size=batch_size))
    return topics.write_topic(out, sink, checkpoint, trigger, "model_enrich_alerts", kafka)


# -- enriched messages -> predictions table ----------------------------------

def prediction_rows(enriched: DataFrame) -> DataFrame:
    """Enriched messages -> the eleven prediction columns; unreadable payloads give null rows."""
    return parse_enriched(enriched).select(*PREDICTION_COLUMNS)


def start_store_enriched(
    enriched: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    files: int | None = 1,
    by_day: bool = False,
) -> StreamingQuery:
    """Run enriched topic -> Parquet predictions folder (30-second trigger, one file per batch)."""
    return predictions.write_predictions(
        prediction_rows(enriched), path, checkpoint, trigger, files, name="store_enriched", by_day=by_day
    )


# -- one resumable query: readings -> predictions ----------------------------

def predictions_from_readings(messages: DataFrame, scorer: classify.LexiconScorer) -> DataFrame:
    """Raw reading messages -> stored prediction rows in one plan.

    Parse, hash the id, keep alerts, classify, flatten: no intermediate topic,
    and the raw id never leaves the first projection.
    """
    alerts = alert_records(messages)
    return classify.enrich_alerts(alerts, scorer).select(*PREDICTION_COLUMNS)


def start_readings_to_predictions(
    messages: DataFrame,
    scorer: classify.LexiconScorer,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    files: int | None = None,
    by_day: bool = False,
) -> StreamingQuery:
    """Run the fused pipeline into a Parquet predictions folder, exactly once."""
    return predictions.write_predictions(
        predictions_from_readings(messages, scorer), path, checkpoint, trigger, files,
        name="readings_to_predictions", by_day=by_day,
    )


# -- stateful: windows and de-duplication ------------------------------------

def _start(writer, path: str, spark, state_partitions: int | None) -> StreamingQuery:
    """Start a stateful query, optionally with its own number of state partitions.

    A stateful query keeps the shuffle width it first started with (its
    checkpoint records it).  The session setting is changed only while the
    query starts - the query takes its own copy of the session then - and is
    restored right after.
    """
    if state_partitions is None:
        return writer.start(path)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return writer.start(path)
    finally:
        spark.conf.set(key, before)


def windowed_readings(messages: DataFrame, size: str = "5 minutes", delay: str = "2 minutes") -> DataFrame:
    """Tumbling event-time windows over readings, closed `delay` after the newest event time.

    In append mode each window is emitted once, when the watermark passes its
    end, and its state is then dropped.
    """
    keys = ("timestamp", "temperature", "humidity", "wind_speed", "alert")
    readings = parse_readings(messages, keys=keys).where(F.col("event_time").isNotNull())
    return windows.window_aggregates(windows.bound_lateness(readings, delay), size)


def start_window_aggregates(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    size: str = "5 minutes",
    delay: str = "2 minutes",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each closed window once to a Parquet folder."""
    writer = (
        windowed_readings(messages, size, delay)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName("window_aggregates")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return _start(writer, path, messages.sparkSession, state_partitions)


def deduplicated_readings(messages: DataFrame, horizon: str = "10 minutes") -> DataFrame:
    """Drop messages whose payload repeats one seen within `horizon` of event time.

    State holds the SHA-256 of each payload and is evicted once the watermark
    passes the payload's event time plus the horizon, so it stays bounded.
    Messages without a readable event time cannot be placed on the event-time
    axis; they pass through unchanged rather than being lost.
    """
    staged = messages.withColumn("_raw", F.col("value")).withColumn("_digest", F.sha2(F.col("value").cast("binary"), 256))
    parsed = parse_readings(staged, keys=("timestamp",)).withColumnRenamed("_raw", "value")
    columns = ["kafka_partition", "kafka_offset", "kafka_ts", "value", "event_time"]
    timed = parsed.where(F.col("event_time").isNotNull())
    kept = timed.withWatermark("event_time", horizon).dropDuplicatesWithinWatermark(["_digest"])
    untimed = parsed.where(F.col("event_time").isNull())
    return kept.select(*columns).unionByName(untimed.select(*columns))


def start_deduplicated_readings(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    horizon: str = "10 minutes",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append de-duplicated reading messages to a Parquet folder-backed topic."""
    writer = (
        deduplicated_readings(messages, horizon)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName("dedup_readings")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return _start(writer, path, messages.sparkSession, state_partitions)


def throttled_readings(messages: DataFrame) -> DataFrame:
    """Reading messages parsed into the reading fields (timestamp kept as text)."""
    return parse_readings(messages).select(
        "kafka_partition", "kafka_offset", "sensor_id", "timestamp", "lat", "lon", "temperature",
        "humidity", "wind_speed", "alert",
    )


def start_throttled_ingest(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, name: str = "throttled_ingest"
) -> StreamingQuery:
    """Parse a topic's backlog into a Parquet folder, one bounded micro-batch at a time."""
    writer = (
        throttled_readings(messages)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start(path)


def drain_lanes(spark: SparkSession, lanes: list[str], path: str, checkpoint: str) -> list[str]:
    """Drain several folder-backed topics side by side, one file per micro-batch; returns the folders written below `path`.

    Each topic has its own checkpoint, so a repeated call continues every one
    where it stopped.  If one fails, the others are stopped too.
    """
    run, started = uuid.uuid4().hex, []
    names = [lane.rstrip("/").rsplit("/", 1)[-1] for lane in lanes]
    try:
        for lane, name in zip(lanes, names):
            source = topics.read_topic(spark, lane, max_files_per_trigger=1)
            started.append(start_throttled_ingest(source, f"{path}/{name}", f"{checkpoint}/{name}", name=f"throttled_ingest {name} {run}"))
        for query in started:
            query.awaitTermination()
    finally:
        for query in started:
            query.stop()
    return [f"{path}/{name}" for name in names]
