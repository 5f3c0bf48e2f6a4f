"""Queries over the stored tables as tables: catalog scan, re-encoding, compaction, merging, erasure."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.functions.columns import pseudonym
from squall.operators.classify import enrich_alerts
from squall.operators.components import stored
from squall.operators.parsing import parse_alerts, parse_enriched, parse_readings, pseudonymize
from squall.operators.ranking import first_per_group
from squall.plans.classification import lexicon
from squall.schemas import PREDICTION, PREDICTION_COLUMNS
from squall.session import run_folder, use_utc
from squall.sources import predictions
from squall.sources.tables import append_run, read_table, register_table, table_path
from squall.streaming.jobs import encode_messages


def _table_name(path: str) -> str:
    return "predictions_" + hashlib.sha256(path.encode()).hexdigest()


def predictions_table_scan(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Register the predictions folder as an external catalog table and scan all of it.

    The table points at the data where it lies (nothing is copied) and is
    refreshed before the scan, so files the sink committed since the last
    read are included.
    """
    use_utc(spark)
    path = table_path(data_dir, "predictions")
    name = table or _table_name(path)
    predictions.register_predictions(spark, name, path)
    return predictions.scan_predictions(spark, name)


def predictions_to_messages(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Each stored prediction as one JSON message (`value`), for republishing.

    With `topic`, the messages are also appended to that folder as JSON lines.
    """
    use_utc(spark)
    rows = read_table(spark, data_dir, "predictions").select(*PREDICTION_COLUMNS)
    messages = encode_messages(rows)
    if topic:
        messages.write.mode("append").text(topic)
    return messages


def compact_predictions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    target_file_bytes: int = 128 * 1024 * 1024,
    table: str | None = None,
) -> DataFrame:
    """Rewrite the predictions table into day partitions of large files and read it back.

    The new layout is written to a new folder (`target`, or a fresh one under
    the work root); readers keep using the old files until the write has
    committed, and only then is the catalog table `table`, if named, switched
    to the new ones.  Returns the rewritten rows with their `day`.
    """
    use_utc(spark)
    out = target or run_folder(spark, "compacted-predictions")
    predictions.compact(read_table(spark, data_dir, "predictions"), out, target_file_bytes)
    if table:
        switch_table(spark, table, out)
    laid_out = T.StructType(PREDICTION.fields + [T.StructField("day", T.DateType())])
    return spark.read.schema(laid_out).parquet(out).select(*PREDICTION_COLUMNS, "day")


def switch_table(spark: SparkSession, table: str, new_path: str) -> None:
    """Point a registered table at a completed rewrite; readers see all old rows or all new ones."""
    register_table(spark, table, new_path)


# What makes two records the same alert.
IDENTITY = ("sensor_id_hash", "event_time", "alert")


def _extended(spark: SparkSession, data_dir: str, added: DataFrame, name: str, table: str | None) -> DataFrame:
    """The stored predictions and the added rows, which get a new folder of their own; then `table`, if named, shows both."""
    path = run_folder(spark, name)
    added.write.parquet(path)
    if table:
        register_table(spark, table, table_path(data_dir, "predictions"), path)
    return read_table(spark, data_dir, "predictions").select(*PREDICTION_COLUMNS).unionAll(spark.read.schema(PREDICTION).parquet(path).select(*PREDICTION_COLUMNS))


def merge_enriched(spark: SparkSession, data_dir: str, table: str | None = None, set_aside: str | None = None) -> DataFrame:
    """The predictions table after loading the classifier's output, without adding anything twice.

    A message adds a row when no stored row has its sensor, event time and
    alert; of several such messages the first to arrive counts.  Stored rows
    stay where they are, and only those from the time that the messages cover
    are compared.  Messages that lack one of the three are written with their
    payload to `set_aside`, or a fresh folder under the work root.  New rows
    get a new folder, complete before the catalog table `table`, if named,
    shows it beside the stored ones, so readers see the old table or the new
    one.
    """
    use_utc(spark)
    messages = read_table(spark, data_dir, "enriched_messages").withColumn("payload", F.col("value"))
    incomplete = " OR ".join(f"{c} IS NULL" for c in IDENTITY)
    # Decoded once; payloads are kept only where they are needed.
    parsed = stored(parse_enriched(messages).withColumn("payload", F.when(F.expr(incomplete), F.col("payload"))), "decoded-enriched")
    append_run(parsed.where(incomplete).select("kafka_partition", "kafka_offset", "kafka_ts", "payload"), set_aside or run_folder(spark, "incomplete-enriched"))
    complete = parsed.where(f"NOT ({incomplete})")
    values = [c for c in PREDICTION_COLUMNS if c not in IDENTITY]
    arrival = [F.col(c) for c in ("kafka_ts", "kafka_partition", "kafka_offset")]
    # As text, which no time zone changes on its way through Python.
    start, end = complete.agg(F.min("event_time").cast("string"), F.max("event_time").cast("string")).first()
    known = read_table(spark, data_dir, "predictions").where(F.col("event_time").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))
    added = first_per_group(complete, IDENTITY, arrival, values).join(known.select(*IDENTITY), list(IDENTITY), "left_anti")
    return _extended(spark, data_dir, added.select(*PREDICTION_COLUMNS), "merged-predictions", table)


def recover_lost_alerts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The predictions table after an outage is made good: every alert of the raw readings that it lacks, classified and added.

    An alert is known by its sensor, event time and text; of several readings
    with the same three the first to arrive counts.  Stored rows stay as they
    are, so a second run adds nothing.  New rows get a new folder, complete
    before the catalog table `table`, if named, shows it beside the stored ones.
    """
    use_utc(spark)
    known = read_table(spark, data_dir, "predictions").select(*IDENTITY)
    readings = pseudonymize(parse_readings(read_table(spark, data_dir, "reading_messages"))).where(" AND ".join(f"{c} IS NOT NULL" for c in IDENTITY))
    lost = readings.join(known, list(IDENTITY), "left_anti")
    arrival = [F.col(c) for c in ("kafka_ts", "kafka_partition", "kafka_offset")]
    first = first_per_group(lost, IDENTITY, arrival, ["temperature", "humidity", "wind_speed", "lat", "lon"])
    added = enrich_alerts(first, lexicon(spark, data_dir)).select(*PREDICTION_COLUMNS)
    return _extended(spark, data_dir, added, "recovered-predictions", table)


def erase_sensors(
    spark: SparkSession, data_dir: str, sensor_ids: Sequence[str], target: str | None = None, tables: Mapping[str, str] | None = None
) -> DataFrame:
    """Forget sensors: rewrite the message archives and the predictions without anything that they sent.

    A message goes when its sensor is listed, or its payload, readable or not,
    holds a listed id or its pseudonym in double quotes.  The four stores are
    written to `target`, a data folder of the same layout, or a fresh one
    under the work root.  `tables` names the catalog table of each store that
    has one; once a store's new copy is complete, its table is switched to it.
    The old files are left for their owner to delete.  Ids reach the tasks as
    rows, not as part of the plan, so that plan texts in logs do not repeat
    them; the plan has only 32-bit codes, which many names share.  They pick
    out the messages to compare with the list, so its length costs the others
    nothing.  Returns rows_before, erased and kept per store.
    """
    use_utc(spark)
    out = target or run_folder(spark, "erased")
    ids = spark.createDataFrame([(i,) for i in sensor_ids], "id string").select("id", pseudonym(F.col("id")).alias("hash"))
    # One row that holds the whole list.
    listed = F.broadcast(ids.agg(F.collect_set("id").alias("_ids"), F.collect_set("hash").alias("_hashes")))
    # An id that holds quotes itself is found by its text up to the first one.
    spelled = F.explode(F.array("id", F.substring_index("id", '"', 1), "hash")).alias("name")
    codes = [r.code for r in ids.select(spelled).select(F.hash("name").alias("code")).distinct().collect()]
    coded = lambda name: F.hash(name).isin(codes)
    coded_payload = F.exists(F.split(F.col("_payload").cast("string"), '"'), coded)
    quoted = F.exists(F.concat("_ids", "_hashes"), lambda name: F.contains("_payload", F.encode(F.concat(F.lit('"'), name, F.lit('"')), "UTF-8")))

    report = None
    topics = {"reading_messages": (parse_readings, "sensor_id", "_ids"), "alert_messages": (parse_alerts, "sensor_id_hash", "_hashes"), "enriched_messages": (parse_enriched, "sensor_id_hash", "_hashes")}
    for store in (*topics, "predictions"):
        rows = read_table(spark, data_dir, store)
        if store in topics:
            parse, key, names = topics[store]
            checked = parse(rows.withColumn("_payload", F.col("value")), keys=(key,))
            gone = (coded(F.col(key)) | coded_payload) & (F.array_contains(names, F.col(key)) | quoted)
        else:
            checked = rows
            gone = coded(F.col("sensor_id_hash")) & F.array_contains("_hashes", F.col("sensor_id_hash"))
        kept = checked.join(listed, gone, "left_anti").select(*[F.col("_payload" if c == "value" and store in topics else c).alias(c) for c in rows.columns])
        kept.write.parquet(table_path(out, store))
        if tables and store in tables:
            switch_table(spark, tables[store], table_path(out, store))
        before, after = rows.agg(F.count("*").alias("rows_before")), read_table(spark, out, store).agg(F.count("*").alias("kept"))
        line = before.crossJoin(after).select(F.lit(store).alias("store"), "rows_before", (F.col("rows_before") - F.col("kept")).alias("erased"), "kept")
        report = line if report is None else report.unionAll(line)
    return report
