"""Predictions table: JSON round trip, compaction, catalog scans with refresh."""

import json
import math
import os
import threading
from datetime import datetime, timezone

import pandas as pd

from pyspark.sql import functions as F

from squall import schemas
from squall.plans import tables as T
from squall.sources import predictions as P
from squall.sources.tables import read_table, register_table
from squall.streaming import jobs
from tests import brute
from tests.frames import assert_same


def _same_value(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_messages_round_trip(spark, sf001):
    msgs = T.predictions_to_messages(spark, sf001).toPandas()
    rows = read_table(spark, sf001, "predictions").collect()
    assert len(msgs) == len(rows)
    parsed = []
    for v in msgs.value:
        d = json.loads(v)
        assert set(d) <= set(schemas.PREDICTION_COLUMNS)
        t = d.get("event_time")
        if t is not None:
            assert len(t.split(".")[1].rstrip("Z")) == 6
            d["event_time"] = datetime.fromisoformat(t.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
        parsed.append(tuple(d.get(c) for c in schemas.PREDICTION_COLUMNS))
    original = [tuple(r) for r in rows]
    key = lambda r: tuple(str(x) for x in r)
    for a, b in zip(sorted(parsed, key=key), sorted(original, key=key)):
        assert all(_same_value(x, y) for x, y in zip(a, b)), (a, b)


def test_compaction_keeps_every_row(spark, sf001, tmp_path):
    target = str(tmp_path / "compacted")
    original = brute.read_table(sf001, "predictions")
    bytes_per_row = os.path.getsize(f"{sf001}/predictions.parquet") / len(original)
    got = T.compact_predictions(spark, sf001, target=target, target_file_bytes=int(bytes_per_row * 401)).toPandas()
    assert_same(got[schemas.PREDICTION_COLUMNS], original)
    days = pd.to_datetime(got.event_time).dt.date
    assert all((d is None and pd.isna(t)) or d == e for d, e, t in zip(got.day, days, got.event_time))
    for day_dir in os.listdir(target):
        if not day_dir.startswith("day="):
            continue
        sizes = [len(pd.read_parquet(os.path.join(target, day_dir, f)))
                 for f in os.listdir(os.path.join(target, day_dir)) if f.endswith(".parquet")]
        assert min(sizes) >= 400 or len(sizes) == 1, (day_dir, sizes)


def test_compaction_spreads_copies_of_a_row(spark, tmp_path):
    values = ("a", None, 1.0, 1.0, 1.0, "x", "flood", "HIGH", 0.9, 1.0, 1.0)
    spark.createDataFrame([values] * 1000, schemas.PREDICTION).coalesce(1).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.schema(schemas.PREDICTION).parquet(str(tmp_path / "rows"))
    P.compact(stored, str(tmp_path / "compacted"), target_file_bytes=1000, bytes_per_row=4.0)
    places = spark.read.parquet(str(tmp_path / "compacted")).select("_metadata.file_path").groupBy("file_path").count().collect()
    assert len(places) > 1 and sum(p["count"] for p in places) == 1000 and max(p["count"] for p in places) < 1000


def test_table_scan_sees_committed_files_only(spark, sf001, tmp_path):
    path, ckpt = str(tmp_path / "preds"), str(tmp_path / "ckpt")
    topic = str(tmp_path / "topic")
    enriched = read_table(spark, sf001, "enriched_messages")
    half = enriched.where("kafka_offset % 2 = 0")
    half.write.parquet(topic + "/a")
    source = lambda: spark.readStream.schema(schemas.MESSAGE).parquet(topic + "/*")
    jobs.start_store_enriched(source(), path, ckpt, {"availableNow": True}).awaitTermination()
    P.register_predictions(spark, "scan_test", path)
    first = P.scan_predictions(spark, "scan_test").count()
    assert first == half.count()

    enriched.where("kafka_offset % 2 = 1").write.parquet(topic + "/b")
    jobs.start_store_enriched(source(), path, ckpt, {"availableNow": True}).awaitTermination()
    assert spark.table("scan_test").count() in (first, enriched.count())
    # A file dropped into the folder by another writer is not part of the table.
    read_table(spark, sf001, "predictions").limit(5).write.mode("append").parquet(path + "/stray")
    assert P.scan_predictions(spark, "scan_test").count() == enriched.count()


def test_predictions_table_scan_query(spark, sf001):
    got = T.predictions_table_scan(spark, sf001).toPandas()
    assert_same(got, brute.read_table(sf001, "predictions"))


def test_republish_and_switch_table(spark, sf0001, tmp_path):
    topic = str(tmp_path / "topic")
    messages = T.predictions_to_messages(spark, sf0001, topic=topic)
    assert spark.read.text(topic).count() == messages.count()

    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    stored = read_table(spark, sf0001, "predictions")
    stored.write.parquet(old)
    stored.where("risk_level = 'HIGH'").write.parquet(new)
    P.register_predictions(spark, "switch_test", old)
    assert P.scan_predictions(spark, "switch_test").count() == stored.count()
    T.switch_table(spark, "switch_test", new)
    assert P.scan_predictions(spark, "switch_test").count() == stored.where("risk_level = 'HIGH'").count()


def test_readers_see_all_old_or_all_new_rows(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "predictions")
    total = rows.count()
    rows.write.parquet(str(tmp_path / "old"))
    P.register_predictions(spark, "polled", str(tmp_path / "old"))
    seen, done = [], threading.Event()

    def poll():
        while not done.is_set():
            seen.append(spark.table("polled").agg(F.count("*"), F.count("event_time"), F.count("sensor_id_hash")).first()[0])

    reader = threading.Thread(target=poll)
    reader.start()
    try:
        for _ in range(3):
            T.compact_predictions(spark, sf0001, table="polled")
            merged = T.merge_enriched(spark, sf0001, table="polled").count()
    finally:
        done.set()
        reader.join()
    assert len(seen) > 5 and set(seen) <= {total, merged}
    assert spark.table("polled").count() == merged


def test_erasure_switches_every_store(spark, sf0001):
    names = {name: f"stored_{name}" for name in ("reading_messages", "alert_messages", "enriched_messages", "predictions")}
    for name, table in names.items():
        register_table(spark, table, f"{sf0001}/{name}.parquet")
    busiest = brute.read_messages(sf0001).sensor_id.value_counts().index[0]
    report = {r.store: r for r in T.erase_sensors(spark, sf0001, [busiest], tables=names).collect()}
    assert {name: spark.table(table).count() for name, table in names.items()} == {name: report[name].kept for name in names}
    assert report["reading_messages"].erased > 0
