"""Catalog registration, strict payloads, topic writers and model loading under awkward input."""

import json
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from squall.operators import geo, inference
from squall.operators.classify import LexiconScorer, score_labels
from squall.operators.parsing import parse_readings
from squall.plans import dashboard, messages, readings, tables
from squall.sources import predictions
from squall.streaming import jobs


def test_similar_paths_keep_their_own_rows(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/predictions.parquet")
    long_name = "x" * 90
    for folder, n in ((f"a/{long_name}", 3), (f"b/{long_name}", 5), ("a-b", 7), ("a_b", 9)):
        rows.limit(n).write.parquet(f"{tmp_path}/{folder}/predictions.parquet")
    for folder, n in ((f"a/{long_name}", 3), (f"b/{long_name}", 5), ("a-b", 7), ("a_b", 9)):
        assert tables.predictions_table_scan(spark, f"{tmp_path}/{folder}").count() == n


def test_a_named_table_moves_to_a_compacted_folder(spark, sf0001, tmp_path):
    source = f"{sf0001}/predictions.parquet"
    predictions.register_predictions(spark, "moved_predictions", source)
    before = predictions.scan_predictions(spark, "moved_predictions").count()
    tables.compact_predictions(spark, sf0001, f"{tmp_path}/by-day", table="moved_predictions")
    assert predictions.scan_predictions(spark, "moved_predictions").count() == before
    assert "by-day" in spark.table("moved_predictions").inputFiles()[0]
    assert os.path.exists(source)


def test_quarantine_returns_its_own_run_and_passes_the_rest_on(spark, sf0001, tmp_path):
    quarantine, passed = f"{tmp_path}/quarantine", f"{tmp_path}/passed"
    total = spark.read.parquet(f"{sf0001}/reading_messages.parquet").count()
    first = readings.bad_reading_messages(spark, sf0001, quarantine, passed).count()
    assert first > 0 and spark.read.parquet(passed).count() == total - first
    assert readings.bad_reading_messages(spark, sf0001, quarantine).count() == first
    assert spark.read.parquet(quarantine).groupBy("run").count().count() == 2
    invalid = messages.invalid_enriched_messages(spark, sf0001, f"{tmp_path}/enriched").count()
    assert messages.invalid_enriched_messages(spark, sf0001, f"{tmp_path}/enriched").count() == invalid


def test_city_labels_of_overlapping_boxes(spark):
    cities = spark.createDataFrame([("b", 0.5, 0.5), ("a", 1.0, 1.0), ("far", -40.0, 9.0), ("none", None, 1.0)], "city string, lat double, lon double")
    nan = float("nan")
    rows = [(1, 0.8, 0.8), (2, 0.0, 0.0), (3, 1.6, 1.6), (4, 20.0, 20.0), (5, None, 0.8), (6, nan, 0.8), (7, 0.8, nan), (7, -40.6, 8.4)]
    found = geo.with_city_label(spark.createDataFrame(rows, "id int, lat double, lon double"), cities).select("id", "cities").collect()
    assert sorted(map(tuple, found)) == [(1, "a, b"), (2, "b"), (3, "a"), (4, ""), (5, ""), (6, ""), (7, ""), (7, "far")]


# Made-up payloads.
@pytest.mark.parametrize("text", [
    '{"sensor_id":"a"} {"sensor_id":"b"}', '{"sensor_id":"a"} junk}', '{"sensor_id":"a"}}', '{"sensor_id":"a"},{}', '{"sensor_id":"a"}, {"sensor_id":"b"}'])
def test_text_after_the_object_is_unreadable(spark, text):
    row = parse_readings(spark.createDataFrame([(text,)], "value string")).first()
    assert row["is_corrupt"] and row["sensor_id"] is None


def test_quoted_numbers_are_text(spark):
    payload = '{"temperature":"NaN","humidity":NaN,"wind_speed":"Infinity","location":{"lat":"NaN","lon":NaN},"sensor_id":"a"}'
    row = parse_readings(spark.createDataFrame([(payload,)], "value string")).first()
    assert not row["is_corrupt"] and row["sensor_id"] == "a"
    assert row["temperature"] is None and row["wind_speed"] is None and row["lat"] is None
    assert np.isnan(row["humidity"]) and np.isnan(row["lon"])


def test_nan_coordinates_survive_the_alert_topic(spark):
    payload = '{"sensor_id":"a","location":{"lat":NaN,"lon":1.5},"alert":"storm"}'
    message = jobs.alert_messages(spark.createDataFrame([(payload,)], "value string")).first()["value"]
    assert '"lat":NaN' in message
    assert np.isnan(parse_readings(spark.createDataFrame([(message,)], "value string")).first()["lat"])


def test_large_lexicon(spark):
    cues = [("flood", 1, 0.0, f"cue{k}x", 1.0) for k in range(20_000)] + [("storm", 2, 0.5, None, None)]
    scorer = LexiconScorer.from_table(spark.createDataFrame(cues, "label string, label_pos int, prior double, cue string, weight double"))
    rows = score_labels(spark.createDataFrame([("CUE19999X and cue7x",), ("calm",)], "alert string"), "alert", scorer)
    assert rows.count() == 2


def test_dashboard_panels_take_the_users_choice(spark, sf0001):
    chosen = dashboard.risk_distribution(spark, sf0001, levels=["HIGH"], minimum=0.9).toPandas()
    expected = spark.read.parquet(f"{sf0001}/predictions.parquet").where(
        "risk_level = 'HIGH' and confidence >= 0.9 and not isnan(confidence) and lat is not null and lon is not null and not isnan(lat) and not isnan(lon)").count()
    assert chosen["count"].sum() == expected and set(chosen["risk_level"]) <= {"HIGH"}


def test_a_closure_loads_its_model_once_per_process(spark, tmp_path):
    log = str(tmp_path / "loads")

    def load():
        with open(log, "a") as f:
            f.write(json.dumps(os.getpid()) + "\n")
        return lambda texts, labels: np.ones((len(texts), len(labels)))

    rows = spark.range(400).select(F.col("id").cast("string").alias("alert")).repartition(12)
    for _ in range(2):
        inference.enrich_with_model(rows, load, ["flood", "storm"]).collect()
    loads = pd.read_csv(log, header=None)[0]
    assert loads.is_unique
