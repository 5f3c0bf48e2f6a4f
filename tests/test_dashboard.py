"""Dashboard queries against DuckDB SQL and plain-pandas versions."""

import math
import os

import pandas as pd
import pytest

from squall.plans import dashboard as D
from tests import brute
from tests.frames import assert_same, duck

SQL_CHECKED = [
    ("filter_risk", D.FILTER_RISK_SQL),
    ("filter_confidence", D.FILTER_CONFIDENCE_SQL),
    ("drop_unlocated", D.DROP_UNLOCATED_SQL),
    ("filter_city", D.FILTER_CITY_SQL),
    ("assign_city", D.ASSIGN_CITY_SQL),
    ("dashboard_summary", D.DASHBOARD_SUMMARY_SQL),
    ("risk_distribution", D.RISK_DISTRIBUTION_SQL),
    ("event_distribution", D.EVENT_DISTRIBUTION_SQL),
    ("city_risk_summary", D.CITY_RISK_SUMMARY_SQL),
    ("city_daily_risk", D.CITY_DAILY_RISK_SQL),
    ("risk_heatmap", D.RISK_HEATMAP_SQL),
    ("confidence_distribution", D.CONFIDENCE_DISTRIBUTION_SQL),
    ("city_top_alert", D.CITY_TOP_ALERT_SQL),
    ("confidence_trend", D.CONFIDENCE_TREND_SQL),
    ("alert_volume_trend", D.ALERT_VOLUME_TREND_SQL),
    ("high_risk_windows", D.HIGH_RISK_WINDOWS_SQL),
    ("sensor_alert_summary", D.SENSOR_ALERT_SUMMARY_SQL),
    ("sensor_alert_bursts", D.SENSOR_ALERT_BURSTS_SQL),
    ("label_drift_by_day", D.LABEL_DRIFT_BY_DAY_SQL),
    ("city_risk_escalations", D.CITY_RISK_ESCALATIONS_SQL),
    ("repeated_sensor_alerts", D.REPEATED_SENSOR_ALERTS_SQL),
    ("risk_rule_mismatch_rate", D.RISK_RULE_MISMATCH_RATE_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CHECKED, ids=[n for n, _ in SQL_CHECKED])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, name, sql, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    actual = getattr(D, name)(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    if "day" in expected.columns:
        expected["day"] = pd.to_datetime(expected["day"]).dt.date
    assert_same(actual, expected)


def _dashboard_pdf(folder):
    p = brute.read_table(folder, "predictions")
    ok = (
        p.risk_level.isin(["HIGH", "MEDIUM", "LOW"])
        & p.confidence.notna() & (p.confidence >= 0.5)
        & p.lat.notna() & p.lon.notna()
    )
    return p[ok].copy()


def _label(lat, lon):
    def fmt(x):
        v = float(round(x * 100) / 100) if False else float(__import__("numpy").rint(x * 100) / 100)
        return repr(v)
    return f"{fmt(lat)}, {fmt(lon)}"


def test_location_risk_counts_and_labels(spark, sf001):
    d = _dashboard_pdf(sf001)
    d["location"] = [_label(a, b) for a, b in zip(d.lat, d.lon)]
    expected = d.groupby("location").agg(
        alerts=("risk_level", "size"),
        high=("risk_level", lambda s: int((s == "HIGH").sum())),
        medium=("risk_level", lambda s: int((s == "MEDIUM").sum())),
        low=("risk_level", lambda s: int((s == "LOW").sum())),
    ).reset_index()
    assert_same(D.location_risk_counts(spark, sf001).toPandas(), expected)
    assert_same(D.distinct_locations(spark, sf001).toPandas(), expected[["location"]])


def test_location_label_format(spark):
    from pyspark.sql import functions as F

    from squall.functions.columns import location_label

    df = spark.createDataFrame([(40.712, -74.001), (6.4, 51.149999), (0.004, -0.004)], "lat double, lon double")
    got = [r[0] for r in df.select(location_label(F.col("lat"), F.col("lon"))).collect()]
    assert got == ["40.71, -74.0", "6.4, 51.15", "0.0, -0.0"]


def _first(d, keys, sort_cols, ascending):
    d = d.sort_values(sort_cols, ascending=ascending, na_position="last", kind="mergesort")
    return d.groupby(keys, as_index=False).head(1)


def test_location_first_alert(spark, sf001):
    d = _dashboard_pdf(sf001)
    d["location"] = [_label(a, b) for a, b in zip(d.lat, d.lon)]
    exp = _first(d, ["location"], ["event_time", "sensor_id_hash"], [True, True])
    cols = ["location", "event_time", "sensor_id_hash", "risk_level", "alert", "confidence"]
    assert_same(D.location_first_alert(spark, sf001).toPandas(), exp[cols])
    one = exp.iloc[0]["location"]
    got = D.location_first_alert(spark, sf001, label=one).toPandas()
    assert list(got.location) == [one]


def test_city_risk_banner(spark, sf001):
    top = D.city_top_alert(spark, sf001).toPandas().set_index("city")
    banner = D.city_risk_banner(spark, sf001).toPandas().set_index("city")
    assert set(top.index) == set(banner.index)
    heads = {"HIGH": ("error", "🚨 HIGH RISK"), "MEDIUM": ("warning", "⚠ MEDIUM RISK")}
    for city, row in top.iterrows():
        sev, head = heads.get(row.risk_level, ("success", "✅ LOW RISK"))
        assert banner.loc[city, "severity"] == sev
        assert banner.loc[city, "message"] == f"{head}\n\n{row.alert}\n\nConfidence: {row.confidence!r}"


def test_dashboard_fetch_and_top_alerts(spark, sf001):
    p = brute.read_table(sf001, "predictions")
    got = D.dashboard_fetch(spark, sf001, n=100).toPandas()
    assert len(got) == 100
    newest = p.event_time.dropna().sort_values(ascending=False).head(100)
    assert list(pd.to_datetime(got.event_time)) == [t.tz_convert("UTC").tz_localize(None) for t in newest]
    assert len(D.dashboard_fetch(spark, sf001, n=10**6).toPandas()) == len(p)

    d = _dashboard_pdf(sf001)
    exp = d.sort_values(["confidence", "event_time", "sensor_id_hash"], ascending=[False, True, True],
                        na_position="last", kind="mergesort").head(20)
    got = D.top_alerts(spark, sf001).toPandas().sort_values("rank")
    assert list(got["rank"]) == list(range(1, 21))
    assert list(got.confidence) == list(exp.confidence)


def test_temperature_trend(spark, sf001):
    d = _dashboard_pdf(sf001)
    d = d[d.event_time.notna()].copy()
    d["bucket_start"] = d.event_time.dt.tz_convert("UTC").dt.tz_localize(None).dt.floor("h")
    exp = d.groupby("bucket_start").agg(row_count=("temperature", "size"), mean_temperature=("temperature", "mean")).reset_index()
    assert_same(D.temperature_trend(spark, sf001).toPandas(), exp)


def test_alert_phrase_frequency(spark, sf001):
    p = brute.read_table(sf001, "predictions")
    p = p[p.alert.notna()].copy()
    p["phrase"] = p.alert.map(lambda s: s.strip().lower())
    p = p[p.phrase != ""]
    exp = p.groupby("phrase").agg(
        alerts=("alert", "size"), sensors=("sensor_id_hash", "nunique"),
        high=("risk_level", lambda s: int((s == "HIGH").sum())),
    ).reset_index()
    assert_same(D.alert_phrase_frequency(spark, sf001).toPandas(), exp)


def test_dedup_predictions(spark, sf001):
    p = brute.read_table(sf001, "predictions")
    got = D.dedup_predictions(spark, sf001).toPandas()
    key = lambda df: {tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                      for r in df.astype(object).where(df.notna(), None).itertuples(index=False)}
    assert len(got) == len(key(got))
    assert len(got) < len(p)


def test_filters_on_odd_rows(spark, tmp_path):
    from squall.operators import filters

    # Made-up rows covering the edge cases of the dashboard filters.
    rows = [
        ("a", "HIGH", 0.5, 1.0, 1.0),
        ("b", "high", 0.9, 1.0, 1.0),
        ("c", "Medium ", 0.9, 1.0, 1.0),
        ("d", None, 0.9, 1.0, 1.0),
        ("e", "LOW", 0.499, 1.0, 1.0),
        ("f", "LOW", float("nan"), 1.0, 1.0),
        ("g", "LOW", None, 1.0, 1.0),
        ("h", "MEDIUM", 0.7, None, 1.0),
        ("i", "MEDIUM", 0.7, 1.0, float("nan")),
        ("j", "MEDIUM", 0.7, 95.0, 200.0),
    ]
    df = spark.createDataFrame(rows, "alert string, risk_level string, confidence double, lat double, lon double")
    kept = lambda out: sorted(r.alert for r in out.collect())
    assert kept(filters.filter_risk(df)) == ["a", "e", "f", "g", "h", "i", "j"]
    assert kept(filters.filter_risk(df, [])) == []
    assert kept(filters.filter_confidence(df)) == ["a", "b", "c", "d", "h", "i", "j"]
    assert kept(filters.drop_unlocated(df)) == ["a", "b", "c", "d", "e", "f", "g", "j"]
    assert kept(filters.dashboard_rows(df)) == ["a", "j"]


def test_city_box_edges(spark):
    from squall.operators import geo

    cities = spark.createDataFrame([("X", 10.0, 20.0, 15.0), ("Y", 10.5, 20.5, 15.0)], "city string, lat double, lon double, base_temp double")
    # Made-up points: corners, just outside, overlapping boxes, missing coordinates.
    pts = spark.createDataFrame(
        [(1, 10.0 + 0.6, 20.0 - 0.6), (2, 10.0 + 0.6 + 1e-9, 20.0), (3, 10.3, 20.3), (4, None, 20.0),
         (5, float("nan"), 20.0), (6, 50.0, 50.0)],
        "id int, lat double, lon double",
    )
    got = sorted((r.id, r.city) for r in geo.assign_city(pts, cities).collect())
    # 1 sits on X's corner, 2 is just past X's edge but inside Y, 3 is in both.
    assert got == [(1, "X"), (2, "Y"), (3, "X"), (3, "Y")]
    assert geo.assign_city(pts, cities).columns == ["id", "lat", "lon", "city"]


def test_unknown_city_and_zero_radius(spark, sf001):
    assert D.filter_city(spark, sf001, city="Nowhere").count() == 0
    # A zero radius keeps only rows exactly at the centre; none lie there.
    assert D.filter_city(spark, sf001, city="Belmora", radius=0.0).count() == 0
    wide = D.filter_city(spark, sf001, city="Belmora", radius=1.0).count()
    assert wide >= D.filter_city(spark, sf001, city="Belmora").count()


def test_headline_on_no_rows(spark):
    from squall import schemas
    from squall.operators import reports

    empty = spark.createDataFrame([], schemas.PREDICTION)
    row = reports.headline(empty).collect()[0]
    assert (row.records, row.high, row.medium, row.mean_confidence) == (0, 0, 0, None)
    assert reports.headline(empty, by=["risk_level"]).count() == 0
    assert reports.top_alerts(empty).count() == 0


def test_alert_volume_follows_the_controls(spark, sf0001):
    chosen = D.alert_volume_trend(spark, sf0001, levels=["HIGH"], minimum=0.7).collect()
    rows = spark.read.parquet(f"{sf0001}/predictions.parquet").where(
        "risk_level = 'HIGH' AND confidence >= 0.7 AND NOT isnan(confidence) AND event_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)")
    assert {r.risk_level for r in chosen} == {"HIGH"} and sum(r.alerts for r in chosen) == rows.count()
