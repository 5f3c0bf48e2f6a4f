"""Physical-plan checks: pushed filters, broadcast joins, pruned JSON, JVM-only paths."""

import contextlib
import io

from squall.plans import classification as C
from squall.plans import dashboard as D
from squall.plans import readings as R


def plan(df) -> str:
    """The formatted physical plan, as `explain` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_dashboard_filters_reach_the_scan(spark, sf001):
    text = plan(D.dashboard_summary(spark, sf001))
    assert "PushedFilters" in text and "In(risk_level" in text and "GreaterThanOrEqual(confidence,0.5)" in text


def test_city_filter_pushes_box_bounds(spark, sf001):
    text = plan(D.filter_city(spark, sf001, "Belmora"))
    assert "GreaterThanOrEqual(lat" in text and "LessThanOrEqual(lon" in text


def test_city_join_broadcasts_small_index(spark, sf001):
    text = plan(D.city_risk_summary(spark, sf001))
    assert "BroadcastHashJoin" in text and "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_no_python_outside_model_path(spark, sf001):
    for df in (C.city_alert_summary(spark, sf001), R.sensor_health(spark, sf001), D.city_top_alert(spark, sf001)):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text
    assert "ArrowEvalPython" in plan(C.model_analyze_batch(spark, sf001))


def test_json_parse_reads_only_needed_keys(spark, sf001):
    text = plan(R.records_per_minute(spark, sf001))
    assert text.count("from_json(") == 1
    assert "wind_speed" not in text and "humidity" not in text and "alert" not in text


def test_top_one_per_city_is_an_aggregate(spark, sf001):
    text = plan(D.city_top_alert(spark, sf001))
    assert "HashAggregate" in text or "ObjectHashAggregate" in text or "SortAggregate" in text
    assert "Window" not in text


def test_two_step_ordered_queries_decode_once(spark, sf001):
    for df in (R.watermark_late_readings(spark, sf001), R.sensor_reporting_interval(spark, sf001)):
        df.collect()
        text = plan(df)
        assert "ReusedExchange" in text


def test_city_label_join_is_a_hash_join(spark, sf001):
    text = plan(R.sensor_city_changes(spark, sf001))
    assert "BroadcastHashJoin" in text and "NestedLoopJoin" not in text and "CartesianProduct" not in text
