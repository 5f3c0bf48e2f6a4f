"""Property and edge-case checks: generated payloads, hashing, risk rule, partition independence."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from squall.functions.columns import pseudonym, risk_level
from squall.operators.parsing import parse_readings
from squall.plans import classification as C
from squall.operators import classify
from tests import brute

_values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-10**6, 10**6),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
    st.text(max_size=12),
    st.lists(st.integers(), max_size=2),
)
_keys = st.sampled_from(["sensor_id", "timestamp", "temperature", "humidity", "wind_speed", "alert", "location", "fw"])
_timestamps = st.sampled_from(
    ["2026-06-01T00:01:02.123456", "2026-06-01 00:01:02", "2026-06-01T00:01:02Z", "2026-06-01T00:01:02+00:00",
     "2026-02-30T01:00:00", "1780300800", "", "nope"]
)


@st.composite
def payloads(draw):
    """Made-up reading payloads: objects with random keys and value types, cut or malformed text."""
    kind = draw(st.sampled_from(["object", "object", "object", "broken", "other"]))
    if kind == "other":
        return draw(st.sampled_from([b"", b"null", b"42", b"[]", b"\xff\xfe{}", b'"text"', b"{} x"]))
    doc = {k: draw(_values) for k in draw(st.lists(_keys, max_size=6, unique=True))}
    if draw(st.booleans()):
        doc["timestamp"] = draw(_timestamps)
    if draw(st.booleans()):
        doc["location"] = {"lat": draw(st.one_of(st.floats(-90, 90), st.none(), st.text(max_size=3))),
                           "lon": draw(st.one_of(st.floats(-180, 180), st.none()))}
    text = json.dumps(doc, allow_nan=True, ensure_ascii=draw(st.booleans()))
    if kind == "broken":
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    return text.encode("utf-8")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=15, deadline=None)
@given(st.lists(payloads(), min_size=1, max_size=40))
def test_parse_matches_python_json_on_generated_payloads(spark, batch):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "kafka_offset long, value binary")
    got = {r.kafka_offset: r for r in parse_readings(df).collect()}
    for i, p in enumerate(batch):
        corrupt, f = brute.parse_payload(p)
        r = got[i]
        assert r.is_corrupt == corrupt, p
        for k in ("timestamp", "alert", "lat", "lon", "temperature", "humidity", "wind_speed"):
            assert _same(getattr(r, k), f[k]), (p, k, getattr(r, k), f[k])
        assert r.event_time == brute.parse_time(f["timestamp"]), p


def test_pseudonym_rounds(spark):
    df = spark.createDataFrame([("SENSOR_0",), (None,)], "sensor_id string")
    one, two = df.select(pseudonym(F.col("sensor_id")), pseudonym(F.col("sensor_id"), 2)).collect()[0]
    # Documented hashes of SENSOR_0 after one and two rounds.
    assert one == "e230571a629356d581f54d624780eafc87d01f8986ced3e60d78d5e9f3343650"
    assert two == "2b558bcf5661c2c99b91ba917d2f02d452a8d8bcfff478608fd7aea6f2eb36c2"
    assert df.select(pseudonym(F.col("sensor_id"))).collect()[1][0] is None


def test_risk_rule_edges(spark):
    df = spark.createDataFrame([("cyclone",), ("heatwave",), ("Storm",), ("tornado",), (None,)], "e string")
    assert [r[0] for r in df.select(risk_level(F.col("e"))).collect()] == ["HIGH", "MEDIUM", "LOW", "LOW", "LOW"]


def test_documented_batch_example(spark, sf001):
    scorer = C.lexicon(spark, sf001)
    # The three-alert request of the batch endpoint's documentation.
    req = spark.createDataFrame([(1, ["Heatwave warning", "चक्रवात चेतावनी", "Cyclone Alert"])], "request_id long, alerts array<string>")
    got = [(r.predicted_event, r.risk_level) for r in classify.analyze_batch(req, scorer).orderBy("pos").collect()]
    assert got == [("heatwave", "MEDIUM"), ("cyclone", "HIGH"), ("cyclone", "HIGH")]


def test_results_ignore_slice_count(spark, sf001):
    from squall.operators.sequence import longest_gap, running_max_before

    rows = parse_readings(spark.read.parquet(f"{sf001}/reading_messages.parquet"), keys=("sensor_id", "timestamp"))
    rows = rows.where(F.col("sensor_id").isNotNull())
    results = []
    for n in (1, 3, 17):
        gaps = longest_gap(rows, ["sensor_id"], "event_time", partitions=n)
        results.append(sorted(map(tuple, gaps.collect()), key=str))
    assert results[0] == results[1] == results[2]
    timed = rows.where(F.col("event_time").isNotNull())
    maxima = []
    for n in (1, 5):
        out = running_max_before(timed, ["kafka_ts", "kafka_partition", "kafka_offset"], "event_time", "m", partitions=n)
        maxima.append(sorted((r.kafka_partition, r.kafka_offset, r.m) for r in out.collect()))
    assert maxima[0] == maxima[1]
