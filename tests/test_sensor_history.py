"""As-of joins, drift and live totals against row-by-row Python versions."""

import collections
import math
import os
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from squall.operators.sequence import greatest_shift, latest_before
from squall.plans import alerts as A
from squall.plans import readings as R
from squall.plans import tables as T
from squall.sources.tables import read_table
from squall.streaming import totals
from tests import brute
from tests.conftest import data_dir
from tests.frames import assert_same


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def by_sensor(folder):
    """Readings with an id and a time, by hashed id."""
    found = collections.defaultdict(list)
    for r in brute.read_messages(folder).astype(object).to_dict("records"):
        if isinstance(r["sensor_id"], str) and not pd.isna(r["event_time"]):
            found[brute.sha(r["sensor_id"])].append(r)
    return found


@pytest.mark.parametrize("slices", ["1", "7"])
def test_weather_before_alerts(spark, folder, slices):
    readings, expected = by_sensor(folder), []
    stored = brute.read_table(folder, "predictions").astype(object)
    for row in stored.to_dict("records"):
        time = None if pd.isna(row["event_time"]) else pd.Timestamp(row["event_time"])
        time = time if time is None or time.tzinfo is None else time.tz_convert("UTC").tz_localize(None)
        earlier = [r for r in readings.get(row["sensor_id_hash"], []) if time is not None and r["event_time"] < time]
        last = max(earlier, key=lambda r: (r["event_time"], r["kafka_ts"], r["kafka_partition"], r["kafka_offset"]), default={})
        expected.append({**row, **{f"before_{name}": last.get(source) for name, source in
                                   (("time", "event_time"), *[(c, c) for c in ("temperature", "humidity", "wind_speed", "lat", "lon")])}})
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", slices)
    try:
        actual = A.weather_before_alerts(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # Pandas has no null among numbers.
    numbers = [f"before_{name}" for name in ("temperature", "humidity", "wind_speed", "lat", "lon")]
    assert_same(actual, pd.DataFrame(expected, dtype=object)[list(actual.columns)].astype(dict.fromkeys(numbers, float)))


def test_latest_before_with_one_busy_key(spark):
    right = [("a", t, t % 3, t) for t in range(0, 3000, 3)] + [("a", 300, 9, -1), ("b", 5, 0, 5), (None, 1, 0, 1), ("c", None, 0, 1)]
    left = [("a", t) for t in range(0, 3000, 7)] * 2 + [("b", 5), ("b", 9000), ("d", 1), (None, 7), ("a", None)]
    stamp = F.timestamp_seconds("t")
    rows = latest_before(spark.createDataFrame(left, "k string, t long").withColumn("at", stamp), spark.createDataFrame(right, "k string, t long, o long, v long").withColumn("at", stamp),
                         "k", "at", ["o"], ["v"], partitions=16).collect()

    def latest(k, t):
        return max(((x, o, v) for key, x, o, v in right if None not in (k, t, x) and key == k and x < t), default=(None,) * 3)[2]
    assert collections.Counter((r.k, r.t, r.before_v) for r in rows) == collections.Counter((k, t, latest(k, t)) for k, t in left)


def shift(rows):
    """(n, time after the split, shift, score) of (time, order, value) rows; None if all values are equal."""
    values = [v for *_, v in rows]
    if len(set(values)) < 2:
        return None
    mean, sums = statistics.fmean(values), [0.0]
    for v in values:
        sums.append(sums[-1] + v)
    k = max(range(1, len(values)), key=lambda k: (round(abs(sums[k] - k * mean), 9), -k))
    return (len(values), rows[k][0], statistics.fmean(values[k:]) - statistics.fmean(values[:k]), abs(sums[k] - k * mean) / (statistics.pstdev(values) * math.sqrt(len(values))))


def test_drift_onset(spark, folder):
    expected = []
    for sensor, readings in by_sensor(folder).items():
        rows = sorted((r["event_time"], r["temperature"]) for r in readings if r["temperature"] is not None and -90 <= r["temperature"] <= 60)
        found = shift([(t, x, x - 5 * math.sin(2 * math.pi * t.hour / 24)) for t, x in rows])
        if found:
            expected.append((sensor, *found))
    actual = R.sensor_drift_onset(spark, folder).toPandas()
    assert_same(actual, pd.DataFrame(expected, columns=actual.columns), rel=1e-6)


@pytest.mark.parametrize("slices", [1, 5, 40])
def test_planted_shift_is_found_whatever_the_slices(spark, slices):
    rows = [(f"s{s}", 60 * k + s, round(k % 5 / 10 + 3 * (k >= 100 + 10 * s), 1)) for s in range(5) for k in range(300)] + [("flat", k, 1.0) for k in range(9)] + [("one", 1, 1.0)]
    df = spark.createDataFrame(rows, "k string, t long, v double").withColumn("at", F.timestamp_seconds("t"))
    found = {r.k: (r.n, r.at, round(r.shift, 6)) for r in greatest_shift(df, "k", ["at", "v"], "v", partitions=slices).select("k", "n", F.unix_seconds("split_time").alias("at"), "shift").collect()}
    assert found == {f"s{s}": (300, 60 * (100 + 10 * s) + s, 3.0) for s in range(5)}


def test_rows_are_never_broadcast(spark, tmp_path, capsys):
    # Stored rows, since Spark broadcasts only what it estimates to be small.
    spark.createDataFrame([("a", 1, 1.0), ("a", 2, 3.0), ("b", 1, 2.0)], "k string, t long, v double").withColumn("at", F.timestamp_seconds("t")).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    for found in (greatest_shift(df, "k", ["at", "v"], "v", partitions=2), latest_before(df, df, "k", "at", ["v"], ["v"], partitions=2)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def panels(folder):
    found = collections.defaultdict(list)
    for raw in brute.read_messages(folder, "enriched_messages").value:
        corrupt, r = brute.parse_payload(raw)
        more = {} if corrupt else brute.json.loads(bytes(raw).decode())
        level, confidence = more.get("risk_level"), brute._num(more.get("confidence"))
        if level in ("HIGH", "MEDIUM", "LOW") and confidence is not None and confidence >= 0.5 and brute.usable(r["lat"]) and brute.usable(r["lon"]):
            for key in (("total", "all"), ("risk", level), ("event", brute._str(more.get("predicted_event")))):
                if key[1] is not None:
                    found[key].append((level, confidence))
    return [(*key, len(x), sum(v == "HIGH" for v, _ in x), sum(v == "MEDIUM" for v, _ in x), statistics.fmean(c for _, c in x)) for key, x in found.items()]


def test_recovered_alerts(spark, folder, tmp_path):
    stored = brute.read_table(folder, "predictions").astype(object)

    def identity(sensor, time, alert):
        return None if any(pd.isna(x) for x in (sensor, time, alert)) else (sensor, brute.micros(time), alert)
    known = {identity(r["sensor_id_hash"], r["event_time"], r["alert"]) for r in stored.to_dict("records")}
    lost, words = {}, brute.lexicon(folder)
    for sensor, readings in by_sensor(folder).items():
        for r in readings:
            key = identity(sensor, r["event_time"], r["alert"])
            if key is not None and key not in known:
                arrival = r["kafka_ts"], r["kafka_partition"], r["kafka_offset"]
                lost[key] = min([(arrival, (sensor, r)), *([lost[key]] if key in lost else [])], key=lambda x: x[0])
    added = []
    for _, (sensor, r) in lost.values():
        event, level, score, *_ = brute.classify(r["alert"], words)
        added.append((sensor, r["event_time"], r["temperature"], r["humidity"], r["wind_speed"], r["alert"], event, level, round(score, 3), r["lat"], r["lon"]))
    assert added
    table = f"recovered_{os.path.basename(folder).replace('.', '_')}"
    actual = T.recover_lost_alerts(spark, folder, table=table)
    numbers = ["temperature", "humidity", "wind_speed", "confidence", "lat", "lon"]
    expected = pd.concat([stored, pd.DataFrame(added, columns=actual.columns, dtype=object)]).astype(dict.fromkeys(numbers, float))
    assert_same(actual.toPandas(), expected.astype(object).astype(dict.fromkeys(numbers, float)))
    # After the repair nothing is left to recover.
    for name in ("reading_messages", "label_cues"):
        os.symlink(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.table(table).write.parquet(str(tmp_path / "predictions.parquet"))
    assert T.recover_lost_alerts(spark, str(tmp_path)).count() == len(expected)


def test_fleet_registry(spark, folder):
    registry = brute.read_table(folder, "sensor_registry").astype(object).to_dict("records")
    entries, cities = collections.defaultdict(list), brute.cities(folder)
    for e in registry:
        entries[e["sensor_id"]].append((pd.Timestamp(e["installed_on"]), e["registry_id"]))
    homes = {e["registry_id"]: [c for c in cities if isinstance(e["home_city"], str) and c["city"].lower() == e["home_city"].strip(" ").lower()] for e in registry}
    seen = collections.defaultdict(list)
    for r in brute.read_messages(folder).astype(object).to_dict("records"):
        if isinstance(r["sensor_id"], str) and not pd.isna(r["event_time"]):
            entry = max((e for e in entries[r["sensor_id"]] if e[0] <= r["event_time"].normalize()), default=(None, None))[1]
            seen[entry, r["sensor_id"] if entry is None else None].append(r)
    expected = []
    for e in registry:
        mine, places = seen.pop((e["registry_id"], None), []), homes[e["registry_id"]]
        away = sum(brute.usable(r["lat"]) and brute.usable(r["lon"]) and not brute.in_cities(r["lat"], r["lon"], places) for r in mine) if places else None
        expected.append((e["registry_id"], brute.sha(e["sensor_id"]), e["home_city"], e["installed_on"], len(mine), max((r["event_time"] for r in mine), default=None), away))
    expected += [(None, brute.sha(sensor), None, None, len(rows), max(r["event_time"] for r in rows), None) for (_, sensor), rows in seen.items()]

    def plain(rows):
        return collections.Counter(tuple(None if pd.isna(x) else str(pd.Timestamp(x)) if k in (3, 5) else x for k, x in enumerate(r)) for r in rows)
    actual = R.fleet_registry_audit(spark, folder).toPandas()
    assert plain(actual.astype(object).itertuples(index=False, name=None)) == plain(expected)
