"""Queries that follow alerts and calibrate sensors, against row-by-row Python versions."""

import collections
import math
import os
import statistics
from datetime import datetime, timedelta

import pandas as pd
import pytest

from squall.plans import alerts as A
from squall.plans import readings as R
from squall.plans import tables as T
from squall.schemas import MESSAGE
from squall.sources.tables import read_table
from tests import brute
from tests.frames import assert_same


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import data_dir

    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def readings(folder):
    return brute.read_messages(folder).astype(object).to_dict("records")


def none(x):
    return None if x is None or x is pd.NaT or (isinstance(x, float) and math.isnan(x)) else x


def stored(folder):
    rows = brute.read_table(folder, "predictions").to_dict("records")
    for r in rows:
        t = none(r["event_time"])
        r["event_time"] = None if t is None else pd.Timestamp(t).tz_convert("UTC").tz_localize(None) if pd.Timestamp(t).tzinfo else pd.Timestamp(t)
        for c in ("sensor_id_hash", "alert", "predicted_event", "risk_level"):
            r[c] = none(r[c])
    return rows


def shown(folder, levels=("HIGH", "MEDIUM", "LOW"), minimum=0.5):
    return [r for r in stored(folder) if r["risk_level"] in levels and r["confidence"] >= minimum and brute.usable(r["lat"]) and brute.usable(r["lon"])]


def in_cities(folder, rows):
    cities = brute.cities(folder)
    return [(c["city"], r) for r in rows for c in brute.in_cities(r["lat"], r["lon"], cities)]


def same(actual, expected):
    actual = actual.toPandas()
    assert_same(actual, pd.DataFrame(expected, columns=actual.columns, dtype=object))


def test_alert_series(spark, folder):
    got = A.alert_series(spark, folder).orderBy("position").collect()
    assert [r.position for r in got] == list(range(len(shown(folder))))

    def key(r):
        return [(x is None, isinstance(x, float) and math.isnan(x), 0 if x is None or x != x else x) for x in r[1:]]

    assert [key(r) for r in got] == sorted(key(r) for r in got)


@pytest.mark.parametrize("levels,minimum", [(("HIGH", "MEDIUM", "LOW"), 0.5), (("HIGH", "MEDIUM"), 0.7)])
def test_dashboard_panels(spark, folder, levels, minimum):
    items = collections.defaultdict(list)
    rows = shown(folder, levels, minimum)
    for r in rows:
        items["total", "all"].append(r)
        items["risk", r["risk_level"]].append(r)
        if r["predicted_event"] is not None:
            items["event", r["predicted_event"]].append(r)
        if r["event_time"] is not None:
            items["hour", r["event_time"].strftime("%Y-%m-%dT%H:00:00Z")].append(r)
    for city, r in in_cities(folder, rows):
        items["city", city].append(r)
    expected = []
    for at, group in items.items():
        warm = [r["temperature"] for r in group if brute.usable(r["temperature"])]
        expected.append((*at, len(group), *[sum(r["risk_level"] == x for r in group) for x in ("HIGH", "MEDIUM")],
                         statistics.fmean(r["confidence"] for r in group), statistics.fmean(warm) if warm else None))
    same(A.dashboard_panels(spark, folder, levels, minimum), expected)


def test_alert_stage_reconciliation(spark, folder, readings):
    def records(rows):
        found = [(none(r["sensor_id_hash"]), none(r["event_time"]), none(r["alert"])) for r in rows]
        return collections.Counter((a, pd.Timestamp(b), c) for a, b, c in found if None not in (a, b, c))

    stages = [records([{**r, "sensor_id_hash": brute.sha(none(r["sensor_id"]))} for r in readings])]
    stages += [records(brute.read_messages(folder, t).astype(object).to_dict("records")) for t in ("alert_messages", "enriched_messages")]
    stages.append(records(stored(folder)))
    expected = []
    for k, name in enumerate(A.STAGES):
        for hour in {r[1].floor("h") for r in stages[k]}:
            here = [r for r in stages[k] if r[1].floor("h") == hour]
            expected.append((hour, name, sum(stages[k][r] for r in here), len(here), None if k == 3 else sum(r not in stages[k + 1] for r in here),
                             None if k == 0 else sum(r not in stages[k - 1] for r in here)))
    assert sorted(map(str, expected)) == sorted(str((pd.Timestamp(r[0]), *r[1:])) for r in A.alert_stage_reconciliation(spark, folder).collect())


@pytest.mark.parametrize("hours", [2, 24])
def test_stale_predictions(spark, folder, readings, hours):
    newest = {}
    for r in readings:
        if none(r["sensor_id"]) is not None and none(r["event_time"]) is not None:
            key = brute.sha(r["sensor_id"])
            newest[key] = max(newest.get(key, r["event_time"]), r["event_time"])
    expected = collections.Counter(
        (r["sensor_id_hash"], r["event_time"], r["alert"]) for r in stored(folder)
        if r["event_time"] is not None and r["sensor_id_hash"] in newest and newest[r["sensor_id_hash"]] - r["event_time"] > timedelta(hours=hours))
    got = A.stale_predictions(spark, folder, f"{hours} hours").collect()
    assert collections.Counter((r.sensor_id_hash, r.event_time, r.alert) for r in got) == expected
    assert all(r.behind_seconds == (r.newest_reading - r.event_time).total_seconds() for r in got)


@pytest.mark.parametrize("minutes", [5, 30, 600])
def test_weather_episodes(spark, folder, minutes):
    series = collections.defaultdict(list)
    for city, r in in_cities(folder, shown(folder)):
        if r["event_time"] is not None and r["predicted_event"] not in (None, "normal weather"):
            series[city, r["predicted_event"]].append(r)
    expected = []
    for key, rows in series.items():
        rows.sort(key=lambda r: r["event_time"])
        episodes = [[rows[0]]]
        for r in rows[1:]:
            if r["event_time"] - episodes[-1][-1]["event_time"] > timedelta(minutes=minutes):
                episodes.append([])
            episodes[-1].append(r)
        expected += [(*key, e[0]["event_time"], e[-1]["event_time"], len(e), len({r["sensor_id_hash"] for r in e} - {None}), max(r["confidence"] for r in e)) for e in episodes]
    same(A.weather_episodes(spark, folder, f"{minutes} minutes").select(
        "city", "predicted_event", "episode_start", "episode_end", "alerts", "sensors", "max_confidence"), expected)


@pytest.mark.parametrize("minutes", [1, 30, 300])
def test_uncorroborated_alerts(spark, folder, minutes):
    series = collections.defaultdict(list)
    for city, r in in_cities(folder, shown(folder)):
        if None not in (r["event_time"], r["predicted_event"], r["sensor_id_hash"]):
            series[city, r["predicted_event"]].append(r)
    expected = [
        (city, r["sensor_id_hash"], r["event_time"], r["alert"], event, r["confidence"])
        for (city, event), rows in series.items() for r in rows
        if r["risk_level"] == "HIGH" and not any(
            o["sensor_id_hash"] != r["sensor_id_hash"] and abs(o["event_time"] - r["event_time"]) <= timedelta(minutes=minutes) for o in rows)]
    same(A.uncorroborated_alerts(spark, folder, f"{minutes} minutes"), expected)


def test_mine_label_cues(spark, folder):
    rows = [(r["predicted_event"], set(r["alert"].lower().split())) for r in stored(folder) if r["alert"] is not None and r["predicted_event"] is not None]
    together, words, events = collections.Counter((e, w) for e, ws in rows for w in ws), collections.Counter(w for _, ws in rows for w in ws), collections.Counter(e for e, _ in rows)
    got = {(r.predicted_event, r.word): r for r in A.mine_label_cues(spark, folder).collect()}
    assert got.keys() == together.keys()
    for (event, word), a in together.items():
        b, c = events[event] - a, words[word] - a
        weight = math.log((a + 0.5) * (len(rows) - a - b - c + 0.5) / ((b + 0.5) * (c + 0.5)))
        r = got[event, word]
        assert (r.together, r.word_rows) == (a, words[word]) and abs(r.weight - weight) < 6e-5


def test_sensor_temperature_bias(spark, folder, readings):
    places = collections.defaultdict(list)
    for r in readings:
        if none(r["sensor_id"]) is None or none(r["event_time"]) is None or not all(brute.usable(r[c]) and abs(r[c]) < math.inf for c in ("lat", "lon")):
            continue
        if brute.usable(r["temperature"]) and -90 <= r["temperature"] <= 60:
            places[pd.Timestamp(r["event_time"]).floor("h"), math.floor(r["lat"] / 0.1), math.floor(r["lon"] / 0.1)].append(r)
    compared = collections.defaultdict(list)
    for rows in places.values():
        for r in rows:
            if around := [o["temperature"] for o in rows if o["sensor_id"] != r["sensor_id"]]:
                compared[brute.sha(r["sensor_id"])].append((r["temperature"], statistics.fmean(around)))
    got = {r.sensor_id_hash: r for r in R.sensor_temperature_bias(spark, folder).collect()}
    assert got.keys() == compared.keys()
    for sensor, pairs in compared.items():
        own, other = (statistics.fmean(p[k] for p in pairs) for k in (0, 1))
        assert got[sensor].compared == len(pairs)
        assert (got[sensor].mean_temperature, got[sensor].neighbour_temperature, got[sensor].bias) == pytest.approx((own, other, own - other), abs=1e-9)


def test_fit_city_curves(spark, folder, readings):
    points = collections.defaultdict(list)
    timed = [r for r in readings if none(r["event_time"]) is not None and brute.usable(r["temperature"]) and -90 <= r["temperature"] <= 60]
    for city, r in in_cities(folder, timed):
        points[city].append((round(math.sin(2 * math.pi * r["event_time"].hour / 24), 12), r["temperature"]))
    got = {r.city: r for r in R.fit_city_curves(spark, folder).collect()}
    assert got.keys() == {c for c, p in points.items() if len({x for x, _ in p}) > 1}
    for city, r in got.items():
        fit = statistics.linear_regression(*zip(*points[city]))
        rmse = math.sqrt(statistics.fmean((y - fit.intercept - fit.slope * x) ** 2 for x, y in points[city]))
        assert r.readings == len(points[city])
        assert (r.base, r.amplitude, r.rmse) == pytest.approx((fit.intercept, fit.slope, rmse), abs=6e-4)


def test_merge_enriched_adds_each_alert_once(spark, folder, tmp_path):
    def identity(r):
        return none(r["sensor_id_hash"]), none(r["event_time"]) and pd.Timestamp(r["event_time"]), none(r["alert"])

    before = stored(folder)
    known = {identity(r) for r in before}
    sent = brute.read_messages(folder, "enriched_messages").astype(object).to_dict("records")
    new = {}
    for r in sorted(sent, key=lambda r: (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"])):
        if None not in identity(r) and identity(r) not in known:
            new.setdefault(identity(r), none(r["temperature"]))
    merged = T.merge_enriched(spark, folder, set_aside=str(tmp_path / "aside"))
    rows = [r.asDict() for r in merged.collect()]
    assert collections.Counter(map(identity, rows)) == collections.Counter(map(identity, before)) + collections.Counter(new.keys())
    assert all(none(r["temperature"]) == new[identity(r)] for r in rows if identity(r) in new)
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert sorted(bytes(r.payload or b"") for r in aside) == sorted(bytes(r["value"] or b"") for r in sent if None in identity(r))


def test_erase_sensors(spark, folder, readings, tmp_path):
    sensors = [s for s, _ in collections.Counter(r["sensor_id"] for r in readings if none(r["sensor_id"])).most_common(2)]
    names = [f'"{n}"'.encode() for s in sensors for n in (s, brute.sha(s))]
    expected = {}
    for store in ("reading_messages", "alert_messages", "enriched_messages"):
        rows = brute.read_messages(folder, store).astype(object).to_dict("records")
        gone = sum(r["sensor_id"] in sensors and store == "reading_messages" or any(n in bytes(r["value"] or b"") for n in names) for r in rows)
        expected[store] = (len(rows), gone, len(rows) - gone)
    rows = stored(folder)
    gone = sum(r["sensor_id_hash"] in map(brute.sha, sensors) for r in rows)
    expected["predictions"] = (len(rows), gone, len(rows) - gone)
    out = str(tmp_path / "erased")
    assert {r.store: tuple(r)[1:] for r in T.erase_sensors(spark, folder, sensors, out).collect()} == expected
    assert all(r.erased == 0 for r in T.erase_sensors(spark, out, sensors).collect())
    assert all(r.erased == 0 for r in T.erase_sensors(spark, folder, []).collect())


def test_erase_sensors_finds_names_in_any_payload(spark, sf0001, tmp_path):
    # Made up for the test: ids with quotes and escapes, payloads that are no JSON or no UTF-8.
    gone = [b'{"sensor_id": "a\\u0062"}', b'\xe2"ab" broken', b'x "q"r" y', b'{"alert": "' + brute.sha("ab").encode() + b'"}', b'{"sensor_id": "q\\"r"}']
    kept = [b'{"sensor_id": "AB"}', b'"ab', b'ab"', b'"q" r"', b'{"sensor_id": "abc", "alert": "ab "}', b"", None]
    at = datetime(2026, 1, 1)
    messages = spark.createDataFrame([(0, n, at, v) for n, v in enumerate(gone + kept)], MESSAGE)
    for store in ("reading_messages", "alert_messages", "enriched_messages"):
        messages.write.parquet(str(tmp_path / "in" / f"{store}.parquet"))
    read_table(spark, sf0001, "predictions").limit(0).write.parquet(str(tmp_path / "in" / "predictions.parquet"))
    out = str(tmp_path / "out")
    report = {r.store: r.erased for r in T.erase_sensors(spark, str(tmp_path / "in"), ["ab", 'q"r'], out).collect()}
    assert report["reading_messages"] == len(gone) and report["predictions"] == 0
    left = [r.value and bytes(r.value) for r in read_table(spark, out, "reading_messages").orderBy("kafka_offset").collect()]
    assert left == kept
