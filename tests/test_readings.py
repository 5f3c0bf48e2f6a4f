"""Reading-message queries against brute-force Python versions of the same rules."""

import math
import os
from datetime import datetime

import pandas as pd
import pytest

from squall.plans import readings as R
from tests import brute
from tests.frames import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_dir

    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def msgs(folder):
    return brute.read_messages(folder)


def _floor(ts, minutes):
    t = pd.Timestamp(ts)
    return t.floor(f"{minutes}min")


def test_parse_readings_matches_python_json(spark, folder, msgs):
    got = R.parse_readings(spark, folder).toPandas()
    cols = ["kafka_partition", "kafka_offset", "sensor_id", "timestamp", "event_time", "lat", "lon",
            "temperature", "humidity", "wind_speed", "alert", "is_corrupt"]
    assert_same(got[cols], msgs[cols])


def test_parse_odd_payloads(spark):
    from squall.operators.parsing import parse_readings

    # Made-up payloads, one per kind of damage.
    payloads = [
        None, b"", b"{}", b"null", b"42", b"[]", b'{"sensor_id": }', b"\xff\xfe{}",
        b'{"sensor_id": "a", "temperature": "23.5", "humidity": NaN, "wind_speed": Infinity}',
        b'{"sensor_id": "b", "timestamp": "2026-06-01 10:00:00", "location": null, "extra": 1}',
        b'{"sensor_id": "c", "timestamp": "1780300800", "location": {"lat": 1.5, "lon": "x"}}',
        b'{"sensor_id": "d", "timestamp": "2026-02-30T01:00:00", "alert": ""}',
        b'{"sensor_id": "e", "timestamp": "2026-06-01T10:00:00.5Z", "location": 5}',
        b'{"sensor_id": "f"} trailing text',
        b"{'sensor_id': 'g'}",
        b'{"sensor_id": "h", "alert": "x"}\n',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "kafka_offset long, value binary")
    got = {r.kafka_offset: r for r in parse_readings(df).collect()}
    for i, p in enumerate(payloads):
        corrupt, f = brute.parse_payload(p)
        r = got[i]
        assert r.is_corrupt == corrupt, (p, r)
        for k in ("sensor_id", "timestamp", "alert", "lat", "lon", "temperature"):
            a, b = getattr(r, k), f[k]
            assert (a == b) or (a is None and b is None) or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (p, k, a, b)
        assert r.event_time == brute.parse_time(f["timestamp"]), p
    assert got[8].humidity != got[8].humidity and got[8].wind_speed == float("inf")


def test_bad_reading_messages(spark, folder, msgs):
    def reason(r):
        if r.value is None or len(r.value) == 0:
            return "empty"
        if r.is_corrupt:
            return "not_json"
        if r.sensor_id is None:
            return "no_sensor"
        if r.event_time is None or pd.isna(r.event_time):
            return "bad_time"
        if not (brute.usable(r.lat) and brute.usable(r.lon)):
            return "no_location"
        if not all(brute.usable(getattr(r, m)) for m in ("temperature", "humidity", "wind_speed")):
            return "bad_value"
        return None
    exp = msgs.assign(reason=[reason(r) for r in msgs.itertuples()])
    exp = exp[exp.reason.notna()][["kafka_partition", "kafka_offset", "value", "reason"]]
    got = R.bad_reading_messages(spark, folder).toPandas()
    assert_same(got, exp)


def test_dedup_reading_messages(spark, folder, msgs):
    m = msgs[msgs.value.map(lambda v: v is not None and len(v) > 0)]
    m = m.assign(v=m.value.map(bytes)).sort_values(["kafka_ts", "kafka_partition", "kafka_offset"], kind="mergesort")
    exp = m.drop_duplicates("v")[["kafka_partition", "kafka_offset", "kafka_ts", "value"]]
    assert_same(R.dedup_reading_messages(spark, folder).toPandas(), exp)


def test_records_and_lag_per_minute(spark, folder, msgs):
    timed = msgs[msgs.event_time.notna()]
    exp = timed.assign(minute_start=timed.event_time.map(lambda t: _floor(t, 1))).groupby("minute_start").size().reset_index(name="records")
    assert_same(R.records_per_minute(spark, folder).toPandas(), exp)

    m = msgs.assign(minute_start=msgs.kafka_ts.map(lambda t: _floor(t, 1)))
    m["lag"] = [(brute.micros(k) - brute.micros(e)) / 1e6 if e is not None and not pd.isna(e) else None
                for k, e in zip(m.kafka_ts, m.event_time)]
    exp = m.groupby("minute_start").agg(messages=("lag", "size"), timed=("lag", "count"),
                                        mean_lag_seconds=("lag", "mean"), max_lag_seconds=("lag", "max")).reset_index()
    assert_same(R.arrival_lag_by_minute(spark, folder).toPandas(), exp)


def test_watermark_late_readings(spark, folder, msgs):
    timed = msgs[msgs.event_time.notna()].sort_values(["kafka_ts", "kafka_partition", "kafka_offset"])
    newest, late = None, []
    for t in timed.event_time:
        late.append(None if newest is None else (brute.micros(newest) - brute.micros(t)) / 1e6)
        newest = t if newest is None or t > newest else newest
    timed = timed.assign(lateness=late, hour_start=timed.event_time.map(lambda t: _floor(t, 60)))
    exp = timed.groupby("hour_start").agg(
        readings=("lateness", "size"),
        late=("lateness", lambda s: int((s > 120).sum())),
        max_lateness_seconds=("lateness", "max"),
    ).reset_index()
    assert_same(R.watermark_late_readings(spark, folder).toPandas(), exp)


def _usable_stats(group, name, how):
    vals = [v for v in group[name] if brute.usable(v)]
    if not vals:
        return None
    return {"min": min, "max": max, "mean": lambda x: sum(x) / len(x)}[how](vals)


def test_window_aggregates(spark, folder, msgs):
    timed = msgs[msgs.event_time.notna()]
    rows = []
    for start, g in timed.groupby(timed.event_time.map(lambda t: _floor(t, 5))):
        row = {"window_start": start, "window_end": start + pd.Timedelta(minutes=5), "readings": len(g),
               "alerts": int(g.alert.notna().sum())}
        for m in ("temperature", "humidity", "wind_speed"):
            for how in ("min", "mean", "max"):
                row[f"{how}_{m}"] = _usable_stats(g, m, how)
        rows.append(row)
    assert_same(R.window_aggregates(spark, folder).toPandas(), pd.DataFrame(rows), rel=1e-9)


def _city_rows(folder, frame):
    cities = brute.cities(folder)
    out = []
    for r in frame.itertuples():
        for c in brute.in_cities(r.lat, r.lon, cities):
            out.append((r, c))
    return out


def test_city_hourly_weather_and_windows(spark, folder, msgs):
    timed = msgs[msgs.event_time.notna()]
    recs = []
    for r, c in _city_rows(folder, timed):
        recs.append(dict(city=c["city"], hour_start=_floor(r.event_time, 60), w5=_floor(r.event_time, 5),
                         temperature=r.temperature, humidity=r.humidity, wind_speed=r.wind_speed, alert=r.alert))
    df = pd.DataFrame(recs)
    rows = []
    for (city, hour), g in df.groupby(["city", "hour_start"]):
        rows.append(dict(city=city, hour_start=hour, readings=len(g),
                         mean_temperature=_usable_stats(g, "temperature", "mean"),
                         mean_humidity=_usable_stats(g, "humidity", "mean"),
                         mean_wind_speed=_usable_stats(g, "wind_speed", "mean")))
    assert_same(R.city_hourly_weather(spark, folder).toPandas(), pd.DataFrame(rows))
    rows = []
    for (city, w), g in df.groupby(["city", "w5"]):
        rows.append(dict(city=city, window_start=w, readings=len(g), alerts=int(g.alert.notna().sum()),
                         mean_temperature=_usable_stats(g, "temperature", "mean"),
                         max_wind_speed=_usable_stats(g, "wind_speed", "max")))
    assert_same(R.city_window_aggregates(spark, folder).toPandas(), pd.DataFrame(rows))


def test_residuals_and_spikes(spark, folder, msgs):
    timed = msgs[msgs.event_time.notna() & msgs.temperature.map(brute.usable)]
    rows = []
    for r, c in _city_rows(folder, timed):
        exp = c["base_temp"] + 5 * math.sin(2 * math.pi * pd.Timestamp(r.event_time).hour / 24)
        rows.append(dict(kafka_partition=r.kafka_partition, kafka_offset=r.kafka_offset, city=c["city"],
                         sensor_id=r.sensor_id, event_time=r.event_time, temperature=r.temperature,
                         expected=exp, residual=r.temperature - exp))
    df = pd.DataFrame(rows)
    got = R.diurnal_residual(spark, folder).toPandas()
    assert_same(got, df[list(got.columns)])
    spikes = df[df.residual > 2.5]
    got = R.temperature_spikes(spark, folder).toPandas()
    assert_same(got, spikes[list(got.columns)])


def test_range_violations(spark, folder, msgs):
    readable = msgs[~msgs.is_corrupt]
    rows = []
    for m, (lo, hi) in (("humidity", (35, 90)), ("wind_speed", (0, 40))):
        v = readable[m]
        ok = v.map(brute.usable)
        rows.append(dict(measurement=m, readings=len(readable), missing=int((~ok).sum()),
                         below=int((ok & (v < lo)).sum()), above=int((ok & (v > hi)).sum())))
    assert_same(R.range_violations(spark, folder).toPandas(), pd.DataFrame(rows))


@pytest.fixture(scope="module")
def sensors(msgs):
    s = msgs[msgs.sensor_id.notna()].copy()
    s["sensor_id_hash"] = s.sensor_id.map(brute.sha)
    return s


def test_sensor_gaps_and_health(spark, folder, sensors):
    gaps, health = [], []
    for sid, g in sensors.groupby("sensor_id_hash"):
        times = sorted(t for t in g.event_time if t is not None and not pd.isna(t))
        diffs = [(brute.micros(b) - brute.micros(a)) / 1e6 for a, b in zip(times, times[1:])]
        for a, b, d in zip(times, times[1:], diffs):
            if d > 3600:
                gaps.append(dict(sensor_id_hash=sid, gap_start=a, gap_end=b, gap_seconds=d))
        missing = sum(1 for r in g.itertuples() if not all(brute.usable(getattr(r, m)) for m in ("temperature", "humidity", "wind_speed")))
        oor = sum(1 for r in g.itertuples()
                  if (brute.usable(r.humidity) and not 35 <= r.humidity <= 90)
                  or (brute.usable(r.wind_speed) and not 0 <= r.wind_speed <= 40))
        health.append(dict(sensor_id_hash=sid, readings=len(g), alerts=int(g.alert.notna().sum()),
                           first_event=times[0] if times else None, last_event=times[-1] if times else None,
                           max_gap_seconds=max(diffs) if diffs else None, missing_values=missing, out_of_range=oor))
    assert_same(R.sensor_gaps(spark, folder).toPandas(), pd.DataFrame(gaps))
    assert_same(R.sensor_health(spark, folder).toPandas(), pd.DataFrame(health))


def test_latest_silent_roaming_skew_busiest(spark, folder, sensors):
    timed = sensors[sensors.event_time.notna()]
    latest = timed.sort_values(["event_time", "kafka_ts", "kafka_partition", "kafka_offset"]).groupby("sensor_id_hash").tail(1)
    cols = ["sensor_id_hash", "event_time", "lat", "lon", "temperature", "humidity", "wind_speed", "alert"]
    assert_same(R.sensor_latest_reading(spark, folder).toPandas(), latest[cols])

    as_of = datetime(2026, 6, 2, 12)
    from datetime import timezone
    kept = timed[timed.event_time <= as_of]
    last = kept.groupby("sensor_id_hash").event_time.max().reset_index(name="last_event")
    last["silent_seconds"] = [(brute.micros(as_of) - brute.micros(t)) / 1e6 for t in last.last_event]
    exp = last[last.silent_seconds > 7200]
    got = R.silent_sensors(spark, folder, as_of=as_of.replace(tzinfo=timezone.utc)).toPandas()
    assert len(exp) > 0
    assert_same(got, exp)

    located = sensors[sensors.lat.map(brute.usable) & sensors.lon.map(brute.usable)]
    spans = located.groupby("sensor_id_hash").agg(readings=("lat", "size"), lat_span=("lat", lambda s: s.max() - s.min()),
                                                  lon_span=("lon", lambda s: s.max() - s.min())).reset_index()
    exp = spans[(spans.lat_span > 1) | (spans.lon_span > 1)]
    assert_same(R.roaming_sensor_ids(spark, folder).toPandas(), exp)

    ahead = timed.assign(ahead_s=[(brute.micros(e) - brute.micros(k)) / 1e6 for e, k in zip(timed.event_time, timed.kafka_ts)])
    agg = ahead.groupby("sensor_id_hash").agg(readings=("ahead_s", "size"), ahead=("ahead_s", lambda s: int((s > 60).sum())),
                                               max_ahead_seconds=("ahead_s", lambda s: s[s > 60].max() if (s > 60).any() else None)).reset_index()
    assert_same(R.clock_skew_sensors(spark, folder).toPandas(), agg[agg.ahead > 0])

    counts = sensors.groupby("sensor_id_hash").size().reset_index(name="readings")
    counts = counts.sort_values(["readings", "sensor_id_hash"], ascending=[False, True]).head(20)
    counts["rank"] = range(1, len(counts) + 1)
    counts["share"] = counts.readings / len(sensors)
    assert_same(R.busiest_sensors(spark, folder).toPandas(), counts)


def test_approximate_sensors_and_quantiles(spark, folder, msgs):
    cities = brute.cities(folder)
    exact = {}
    temps = {}
    for r in msgs.itertuples():
        for c in brute.in_cities(r.lat, r.lon, cities):
            if r.sensor_id is not None and r.event_time is not None and not pd.isna(r.event_time):
                exact.setdefault((c["city"], _floor(r.event_time, 60)), set()).add(r.sensor_id)
            if brute.usable(r.temperature):
                temps.setdefault(c["city"], []).append(r.temperature)
    got = R.approx_active_sensors(spark, folder).toPandas()
    assert len(got) == len(exact)
    errors = []
    for r in got.itertuples():
        n = len(exact[(r.city, pd.Timestamp(r.hour_start))])
        errors.append(abs(r.active_sensors - n) / n)
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.03

    for r in R.temperature_quantiles(spark, folder).toPandas().itertuples():
        vals = sorted(temps[r.city])
        n = len(vals)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_enrichment_latency(spark, sf001):
    from squall.plans import messages as M

    enriched = brute.read_messages(sf001, "enriched_messages")
    timed = enriched[enriched.event_time.notna()].copy()
    timed["latency"] = [(brute.micros(k) - brute.micros(e)) / 1e6 for k, e in zip(timed.kafka_ts, timed.event_time)]
    timed["hour_start"] = timed.event_time.map(lambda t: _floor(t, 60))
    exp = timed.groupby("hour_start").agg(messages=("latency", "size"), mean_latency_seconds=("latency", "mean"),
                                          max_latency_seconds=("latency", "max")).reset_index()
    got = M.enrichment_latency(spark, sf001).toPandas()
    assert_same(got.drop(columns=["p95_latency_seconds"]), exp)
    for r in got.itertuples():
        vals = sorted(timed[timed.hour_start == pd.Timestamp(r.hour_start)].latency)
        assert r.p95_latency_seconds in vals


def test_sensor_reporting_interval(spark, folder, sensors):
    got = R.sensor_reporting_interval(spark, folder).toPandas().set_index("sensor_id_hash")
    expected_keys = set()
    for sid, g in sensors.groupby("sensor_id_hash"):
        times = sorted(t for t in g.event_time if t is not None and not pd.isna(t))
        gaps = sorted((brute.micros(b) - brute.micros(a)) / 1e6 for a, b in zip(times, times[1:]))
        if not gaps:
            continue
        expected_keys.add(sid)
        row = got.loc[sid]
        n = len(gaps)
        assert row.intervals == n and row.max_interval_seconds == gaps[-1]
        for q, v in ((0.5, row.median_interval_seconds), (0.95, row.p95_interval_seconds)):
            ranks = [i + 1 for i, x in enumerate(gaps) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 1
    assert set(got.index) == expected_keys


def test_consecutive_gaps_hot_key(spark):
    import random
    from datetime import timedelta

    from squall.operators.sequence import consecutive_gaps

    rnd = random.Random(3)
    # Made-up times; one key holds most rows.
    rows = [("hot" if rnd.random() < 0.7 else f"k{rnd.randrange(9)}",
             datetime(2026, 6, 1) + timedelta(seconds=rnd.randrange(100000))) for _ in range(2500)]
    df = spark.createDataFrame(rows, "key string, t timestamp")
    got = sorted((r.key, r.gap_seconds) for r in consecutive_gaps(df, ["key"], "t", partitions=7).collect())
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    expected = []
    for k, ts in by_key.items():
        ts.sort()
        expected += [(k, (b - a).total_seconds()) for a, b in zip(ts, ts[1:])]
    assert got == sorted(expected)


def test_quarantine_with_nothing_to_quarantine(spark, tmp_path):
    from squall import schemas
    from squall.operators.messages import split_reading_messages

    # One made-up, fully valid reading.
    good = b'{"sensor_id": "s1", "timestamp": "2026-06-01T00:00:00", "location": {"lat": 1.0, "lon": 2.0}, ' \
           b'"temperature": 20.0, "humidity": 50.0, "wind_speed": 3.0, "alert": null}'
    df = spark.createDataFrame([(0, 1, datetime(2026, 6, 1), good)], schemas.MESSAGE)
    bad, passed = split_reading_messages(df)
    bad.write.parquet(str(tmp_path / "q"))
    assert spark.read.schema(bad.schema).parquet(str(tmp_path / "q")).count() == 0
    assert passed.count() == 1


def test_city_temperature_anomalies(spark, folder, msgs):
    import statistics

    timed = msgs[msgs.event_time.notna() & msgs.temperature.map(brute.usable)]
    groups = {}
    for r, c in _city_rows(folder, timed):
        groups.setdefault((c["city"], _floor(r.event_time, 60)), []).append(r)
    rows = []
    for (city, hour), members in groups.items():
        temps = [m.temperature for m in members]
        if len(temps) < 2:
            continue
        mean, sd = statistics.fmean(temps), statistics.stdev(temps)
        if sd <= 0:
            continue
        for m in members:
            zs = (m.temperature - mean) / sd
            if abs(zs) > 3:
                rows.append(dict(kafka_partition=m.kafka_partition, kafka_offset=m.kafka_offset, city=city, hour_start=hour,
                                 event_time=m.event_time, temperature=m.temperature, mean_temperature=mean,
                                 stddev_temperature=sd, z_score=zs))
    got = R.city_temperature_anomalies(spark, folder).toPandas()
    assert len(rows) > 0
    assert_same(got, pd.DataFrame(rows)[list(got.columns)], rel=1e-6)


def test_sensor_city_changes(spark, folder, sensors):
    cities = brute.cities(folder)
    rows = []
    for sid, g in sensors.groupby("sensor_id_hash"):
        seq = []
        for r in g.itertuples():
            if r.event_time is None or pd.isna(r.event_time) or not (brute.usable(r.lat) and brute.usable(r.lon)):
                continue
            label = ", ".join(sorted(c["city"] for c in brute.in_cities(r.lat, r.lon, cities)))
            seq.append((pd.Timestamp(r.event_time), label))
        seq.sort()
        for (t0, a), (t1, b) in zip(seq, seq[1:]):
            if a != b:
                rows.append(dict(sensor_id_hash=sid, previous_time=t0, event_time=t1, from_cities=a, to_cities=b))
    got = R.sensor_city_changes(spark, folder).toPandas()
    assert len(rows) > 0
    assert_same(got, pd.DataFrame(rows)[list(got.columns)])
