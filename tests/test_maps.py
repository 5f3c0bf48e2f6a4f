"""Storm cells and temperature maps against comparisons of everything with everything."""

import collections
import math
import os
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from squall.operators import clusters, nearest
from squall.plans import alerts as A
from squall.plans import readings as R
from tests import brute
from tests.conftest import data_dir
from tests.frames import assert_same


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def cells(points, radius, gap, least):
    """Clusters of (x, y, t) points as (dense, members) index sets."""
    p = np.array(points, dtype=np.float64).reshape(-1, 3)
    near = (np.abs(p[:, None, :2] - p[None, :, :2]) <= radius).all(axis=2) & (np.abs(p[:, None, 2] - p[None, :, 2]) <= gap)
    dense, seen, found = near.sum(axis=1) >= least, set(), []
    for start in np.flatnonzero(dense):
        if start in seen:
            continue
        group, waiting = {start}, [start]
        while waiting:
            for other in np.flatnonzero(near[waiting.pop()] & dense):
                if other not in group:
                    group.add(other)
                    waiting.append(other)
        seen |= group
        found.append((group, set(np.flatnonzero(near[sorted(group)].any(axis=0)))))
    return found


@pytest.mark.parametrize("radius, minutes", [(0.05, 30), (0.3, 120)])
def test_storm_cells(spark, folder, radius, minutes):
    stored = brute.read_table(folder, "predictions").astype(object)
    stored = stored[(stored.risk_level == "HIGH") & (stored.confidence >= 0.5) & stored.event_time.notna() & stored.lat.notna() & stored.lon.notna()].drop_duplicates()
    rows = stored.to_dict("records")
    expected = []
    for dense, members in cells([(r["lat"], r["lon"], brute.micros(r["event_time"])) for r in rows], radius, minutes * 60e6, 3):
        held = [rows[k] for k in members]
        times, lats, lons = ([r[c] for r in held] for c in ("event_time", "lat", "lon"))
        expected.append((min(times), max(times), len(dense), len(held), len({r["sensor_id_hash"] for r in held} - {None}), min(lats), max(lats), min(lons), max(lons)))
    actual = A.storm_cells(spark, folder, radius, f"{minutes} minutes").toPandas()
    assert expected or "0.001" in folder or "odd" in folder
    assert_same(actual, pd.DataFrame(expected, columns=actual.columns, dtype=object))


@pytest.mark.parametrize("crowded", [3, 50])
def test_clusters_across_cell_edges(spark, monkeypatch, crowded):
    monkeypatch.setattr(clusters, "CROWDED", crowded)
    draw = random.Random(1)
    # Chains, a crowded spot, round coordinates exactly one radius apart, and loose points.
    points = [(k * 0.09, k * 0.07, 5 * k) for k in range(60)] + [(3 + draw.random() / 3, 3 + draw.random() / 3, draw.randint(0, 30)) for _ in range(400)]
    points += [(8 + k / 10, 8.0, 0) for k in range(12)] + [(draw.uniform(0, 8), draw.uniform(0, 8), draw.randint(0, 100)) for _ in range(600)]
    df = spark.createDataFrame([(n, *map(float, p[:2]), p[2]) for n, p in enumerate(points)], "n long, x double, y double, s long").withColumn("at", F.timestamp_seconds("s"))
    found = collections.defaultdict(lambda: (set(), set()))
    for r in clusters.density_clusters(df, "x", "y", "at", 0.1, 10_000_000, 3).collect():
        found[r.cluster][1].add(r.n)
        if r.dense:
            found[r.cluster][0].add(r.n)
    assert sorted(map(sorted, (m for _, m in found.values()))) == sorted(map(sorted, (m for _, m in cells(points, 0.1, 10, 3))))
    assert sorted(map(sorted, (d for d, _ in found.values()))) == sorted(map(sorted, (d for d, _ in cells(points, 0.1, 10, 3))))


def km(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2)))


def closest(point, places, k):
    return sorted(places, key=lambda p: (round(km(point, p), 6), p))[:k]


def test_temperature_map(spark, sf0001):
    hours = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in brute.read_messages(sf0001).astype(object).to_dict("records"):
        values = [r[c] for c in ("lat", "lon", "temperature")]
        if pd.isna(r["event_time"]) or any(v is None or v != v for v in values) or abs(values[0]) > 90 or abs(values[1]) > 180 or not -90 <= values[2] <= 60:
            continue
        hour = r["event_time"].replace(minute=0, second=0, microsecond=0)
        hours[hour][np.rint(values[0] * 100) / 100, np.rint(values[1] * 100) / 100].append(values[2])
    chosen = sorted(hours)[::12]
    expected = []
    for hour in chosen:
        places = {p: sum(t) / len(t) for p, t in hours[hour].items()}
        for city in brute.cities(sf0001)[::3]:
            for i in range(-6, 7, 2):
                for j in range(-6, 7):
                    point = city["lat"] + 0.1 * i, city["lon"] + 0.1 * j
                    best = closest(point, places, 5)
                    expected.append((city["city"], hour, i, j, sum(places[p] for p in best) / len(best), km(point, best[-1])))
    whole = R.temperature_map(spark, sf0001).cache()
    assert whole.count() == len(hours) * len(brute.cities(sf0001)) * 169
    some = whole.where("lat_step % 2 = 0").toPandas()
    some = some[some.city.isin({e[0] for e in expected}) & some.hour_start.isin({pd.Timestamp(h) for h in chosen})]
    assert_same(some, pd.DataFrame(expected, columns=some.columns), rel=1e-7)


def test_nearest_places_everywhere_on_earth(spark):
    draw = random.Random(2)
    places = {g: sorted({(round(draw.uniform(-90, 90), 2), round(draw.uniform(-180, 180), 2)) for _ in range(n)} | {(10 + x / 100, 179.99) for x in range(n)}) for g, n in (("few", 1), ("many", 150))}
    points = [(90.0, 0.0), (-90.0, 7.0), (10.1, -179.98), (10.5, 179.5), (0.0, 0.0)] + [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    found = nearest.nearest_places(spark.createDataFrame(points, "lat double, lon double"),
                                   spark.createDataFrame([(g, *p, 1) for g, ps in places.items() for p in ps], "g string, lat double, lon double, v int"), "g", 4, ["v"]).collect()
    assert {(r.g, r.lat, r.lon): [(p.lat, p.lon) for p in r.nearest] for r in found} == {(g, *p): closest(p, ps, 4) for g, ps in places.items() for p in points}
