"""The nearest places of many points on the globe.

Places are sorted into cubes of space around the globe, in sizes that double
from one to the next, so neither the poles nor the date line need care.  Each
point finds the smallest of its cubes with enough places; the nearest ones then
lie no farther than the cubes of the next size around it.  So a point meets few
places wherever it lies, between crowded cities as in the desert.  Points and
places of a cube are packed into arrays of limited length, which are compared as
a whole; so a crowded cube is spread over many tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.operators.components import stored

EARTH_KM = 6371.0

# Sides of the cubes: 1 km, doubled up to more than the globe's diameter.
SIZES = 15

CUBE = ["_level", "_x", "_y", "_z"]

# Points or places in one array, on average at most.
PACK = 500


def _in_space(df: DataFrame) -> DataFrame:
    """Add the position in kilometres, all of them positive."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.withColumn("_space", F.array(*[F.lit(EARTH_KM) * (part + 1) for part in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]))


def _cubes(level: Column, moves: Column | None = None) -> list[Column]:
    """The cube of that size which holds a position, or one beside it."""
    cubes = [F.floor(F.col("_space")[n] / F.pow(F.lit(2.0), level)) for n in range(3)]
    return [level.alias("_level"), *[(cube if moves is None else cube + moves[n]).alias(name) for n, (cube, name) in enumerate(zip(cubes, CUBE[1:]))]]


def _packed(df: DataFrame, keys: list[str], columns: list[str], name: str) -> DataFrame:
    """The rows of each key as arrays `name` of about PACK rows or fewer."""
    parts = df.groupBy(*keys).agg(F.ceil(F.count("*") / PACK).alias("_parts"))
    part = F.pmod(F.xxhash64("lat", "lon"), F.col("_parts")).alias("_part")
    return df.join(parts, keys).groupBy(*keys, part).agg(F.collect_list(F.struct(*columns)).alias(name)).drop("_part")


def _search(group: str, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For every row of points and places: each point with its `k` nearest of these places, none beyond its reach."""

    def nearest(points: pa.StructArray, places: pa.StructArray, reach: float) -> tuple[np.ndarray, pa.StructArray]:
        lat, lon, to_lat, to_lon = (side.field(c).to_numpy(zero_copy_only=False) for side in (points, places) for c in ("lat", "lon"))
        order = np.lexsort((to_lon, to_lat))
        a, b = np.radians(lat)[:, None], np.radians(to_lat[order])[None, :]
        across = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin((np.radians(to_lon[order])[None, :] - np.radians(lon)[:, None]) / 2) ** 2
        km = 2 * EARTH_KM * np.arcsin(np.minimum(1.0, np.sqrt(across)))
        rounded = np.where(km <= reach, np.round(km, 6), np.inf)
        # The places are in order, so a stable sort settles ties.
        first = np.argsort(rounded, axis=1, kind="stable")[:, :k]
        row, rank = np.nonzero(np.isfinite(np.take_along_axis(rounded, first, axis=1)))
        chosen = first[row, rank]
        found = places.take(pa.array(order[chosen]))
        fields = {"_mm": pa.array(rounded[row, chosen]), "lat": found.field("lat"), "lon": found.field("lon"), "km": pa.array(km[row, chosen])}
        fields |= {f.name: found.field(f.name) for f in places.type if f.name not in fields}
        return np.bincount(row, minlength=len(points)), pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                points, places = (batch.column(side)[n].values for side in ("points", "places"))
                counts, found = nearest(points, places, batch.column("reach")[n].as_py())
                if not len(found):
                    continue
                held = np.flatnonzero(counts)
                at = np.concatenate([[0], np.cumsum(counts[held])]).astype(np.int32)
                asked = points.take(pa.array(held))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(group).take(pa.array(np.full(len(held), n))), asked.field("lat"), asked.field("lon"), pa.ListArray.from_arrays(at, found)],
                    [group, "lat", "lon", "nearest"])

    return run


def nearest_places(points: DataFrame, places: DataFrame, group: str, k: int, values: list[str]) -> DataFrame:
    """Every point with its `k` nearest places in each group of places (all of a group if it has fewer).

    Both tables have lat and lon, `places` each position at most once per
    group.  Adds `group` and `nearest`: an array of (km, lat, lon, values...)
    from the nearest on.  Of places equally far to the millimetre the one
    with the smaller lat, then lon, comes first.
    """
    spark = points.sparkSession
    levels = F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1))).alias("_size")
    located = _in_space(places)
    filled = located.select(group, "_space", levels).select(group, *_cubes(F.col("_size"))).groupBy(group, *CUBE).agg(F.count("*").alias("_n"))
    # The largest cube holds everything.
    filled = filled.where((F.col("_n") >= k) | (F.col("_level") == SIZES - 1))
    asked = _in_space(points.select("lat", "lon").distinct())
    enough = asked.select("*", levels).select("lat", "lon", *_cubes(F.col("_size"))).join(filled, CUBE)
    enough = enough.groupBy(group, "lat", "lon").agg(F.least(F.min("_level") + 1, F.lit(SIZES - 1)).alias("_size"))
    enough = stored(enough, "search-sizes")
    searched = _packed(_in_space(enough).select(group, "lat", "lon", *_cubes(F.col("_size"))), [group, *CUBE], ["lat", "lon"], "points")
    beside = F.explode(F.array(*[F.array(*map(F.lit, move)) for move in itertools.product((-1, 0, 1), repeat=3)])).alias("_move")
    moved = [(F.col(c) + F.col("_move")[n]).alias(c) for n, c in enumerate(CUBE[1:])]
    searched = searched.select("*", beside).select(group, "_level", *moved, "points")
    sizes = enough.select(group, "_size").distinct()
    offered = located.join(sizes, group).select(group, "lat", "lon", *values, *_cubes(F.col("_size")))
    offered = _packed(offered, [group, *CUBE], ["lat", "lon", *values], "places")
    # The places of the smaller cube lie within its diagonal, so the nearest ones do too.
    diagonal = F.lit(3 ** 0.5 / 2) * F.pow(F.lit(2.0), F.col("_level"))
    reach = F.lit(2 * EARTH_KM * (1 + 1e-9)) * F.asin(F.least(F.lit(1.0), diagonal / (2 * EARTH_KM)))
    reach = F.when(F.col("_level") == SIZES - 1, F.lit(4 * EARTH_KM)).otherwise(reach)
    pairs = searched.join(offered, [group, *CUBE]).select(group, "points", "places", reach.alias("reach"))
    # Few bytes mean much work here, so the rows are spread by number.
    pairs = pairs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    doubles = [T.StructField(c, T.DoubleType()) for c in ("_mm", "lat", "lon", "km")]
    place = T.StructType(doubles + [places.schema[c] for c in values])
    found = pairs.mapInArrow(_search(group, k), T.StructType([places.schema[group], *doubles[1:3], T.StructField("nearest", T.ArrayType(place))]))
    found = found.groupBy(group, "lat", "lon").agg(F.slice(F.array_sort(F.flatten(F.collect_list("nearest"))), 1, k).alias("nearest"))
    return points.join(found, ["lat", "lon"])
