"""Density clusters in space and time, of any shape and size.

Points are sorted into grid cells as wide as the neighbourhood, so all points
of a cell are neighbours of each other.  A full cell therefore needs no
comparisons inside: its points are dense, and they are one piece.  Two
adjoining cells are joined if any of their points are neighbours, which the
outermost points decide.  No step compares all pairs of a crowded cell.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.operators.components import components, stored
from squall.operators.inference import ship_library

CELL = ["_cx", "_cy", "_ct"]

# Of a cell with more dense points than this only the outermost are compared with other cells.
CROWDED = 50


def _cell(value: Column, width: float) -> Column:
    """Grid cell of a coordinate.  Cells are a hair narrower than `width`, and round coordinates keep clear of their edges."""
    return F.floor(value / F.lit(width) * F.lit(1 + 1e-9) + F.lit(0.123456789))


def _near(a: str, b: str, radius: float, gap: int) -> Column:
    """Whether two points are neighbours: each coordinate and the time differ by at most the limits."""
    return ((F.abs(F.col(f"{a}.x") - F.col(f"{b}.x")) <= radius) & (F.abs(F.col(f"{a}.y") - F.col(f"{b}.y")) <= radius)
            & (F.abs(F.col(f"{a}.t") - F.col(f"{b}.t")) <= gap))


def _around(points: DataFrame, steps: list[tuple[int, int, int]]) -> DataFrame:
    """Each point once for every cell that lies one of the `steps` away from its own."""
    offsets = F.explode(F.array(*[F.struct(*[F.lit(d).alias(c) for d, c in zip(step, CELL)]) for step in steps]))
    moved = points.withColumn("_step", offsets)
    return moved.select(*[c for c in points.columns if c not in CELL], *[(F.col(c) + F.col(f"_step.{c}")).alias(c) for c in CELL])


def outermost(points: np.ndarray) -> np.ndarray:
    """Which points no other one exceeds in all coordinates at once, for any of the eight directions.

    If a point of a cell has a neighbour in an adjoining cell, then so has one of these.
    """
    kept = np.zeros(len(points), dtype=bool)
    for signs in itertools.product((1, -1), repeat=3):
        turned = points * signs
        left = np.argsort(-(turned - turned.min(axis=0)).sum(axis=1), kind="stable")
        while len(left):
            kept[left[0]] = True
            left = left[1:][(turned[left[1:]] > turned[left[0]]).any(axis=1)]
    return kept


def _outlines(points: DataFrame) -> DataFrame:
    """The outermost points of every cell, first within each batch of rows, then of what is left of the cell."""
    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[outermost(rows[["x", "y", "t"]].to_numpy(dtype=np.float64))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, cell in rows.groupby(CELL):
                yield reduce(cell)

    return points.mapInPandas(run, points.schema).groupBy(*CELL).applyInPandas(reduce, points.schema)


def density_clusters(df: DataFrame, x: str, y: str, time: str, radius: float, gap_micros: int, least: int) -> DataFrame:
    """Cluster rows that lie close together: the rows of `df` with `cluster` and `dense`.

    Two rows are neighbours if x, y and time each differ by at most the
    limits.  A row with at least `least` neighbours, itself included, is
    dense.  Dense rows joined by a chain of neighbours form a cluster, which
    also takes in their other neighbours; such a row appears once for each
    cluster it belongs to.  Rows in no cluster are left out.  Coordinates and
    times must not be null.
    """
    ship_library(df.sparkSession)
    rows = stored(df.withColumn("_id", F.monotonically_increasing_id()), "clustered-rows")
    points = rows.select("_id", F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"), F.unix_micros(time).alias("t"))
    points = points.select("*", _cell(F.col("x"), radius).alias("_cx"), _cell(F.col("y"), radius).alias("_cy"), F.floor(F.col("t") / F.lit(gap_micros + 1)).alias("_ct"))
    cells = points.groupBy(*CELL).agg(F.count("*").alias("_n"))
    sized = stored(points.join(cells, CELL), "cells")
    everywhere = list(itertools.product((-1, 0, 1), repeat=3))

    # A cell with fewer points than `least` sends them to the cells around; there are never many of these.
    sparse = _around(sized.where(F.col("_n") < least).drop("_n"), everywhere)
    counted = sparse.alias("a").join(sized.alias("b"), CELL).where(_near("a", "b", radius, gap_micros)).groupBy("a._id").agg(F.count("*").alias("_around"))
    lifted = counted.where(F.col("_around") >= least).select("_id")
    dense = sized.where(F.col("_n") >= least).unionByName(sized.where(F.col("_n") < least).join(lifted, "_id", "left_semi"))
    nodes = dense.groupBy(*CELL).agg(F.min("_id").alias("_node"), F.count("*").alias("_dense"))
    dense = stored(dense.drop("_n").join(nodes, CELL), "dense-rows")

    outline = stored(dense.where(F.col("_dense") <= CROWDED).unionByName(_outlines(dense.where(F.col("_dense") > CROWDED))), "outlines")
    ahead = _around(outline, [step for step in everywhere if step > (0, 0, 0)])
    links = ahead.alias("a").join(outline.alias("b"), CELL).where(_near("a", "b", radius, gap_micros)).select(F.col("a._node").alias("a"), F.col("b._node").alias("b")).distinct()
    found = components(links).select(F.col("node").alias("_node"), F.col("component").alias("cluster"))
    inside = dense.join(found, "_node", "left").withColumn("cluster", F.coalesce("cluster", "_node"))

    edge = sparse.join(lifted, "_id", "left_anti")
    beside = edge.alias("a").join(inside.alias("b"), CELL).where(_near("a", "b", radius, gap_micros)).select("a._id", "b.cluster").distinct()
    members = inside.select("_id", "cluster", F.lit(True).alias("dense")).unionByName(beside.withColumn("dense", F.lit(False)))
    return rows.join(members, "_id").drop("_id")
