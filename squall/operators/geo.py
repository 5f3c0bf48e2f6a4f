"""Geographic operators: city assignment (a range join), labels and grids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions.columns import location_label, usable
from squall.schemas import DEFAULT_CITY_RADIUS


def city_cells(cities: DataFrame, radius: float, cell: float) -> DataFrame:
    """One row per (city, grid cell its box overlaps), with the box bounds.

    With cells at least as wide as a box, a box overlaps at most two cells on
    each axis, so the index is at most four times the size of `cities`.
    """
    lat_lo = F.col("clat") - F.lit(radius)
    lat_hi = F.col("clat") + F.lit(radius)
    lon_lo = F.col("clon") - F.lit(radius)
    lon_hi = F.col("clon") + F.lit(radius)
    renamed = cities.select(
        F.col("city"), F.col("lat").alias("clat"), F.col("lon").alias("clon"),
        *[F.col(c) for c in cities.columns if c not in ("city", "lat", "lon")],
    )
    return (
        renamed.where(usable(F.col("clat")) & usable(F.col("clon")))
        .withColumn("_lat_lo", lat_lo)
        .withColumn("_lat_hi", lat_hi)
        .withColumn("_lon_lo", lon_lo)
        .withColumn("_lon_hi", lon_hi)
        .withColumn(
            "_cell_lat",
            F.explode(F.sequence(F.floor(lat_lo / F.lit(cell)), F.floor(lat_hi / F.lit(cell)))),
        )
        .withColumn(
            "_cell_lon",
            F.explode(F.sequence(F.floor(lon_lo / F.lit(cell)), F.floor(lon_hi / F.lit(cell)))),
        )
    )


def assign_city(
    df: DataFrame,
    cities: DataFrame,
    radius: float = DEFAULT_CITY_RADIUS,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Tag each row with every city whose square box (± radius) contains it.

    A range join done as an equi-join on a grid cell followed by the exact box
    test, so each row meets only the cities near it instead of all of them.
    Rows in two overlapping boxes appear twice; rows in none, or without
    usable coordinates, are dropped.  `extra` names further city columns to
    carry (e.g. base_temp).

    The cell index holds at most four rows per city.  Spark's planner
    broadcasts it when its size estimate is under
    `spark.sql.autoBroadcastJoinThreshold`; a larger index is joined by a
    shuffle on the cell, where adaptive execution splits a hot cell.
    """
    if radius < 0:
        return df.withColumn("city", F.lit(None).cast("string")).where(F.lit(False))
    cell = 2.0 * radius if radius > 0 else 1.0
    index = city_cells(cities, radius, cell)
    located = (
        df.where(usable(F.col("lat")) & usable(F.col("lon")))
        .withColumn("_cell_lat", F.floor(F.col("lat") / F.lit(cell)))
        .withColumn("_cell_lon", F.floor(F.col("lon") / F.lit(cell)))
    )
    joined = located.join(index, on=["_cell_lat", "_cell_lon"], how="inner").where(
        F.col("lat").between(F.col("_lat_lo"), F.col("_lat_hi"))
        & F.col("lon").between(F.col("_lon_lo"), F.col("_lon_hi"))
    )
    return joined.select(*[F.col(c) for c in df.columns], F.col("city"), *[F.col(c) for c in extra])


def with_location_label(df: DataFrame, name: str = "location") -> DataFrame:
    """Add the rounded 'lat, lon' label used by the location panel."""
    return df.withColumn(name, location_label(F.col("lat"), F.col("lon")))


def grid_cell(df: DataFrame, cell: float) -> DataFrame:
    """Add integer grid coordinates floor(lat / cell), floor(lon / cell)."""
    return df.withColumn("lat_cell", F.floor(F.col("lat") / F.lit(cell))).withColumn(
        "lon_cell", F.floor(F.col("lon") / F.lit(cell))
    )


def with_city_names(
    df: DataFrame,
    cities: DataFrame,
    radius: float = DEFAULT_CITY_RADIUS,
    name: str = "cities",
) -> DataFrame:
    """Add `name`: the sorted names of the cities whose boxes hold each row, an empty array when none.

    The index has one row per grid cell with all boxes that overlap it, so
    every row meets at most one index row and tests the boxes in place.  Rows
    without usable coordinates are in no city.
    """
    cell = 2.0 * radius if radius > 0 else 1.0
    box = F.struct("city", "_lat_lo", "_lat_hi", "_lon_lo", "_lon_hi")
    index = city_cells(cities, radius, cell).groupBy("_cell_lat", "_cell_lon").agg(F.collect_list(box).alias("_boxes"))
    located = df.withColumn("_cell_lat", F.floor(F.col("lat") / F.lit(cell))).withColumn(
        "_cell_lon", F.floor(F.col("lon") / F.lit(cell))
    )
    inside = F.filter(
        "_boxes",
        lambda b: F.col("lat").between(b["_lat_lo"], b["_lat_hi"]) & F.col("lon").between(b["_lon_lo"], b["_lon_hi"]),
    )
    names = F.array_sort(F.transform(inside, lambda b: b["city"]))
    return located.join(index, on=["_cell_lat", "_cell_lon"], how="left").select(
        *df.columns, F.coalesce(names, F.array().cast("array<string>")).alias(name)
    )


def with_city_label(
    df: DataFrame,
    cities: DataFrame,
    radius: float = DEFAULT_CITY_RADIUS,
    name: str = "cities",
) -> DataFrame:
    """Add `name`: the names of the cities whose boxes hold each row, joined by ', ' ('' when none)."""
    return with_city_names(df, cities, radius, name).withColumn(name, F.array_join(name, ", "))
