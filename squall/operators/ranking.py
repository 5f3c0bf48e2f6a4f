"""Pick-one-row-per-group and top-k operators.

"The most confident row per city" is answered with a min/max aggregate over a
struct whose fields are the ordering keys followed by the payload.  Unlike a
`row_number()` window, this aggregates map-side before the shuffle, so a hot
group (one city holding a third of the rows) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last(col: Column) -> list[Column]:
    """Ascending sort key that puts nulls after every value."""
    return [col.isNull(), col]


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per group: the payload of the row that sorts first by `order`.

    `order` holds ascending key expressions (negate or flip them for
    descending); ties beyond the keys fall to the payload values.
    """
    fields = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first k rows by `order`, numbered from 1 in `rank`.

    Spark plans sort + limit as a distributed top-k (each task keeps k rows);
    the numbering then runs over those k rows only.
    """
    first = df.orderBy(*order).limit(k)
    return first.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
