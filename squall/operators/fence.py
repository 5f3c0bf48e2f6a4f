"""Compute columns once, even when later filters read them.

Catalyst pushes a filter below the projection that computes the columns it
tests, inlining their expressions into the filter.  For cheap columns that is
what we want; for a JSON parse or a 30-cue text search it means doing the work
twice - or many times over, when nested aliases are inlined into each other.
Passing the computed columns through a one-element generator stops that: a
filter on a generator's output cannot move below the generator, so the work
runs once per row and the filter runs on its result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `df` with `columns` computed once and every column kept in place."""
    chosen = list(columns)
    others = [c for c in df.columns if c not in chosen]
    fenced = df.select(*others, F.inline(F.array(F.struct(*[F.col(c) for c in chosen]))))
    return fenced.select(*df.columns)
