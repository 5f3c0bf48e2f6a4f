"""Row filters of the dashboard: risk levels, confidence, position, city box.

All are plain column predicates, so `In`, `>=` and range comparisons reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions.columns import usable
from squall.schemas import DEFAULT_CITY_RADIUS, DEFAULT_MIN_CONFIDENCE, RISK_LEVELS


def filter_risk(df: DataFrame, levels: Iterable[str] = RISK_LEVELS) -> DataFrame:
    """Keep rows whose risk_level is exactly one of `levels`.

    Case and spaces matter; a null level never passes; no levels keeps nothing.
    """
    chosen = list(levels)
    if not chosen:
        return df.where(F.lit(False))
    return df.where(F.col("risk_level").isin(*chosen))


def filter_confidence(df: DataFrame, minimum: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Keep rows with confidence >= minimum; null and NaN never pass.

    Spark orders NaN above every number, hence the explicit NaN guard.
    """
    c = F.col("confidence")
    return df.where((c >= F.lit(float(minimum))) & ~F.isnan(c))


def drop_unlocated(df: DataFrame) -> DataFrame:
    """Drop rows whose lat or lon is null or NaN; far-off coordinates stay."""
    return df.where(usable(F.col("lat")) & usable(F.col("lon")))


def dashboard_rows(
    predictions: DataFrame,
    levels: Iterable[str] = RISK_LEVELS,
    minimum: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """The rows every dashboard panel starts from: chosen levels, confident, located."""
    return drop_unlocated(filter_confidence(filter_risk(predictions, levels), minimum))


def in_box(lat: float, lon: float, radius: float = DEFAULT_CITY_RADIUS):
    """Predicate for the square box centre ± radius on both axes, edges included."""
    return F.col("lat").between(lat - radius, lat + radius) & F.col("lon").between(
        lon - radius, lon + radius
    )


def filter_city(
    df: DataFrame, cities: DataFrame, city: str, radius: float = DEFAULT_CITY_RADIUS
) -> DataFrame:
    """Keep rows inside one city's square box (± radius degrees, edges included).

    The centre is looked up once (city names are unique) and turned into
    literal range predicates, which the Parquet reader can use to skip row
    groups.  An unknown city keeps nothing.
    """
    centre = (
        cities.where(F.col("city") == F.lit(city)).select("lat", "lon").limit(2).collect()
    )
    if len(centre) != 1 or centre[0]["lat"] is None or centre[0]["lon"] is None:
        return df.where(F.lit(False))
    lat, lon = float(centre[0]["lat"]), float(centre[0]["lon"])
    return df.where(in_box(lat, lon, radius))
