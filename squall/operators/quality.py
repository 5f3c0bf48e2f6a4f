"""Sensor-quality measures: expected daily curve, range checks, reasons."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.columns import usable

# Default plausible ranges (inclusive) of the measurements.
DEFAULT_BOUNDS = {"humidity": (35.0, 90.0), "wind_speed": (0.0, 40.0)}

# Amplitude (°C) of the daily temperature wave around a city's base temperature.
DAILY_AMPLITUDE = 5.0


def expected_temperature(base_temp: Column, event_time: Column) -> Column:
    """base_temp + 5·sin(2π·h/24), h the whole UTC hour of the reading."""
    h = F.hour(event_time).cast("double")
    return base_temp + F.lit(DAILY_AMPLITUDE) * F.sin(F.lit(2.0 * math.pi) * h / F.lit(24.0))


def with_residual(df: DataFrame) -> DataFrame:
    """Add `expected` and `residual` for rows carrying base_temp, event_time, temperature."""
    expected = expected_temperature(F.col("base_temp"), F.col("event_time"))
    return df.withColumn("expected", expected).withColumn(
        "residual", F.col("temperature") - F.col("expected")
    )


def range_violations(readings: DataFrame, bounds: dict[str, tuple[float, float]] = DEFAULT_BOUNDS) -> DataFrame:
    """Per measurement: readings, missing (null or NaN), below and above the bounds.

    One pass: all counts are conditional counts of a single aggregate, then
    unpivoted to one row per measurement.
    """
    aggs = [F.count(F.lit(1)).alias("readings")]
    for name, (low, high) in bounds.items():
        c = F.col(name)
        aggs += [
            F.count_if(~usable(c)).alias(f"{name}__missing"),
            F.count_if(usable(c) & (c < F.lit(low))).alias(f"{name}__below"),
            F.count_if(usable(c) & (c > F.lit(high))).alias(f"{name}__above"),
        ]
    wide = readings.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("measurement"),
            F.col("readings").alias("readings"),
            F.col(f"{name}__missing").alias("missing"),
            F.col(f"{name}__below").alias("below"),
            F.col(f"{name}__above").alias("above"),
        )
        for name in bounds
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def out_of_range(bounds: dict[str, tuple[float, float]] = DEFAULT_BOUNDS) -> Column:
    """True when any usable measurement lies outside its inclusive bounds."""
    test = F.lit(False)
    for name, (low, high) in bounds.items():
        c = F.col(name)
        test = test | (usable(c) & ((c < F.lit(low)) | (c > F.lit(high))))
    return test


def any_missing(names: tuple[str, ...] = ("temperature", "humidity", "wind_speed")) -> Column:
    """True when any of the named measurements is null or NaN."""
    test = F.lit(False)
    for name in names:
        test = test | ~usable(F.col(name))
    return test
