"""Event-time windows over readings, for batch tables and streams alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions.columns import usable

MEASUREMENTS = ("temperature", "humidity", "wind_speed")


def bound_lateness(df: DataFrame, delay: str = "2 minutes", time: str = "event_time") -> DataFrame:
    """Accept rows up to `delay` behind the newest event time, then close windows and free state."""
    return df.withWatermark(time, delay)


def window_aggregates(
    readings: DataFrame, size: str = "5 minutes", by: Sequence[str] = (), time: str = "event_time"
) -> DataFrame:
    """Tumbling windows (aligned to the epoch), optionally per `by` keys.

    Per window: readings, alerts (non-null alert text, empty included) and
    min, mean and max of each measurement over values that are neither null
    nor NaN.  On a watermarked stream in append mode each window is emitted
    once, when it closes.
    """
    aggs = [F.count(F.lit(1)).alias("readings"), F.count("alert").alias("alerts")]
    for m in MEASUREMENTS:
        value = F.when(usable(F.col(m)), F.col(m))
        aggs += [F.min(value).alias(f"min_{m}"), F.avg(value).alias(f"mean_{m}"), F.max(value).alias(f"max_{m}")]
    names = [a for m in MEASUREMENTS for a in (f"min_{m}", f"mean_{m}", f"max_{m}")]
    return (
        readings.groupBy(F.window(time, size).alias("w"), *by)
        .agg(*aggs)
        .select(*by, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "readings", "alerts", *names)
    )
