"""The stored predictions table: streaming sink, catalog table, scans, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.schemas import PREDICTION_COLUMNS
from squall.session import run_folder
from squall.sources.tables import append_run, refresh_table, register_table


def limit_output_files(df: DataFrame, files: int = 1) -> DataFrame:
    """Write at most `files` files per micro-batch.

    A `repartition` rather than `coalesce`: coalesce would pull the upstream
    work (parsing, classification) into `files` tasks as well.
    """
    return df.repartition(files)


def write_predictions(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    files: int | None = 1,
    partition_by: list[str] | None = None,
    name: str | None = None,
    by_day: bool = False,
) -> StreamingQuery:
    """Append prediction rows to a Parquet folder, exactly once per micro-batch.

    The file sink records each committed batch in `_spark_metadata`, so a
    restart on the same checkpoint neither loses nor repeats rows.  The
    default trigger is every 30 seconds.  `by_day` lays the folder out by the
    UTC date of event_time (`day=...`), so scans of a date range read only
    those folders.
    """
    if by_day:
        df = df.withColumn("day", F.to_date("event_time"))
        partition_by = [*(partition_by or []), "day"]
    rows = df.select(*PREDICTION_COLUMNS, *(partition_by or []))
    if files:
        rows = limit_output_files(rows, files)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def register_predictions(spark: SparkSession, table: str, path: str) -> None:
    """Expose a Parquet predictions folder in the catalog (no copy); see `register_table`."""
    register_table(spark, table, path)


def scan_predictions(spark: SparkSession, table: str, refresh: bool = True) -> DataFrame:
    """Read the eleven prediction columns, including files committed since the last scan."""
    if refresh:
        refresh_table(spark, table)
    return spark.table(table).select(*PREDICTION_COLUMNS)


def compact(
    df: DataFrame,
    target: str,
    target_file_bytes: int = 128 * 1024 * 1024,
    bytes_per_row: float | None = None,
) -> None:
    """Rewrite prediction rows into `target`, partitioned by UTC day, in large files.

    `df` reads stored files; their size gives the bytes per row unless
    `bytes_per_row` does.  Each day is cut into k files of about
    `target_file_bytes`, k taken from the day's row count (rounded down, at
    least one), so no file is far below the target.  A day's rows are dealt to
    its files by their place in the table, so copies of a row spread too.
    The plan, one row per day, is stored once and joined back; only totals
    reach the driver.  Every row is kept as it is.
    """
    day = F.to_date("event_time").alias("day")
    counts = append_run(df.groupBy(day).agg(F.count("*").alias("_rows")), run_folder(df.sparkSession, "rows-per-day"))
    if bytes_per_row is None:
        files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
        bytes_per_row = (files.agg(F.sum("file_size")).first()[0] or 0) / max(1, counts.agg(F.sum("_rows")).first()[0] or 0)
    share = F.floor(F.col("_rows") * F.lit(float(bytes_per_row)) / F.lit(float(target_file_bytes)))
    plan = counts.select(F.col("day").alias("_day"), F.greatest(F.lit(1), share).alias("_files"))
    total = int(plan.agg(F.sum("_files")).first()[0] or 1)
    rows = df.select(*PREDICTION_COLUMNS, day, F.monotonically_increasing_id().alias("_place"))
    laid_out = (
        rows.join(plan, rows["day"].eqNullSafe(F.col("_day")), "inner")
        .withColumn("_file", F.pmod("_place", "_files"))
        .repartition(total, "day", "_file")
        .select(*PREDICTION_COLUMNS, "day")
    )
    laid_out.write.mode("errorifexists").partitionBy("day").parquet(target)
