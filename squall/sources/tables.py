"""Batch access to the stored tables of a data folder."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from squall import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table; column pruning and filters reach the Parquet scan.

    Tables of this library are read with their declared schema (no footer
    reads to infer one); other tables are read as they are.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def append_run(rows: DataFrame, folder: str) -> DataFrame:
    """Append rows to a Parquet table as a run of their own (`run=...`) and return just these, as stored."""
    path = f"{folder.rstrip('/')}/run={uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _backing(spark: SparkSession, table: str) -> list[str]:
    """The external tables that a registered name shows at the moment; none if the name is not a view of this kind."""
    if not spark.catalog.tableExists(table):
        return []
    text = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'View Text'").first()
    return re.findall(r" FROM (\S+)", text["data_type"]) if text else []


def add_partitions(spark: SparkSession, table: str) -> None:
    """Make the catalog know an external table's partition folders, if it has any, and its newest files."""
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def register_table(spark: SparkSession, table: str, *paths: str) -> None:
    """Give a Parquet folder, or several together, a name in the catalog, or point that name at others (nothing is copied or deleted).

    The name is a view of external tables; each folder gets one of its own.
    A new one is complete, partitions included, before the view changes, and
    the view changes in one catalog update, so readers find either all of the
    old rows or all of the new ones.  Several folders show the columns that
    they have in common.  A plain table of that name is replaced by a view the
    first time, which is not one update.
    """
    backing = [f"{table}_{hashlib.sha256(path.encode()).hexdigest()[:16]}" for path in paths]
    for name, path in zip(backing, paths):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
        add_partitions(spark, name)
    known = _backing(spark, table)
    if known == backing:
        return
    if not known and spark.catalog.tableExists(table):
        spark.sql(f"DROP TABLE {table}")
    columns = [spark.table(name).columns for name in backing]
    shown = "*" if len(backing) == 1 else ", ".join(f"`{c}`" for c in columns[0] if all(c in other for other in columns))
    rows = " UNION ALL ".join(f"SELECT {shown} FROM {name}" for name in backing)
    spark.sql(f"{'ALTER' if known else 'CREATE'} VIEW {table} AS {rows}")


def refresh_table(spark: SparkSession, table: str) -> None:
    """Include the files and partitions that a registered table has gained since it was last read."""
    for name in _backing(spark, table) or [table]:
        add_partitions(spark, name)
    spark.catalog.refreshTable(table)
