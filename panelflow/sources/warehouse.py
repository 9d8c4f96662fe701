"""The target table: creation, scans and append-only writes.

A target is named by one string: a path (anything with ``/`` or ``:``) is a Parquet folder,
anything else a table in the session catalog. Relational warehouses are reached over JDBC
with ``jdbc_*`` functions. Appends always match columns by name, never by position, and never
update or delete a stored row. Only ``rewrite_table`` replaces rows: it writes a new version of the
whole table beside the old one and then points the catalog to it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.catalog import DATE_COL

INSERT_BATCH_ROWS = 1000
ROWS_PER_FILE = 1_000_000


def is_path(target: str) -> bool:
    return "/" in target or ":" in target


def target_exists(spark: SparkSession, target: str) -> bool:
    if not is_path(target):
        return spark.catalog.tableExists(target)
    try:
        spark.read.parquet(target).schema
        return True
    except AnalysisException:
        return False


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_table(spark: SparkSession, target: str, schema: T.StructType) -> bool:
    """Create the target with ``schema`` when absent; an existing target is left untouched.

    Returns True when the table was created.
    """
    if target_exists(spark, target):
        return False
    if is_path(target):
        spark.createDataFrame([], schema).write.mode("append").parquet(target)
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({_ddl(schema)}) USING parquet")
    return True


def table_scan(spark: SparkSession, target: str) -> DataFrame:
    """Read the target (a Parquet folder or a catalog table)."""
    return spark.read.parquet(target) if is_path(target) else spark.table(target)


def cluster_by_date(df: DataFrame, date_col: str = DATE_COL,
                    partitions: int | None = None) -> DataFrame:
    """Range-partition on the date and sort inside each partition, so each written file
    covers a narrow date range disjoint from the others and is sorted."""
    ranged = (df.repartitionByRange(partitions, F.col(date_col)) if partitions
              else df.repartitionByRange(F.col(date_col)))
    return ranged.sortWithinPartitions(F.col(date_col))


def _by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    columns = schema.names
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"rows to append lack target columns {missing}")
    extra = [c for c in df.columns if c not in columns]
    if extra:
        raise ValueError(f"rows to append have columns the target lacks: {extra}")
    wrong = [f"{f.name} is {df.schema[f.name].dataType.simpleString()}, not "
             f"{f.dataType.simpleString()}" for f in schema.fields
             if df.schema[f.name].dataType.simpleString() != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"rows to append have other types than the target: {wrong}")
    return df.select(*columns)


def append_rows(spark: SparkSession, df: DataFrame, target: str, *counts: Column) -> dict:
    """Append ``df`` to the target, matching columns by name. Write errors propagate.

    Names and types are checked before anything is written. The rows land in one job commit. The
    writing tasks count their rows; returns that number as ``rows``, with any other aggregates
    asked for in ``counts``.
    """
    written = Observation()
    writer = (_by_name(df, table_scan(spark, target).schema)
              .observe(written, F.count(F.lit(1)).alias("rows"), *counts).write.mode("append"))
    if is_path(target):
        writer.parquet(target)
    else:
        writer.saveAsTable(target)
    return written.get


def append_clustered(spark: SparkSession, df: DataFrame, target: str, *counts: Column,
                     date_col: str = DATE_COL, partitions: int | None = None) -> dict:
    """Append with files clustered by date; existing files are never rewritten."""
    return append_rows(spark, cluster_by_date(df, date_col, partitions), target, *counts)


def in_date_order(df: DataFrame, rows_per_file: int = ROWS_PER_FILE,
                  date_col: str = DATE_COL) -> DataFrame:
    """Range-partition all rows on the date, about ``rows_per_file`` to a partition, nulls last.

    Rows are told apart by their place in the input too, so a date with very many rows fills several
    partitions. Any two partitions have at most one date in common.
    """
    place = "_place"
    while place in df.columns:
        place += "_"
    keys = [F.col(date_col).asc_nulls_last(), F.col(place)]
    files = df.count() // rows_per_file + 1
    return (df.withColumn(place, F.monotonically_increasing_id())
            .repartitionByRange(files, *keys).sortWithinPartitions(*keys).drop(place))


def _location(spark: SparkSession, table: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return details.where("col_name = 'Location'").first()["data_type"]


def rewrite_table(spark: SparkSession, table: str, change: Callable[[DataFrame], DataFrame],
                  rows_per_file: int = ROWS_PER_FILE, date_col: str = DATE_COL) -> DataFrame:
    """Replace all rows of a catalog table by ``change`` of them; returns the table.

    The new rows are written to a folder beside the old one, clustered and sorted by date over the
    whole table. Pointing the catalog to that folder then switches all readers in one step. If anything
    fails before, the table is as it was. It also fails, rather than lose rows, if files were added to
    the table meanwhile. The old folder stays for readers that still use it.
    """
    if is_path(table):
        raise ValueError(f"{table} is a folder, which can't be replaced in one step: "
                         "create a table over it and rewrite that")
    spark.catalog.refreshTable(table)
    current = table_scan(spark, table)
    files = sorted(current.inputFiles())
    old = _location(spark, table).rstrip("/")
    new = f"{re.sub('-v[0-9a-f]{32}$', '', old)}-v{uuid.uuid4().hex}"
    in_date_order(_by_name(change(current), current.schema), rows_per_file,
                  date_col).write.parquet(new)
    spark.catalog.refreshTable(table)
    if sorted(table_scan(spark, table).inputFiles()) != files or _location(
            spark, table).rstrip("/") != old:
        raise RuntimeError(f"{table} was written to while its new version was built; run again")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
    spark.catalog.refreshTable(table)
    return table_scan(spark, table)


# Relational warehouses over JDBC.

def _redact(text: str, secrets: list[str]) -> str:
    for s in secrets:
        if s:
            text = text.replace(s, "***")
    return re.sub(r"(password=)[^;&]*", r"\1***", text, flags=re.IGNORECASE)


def _secrets(properties: dict[str, str]) -> list[str]:
    return [v for k, v in properties.items() if "password" in k.lower() or "token" in k.lower()]


def jdbc_create_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                      properties: dict[str, str]) -> None:
    """Create the warehouse table when absent. Doubles map to 8-byte floats."""
    try:
        (spark.createDataFrame([], schema).write.format("jdbc")
         .options(url=url, dbtable=table, **properties).mode("ignore").save())
    except Exception as exc:
        raise RuntimeError(f"creating {table} failed: "
                           f"{_redact(str(exc), _secrets(properties) + [url])}") from None


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = INSERT_BATCH_ROWS) -> None:
    """Append by column name, at most ``batch_size`` rows per insert batch.

    The delta is written from one partition, so it commits as one transaction: a failure
    leaves no new row behind. Credentials never appear in the raised error.
    """
    try:
        (df.coalesce(1).write.format("jdbc")
         .options(url=url, dbtable=table, batchsize=str(batch_size),
                  isolationLevel="READ_COMMITTED", **properties)
         .mode("append").save())
    except Exception as exc:
        raise RuntimeError(f"appending to {table} failed: "
                           f"{_redact(str(exc), _secrets(properties) + [url])}") from None


def jdbc_marks(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               keys: tuple[str, ...] = ("panel_id",), date_col: str = DATE_COL) -> DataFrame:
    """Per-key marks computed by the warehouse itself: only one row per key is transferred."""
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    query = (f"SELECT {key_list}, MAX({date_col}) AS mark FROM {table} "
             f"WHERE {not_null} GROUP BY {key_list}")
    return (spark.read.format("jdbc")
            .options(url=url, query=query, **properties).load())
