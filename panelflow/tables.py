"""Reading the landed tables of a dataset folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("series_catalog", "panels", "api_payloads", "observations", "panel_target", "load_log",
          "run_responses")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; filters and projections push down to the scan."""
    return spark.read.parquet(table_path(base, name))
