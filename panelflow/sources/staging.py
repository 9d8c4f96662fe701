"""Headed CSV staging folders with a declared schema.

A stage is written with one header row per file, always overwriting its own folder, and is
read back with the panel schema (never inferred). An empty stage keeps its header, so a stage
with no rows still states every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV; dates as yyyy-MM-dd."""
    (df.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV stage with an explicit schema; malformed rows fail the read."""
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd").option("enforceSchema", False).csv(path))
