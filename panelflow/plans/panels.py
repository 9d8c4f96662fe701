"""Read-only panel jobs over a dataset folder (``<base>/<table>.parquet``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.catalog import PANEL_KEY, SeriesCatalog, load_catalog
from panelflow.operators.align import (aligned_wide, build_panel, latest_revision_panel,
                                      sort_by_date, valid_value)
from panelflow.operators.marks import high_water_marks
from panelflow.tables import read_table


def build_complete_panel(spark: SparkSession, base: str) -> DataFrame:
    """Every panel's complete rows: per panel and date, the cross product of each series'
    distinct valid values, dates missing any series dropped."""
    return build_panel(read_table(spark, base, "observations"), load_catalog(spark, base))


def aligned_wide_with_gaps(spark: SparkSession, base: str) -> DataFrame:
    """The aligned panel before incomplete rows are dropped; gaps are null cells."""
    return aligned_wide(read_table(spark, base, "observations"), load_catalog(spark, base))


def sorted_panel_export(spark: SparkSession, base: str) -> DataFrame:
    """Complete panel rows ordered by panel and ascending date (the target's sort key)."""
    return sort_by_date(build_complete_panel(spark, base), keys=(PANEL_KEY,))


def panel_as_of(spark: SparkSession, base: str,
                as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """The complete panel as it stood at ``as_of``: only observations fetched before it."""
    obs = read_table(spark, base, "observations").where(F.col("fetched_at") < F.lit(as_of))
    return build_panel(obs, load_catalog(spark, base))


def panel_high_water_marks(spark: SparkSession, base: str) -> DataFrame:
    """Each stored panel's mark (greatest non-null date) and its stored row count."""
    return high_water_marks(read_table(spark, base, "panel_target"))


def official_vs_parallel_join(spark: SparkSession, base: str) -> DataFrame:
    """Full outer alignment of the official and parallel dollar rates per panel and date.

    Per panel and date, every pair of a distinct official value and a distinct parallel
    value; a side without values gives null. One aggregation instead of a full join.
    """
    pair = SeriesCatalog(("usd_of", "usd"), ("dolar_oficial", "dolar_paralelo"))
    obs = (read_table(spark, base, "observations")
           .where(valid_value(F.col("valor")) & F.col("fecha").isNotNull()))
    return aligned_wide(obs, pair)


def latest_value_panel(spark: SparkSession, base: str) -> DataFrame:
    """Complete panel with one row per panel and date, each series at its latest fetch."""
    return latest_revision_panel(read_table(spark, base, "observations"),
                                 load_catalog(spark, base))
