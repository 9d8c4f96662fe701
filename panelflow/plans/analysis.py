"""Read-only jobs over a dataset folder for analysts and planners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelflow.catalog import load_catalog
from panelflow.operators import correlations, history, indicators, lineage, schedule
from panelflow.plans.loading import select_new_rows
from panelflow.tables import read_table


def value_vintages(spark: SparkSession, base: str) -> DataFrame:
    """Which value was current from when to when, for every panel, series and date."""
    return history.value_vintages(read_table(spark, base, "observations"),
                                  load_catalog(spark, base))


def quota_fetch_schedule(spark: SparkSession, base: str,
                         quota: int = schedule.DAILY_QUOTA) -> DataFrame:
    """The day on which to fetch each panel within the daily quota, most outdated panels first."""
    return schedule.fetch_schedule(read_table(spark, base, "panels"),
                                   read_table(spark, base, "panel_target"),
                                   load_catalog(spark, base).size, quota)


def stored_value_sources(spark: SparkSession, base: str) -> DataFrame:
    """The raw responses that delivered each stored value."""
    return lineage.stored_value_sources(read_table(spark, base, "panel_target"),
                                        read_table(spark, base, "api_payloads"),
                                        load_catalog(spark, base))


def monthly_indicator_report(spark: SparkSession, base: str) -> DataFrame:
    """Each stored indicator by month: average, range, closing value and change."""
    return indicators.monthly_report(read_table(spark, base, "panel_target"),
                                     load_catalog(spark, base))


def carried_forward_panel(spark: SparkSession, base: str) -> DataFrame:
    """A daily panel without holes: every series at its last known value."""
    return indicators.carried_forward_panel(read_table(spark, base, "observations"),
                                            load_catalog(spark, base))


def new_value_jumps(spark: SparkSession, base: str) -> DataFrame:
    """How unusual each value is that the next load would append."""
    return indicators.new_value_jumps(select_new_rows(spark, base),
                                      read_table(spark, base, "panel_target"),
                                      load_catalog(spark, base))


def lead_lag_correlations(spark: SparkSession, base: str,
                          max_lag: int = correlations.MAX_LAG) -> DataFrame:
    """How the daily changes of every two stored indicators go together, up to ``max_lag`` dates apart."""
    return correlations.lead_lag_correlations(read_table(spark, base, "panel_target"),
                                              load_catalog(spark, base), max_lag)
