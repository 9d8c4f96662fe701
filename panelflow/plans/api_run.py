"""The whole daily run from raw API responses to stored rows, and what it says about stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.catalog import PANEL_KEY, SeriesCatalog, load_catalog
from panelflow.functions.report import load_status
from panelflow.operators.marks import high_water_marks
from panelflow.operators.responses import (failed_series, history_changes, last_attempts,
                                           run_records)
from panelflow.operators.target_checks import stored_values
from panelflow.plans.loading import apply_load, prepare_target
from panelflow.session import stage_table
from panelflow.tables import read_table

FAILED = "failed"


def _checked_run(spark: SparkSession, base: str,
                 catalog: SeriesCatalog) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The run's records, the panels that ran and the series that failed."""
    responses = read_table(spark, base, "run_responses")
    records = stage_table(run_records(responses, catalog), "run_records")
    panels = last_attempts(responses).select(PANEL_KEY)
    return records, panels, stage_table(failed_series(records, panels, catalog), "failed_series")


def api_run_load(spark: SparkSession, base: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Load the run of every panel whose responses are complete and valid; others append nothing.

    Returns ``(appended rows, report)``. The report has a row per panel that ran: ``status``,
    ``previous_mark``, ``n_rows`` and, for a failed one, ``failures`` with each series and reason. A
    write error fails the whole job.
    """
    catalog = load_catalog(spark, base)
    marks = high_water_marks(prepare_target(spark, target, catalog)).select(PANEL_KEY, "mark")
    records, panels, failed = _checked_run(spark, base, catalog)
    plan = panels.join(failed, PANEL_KEY, "left_anti").join(marks, PANEL_KEY, "left")
    delta, counts = apply_load(spark, records, catalog, plan, target)
    reasons = failed.groupBy(PANEL_KEY).agg(F.array_sort(F.collect_set(
        F.struct("series", "reason"))).alias("failures"))
    report = panels.join(reasons, PANEL_KEY, "left").join(counts, PANEL_KEY, "left").select(
        PANEL_KEY, F.when(F.col("failures").isNotNull(), FAILED).otherwise(
            load_status(F.col("previous_mark"), F.col("n_rows"))).alias("status"),
        "previous_mark", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "failures")
    return delta, report


def provider_history_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stored values that today's run, which returns whole histories, no longer confirms.

    Panels whose run failed are left out, as their histories aren't complete.
    """
    catalog = load_catalog(spark, base)
    records, panels, failed = _checked_run(spark, base, catalog)
    good = panels.join(failed, PANEL_KEY, "left_anti")
    facts = records.where(F.col("fecha").isNotNull() & F.col("valor").isNotNull()).select(
        PANEL_KEY, "fecha", catalog.position_of(F.col("code")).alias("position"), "valor")
    stored = stored_values(read_table(spark, base, "panel_target"), catalog)
    changes = history_changes(facts.join(good, PANEL_KEY, "left_semi"),
                              stored.join(good, PANEL_KEY, "left_semi"))
    return changes.select(PANEL_KEY, "fecha", catalog.name_of(F.col("position")).alias("series"),
                          "valor", "change", "current_valor")
