"""The load log: each panel's latest run and its history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.catalog import PANEL_KEY
from panelflow.operators.marks import high_water_marks

RESTART_STATES = ("started", "failed")


def latest_runs(load_log: DataFrame) -> DataFrame:
    """Each panel's latest run: greatest ``started_at``, ties by greatest ``run_id``.

    ``max_by`` is a plain aggregate, merged map-side; no per-panel sort is needed.
    """
    cols = [c for c in load_log.columns if c != PANEL_KEY]
    latest = F.max_by(F.struct(*cols), F.struct("started_at", "run_id"))
    return (load_log.where(F.col(PANEL_KEY).isNotNull()).groupBy(PANEL_KEY)
            .agg(latest.alias("r")).select(PANEL_KEY, *[F.col(f"r.{c}") for c in cols]))


def stopped_runs(load_log: DataFrame, target: DataFrame) -> DataFrame:
    """Panels whose latest run stopped mid-way or failed, with the target's current mark."""
    marks = high_water_marks(target).select(PANEL_KEY, "mark")
    return (latest_runs(load_log).where(F.col("state").isin(list(RESTART_STATES)))
            .join(marks, PANEL_KEY, "left")
            .select(PANEL_KEY, "run_id", "run_date", "state", "started_at", "note", "mark"))


def run_history_summary(load_log: DataFrame) -> DataFrame:
    """Per panel: runs by outcome, last committed and last run dates, rows written."""
    state = F.col("state")
    return load_log.groupBy(PANEL_KEY).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(state == "committed", True)).alias("committed"),
        F.count(F.when(state == "failed", True)).alias("failed"),
        F.count(F.when(state == "started", True)).alias("started"),
        F.max(F.when(state == "committed", F.col("run_date"))).alias("last_committed"),
        F.max("run_date").alias("last_run"),
        F.coalesce(F.sum("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"))
