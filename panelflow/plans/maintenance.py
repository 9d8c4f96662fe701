"""Jobs that rewrite a stored table as a whole, which daily loads never do.

The tables are named in the session's catalog, so that a new version replaces the old one in a single
step and a failed job leaves the old rows in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelflow.catalog import DATE_COL, PANEL_KEY, load_catalog
from panelflow.operators.align import build_panel
from panelflow.operators.history import informative_observations
from panelflow.session import stage_table
from panelflow.sources.warehouse import ROWS_PER_FILE, rewrite_table
from panelflow.tables import read_table


def restated_rows(stored: DataFrame, panel: DataFrame) -> DataFrame:
    """``stored`` with every panel and date of ``panel`` holding exactly the rows it has there.

    Other stored rows stay as they are and as often as they are, those without a panel or a date too.
    """
    dates = panel.select(PANEL_KEY, DATE_COL).distinct()
    return stored.join(dates, [PANEL_KEY, DATE_COL], "left_anti").select(
        *stored.columns).unionByName(panel)


def restate_target(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Bring revised values, backfilled dates and double loads of the stored panel into line with the
    landed observations; returns the table afterwards. A second run changes nothing."""
    panel = stage_table(build_panel(read_table(spark, base, "observations"),
                                    load_catalog(spark, base)), "panel")
    # Staged, as sorting by date reads the rows several times.
    return rewrite_table(spark, table, lambda stored: stage_table(restated_rows(stored, panel),
                                                                  "restated"))


def recluster_target(spark: SparkSession, table: str,
                     rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Restore the table's order by date after many appends: few files, each with a narrow range of
    dates. No row is lost or changed; returns the table afterwards."""
    return rewrite_table(spark, table, lambda stored: stored, rows_per_file)


def compact_observations(spark: SparkSession, table: str) -> DataFrame:
    """Drop landed observations that only repeat what was known, which changes no panel, past or
    present; returns the table afterwards."""
    return rewrite_table(spark, table, lambda landed: stage_table(informative_observations(landed),
                                                                  "informative"))
