"""Spreading the fetches of all panels over days within an API token's quota."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.catalog import PANEL_KEY
from panelflow.operators.marks import high_water_marks
from panelflow.operators.ranking import with_places

DAILY_QUOTA = 100


def fetch_schedule(panels: DataFrame, target: DataFrame, requests_per_panel: int,
                   quota: int = DAILY_QUOTA) -> DataFrame:
    """``(panel_id, mark, place, day_no)``: panels never loaded first, then the most outdated ones.

    A day takes as many whole panels as fit into ``quota``.
    """
    per_day = quota // requests_per_panel
    if not per_day:
        raise ValueError(f"a quota of {quota} requests a day is too small for a panel, which takes "
                         f"{requests_per_panel}")
    marks = high_water_marks(target).select(PANEL_KEY, "mark")
    placed = with_places(panels.select(PANEL_KEY).join(marks, PANEL_KEY, "left"),
                         F.col("mark").asc_nulls_first(), F.col(PANEL_KEY).asc())
    day = F.expr(f"(place - 1) DIV {per_day} + 1")
    return placed.select(PANEL_KEY, "mark", "place", day.alias("day_no"))
