"""panelflow: aligning dated series into wide panels and loading them incrementally on Spark."""

from panelflow.catalog import SeriesCatalog
from panelflow.operators.align import aligned_wide, build_panel
from panelflow.operators.marks import high_water_marks, new_panel_rows

__all__ = ["SeriesCatalog", "aligned_wide", "build_panel", "high_water_marks", "new_panel_rows"]
