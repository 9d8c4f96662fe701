"""Which indicators move before others: correlations of daily changes at several lags."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.catalog import DATE_COL, PANEL_KEY, SeriesCatalog

MAX_LAG = 10


def lead_lag_correlations(target: DataFrame, catalog: SeriesCatalog,
                          max_lag: int = MAX_LAG) -> DataFrame:
    """``(panel_id, leader, follower, lag, pairs, correlation)`` for every ordered pair of series.

    A series' change on a date is relative to the panel's date just before; the leader's change is paired
    with the follower's ``lag`` dates later. Stored copies are folded to one row per date first, so what a
    task holds of a panel grows with the calendar only. ``correlation`` is null where either side never
    varies; combinations without pairs are left out.
    """
    names = list(catalog.names)
    finite = lambda name: F.when((F.abs(name) < float("inf")) & ~F.isnan(name), F.col(name))
    dates = target.where(F.col(PANEL_KEY).isNotNull() & F.col(DATE_COL).isNotNull()).groupBy(
        PANEL_KEY, DATE_COL).agg(*[F.max(finite(name)).alias(name) for name in names])

    def correlate(panel: pd.DataFrame) -> pd.DataFrame:
        panel = panel.sort_values(DATE_COL)
        values = panel[names].to_numpy(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            changes = (values[1:] - values[:-1]) / values[:-1]
        changes[(values[:-1] == 0) | np.isnan(changes)] = np.nan
        known, out = ~np.isnan(changes), []
        for lag in range(min(max_lag, len(changes) - 1) + 1):
            early, late = changes[:len(changes) - lag], changes[lag:]
            for i, leader in enumerate(names):
                for k, follower in enumerate(names):
                    both = known[:len(early), i] & known[lag:, k]
                    if i == k or not both.any():
                        continue
                    a, b, r = early[both, i], late[both, k], None
                    if a.min() < a.max() and b.min() < b.max():
                        a, b = a - a.mean(), b - b.mean()
                        r = float((a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum()))
                    out.append((panel[PANEL_KEY].iloc[0], leader, follower, lag, int(both.sum()), r))
        return pd.DataFrame(out, columns=[PANEL_KEY, "leader", "follower", "lag", "pairs",
                                          "correlation"])

    return dates.groupBy(PANEL_KEY).applyInPandas(
        correlate, "panel_id bigint, leader string, follower string, lag int, pairs bigint, "
                   "correlation double")
