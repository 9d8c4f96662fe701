"""High-water marks and the selection of rows newer than them.

The mark of a panel is the greatest non-null date stored for it in the target; a panel with
no stored date has a null mark and loads its whole history. The filter is strict and is not
an anti-join: revisions and backfills dated at or before the mark never load.

Marks are one row per panel. They are joined against observations *before* the panel is
aggregated (each panel row depends on one date only, so this is exact), which prunes
everything already loaded before the shuffle. Spark chooses the join by the marks' size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.catalog import DATE_COL, PANEL_KEY, SeriesCatalog
from panelflow.operators.align import build_panel_from_facts, valid_facts

def high_water_marks(target: DataFrame, keys: tuple[str, ...] = (PANEL_KEY,),
                     date_col: str = DATE_COL) -> DataFrame:
    """``(*keys, mark, target_rows)``: one row per non-null key of the target."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (target.where(cond).groupBy(*keys)
            .agg(F.max(date_col).alias("mark"), F.count(F.lit(1)).alias("target_rows")))


def after_mark(date: Column, mark: Column) -> Column:
    """Rows to load: everything when the mark is null, else dates strictly after it."""
    return mark.isNull() | (date > mark)


def filter_after(df: DataFrame, mark: dt.date | None, date_col: str = DATE_COL) -> DataFrame:
    """Keep dates strictly after a literal mark; a null mark keeps every row."""
    if mark is None:
        return df
    return df.where(F.col(date_col) > F.lit(mark))


def new_panel_rows(obs: DataFrame, catalog: SeriesCatalog, marks: DataFrame,
                   keys: tuple[str, ...] = (PANEL_KEY,), how: str = "left") -> DataFrame:
    """The complete panel rows the next load appends, built from observations.

    ``marks`` holds ``(*keys, mark)``. With ``how="left"`` keys absent from it load
    everything; with ``how="inner"`` only keys listed in it load (a load plan of registered
    panels). The mark filter runs on the facts, before they are aggregated.
    """
    facts = (valid_facts(obs, catalog, keys)
             .join(marks.select(*keys, "mark"), list(keys), how)
             .where(after_mark(F.col(DATE_COL), F.col("mark"))).drop("mark"))
    return build_panel_from_facts(facts, catalog, keys)
