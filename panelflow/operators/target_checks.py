"""Diagnostics of the stored target against its marks and the rebuilt panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.catalog import DATE_COL, PANEL_KEY, VALUE_COL, SeriesCatalog
from panelflow.functions.dates import format_date, month_name_es, spanish_label
from panelflow.operators.align import complete_date_facts, valid_facts, valid_value
from panelflow.operators.marks import high_water_marks
from panelflow.operators.quality import date_coverage


def target_duplicate_rows(target: DataFrame) -> DataFrame:
    """Rows stored more than once (nulls equal nulls), with their number of copies."""
    cols = target.columns
    return (target.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select(*cols, "copies"))


def target_date_gaps(target: DataFrame, max_step: int = 4) -> DataFrame:
    """Runs of missing dates longer than ``max_step`` days inside each stored history.

    Dates are deduplicated first, so a panel's window holds at most one row per calendar
    day whatever the number of stored copies.
    """
    dates = (target.where(F.col(PANEL_KEY).isNotNull() & F.col(DATE_COL).isNotNull())
             .select(PANEL_KEY, DATE_COL).distinct())
    w = Window.partitionBy(PANEL_KEY).orderBy(DATE_COL)
    return (dates.withColumn("gap_start", F.lag(DATE_COL).over(w))
            .where(F.col("gap_start").isNotNull())
            .withColumn("step", F.datediff(F.col(DATE_COL), F.col("gap_start")))
            .where(F.col("step") > max_step)
            .select(PANEL_KEY, "gap_start", F.col(DATE_COL).alias("gap_end"),
                    (F.col("step") - 1).cast("int").alias("missing_days")))


def target_null_profile(target: DataFrame) -> DataFrame:
    """Null and NaN cells per target column, in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    floats = {f.name for f in target.schema.fields
              if f.dataType.simpleString() in ("double", "float")}
    for c in target.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), True)).alias(f"n_{c}"))
        nan = F.count(F.when(F.isnan(c), True)) if c in floats else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"x_{c}"))
    wide = target.agg(*aggs)
    stack = ", ".join(f"'{c}', `n_{c}`, `x_{c}`" for c in target.columns)
    return wide.selectExpr(
        f"stack({len(target.columns)}, {stack}) AS (column_name, null_cells, nan_cells)",
        "_rows AS rows")


def spanish_date_labels(target: DataFrame) -> DataFrame:
    """Each distinct stored date with its parts and Spanish label."""
    d = F.col(DATE_COL)
    return (target.where(d.isNotNull()).select(DATE_COL).distinct()
            .select(DATE_COL, F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
                    F.year(d).alias("year"), month_name_es(d).alias("month_name"),
                    spanish_label(d).alias("label"), format_date(d).alias("iso")))


def _marks(target: DataFrame) -> DataFrame:
    return high_water_marks(target).select(PANEL_KEY, "mark")


def _facts_up_to_mark(obs: DataFrame, catalog: SeriesCatalog, marks: DataFrame) -> DataFrame:
    """Valid facts dated at or before their panel's (non-null) mark."""
    return (valid_facts(obs, catalog).join(marks, PANEL_KEY, "inner")
            .where(F.col(DATE_COL) <= F.col("mark")).drop("mark"))


def _target_long(target: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Stored cells in long form ``(panel_id, fecha, position, valor)``."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(n).alias(VALUE_COL))
        for i, n in enumerate(catalog.names)]))
    return (target.where(F.col(PANEL_KEY).isNotNull() & F.col(DATE_COL).isNotNull())
            .select(PANEL_KEY, DATE_COL, cells.alias("c"))
            .select(PANEL_KEY, DATE_COL, "c.position", f"c.{VALUE_COL}"))


def stored_values(target: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Stored cells as above, without missing ones (null or NaN)."""
    return _target_long(target, catalog).where(valid_value(F.col(VALUE_COL)))


def skipped_revisions(obs: DataFrame, catalog: SeriesCatalog, target: DataFrame) -> DataFrame:
    """Valid values at or before the mark on stored dates that no stored row holds."""
    facts = _facts_up_to_mark(obs, catalog, _marks(target)).distinct()
    stored_dates = (target.where(F.col(PANEL_KEY).isNotNull() & F.col(DATE_COL).isNotNull())
                    .select(PANEL_KEY, DATE_COL).distinct())
    stored = _target_long(target, catalog).where(F.col(VALUE_COL).isNotNull()).distinct()
    return (facts.join(stored_dates, [PANEL_KEY, DATE_COL], "left_semi")
            .join(stored, [PANEL_KEY, DATE_COL, "position", VALUE_COL], "left_anti")
            .select(PANEL_KEY, DATE_COL, catalog.name_of(F.col("position")).alias("series"),
                    VALUE_COL))


def unloaded_dates_behind_mark(obs: DataFrame, catalog: SeriesCatalog,
                               target: DataFrame) -> DataFrame:
    """Complete dates at or before the mark that the target lacks, with their panel rows."""
    facts = _facts_up_to_mark(obs, catalog, _marks(target)).distinct()
    complete = (date_coverage(facts).where(F.col("n_series") == catalog.size)
                .select(PANEL_KEY, DATE_COL, "panel_rows"))
    stored_dates = target.select(PANEL_KEY, DATE_COL).where(F.col(DATE_COL).isNotNull())
    return complete.join(stored_dates, [PANEL_KEY, DATE_COL], "left_anti")


def target_vs_panel_reconciliation(obs: DataFrame, catalog: SeriesCatalog, panels: DataFrame,
                                   target: DataFrame) -> DataFrame:
    """Per registered panel, stored dates up to the mark classified against the rebuilt
    panel: matched, differing, extra, and complete dates never loaded.

    The rebuilt rows of a date are all combinations of its values, so a stored row is among
    them when each of its cells is one of its series' values. The combinations themselves are
    never built.
    """
    rebuilt = complete_date_facts(_facts_up_to_mark(obs, catalog, _marks(target)), catalog)
    stored = (target.where(F.col(PANEL_KEY).isNotNull() & F.col(DATE_COL).isNotNull())
              .select(PANEL_KEY, DATE_COL, F.array(*[
                  F.struct(F.lit(i).alias("position"), F.col(n).alias(VALUE_COL))
                  for i, n in enumerate(catalog.names)]).alias("cells")))
    equal = F.size(F.array_except("cells", "facts")) == 0
    per_date = (stored.join(rebuilt, [PANEL_KEY, DATE_COL], "full").groupBy(PANEL_KEY, DATE_COL)
                .agg(F.bool_or(F.col("cells").isNotNull()).alias("t"),
                     F.bool_or(F.col("facts").isNotNull()).alias("p"),
                     F.bool_or(F.coalesce(equal, F.lit(False))).alias("m")))
    t, p, m = F.col("t"), F.col("p"), F.col("m")
    per_panel = per_date.groupBy(PANEL_KEY).agg(
        F.count(F.when(t, True)).alias("target_dates"),
        F.count(F.when(t & m, True)).alias("matched_dates"),
        F.count(F.when(t & p & ~m, True)).alias("differing_dates"),
        F.count(F.when(t & ~p, True)).alias("extra_dates"),
        F.count(F.when(~t & p, True)).alias("unloaded_dates"))
    counts = ["target_dates", "matched_dates", "differing_dates", "extra_dates",
              "unloaded_dates"]
    return (panels.select(PANEL_KEY).join(_marks(target), PANEL_KEY, "left")
            .join(per_panel, PANEL_KEY, "left")
            .select(PANEL_KEY, "mark",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


def panel_freshness(obs: DataFrame, catalog: SeriesCatalog, panels: DataFrame,
                    target: DataFrame) -> DataFrame:
    """Per registered panel: its mark, newest complete date, newest observed date and the
    days from mark to newest complete date."""
    facts = valid_facts(obs, catalog)
    cov = date_coverage(facts.distinct())
    per_panel = cov.groupBy(PANEL_KEY).agg(
        F.max(F.when(F.col("n_series") == catalog.size, F.col(DATE_COL))).alias("last_complete"),
        F.max(DATE_COL).alias("last_observed"))
    marks = high_water_marks(target).select(PANEL_KEY, "mark")
    return (panels.select(PANEL_KEY).join(marks, PANEL_KEY, "left")
            .join(per_panel, PANEL_KEY, "left")
            .select(PANEL_KEY, "mark", "last_complete", "last_observed",
                    F.datediff(F.col("last_complete"), F.col("mark")).cast("int")
                    .alias("days_behind")))
