"""Reports on the indicators for analysts: months, daily panels without holes, unusual new values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.catalog import DATE_COL, PANEL_KEY, VALUE_COL, SeriesCatalog
from panelflow.operators.align import latest_values_wide
from panelflow.operators.target_checks import stored_values


def monthly_report(target: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Per panel, series and month: dates, average, range, closing value and its change in percent.

    Different values of one date all count, equal ones once. The change is that from the calendar month
    just before; it is null if that month has no values or closed at 0.
    """
    key = [PANEL_KEY, "position"]
    dates = stored_values(target, catalog).distinct().groupBy(*key, DATE_COL).agg(
        F.count(F.lit(1)).alias("n"), F.sum(VALUE_COL).alias("total"),
        F.min(VALUE_COL).alias("low"), F.max(VALUE_COL).alias("high"))
    months = dates.groupBy(*key, F.trunc(DATE_COL, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), (F.sum("total") / F.sum("n")).alias("avg_valor"),
        F.min("low").alias("min_valor"), F.max("high").alias("max_valor"),
        F.max_by("high", DATE_COL).alias("close_valor"))
    before = Window.partitionBy(*key).orderBy("month")
    last = F.when(F.lag("month").over(before) == F.add_months("month", -1),
                  F.lag("close_valor").over(before))
    return months.withColumn("last", F.when(last != 0, last)).select(
        PANEL_KEY, catalog.name_of(F.col("position")).alias("series"), "month", "days", "avg_valor",
        "min_valor", "max_valor", "close_valor",
        (100 * (F.col("close_valor") - F.col("last")) / F.col("last")).alias("change_pct"))


def carried_forward_panel(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Every date with any value, each series at its latest value up to then.

    A value is that of its latest fetch. ``carried`` counts the series whose value is of an earlier date.
    """
    wide = latest_values_wide(obs, catalog)
    so_far = Window.partitionBy(PANEL_KEY).orderBy(DATE_COL).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    filled = wide.select(PANEL_KEY, DATE_COL, "_n", *[
        F.last(name, ignorenulls=True).over(so_far).alias(name) for name in catalog.names])
    known = sum((F.col(name).isNotNull().cast("bigint") for name in catalog.names), F.lit(0))
    return filled.withColumn("carried", known - F.col("_n")).drop("_n")


def new_value_jumps(new_rows: DataFrame, target: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """How far each value about to be appended lies from the one before, against the series' past.

    A series' level on a date is its greatest value there. ``jump`` is a new value's relative distance
    from the last level before it, ``history`` the number of jumps between stored levels, and ``larger``
    how many of them exceed this one. A series has at most one level a day, so its jumps fit one list.
    """
    key = [PANEL_KEY, "position"]
    new = stored_values(new_rows, catalog).distinct()
    cells = new.withColumn("old", F.lit(False)).unionByName(
        stored_values(target, catalog).withColumn("old", F.lit(True)))
    levels = cells.groupBy(*key, DATE_COL).agg(F.max(VALUE_COL).alias("level"),
                                               F.bool_or("old").alias("old")).withColumn(
        "previous", F.lag("level").over(Window.partitionBy(*key).orderBy(DATE_COL)))

    def jump(value: str):
        v, p = F.col(value), F.col("previous")
        finite = (F.abs(v) < float("inf")) & (F.abs(p) < float("inf")) & (p != 0)
        return F.when(finite, F.abs(v - p) / F.abs(p))

    past = levels.where("old").groupBy(*key).agg(F.collect_list(jump("level")).alias("past"))
    past_jumps = F.coalesce("past", F.array().cast("array<double>"))
    larger = F.size(F.filter(past_jumps, lambda other: other > F.col("jump"))).cast("bigint")
    return (new.join(levels.select(*key, DATE_COL, "previous"), [*key, DATE_COL])
            .withColumn("jump", jump(VALUE_COL)).join(past, key, "left").select(
                PANEL_KEY, DATE_COL, catalog.name_of(F.col("position")).alias("series"), VALUE_COL,
                "previous", "jump", F.size(past_jumps).cast("bigint").alias("history"),
                F.when(F.col("jump").isNotNull(), larger).alias("larger")))
