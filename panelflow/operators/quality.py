"""Diagnostics over landed observations: validity, conflicts, coverage and lags.

All of them start from *distinct valid facts* ``(panel_id, fecha, position, valor)``, whose
partial aggregation folds repeated landings on the map side before any shuffle, and most
derive per-date statistics without exploding the cross product: the number of panel rows a
date yields is the product of its series' distinct value counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.catalog import DATE_COL, PANEL_KEY, VALUE_COL, SeriesCatalog
from panelflow.operators.align import (all_present, label_series, present_series, valid_facts,
                                       valid_value)

OBSERVATION_REASONS = ("unknown_code", "null_fecha", "null_valor", "nan_valor")


def distinct_facts(obs: DataFrame, catalog: SeriesCatalog,
                   keys: tuple[str, ...] = (PANEL_KEY,)) -> DataFrame:
    return valid_facts(obs, catalog, keys).distinct()


def date_coverage(facts: DataFrame, keys: tuple[str, ...] = (PANEL_KEY,)) -> DataFrame:
    """Per ``(keys, date)``: series present, sum of their positions, panel rows the date
    yields when complete (product of distinct value counts) and conflicted series."""
    per_series = facts.groupBy(*keys, DATE_COL, "position").agg(
        F.count(F.lit(1)).alias("n_values"))
    return per_series.groupBy(*keys, DATE_COL).agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sum("position").alias("position_sum"),
        F.product("n_values").cast("bigint").alias("panel_rows"),
        F.count(F.when(F.col("n_values") >= 2, True)).cast("int").alias("conflicted_series"))


def complete_dates(obs: DataFrame, catalog: SeriesCatalog,
                   keys: tuple[str, ...] = (PANEL_KEY,)) -> DataFrame:
    """``(keys, fecha, panel_rows)`` for every date where all series have valid values."""
    return (date_coverage(distinct_facts(obs, catalog, keys), keys)
            .where(F.col("n_series") == catalog.size)
            .select(*keys, DATE_COL, "panel_rows"))


def observation_series_labels(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Each known-code observation with its catalog position and column name."""
    return label_series(obs, catalog).select("obs_id", PANEL_KEY, "position", "series",
                                             DATE_COL, VALUE_COL)


def observation_quarantine(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Observations that cannot enter a panel, with the first rule each breaks."""
    reason = (F.when(~catalog.knows(F.col("code")) | F.col("code").isNull(), "unknown_code")
              .when(F.col(DATE_COL).isNull(), "null_fecha")
              .when(F.col(VALUE_COL).isNull(), "null_valor")
              .when(F.isnan(VALUE_COL), "nan_valor"))
    return (obs.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("obs_id", PANEL_KEY, "code", DATE_COL, VALUE_COL, "reason"))


def valid_observations(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Landed observations that can enter a panel, as landed (the complement of the
    quarantine)."""
    return obs.where(catalog.knows(F.col("code")) & F.col(DATE_COL).isNotNull()
                     & valid_value(F.col(VALUE_COL)))


def observation_quality_profile(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Per landed code: volume, missing dates and values, NaN, repeats, catalog membership.

    Grouping keys treat nulls as equal and NaN as equal, so one pass over
    ``(code, panel, date, value)`` gives both the copies and the distinct facts.
    """
    facts = obs.groupBy("code", PANEL_KEY, DATE_COL, VALUE_COL).agg(
        F.count(F.lit(1)).alias("copies"))
    return (facts.groupBy("code").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.sum(F.when(F.col(DATE_COL).isNull(), F.col("copies")).otherwise(0))
        .cast("bigint").alias("null_fecha"),
        F.sum(F.when(F.col(VALUE_COL).isNull(), F.col("copies")).otherwise(0))
        .cast("bigint").alias("null_valor"),
        F.sum(F.when(F.isnan(VALUE_COL), F.col("copies")).otherwise(0))
        .cast("bigint").alias("nan_valor"),
        F.count(F.lit(1)).alias("distinct_facts"),
        F.count_distinct(PANEL_KEY).alias("panels"))
        .select("code", "rows", "null_fecha", "null_valor", "nan_valor", "distinct_facts",
                (F.col("rows") - F.col("distinct_facts")).alias("repeated"), "panels",
                catalog.knows(F.col("code")).alias("in_catalog")))


def unknown_codes(df: DataFrame, catalog: SeriesCatalog, source: str,
                  time_col: str = "fetched_at") -> DataFrame:
    """``(source, code, rows, panels, first_seen, last_seen)`` for codes not in the catalog."""
    return (df.where(~catalog.knows(F.col("code")))
            .groupBy("code").agg(F.count(F.lit(1)).alias("rows"),
                                 F.count_distinct(PANEL_KEY).alias("panels"),
                                 F.min(time_col).alias("first_seen"),
                                 F.max(time_col).alias("last_seen"))
            .select(F.lit(source).alias("source"), "code", "rows", "panels", "first_seen",
                    "last_seen"))


def conflicting_values(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Series dates holding two or more distinct valid values."""
    per_value = (_facts_with_time(obs, catalog)
                 .groupBy(PANEL_KEY, "position", DATE_COL, VALUE_COL)
                 .agg(F.min("fetched_at").alias("f_min"), F.max("fetched_at").alias("f_max")))
    return (per_value.groupBy(PANEL_KEY, "position", DATE_COL).agg(
        F.count(F.lit(1)).alias("n_values"), F.min(VALUE_COL).alias("min_valor"),
        F.max(VALUE_COL).alias("max_valor"), F.min("f_min").alias("first_fetched"),
        F.max("f_max").alias("last_fetched"))
        .where(F.col("n_values") >= 2)
        .select(PANEL_KEY, catalog.name_of(F.col("position")).alias("series"), DATE_COL,
                "n_values", "min_valor", "max_valor", "first_fetched", "last_fetched"))


def _facts_with_time(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    position = catalog.position_of(F.col("code"))
    return (obs.where(catalog.knows(F.col("code")) & F.col(DATE_COL).isNotNull()
                      & valid_value(F.col(VALUE_COL)) & F.col(PANEL_KEY).isNotNull())
            .select(PANEL_KEY, DATE_COL, position.alias("position"), VALUE_COL, "fetched_at"))


def panel_row_multiplicity(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Complete dates whose conflicting values multiply into more than one panel row."""
    return (date_coverage(distinct_facts(obs, catalog))
            .where((F.col("n_series") == catalog.size) & (F.col("panel_rows") > 1))
            .select(PANEL_KEY, DATE_COL, "panel_rows", "conflicted_series"))


def lagging_series_blockers(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Series that alone keep a date incomplete: all other series have a value that day.

    With exactly one series missing, its position is the full position sum minus the sum of
    the present ones, so no per-date set is materialised.
    """
    total = catalog.size * (catalog.size - 1) // 2
    blocked = (date_coverage(distinct_facts(obs, catalog))
               .where(F.col("n_series") == catalog.size - 1)
               .select(PANEL_KEY, DATE_COL,
                       (F.lit(total) - F.col("position_sum")).cast("int").alias("position")))
    return (blocked.groupBy(PANEL_KEY, "position").agg(
        F.count(F.lit(1)).alias("blocked_dates"), F.min(DATE_COL).alias("first_blocked"),
        F.max(DATE_COL).alias("last_blocked"))
        .select(PANEL_KEY, catalog.name_of(F.col("position")).alias("series"),
                "blocked_dates", "first_blocked", "last_blocked"))


def series_coverage(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Per panel and series: first and last valid dates, distinct dates and (date, value)s."""
    per_date = distinct_facts(obs, catalog).groupBy(PANEL_KEY, "position", DATE_COL).agg(
        F.count(F.lit(1)).alias("n_values"))
    return (per_date.groupBy(PANEL_KEY, "position").agg(
        F.min(DATE_COL).alias("first_fecha"), F.max(DATE_COL).alias("last_fecha"),
        F.count(F.lit(1)).alias("dates"), F.sum("n_values").cast("bigint").alias("values"))
        .select(PANEL_KEY, catalog.name_of(F.col("position")).alias("series"), "first_fecha",
                "last_fecha", "dates", "values"))


def complete_date_share(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Per panel: observed dates, complete dates and their ratio."""
    cov = date_coverage(distinct_facts(obs, catalog))
    return (cov.groupBy(PANEL_KEY).agg(
        F.count(F.lit(1)).alias("observed_dates"),
        F.count(F.when(F.col("n_series") == catalog.size, True)).alias("complete_dates"))
        .withColumn("share", F.col("complete_dates") / F.col("observed_dates")))


def never_delivered_series(obs: DataFrame, catalog: SeriesCatalog,
                           panels: DataFrame) -> DataFrame:
    """Per registered panel, the catalog series that never received a valid value."""
    delivered = valid_facts(obs, catalog).select(PANEL_KEY, "position").distinct()
    expected = panels.select(PANEL_KEY, F.explode(
        F.array(*[F.lit(i) for i in range(catalog.size)])).alias("position"))
    return (expected.join(delivered, [PANEL_KEY, "position"], "left_anti")
            .select(PANEL_KEY, F.col("position").cast("int").alias("position"),
                    catalog.name_of(F.col("position")).alias("series")))


def publication_lag(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Per panel and series: how many days after its date each value first arrived."""
    first = _facts_with_time(obs, catalog).groupBy(PANEL_KEY, "position", DATE_COL).agg(
        F.min("fetched_at").alias("first_arrival"))
    lag = F.expr("timestampdiff(MICROSECOND, CAST(fecha AS TIMESTAMP_NTZ), "
                 "CAST(first_arrival AS TIMESTAMP_NTZ))") / F.lit(86_400_000_000.0)
    return (first.withColumn("lag", lag).groupBy(PANEL_KEY, "position").agg(
        F.count(F.lit(1)).alias("cells"), F.min("lag").alias("min_lag_days"),
        F.max("lag").alias("max_lag_days"), F.avg("lag").alias("avg_lag_days"))
        .select(PANEL_KEY, catalog.name_of(F.col("position")).alias("series"), "cells",
                "min_lag_days", "max_lag_days", "avg_lag_days"))


# Approximate variants: bounded-memory sketches that merge across partitions.

def approx_distinct_dates(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Distinct valid dates per panel and series, from bit masks of 64 days each.

    The masks are merged before the shuffle, which then carries one number for up to 64 dates.
    The count is exact.
    """
    day = F.unix_date(DATE_COL)
    return (valid_facts(obs, catalog)
            .select(PANEL_KEY, "position", F.floor(day / 64).alias("span"),
                    F.pmod(day, F.lit(64)).alias("day"))
            .groupBy(PANEL_KEY, "position", "span")
            .agg(F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), day)")).alias("days"))
            .groupBy(PANEL_KEY, "position").agg(F.sum(F.bit_count("days")).alias("est_dates"))
            .select(PANEL_KEY, catalog.name_of(F.col("position")).alias("series"),
                    "est_dates"))


def approx_value_quantiles(obs: DataFrame, catalog: SeriesCatalog,
                           accuracy: int = 10_000) -> DataFrame:
    """Quartiles of each series' distinct facts by a mergeable quantile summary.

    Rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx(VALUE_COL, [0.25, 0.5, 0.75], accuracy)
    return (distinct_facts(obs, catalog).groupBy("position")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(catalog.name_of(F.col("position")).alias("series"), "n",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def approx_complete_dates(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Each panel's complete dates without building panel rows.

    Per panel and date a bit mask of the series present is OR-ed together (fixed-width,
    merged map-side, no distinct step); a date is complete when every bit is set. The count
    this yields is exact, so it meets any error bound at the cost of one aggregation.
    """
    masks = valid_facts(obs, catalog).groupBy(PANEL_KEY, DATE_COL).agg(*present_series(catalog))
    return masks.where(all_present(catalog)).groupBy(PANEL_KEY).agg(F.count(F.lit(1)).alias("est_complete_dates"))
