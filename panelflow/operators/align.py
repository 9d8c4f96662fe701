"""Aligning long-form series into the wide panel.

The daily job joins every series on its date with full outer joins, drops exact duplicate rows
and then rows with any missing cell. For one date, the outer joins produce the cross product
of each series' rows; deduplicating and dropping gaps leaves the cross product of each
series' *distinct valid* values. ``build_panel`` computes exactly that with one aggregation
on ``(keys, date)`` instead of a chain of joins:

1. keep valid facts (known code, non-null date, value neither null nor NaN),
2. fold them to distinct facts with a fixed-width hash aggregation whose map-side partial
   step removes repeated landings before the first shuffle,
3. group the distinct facts by ``(keys, date)`` into a list of ``(position, value)``,
4. keep groups that cover every series and explode the combinations of one value per series,
   a few series at a time.

The first shuffle is keyed by the whole fact and the second by ``(keys, date)``, so a hot
entity (one panel holding a large share of the rows) spreads over as many tasks as it has
dates, and each group holds only distinct facts, never the raw copies. (A single
``collect_set`` on ``(keys, date)`` saves one exchange but falls back to sort-based
aggregation once a task holds more than a few hundred groups; measured 2x slower.)

The composed join form (``outer_join``, ``align_series``, ``dedup_rows``, ``drop_incomplete``)
is kept for callers that already hold one frame per series and as an executable statement
of the semantics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.catalog import DATE_COL, PANEL_KEY, VALUE_COL, SeriesCatalog

SERIES_PER_STEP = 6


def valid_value(col: Column) -> Column:
    """A value that can enter a panel cell: not null and not NaN."""
    return col.isNotNull() & ~F.isnan(col)


def label_series(obs: DataFrame, catalog: SeriesCatalog, code_col: str = "code") -> DataFrame:
    """Attach each observation's catalog ``position`` and column name ``series``.

    Codes compare exactly (case-sensitive, no trimming); unknown codes are dropped.
    """
    position = catalog.position_of(F.col(code_col))
    return (obs.withColumn("position", position)
            .where(F.col("position").isNotNull())
            .withColumn("series", catalog.name_of(F.col("position"))))


def valid_facts(obs: DataFrame, catalog: SeriesCatalog, keys: tuple[str, ...] = (PANEL_KEY,),
                code_col: str = "code", date_col: str = DATE_COL,
                value_col: str = VALUE_COL) -> DataFrame:
    """``(*keys, fecha, position, valor)`` for observations that can enter a panel."""
    position = catalog.position_of(F.col(code_col))
    cond = (catalog.knows(F.col(code_col)) & F.col(date_col).isNotNull()
            & valid_value(F.col(value_col)))
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return obs.where(cond).select(
        *keys, F.col(date_col).alias(DATE_COL), position.alias("position"),
        F.col(value_col).cast("double").alias(VALUE_COL))


def _series_values_sql(position: int) -> str:
    return f"transform(filter(facts, f -> f.position = {position}), f -> f.{VALUE_COL})"


def _cross_product_sql(positions: range, outer: bool) -> str:
    """SQL for the array of every combination of one value for each series of ``positions``."""
    acc = "array(CAST(array() AS array<double>))"
    for i in positions:
        values = _series_values_sql(i)
        if outer:
            values = (f"CASE WHEN size({values}) = 0 THEN array(CAST(NULL AS DOUBLE)) "
                      f"ELSE {values} END")
        acc = (f"flatten(transform({acc}, a{i} -> "
               f"transform({values}, v{i} -> concat(a{i}, array(v{i})))))")
    return acc


def _explode_series(grouped: DataFrame, catalog: SeriesCatalog, keys: tuple[str, ...],
                    outer: bool) -> DataFrame:
    """One row per combination of one value from each series' list of facts.

    Series are combined ``SERIES_PER_STEP`` at a time, so a date with many conflicting values
    streams out as rows and its whole product is never held in one array.
    """
    rows = grouped
    for low in range(0, catalog.size, SERIES_PER_STEP):
        some = range(low, min(low + SERIES_PER_STEP, catalog.size))
        rows = rows.withColumn(f"_row{low}", F.explode(F.expr(_cross_product_sql(some, outer))))
    return rows.select(*keys, DATE_COL, *[
        F.col(f"_row{i - i % SERIES_PER_STEP}")[i % SERIES_PER_STEP].alias(n)
        for i, n in enumerate(catalog.names)])


def build_panel(obs: DataFrame, catalog: SeriesCatalog, keys: tuple[str, ...] = (PANEL_KEY,),
                code_col: str = "code", date_col: str = DATE_COL,
                value_col: str = VALUE_COL) -> DataFrame:
    """Complete panel rows: per ``(keys, date)`` the cross product of each series' distinct
    valid values; a date missing any series yields nothing."""
    facts = valid_facts(obs, catalog, keys, code_col, date_col, value_col)
    return build_panel_from_facts(facts, catalog, keys)


def build_panel_from_facts(facts: DataFrame, catalog: SeriesCatalog,
                           keys: tuple[str, ...] = (PANEL_KEY,)) -> DataFrame:
    """``build_panel`` over facts already shaped ``(*keys, fecha, position, valor)``."""
    return _explode_series(complete_date_facts(facts, catalog, keys), catalog, keys, outer=False)


def complete_date_facts(facts: DataFrame, catalog: SeriesCatalog,
                        keys: tuple[str, ...] = (PANEL_KEY,)) -> DataFrame:
    """``(*keys, fecha, facts)`` for every date on which all series have values, ``facts``
    being the distinct ``(position, valor)`` pairs."""
    return (facts.distinct().groupBy(*keys, DATE_COL)
            .agg(F.collect_list(F.struct("position", VALUE_COL)).alias("facts"))
            .where(F.size(F.array_distinct(F.transform("facts", lambda x: x["position"])))
                   == F.lit(catalog.size)))


def present_series(catalog: SeriesCatalog) -> list[Column]:
    """Aggregates over facts that mark the series present in bit masks ``mask0``, ``mask1``, ...
    of 64 series each."""
    return [F.bit_or(F.expr(f"CASE WHEN position DIV 64 = {k} THEN "
                            "shiftleft(CAST(1 AS BIGINT), position % 64) END")).alias(f"mask{k}")
            for k in range((catalog.size + 63) // 64)]


def all_present(catalog: SeriesCatalog) -> Column:
    """Whether the masks of ``present_series`` hold every series."""
    counts = [F.coalesce(F.bit_count(f"mask{k}"), F.lit(0))
              for k in range((catalog.size + 63) // 64)]
    return reduce(lambda a, b: a + b, counts, F.lit(0)) == F.lit(catalog.size)


def latest_revision_panel(obs: DataFrame, catalog: SeriesCatalog,
                          keys: tuple[str, ...] = (PANEL_KEY,), time_col: str = "fetched_at",
                          id_col: str = "obs_id") -> DataFrame:
    """One row per complete ``(keys, date)``: each series' most recently fetched valid value
    (ties on the fetch time broken by the greater landing id). Revisions replace older
    values instead of multiplying rows, so the date is unique.
    """
    wide = latest_values_wide(obs, catalog, keys, time_col, id_col)
    return wide.where(F.col("_n") == catalog.size).select(*keys, DATE_COL, *catalog.names)


def latest_values_wide(obs: DataFrame, catalog: SeriesCatalog, keys: tuple[str, ...] = (PANEL_KEY,),
                       time_col: str = "fetched_at", id_col: str = "obs_id") -> DataFrame:
    """The same for every ``(keys, date)`` with a value, complete or not, with their number ``_n``.

    Only fixed-width hash aggregations: the latest landing per fetch time, then the latest
    fetch time per series and date (``max_by`` with a primitive ordering each time; a
    struct ordering would force a sort-based aggregate), then one column per series.
    """
    position = catalog.position_of(F.col("code"))
    cond = (catalog.knows(F.col("code")) & F.col(DATE_COL).isNotNull()
            & valid_value(F.col(VALUE_COL)))
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rows = obs.where(cond).select(*keys, DATE_COL, position.alias("position"),
                                  F.col(VALUE_COL).cast("double").alias(VALUE_COL),
                                  time_col, id_col)
    per_fetch = rows.groupBy(*keys, DATE_COL, "position", time_col).agg(
        F.max_by(VALUE_COL, id_col).alias(VALUE_COL))
    latest = per_fetch.groupBy(*keys, DATE_COL, "position").agg(
        F.max_by(VALUE_COL, time_col).alias(VALUE_COL))
    return latest.groupBy(*keys, DATE_COL).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.when(F.col("position") == i, F.col(VALUE_COL))).alias(n)
          for i, n in enumerate(catalog.names)])


def aligned_wide(obs: DataFrame, catalog: SeriesCatalog, keys: tuple[str, ...] = (PANEL_KEY,),
                 code_col: str = "code", date_col: str = DATE_COL,
                 value_col: str = VALUE_COL) -> DataFrame:
    """The aligned panel before incomplete rows are dropped.

    One group per ``(keys, date)`` with any known-code observation; a series without valid
    values contributes a single null, so gaps show as null cells.
    """
    position = catalog.position_of(F.col(code_col))
    cond = catalog.knows(F.col(code_col)) & F.col(date_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    value = F.col(value_col).cast("double")
    facts = (obs.where(cond)
             .select(*keys, F.col(date_col).alias(DATE_COL), position.alias("position"),
                     F.when(valid_value(value), value).alias(VALUE_COL))
             .distinct())
    grouped = (facts.groupBy(*keys, DATE_COL)
               .agg(F.collect_list(F.when(F.col(VALUE_COL).isNotNull(),
                                          F.struct("position", VALUE_COL))).alias("facts")))
    return _explode_series(grouped, catalog, keys, outer=True)


# The composed form: full outer joins, deduplication and gap removal.

def outer_join(left: DataFrame, right: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Natural full outer equi-join on the shared columns; the key comes out once."""
    on = on or [c for c in left.columns if c in right.columns]
    return left.join(right, on, "full")


def series_frames(obs: DataFrame, catalog: SeriesCatalog, keys: tuple[str, ...] = (PANEL_KEY,),
                  code_col: str = "code") -> list[DataFrame]:
    """One ``(*keys, fecha, <column>)`` frame per catalog series, raw values kept."""
    return [obs.where(F.col(code_col) == F.lit(code))
            .select(*keys, DATE_COL, F.col(VALUE_COL).cast("double").alias(name))
            for code, name in zip(catalog.codes, catalog.names)]


def align_series(frames: list[DataFrame], keys: tuple[str, ...] = ()) -> DataFrame:
    """Fold ``outer_join`` over the series frames in catalog order; gaps become nulls."""
    return reduce(lambda a, b: outer_join(a, b, [*keys, DATE_COL]), frames)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column."""
    return df.dropDuplicates()


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any missing cell (null, or NaN in a float column)."""
    return df.na.drop(how="any")


def sort_by_date(df: DataFrame, keys: tuple[str, ...] = (), date_col: str = DATE_COL) -> DataFrame:
    """Order by the keys and ascending date, missing dates last. Apply last."""
    return df.orderBy(*[F.col(k).asc() for k in keys], F.col(date_col).asc_nulls_last())
