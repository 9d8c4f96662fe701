"""Dates with many conflicting values, and catalogs wider than one bit mask."""

import datetime as dt
from functools import reduce

from pyspark.sql import functions as F

from panelflow.catalog import SeriesCatalog
from panelflow.operators import quality
from panelflow.operators.align import build_panel
from panelflow.operators.target_checks import target_vs_panel_reconciliation

OBS = "panel_id bigint, code string, fecha date, valor double"


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def catalog(n: int) -> SeriesCatalog:
    return SeriesCatalog(tuple(f"c{i}" for i in range(n)), tuple(f"s{i}" for i in range(n)))


def test_every_combination_of_a_much_revised_date_comes_out(spark):
    rows = [(1, f"c{i}", day(1), float(v)) for i in range(13) for v in range(3)]
    panel = build_panel(spark.createDataFrame(rows, OBS), catalog(13))
    number = reduce(lambda a, b: a + b, (F.col(f"s{i}") * 3**i for i in range(13)))
    count, distinct = panel.select(number.alias("n")).agg(
        F.count("n"), F.count_distinct("n")).first()
    assert count == distinct == 3**13


def test_reconciliation_classifies_each_date(spark):
    rows = [("c0", 1, 1.0), ("c0", 1, 2.0), ("c1", 1, 0.0), ("c0", 2, 1.0), ("c1", 2, 1.0),
            ("c0", 3, 1.0), ("c0", 4, 1.0), ("c1", 4, 1.0), ("c0", 6, 1.0), ("c1", 6, 1.0)]
    obs = spark.createDataFrame([(1, c, day(d), v) for c, d, v in rows], OBS)
    stored = [(1, 9.0, 0.0), (1, 2.0, -0.0), (2, 1.0, 7.0), (2, None, 1.0), (3, 1.0, 1.0),
              (5, 1.0, 1.0)]
    target = spark.createDataFrame([(1, day(d), a, b) for d, a, b in stored],
                                   "panel_id bigint, fecha date, s0 double, s1 double")
    panels = spark.createDataFrame([(1,), (2,)], "panel_id bigint")
    got = target_vs_panel_reconciliation(obs, catalog(2), panels, target).collect()
    # One date each matches, differs and was never loaded; two are stored without a source.
    assert sorted(map(tuple, got)) == [(1, day(5), 4, 1, 1, 2, 1), (2, None, 0, 0, 0, 0, 0)]


def test_complete_dates_of_a_wide_catalog(spark):
    rows = [(1, f"c{i}", day(d), 1.0) for i in range(70) for d in (1, 2) if (i, d) != (66, 2)]
    got = quality.approx_complete_dates(spark.createDataFrame(rows, OBS), catalog(70)).collect()
    assert list(map(tuple, got)) == [(1, 1)]


def test_distinct_dates_on_both_sides_of_1970(spark):
    dates = [dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1850, 5, 4)]
    obs = spark.createDataFrame([(1, "c0", d, float(i)) for i, d in enumerate(dates)], OBS)
    got = quality.approx_distinct_dates(obs, catalog(1)).collect()
    assert list(map(tuple, got)) == [(1, "s0", 3)]
