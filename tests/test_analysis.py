"""Version histories, schedules, sources and months on hand-written rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelflow.catalog import SeriesCatalog
from panelflow.operators import history, indicators, lineage, ranking, schedule
from panelflow.plans import panels, reference_sql
from tests.helpers import assert_same_rows, d, duck, multiset

TWO = SeriesCatalog.of(["a", "b"])
OBS = "obs_id long, panel_id long, code string, fecha date, valor double, fetched_at timestamp_ntz"
NAN = float("nan")


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 5, day)


def test_a_value_that_returns_is_a_new_version(spark):
    day = d("2024-01-01")
    values = [(1, 5.0, 1), (2, 5.0, 2), (3, 6.0, 3), (5, 5.0, 4), (4, 6.0, 4), (6, None, 5),
              (7, NAN, 5)]
    obs = spark.createDataFrame([(i, 1, "a", day, v, at(t)) for i, v, t in values]
                                + [(8, 1, "?", day, 1.0, at(1)), (9, 1, "a", None, 1.0, at(1))], OBS)
    got = history.value_vintages(obs, TWO).orderBy("version").collect()
    assert [tuple(r)[3:] for r in got] == [(1, 5.0, at(1), at(3), 2), (2, 6.0, at(3), at(4), 2),
                                           (3, 5.0, at(4), None, 1)]
    kept = history.informative_observations(obs)
    assert sorted(r.obs_id for r in kept.collect()) == [1, 3, 5, 6, 7, 8, 9]


def test_dropped_landings_change_no_panel(spark, sf0001):
    obs = spark.read.parquet(f"{sf0001}/observations.parquet")
    kept = history.informative_observations(obs)
    assert_same_rows(kept, duck(sf0001).execute(reference_sql("informative_observations")).fetchall())
    assert multiset(history.informative_observations(kept).collect()) == multiset(kept.collect())
    from panelflow.catalog import load_catalog
    from panelflow.operators.align import build_panel

    catalog = load_catalog(spark, sf0001)
    for moment in (dt.datetime(2022, 3, 1), dt.datetime(2024, 12, 1)):
        then = F.col("fetched_at") < F.lit(moment)
        assert multiset(build_panel(kept.where(then), catalog).collect()) == multiset(
            build_panel(obs.where(then), catalog).collect())


def test_places_have_no_gap_over_many_ranges(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("k"))
    got = ranking.with_places(rows.repartition(5), F.col("k").asc_nulls_first(), F.col("id"),
                              partitions=9).collect()
    want = sorted(got, key=lambda r: (r.k is not None, r.k or 0, r.id))
    assert [r.place for r in want] == list(range(1, 1001))


def test_every_day_but_the_last_is_full(spark):
    panels_ = spark.createDataFrame([(i,) for i in range(7)], "panel_id long")
    target = spark.createDataFrame([(0, d("2024-01-02")), (3, d("2024-01-01")), (3, None),
                                    (9, d("2020-01-01"))], "panel_id long, fecha date")
    got = schedule.fetch_schedule(panels_, target, 18, quota=60).orderBy("place").collect()
    assert [r.panel_id for r in got] == [1, 2, 4, 5, 6, 3, 0]
    assert [r.day_no for r in got] == [1, 1, 1, 2, 2, 2, 3]
    with pytest.raises(ValueError, match="quota"):
        schedule.fetch_schedule(panels_, target, 18, quota=17)


def test_sources_fold_copies_and_keep_untraced_values(spark):
    body = '[{"d": "2024-1-1", "v": 5}, {"d": "2024-01-01", "v": 5}, {"d": "2024-01-02", "v": null}]'
    rows = [(7, 1, "a", at(2), 200, body), (7, 1, "a", at(2), 200, body), (9, 1, "a", at(1), 200, body),
            (8, 1, "a", at(1), 200, body), (3, 1, "a", at(1), 500, body), (4, 1, "A", at(1), 200, body)]
    payloads = spark.createDataFrame(rows, "payload_id long, panel_id long, code string, "
                                     "fetched_at timestamp_ntz, http_status int, body string")
    target = spark.createDataFrame([(1, d("2024-01-01"), 5.0, 5.0)] * 2
                                   + [(1, None, 5.0, None), (1, d("2024-01-02"), NAN, None)],
                                   TWO.panel_schema())
    got = lineage.stored_value_sources(target, payloads, TWO).orderBy("series").collect()
    assert [tuple(r)[2:] for r in got] == [("a", 5.0, 3, 8, at(1)), ("b", 5.0, 0, None, None)]


def test_a_missing_month_gives_no_change(spark):
    rows = [("2024-01-05", 1.0), ("2024-01-31", 2.0), ("2024-01-31", 4.0), ("2024-01-31", 4.0),
            ("2024-02-01", 5.0), ("2024-04-01", 0.0), ("2024-05-01", 3.0)]
    target = spark.createDataFrame([(1, d(day), v, None) for day, v in rows], TWO.panel_schema())
    got = indicators.monthly_report(target, TWO).orderBy("month").collect()
    assert [(r.month.month, r.days, r.close_valor, r.change_pct) for r in got] == [
        (1, 2, 4.0, None), (2, 1, 5.0, 25.0), (4, 1, 0.0, None), (5, 1, 3.0, None)]
    assert got[0].avg_valor == pytest.approx(7 / 3)


def test_carried_panel_agrees_with_the_latest_values(spark, sf0001):
    from panelflow.plans.analysis import carried_forward_panel

    whole = carried_forward_panel(spark, sf0001)
    fresh = whole.where("carried = 0").na.drop(subset=[c for c in whole.columns if c != "carried"])
    assert multiset(fresh.drop("carried").collect()) == multiset(
        panels.latest_value_panel(spark, sf0001).collect())
