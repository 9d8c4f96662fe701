"""Alignment on three small series with duplicates, gaps, nulls and conflicts (values made up)."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from panelflow.catalog import SeriesCatalog
from panelflow.operators.align import (aligned_wide, align_series, build_panel, dedup_rows,
                                       drop_incomplete, series_frames, sort_by_date)

D = dt.date
CAT = SeriesCatalog(("usd_of", "usd", "reservas"),
                    ("dolar_oficial", "dolar_paralelo", "reservas_internacionales"))

# (code, fecha, valor); records supplied out of order below.
RECORDS = [
    ("usd_of", D(2024, 3, 1), 99.5), ("usd", D(2024, 3, 1), 200.0),
    ("reservas", D(2024, 3, 1), 30000.0),
    ("usd", D(2024, 3, 2), 201.0),
    ("usd_of", D(2024, 3, 4), 100.0), ("usd", D(2024, 3, 4), 202.0),
    ("reservas", D(2024, 3, 4), 30010.0),
    ("usd_of", D(2024, 3, 5), 101.0), ("usd_of", D(2024, 3, 5), 101.0),
    ("usd", D(2024, 3, 5), 203.0), ("reservas", D(2024, 3, 5), 30020.0),
    ("usd_of", D(2024, 3, 6), 102.0), ("usd", D(2024, 3, 6), None),
    ("reservas", D(2024, 3, 6), 30030.0),
    ("usd_of", D(2024, 3, 7), 103.0), ("usd", D(2024, 3, 7), 205.0),
    ("usd", D(2024, 3, 7), 205.5), ("reservas", D(2024, 3, 7), 30040.0),
    ("usd_of", D(2024, 3, 8), 104.0), ("usd", D(2024, 3, 8), 206.0),
]

PANEL = {
    (D(2024, 3, 1), 99.5, 200.0, 30000.0),
    (D(2024, 3, 4), 100.0, 202.0, 30010.0),
    (D(2024, 3, 5), 101.0, 203.0, 30020.0),
    (D(2024, 3, 7), 103.0, 205.0, 30040.0),
    (D(2024, 3, 7), 103.0, 205.5, 30040.0),
}


def obs(spark, records=RECORDS):
    shuffled = list(records)
    random.Random(7).shuffle(shuffled)
    return spark.createDataFrame(shuffled, "code string, fecha date, valor double")


def test_build_panel_keeps_conflicts_and_drops_gaps(spark):
    rows = build_panel(obs(spark), CAT, keys=()).collect()
    assert sorted(tuple(r) for r in rows) == sorted(PANEL)


def test_composed_join_form_counts(spark):
    wide = align_series(series_frames(obs(spark), CAT, keys=()))
    assert wide.count() == 9
    assert dedup_rows(wide).count() == 8
    assert drop_incomplete(dedup_rows(wide)).count() == 5
    assert {tuple(r) for r in drop_incomplete(dedup_rows(wide)).collect()} == PANEL


def test_aligned_wide_shows_gaps_as_nulls(spark):
    rows = {tuple(r) for r in aligned_wide(obs(spark), CAT, keys=()).collect()}
    assert (D(2024, 3, 2), None, 201.0, None) in rows
    assert (D(2024, 3, 6), 102.0, None, 30030.0) in rows
    assert (D(2024, 3, 8), 104.0, 206.0, None) in rows
    assert {r for r in rows if None not in r} == PANEL


def test_sort_is_by_date(spark):
    dates = [r.fecha for r in sort_by_date(build_panel(obs(spark), CAT, keys=())).collect()]
    assert dates == sorted(dates)


def test_nan_and_unknown_codes_are_not_values(spark):
    extra = RECORDS + [("usd", D(2024, 3, 6), float("nan")), ("USD", D(2024, 3, 6), 204.0),
                       ("usd", None, 1.0)]
    rows = {tuple(r) for r in build_panel(obs(spark, extra), CAT, keys=()).collect()}
    assert rows == PANEL


values = st.sampled_from([1.0, 2.0, 3.5, None, float("nan")])
records = st.lists(st.tuples(st.sampled_from(["usd_of", "usd", "reservas", "other"]),
                             st.sampled_from([D(2024, 1, d) for d in range(1, 5)]), values),
                   max_size=30)


@settings(max_examples=15, deadline=None)
@given(records)
def test_aggregation_equals_join_form(spark, recs):
    df = spark.createDataFrame(recs, "code string, fecha date, valor double")
    got = sorted(tuple(r) for r in build_panel(df, CAT, keys=()).collect())
    composed = drop_incomplete(dedup_rows(align_series(series_frames(df, CAT, keys=()))))
    want = sorted(tuple(r) for r in composed.where("fecha IS NOT NULL").collect())
    assert got == want
    twice = build_panel(df.unionByName(df), CAT, keys=()).collect()
    assert sorted(tuple(r) for r in twice) == got
