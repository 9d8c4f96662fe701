"""The daily run from raw responses: failures stay with their panel."""

import datetime as dt

import pytest

from panelflow.catalog import DEFAULT_SERIES
from panelflow.plans import api_run, reference_sql
from tests.helpers import d

CODES = [code for code, _ in DEFAULT_SERIES]
RESPONSES = ("response_id long, panel_id long, code string, attempt int, fetched_at timestamp_ntz, "
             "http_status int, body string")


def test_one_bad_response_stops_only_its_panel(spark, scratch):
    spark.createDataFrame([(i, c, n) for i, (c, n) in enumerate(DEFAULT_SERIES)],
                          "position int, code string, series string").write.parquet(
        f"{scratch}/series_catalog.parquet")
    good = '[{"d": "2024-1-2", "v": 1}, {"d": "2024-01-03", "v": 2.5}]'
    rows = []

    def run(panel, attempt=1, **other):
        for code in CODES:
            status, body = other.get(code, (200, good))
            if body != "none":
                rows.append((len(rows), panel, code, attempt, dt.datetime(2025, 1, 1), status, body))

    run(1)
    run(2, merval=(200, "[]"), usd=(None, None))
    run(2 + 1, base=(200, "none"))
    run(4, usd=(500, "x"))
    run(4, attempt=2)
    run(5)
    run(5, attempt=2, usd=(429, "{}"))
    rows.append((len(rows), 1, "USD", 1, dt.datetime(2025, 1, 1), 500, "no catalog code"))
    spark.createDataFrame(rows, RESPONSES).write.parquet(f"{scratch}/run_responses.parquet")
    appended, report = api_run.api_run_load(spark, scratch, f"{scratch}/target")
    assert sorted((r.panel_id, r.fecha, r.merval_usd) for r in appended.collect()) == [
        (1, d("2024-01-02"), 1.0), (1, d("2024-01-03"), 2.5), (4, d("2024-01-02"), 1.0),
        (4, d("2024-01-03"), 2.5)]
    got = {r.panel_id: (r.status, r.n_rows, r.failures and [tuple(f) for f in r.failures])
           for r in report.collect()}
    assert got == {1: ("first_load", 2, None), 4: ("first_load", 2, None),
                   2: ("failed", 0, [("dolar_paralelo", "http_status"), ("merval", "empty")]),
                   3: ("failed", 0, [("base_monetaria", "no_response")]),
                   5: ("failed", 0, [("dolar_paralelo", "http_status")])}
    assert spark.read.parquet(f"{scratch}/target").count() == 4
