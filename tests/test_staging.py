"""CSV stages, date-clustered files and idempotent landing."""

import datetime as dt
import glob
import os

from panelflow.catalog import SeriesCatalog
from panelflow.sources.staging import csv_scan, csv_sink


def test_csv_round_trip_keeps_every_digit(spark, scratch):
    cat = SeriesCatalog.of(["a", "b"])
    rows = [(1, dt.date(2024, 3, 1), 10456789.25, 0.1), (1, dt.date(2024, 3, 1), 10456789.25, 0.1),
            (2, dt.date(1999, 12, 31), 1e-300, -3.0)]
    df = spark.createDataFrame(rows, cat.panel_schema())
    path = os.path.join(scratch, "stage")
    csv_sink(df, path)
    back = csv_scan(spark, path, cat.panel_schema()).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)
    csv_sink(df.limit(0), path)
    empty = csv_scan(spark, path, cat.panel_schema())
    assert empty.count() == 0 and empty.columns == cat.panel_columns()
    headers = [open(f).readline().strip() for f in glob.glob(f"{path}/*.csv")]
    assert headers and all(h == "panel_id,fecha,a,b" for h in headers)
