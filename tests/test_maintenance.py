"""Rewriting whole tables: corrected history, order by date, failures and concurrent writers."""

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelflow.plans import maintenance, reference_sql
from panelflow.sources import warehouse
from tests.helpers import  multiset


@pytest.fixture()
def table(spark):
    """Makes a catalog table of a DataFrame."""
    made = []

    def make(df, files=3):
        made.append(f"stored_{uuid.uuid4().hex}")
        df.repartition(files).write.saveAsTable(made[-1])
        return made[-1]

    yield make
    for name in made:
        spark.sql(f"DROP TABLE {name}")


def test_files_share_at_most_one_date(spark, table):
    day = dt.date(2024, 1, 1)
    rows = [(i % 3, day + dt.timedelta(days=i % 40), float(i)) for i in range(400)]
    rows += [(1, day + dt.timedelta(days=7), 1.0)] * 500 + [(None, None, 1.0)] * 30 + [(2, day, None)]
    name = table(spark.createDataFrame(rows, "panel_id long, fecha date, a double"), 9)
    for _ in range(2):
        out = maintenance.recluster_target(spark, name, rows_per_file=100)
        assert multiset(out.collect()) == multiset(rows)
    ranges = []
    for path in out.inputFiles():
        dates = [r.fecha for r in spark.read.parquet(path).collect()]
        known = [d for d in dates if d]
        assert known == sorted(known) and dates == known + [None] * (len(dates) - len(known))
        ranges += [(min(known), max(known))] if known else []
    assert len(ranges) > 5
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_a_failed_rewrite_leaves_the_old_rows(spark, table):
    rows = [(1, dt.date(2024, 1, 1), 1.0)]
    name = table(spark.createDataFrame(rows, "panel_id long, fecha date, a double"))
    broken = F.expr("CAST(raise_error('disk full') AS double)")
    with pytest.raises(Exception, match="disk full"):
        warehouse.rewrite_table(spark, name, lambda old: old.withColumn("a", broken))
    assert multiset(spark.table(name).collect()) == Counter(rows)
    with pytest.raises(ValueError, match="folder"):
        warehouse.rewrite_table(spark, "/some/folder", lambda old: old)


def test_rows_appended_meanwhile_are_not_lost(spark, table):
    row = spark.createDataFrame([(1, dt.date(2024, 1, 1), 1.0)], "panel_id long, fecha date, a double")
    name = table(row)

    def while_another_writes(old):
        assert warehouse.append_rows(spark, row, name) == {"rows": 1}
        return old

    with pytest.raises(RuntimeError, match="written to"):
        warehouse.rewrite_table(spark, name, while_another_writes)
    assert spark.table(name).count() == 2
