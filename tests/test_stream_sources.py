"""Streams over a table stored as a file or a folder, and restarts."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

import pytest

from panelflow.plans import panels
from panelflow.streaming import jobs
from tests.helpers import multiset


def folder_dataset(spark, source: str, scratch: str) -> tuple[str, list]:
    """The dataset with its observations in two files, of which only the first has arrived."""
    base = os.path.join(scratch, "data")
    os.makedirs(base)
    shutil.copy(f"{source}/series_catalog.parquet", base)
    obs = spark.read.parquet(f"{source}/observations.parquet")
    late = F.pmod(F.xxhash64("code"), F.lit(3)) == 0
    obs.where(~late).coalesce(1).write.parquet(f"{base}/observations.parquet")
    return base, obs.where(late).coalesce(1)


@pytest.fixture(params=["file", "folder"])
def stored(request, spark, sf0001, scratch):
    """The same dataset with every table as a single file, and as a folder of two files."""
    base = os.path.join(scratch, "data")
    os.makedirs(base)
    for name in ("series_catalog", "observations", "api_payloads", "panel_target"):
        source, path = f"{sf0001}/{name}.parquet", f"{base}/{name}.parquet"
        if request.param == "file" and os.path.isfile(source):
            shutil.copy(source, path)
        else:
            spark.read.parquet(source).repartition(2).write.parquet(path)
    return base


def test_complete_panel_equals_the_batch_panel(spark, stored):
    want = panels.build_complete_panel(spark, stored)
    assert multiset(jobs.streaming_complete_panel(spark, stored).select(
        *want.columns).collect()) == multiset(want.collect())


def test_latest_complete_dates_equal_the_batch_ones(spark, stored):
    want = panels.build_complete_panel(spark, stored).groupBy("panel_id").agg(F.max("fecha"))
    assert multiset(jobs.streaming_latest_complete_date(spark, stored).collect()) == multiset(
        want.collect())


def test_folder_and_later_arrivals_give_the_batch_result(spark, sf0001, scratch):
    base, late = folder_dataset(spark, sf0001, scratch)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    jobs.streaming_complete_panel(spark, base, sink, checkpoint)
    late.write.mode("append").parquet(f"{base}/observations.parquet")
    got = jobs.streaming_complete_panel(spark, base, sink, checkpoint)
    want = panels.build_complete_panel(spark, sf0001)
    assert multiset(got.select(*want.columns).collect()) == multiset(want.collect())


def test_restarted_append_keeps_its_first_marks(spark, sf0001, scratch):
    base, late = folder_dataset(spark, sf0001, scratch)
    target, checkpoint = os.path.join(scratch, "target"), os.path.join(scratch, "ckpt")
    want = panels.build_complete_panel(spark, sf0001)
    spark.createDataFrame([], want.schema).write.parquet(target)
    jobs.streaming_incremental_append(spark, base, target, checkpoint)
    late.write.mode("append").parquet(f"{base}/observations.parquet")
    got = jobs.streaming_incremental_append(spark, base, target, checkpoint)
    assert got.count() == want.count() == spark.read.parquet(target).count()
