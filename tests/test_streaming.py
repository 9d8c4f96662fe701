"""Streaming jobs fed in several files and runs, compared with their batch counterparts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from panelflow.catalog import load_catalog
from panelflow.operators.align import build_panel, valid_facts
from panelflow.streaming import jobs
from panelflow.streaming import panel_stream as ps
from tests.helpers import multiset


def _split(spark, base, folder, parts, hold_last=False):
    obs = spark.read.parquet(f"{base}/observations.parquet")
    chunks = obs.randomSplit([1.0] * parts, seed=3)
    for i, c in enumerate(chunks[:-1] if hold_last else chunks):
        c.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return obs.schema, chunks[-1]


def test_complete_rows_survive_a_restart(spark, sf0001, scratch):
    arrivals = os.path.join(scratch, "arrivals")
    schema, last = _split(spark, sf0001, arrivals, 4, hold_last=True)
    catalog = load_catalog(spark, sf0001)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    stream = ps.observation_stream(spark, f"{arrivals}/*", schema, files_per_batch=1)
    ps.complete_rows_stream(spark, stream, catalog, sink, ckpt)
    last.coalesce(1).write.parquet(os.path.join(arrivals, "part3"))
    stream = ps.observation_stream(spark, f"{arrivals}/*", schema, files_per_batch=1)
    out = ps.complete_rows_stream(spark, stream, catalog, sink, ckpt)
    batch = build_panel(spark.read.parquet(f"{sf0001}/observations.parquet"), catalog)
    assert multiset(out.collect()) == multiset(batch.collect())


def test_latest_complete_dates(spark, sf0001, scratch):
    arrivals = os.path.join(scratch, "arrivals")
    schema, _ = _split(spark, sf0001, arrivals, 3)
    catalog = load_catalog(spark, sf0001)
    stream = ps.observation_stream(spark, f"{arrivals}/*", schema, files_per_batch=1)
    got = ps.latest_complete_dates_stream(spark, stream, catalog, os.path.join(scratch, "s"),
                                          os.path.join(scratch, "c"))
    want = (build_panel(spark.read.parquet(f"{sf0001}/observations.parquet"), catalog)
            .groupBy("panel_id").agg(F.max("fecha").alias("last_complete")))
    assert multiset(got.collect()) == multiset(want.collect())


def test_late_rows_are_counted_against_earlier_batches(spark, sf0001, scratch):
    folder = os.path.join(scratch, "arrivals")
    rows = [(1, 1, "usd", dt.date(2024, 3, 31), 1.0, dt.datetime(2024, 4, 1))]
    later = [(2, 1, "usd", dt.date(2024, 2, 1), 2.0, dt.datetime(2024, 4, 2)),
             (3, 1, "usd", dt.date(2024, 3, 15), 3.0, dt.datetime(2024, 4, 2))]
    schema = spark.read.parquet(f"{sf0001}/observations.parquet").schema
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/a")
    stream = ps.observation_stream(spark, f"{folder}/*", schema, files_per_batch=1)
    folders = [os.path.join(scratch, name) for name in ("sink", "stats", "ckpt")]
    catalog = load_catalog(spark, sf0001)
    ps.late_rows_stream(spark, stream, catalog, *folders)
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(f"{folder}/b")
    stream = ps.observation_stream(spark, f"{folder}/*", schema, files_per_batch=1)
    first, second = ps.late_rows_stream(spark, stream, catalog, *folders).orderBy(
        "batch_id").collect()
    assert (first.input_rows, first.late_rows) == (1, 0)
    assert (second.input_rows, second.late_rows) == (2, 1)
    assert second.watermark == dt.datetime(2024, 3, 1)
    assert sorted(r.obs_id for r in spark.read.parquet(folders[0]).collect()) == [1, 3]


def test_late_rows_take_files_that_arrive_together_as_one_batch(spark, sf0001, scratch):
    schema = spark.read.parquet(f"{sf0001}/observations.parquet").schema
    folders = {name: os.path.join(scratch, name) for name in ("sink", "stats", "checkpoint")}
    for name, day in (("a", dt.date(2024, 3, 31)), ("b", dt.date(2024, 4, 1))):
        rows = [(ord(name) * 10 + i, 1, "usd", day, 1.0, dt.datetime(2024, 4, 2)) for i in range(6)]
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/in/{name}")
        counts = jobs.streaming_late_rows(spark, sf0001, f"{scratch}/in/*", files_per_batch=None,
                                          **folders)
    assert [r.input_rows for r in counts.orderBy("batch_id").collect()] == [6, 6]


def test_dates_of_a_quarter_share_one_state(spark, sf0001, scratch):
    catalog = load_catalog(spark, sf0001)
    schema = spark.read.parquet(f"{sf0001}/observations.parquet").schema
    folder, fetched = os.path.join(scratch, "arrivals"), dt.datetime(2024, 4, 1)
    first = [(1, 1, code, dt.date(2024, month, 5), 1.0, fetched)
             for month in (1, 2, 3) for code in catalog.codes]
    second = [(2, 1, code, dt.date(2024, 2, 5), value, fetched)
              for code in catalog.codes[:13] for value in (1.0, 2.0)]
    for name, rows in (("a", first), ("b", second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")
    stream = ps.observation_stream(spark, f"{folder}/*", schema, files_per_batch=1)
    query = (ps.complete_rows(valid_facts(stream, catalog), catalog).writeStream.format("memory")
             .queryName("quarter_rows").trigger(availableNow=True).start())
    query.awaitTermination()
    assert [p.stateOperators[0].numRowsTotal for p in query.recentProgress] == [1, 1]
    batch = build_panel(spark.read.schema(schema).parquet(f"{folder}/*"), catalog)
    got = multiset(spark.table("quarter_rows").collect())
    assert got == multiset(batch.collect()) and sum(got.values()) == 2 + 2 ** 13
