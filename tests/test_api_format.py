"""The API as a readable table, over addresses that hold their own answers."""

import json
import time
from urllib.parse import quote

from panelflow.sources.api_format import register


def requests(*rows):
    return json.dumps([[i, panel, code, url] for i, (panel, code, url) in enumerate(rows)])


def data(body: str) -> str:
    return "data:text/plain;charset=utf-8," + quote(body)


def test_answers_come_unchanged_and_failures_stay_alone(spark):
    register(spark)
    bodies = ['[{"d": "2024-01-01", "v": 1}]', "", "<html>né\r\n </html>", '{"error": 1}']
    rows = [(1, "usd", data(b)) for b in bodies] + [(2, "base", "no-scheme?made-up-token"),
                                                    (2, "usd", "made-up:made-up-token")]
    out = spark.read.format("series_api").options(
        requests=requests(*rows), token="made-up-token", pause=0, tasks=3).load()
    got = {r.response_id: r for r in out.collect()}
    assert [got[i].body for i in range(6)] == [*bodies, None, None]
    assert [got[i].error is None for i in range(6)] == [True] * 4 + [False] * 2
    assert got[4].error.startswith("base") and "made-up-token" not in got[4].error + got[5].error


def test_filters_send_no_other_requests_and_tasks_share_one_rate(spark):
    register(spark)
    rows = [(p, c, data(f"{p}{c}")) for p in range(20) for c in ("usd", "base", "merval")]
    table = spark.read.format("series_api").options(
        requests=requests(*rows), pause=0.5, tasks=2).load()
    start = time.monotonic()
    wanted = table.where("panel_id = 3 AND code IN ('usd', 'base')")
    assert sorted(r.body for r in wanted.collect()) == ["3base", "3usd"]
    assert time.monotonic() - start < 15  # all sixty requests would take half a minute
    start = time.monotonic()
    assert table.where("panel_id = 3 OR panel_id = 4").where("panel_id IN (3, 4)").count() == 6
    assert time.monotonic() - start >= 2.5


def test_stored_requests_are_shared_out_by_file(spark, scratch):
    register(spark)
    folder = f"{scratch}/requests"
    spark.createDataFrame([(i, i % 5, "usd", data(f"answer {i}")) for i in range(300)],
                          "response_id long, panel_id long, code string, url string").repartition(
                              3).write.parquet(folder)
    table = spark.read.format("series_api").options(pause=0, tasks=2).load(folder)
    assert table.rdd.getNumPartitions() == 2
    assert sorted((r.response_id, r.panel_id, r.body, r.error) for r in table.collect()) == [
        (i, i % 5, f"answer {i}", None) for i in range(300)]
    start = time.monotonic()
    slow = spark.read.format("series_api").options(pause=0.5, tasks=2).load(folder)
    wanted = slow.where("panel_id = 3 AND response_id IN (3, 8, 9)")
    assert sorted(r.body for r in wanted.collect()) == ["answer 3", "answer 8"]
    assert time.monotonic() - start < 30  # all of them would take two and a half minutes
