"""Ranked search against reference SQL and against a plain scorer over made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from panelflow.llm.lexical_search import (build_index, pack, ranked_documents, reference_sql,
                                          search, unpack)
from panelflow.session import stage_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs: list[tuple], queries: list[tuple], most: int = 10) -> list[tuple]:
    held = [(i, Counter(terms_of(t))) for i, t in docs if terms_of(t)]
    total = sum(sum(c.values()) for _, c in held)
    wanted: dict[int, set] = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms_of(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for doc, counts in held:
            m = 10 + 90 * sum(counts.values()) * len(held) // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * len(held) + 2)
                                           / (2 * sum(t in c for _, c in held) + 1)))
                * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms if t in counts),
                doc))
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:most], 1) if s < 0]
    return sorted(out)


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 2**60, 5])
    packed, starts = pack(numbers)
    assert unpack(packed).tolist() == numbers.tolist() and starts[-1] == len(packed)


@pytest.mark.parametrize("block", [1, 3, 128])
def test_results_equal_a_plain_scorer(spark, block):
    dice = random.Random(block)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "B-c", "😀", "Straße", "_"]
    text = lambda most: " ".join(words[min(int(dice.expovariate(0.12)), len(words) - 1)]
                                 for _ in range(dice.randint(0, most)))
    docs = [(i, text(40)) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "W1 " * 9_000), (7, docs[7][1]), (203, docs[9][1])]
    queries = [(i, text(12)) for i in range(40)] + [(50, None), (51, "absent"), (3, "w1 w2")]
    table = lambda rows, key: spark.createDataFrame(
        [(*r, 0) for r in rows], f"{key} long, text string, score int").repartition(3)
    index = stage_table(build_index(table(docs, "doc_id"), block), "index")
    got = sorted(tuple(r) for r in search(index, table(queries, "item_id")).collect())
    assert got == plain_search(docs, queries)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    index = stage_table(build_index(docs), "index")
    assert search(index, queries).count() == 1
    assert search(index, queries.limit(0)).count() == 0
    assert search(stage_table(build_index(docs.limit(0)), "index"), queries).count() == 0


def test_query_equals_reference_sql(spark, sf0001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf0001}/{name}.parquet'")
    want = con.execute(reference_sql()).fetchall()
    assert sorted(tuple(r) for r in ranked_documents(spark, sf0001).collect()) == sorted(want)
