"""Hard negatives against a plain version that compares every anchor with every row."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from panelflow.llm import hard_negatives as hard
from panelflow.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score double"


def plain_negatives(rows: list[tuple], positives: int = 5, negatives: int = 3) -> list[tuple]:
    whole = {}
    for i, label, vector, _ in sorted(rows, key=str):
        if i is None or label is None or vector is None or any(
                x is None or not math.isfinite(x) for x in vector):
            continue
        row = label, [math.floor(256 * x) for x in vector]
        whole[i] = min(whole.get(i, row), row)
    out = []
    for anchor, (label, vector) in whole.items():
        if anchor % 5:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i, kind)
                        for i, (kind, other) in whole.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label
                    and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(anchor, positive, r, i, -p, -n) for r, (n, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("width,scale", [(2, 1), (3, 1), (8, 30_000)])
def test_result_equals_the_plain_version(spark, monkeypatch, width, scale):
    monkeypatch.setattr(hard, "SHARD_ROWS", 100)
    monkeypatch.setattr(hard, "GROUP_ANCHORS", 20)
    monkeypatch.setattr(hard, "CLUSTER_ANCHORS", 4)
    dice = random.Random(width)
    vector = lambda: [round(dice.gauss(0, 1), 1) * scale / 8 * 8 for _ in range(width)]
    rows = [(i, dice.randint(0, 3), vector(), 0.5) for i in range(300)]
    rows += [(400 + i, i % 2, rows[5][2], 0.5) for i in range(40)]  # one vector many times
    rows += [rows[10], rows[11], (12, 3, rows[0][2], 0.5), (None, 1, vector(), 0.5),
             (500, None, vector(), 0.5), (505, 1, None, 0.5), (510, 1, [None] * width, 0.5),
             (515, 1, [math.nan] * width, 0.5), (520, 2, [math.inf] * width, 0.5),
             (525, 1, [0.0] * width, 0.5), (530, 1, [], 0.5), (535, 2, [1.0], 0.5), (540, 9, vector(), 0.5)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    stored = [tuple(r) for r in table.collect()]  # as single-precision numbers
    got = sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 5 == 0).collect())
    assert got == plain_negatives(stored) and got


def test_no_rows_or_no_anchors_give_an_empty_result(spark):
    table = spark.createDataFrame([(1, 1, [1.0], 0.5), (2, 2, [1.0], 0.5)], SCHEMA)
    assert not hard_negatives(table, F.col("vec_id") > 5).count()
    assert not hard_negatives(table.limit(0), F.col("vec_id") > 0).count()
