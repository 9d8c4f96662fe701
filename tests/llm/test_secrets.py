"""Secret scans against a plain version that counts every window anew. All credentials are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from panelflow.llm import secrets
from panelflow.llm.secrets import (ALLOWED, ASSIGNMENT, CLASSES, KINDS, WINDOW,
                                   documents_with_secrets, find_secrets)

PARTS = ['password = "', "token:", "API_KEY='", "secret=token: ", "apikey", "AKIA", "é", "😀", " ",
         "\n", "=", "passwd=abcde ", "0123456789abcdef", "Zeitgeistverwaltungsrat ", "/usr/lib/share/"]


def entropy(window: str) -> float:
    return -sum(n / WINDOW * math.log2(n / WINDOW) for n in Counter(window).values())


def plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    text = text or ""
    known = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGNMENT, text, re.ASCII)
             if len(m[2]) >= 6]
    known += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
              if len(m[0]) >= 20]
    known += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    found = list(known)
    for kind, (pattern, threshold) in CLASSES.items():
        for m in re.finditer(pattern, text):
            if any(re.search(allowed, m[0]) for allowed in ALLOWED):
                continue
            high = [i for i in range(len(m[0]) - WINDOW + 1)
                    if entropy(m[0][i:i + WINDOW]) >= threshold]
            if high:
                span = m.start() + high[0], KINDS.index(kind), m.start() + high[-1] + WINDOW
                if not any(a < span[2] and span[0] < b for a, _, b in known):
                    found.append(span)
    return sorted(found)


def test_spans_equal_the_plain_version(spark):
    dice = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = [None, "", " ", "x" * 50_000 + " token=" + "q1" * 20_000]
    for _ in range(400):
        texts.append("".join(dice.choice([
            dice.choice(PARTS), "".join(dice.choices(letters, k=dice.randint(1, 60))),
            "".join(dice.choices("0123456789abcdef", k=dice.randint(1, 50))),
            "".join(dice.choices("0123456789ABCDEF", k=dice.randint(1, 50)))])
            for _ in range(dice.randint(1, 12))))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, secrets int")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    want = {i: plain_spans(t) for i, t in enumerate(texts)}
    assert got == want
    assert {k for spans in want.values() for _, k, _ in spans} == set(range(len(KINDS)))


def test_allowed_candidates_are_suppressed_only_by_entropy(spark):
    key = "9F3A1C7E5B2D9F3A06B19F3C" * 2
    docs = spark.createDataFrame([(f"id {key} and token={key}",)], "text string")
    one, none = docs.select(secrets.secret_spans(F.col("text")).alias("a"), secrets.secret_spans(
        F.col("text"), allowed=("^9F3A",)).alias("b")).first()
    assert [KINDS[s.kind] for s in one] == ["hex_entropy", "assign"]
    assert [KINDS[s.kind] for s in none] == ["assign"]


def test_query_keeps_repeated_rows_and_digests_known_forms(spark, scratch):
    rows = [(1, "token=abcdef"), (1, "token=abcdef"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        f"{scratch}/documents.parquet")
    got = sorted(tuple(r) for r in documents_with_secrets(spark, scratch).collect())
    digest = [hashlib.sha256(t).hexdigest() for t in (b"assign:0:12", b"")]
    assert got == [(1, 1, 0, 0, digest[0], "assign:0:12")] * 2 + [(2, 0, 0, 0, digest[1], "")]


def test_an_empty_table_gives_no_rows(spark):
    assert not find_secrets(spark.createDataFrame([], "doc_id long, text string")).count()
