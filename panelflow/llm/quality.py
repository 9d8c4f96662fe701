"""Quality selection by importance resampling with hashed n-gram models.

A bag-of-n-grams model of the target text (labelled as good) and one of all text give each
document an importance weight, the ratio of its two likelihoods (Xie et al., 2023). Adding
Gumbel noise to the logarithms and keeping the ``k`` largest sums draws ``k`` documents without
replacement in proportion to their weights.

The n-grams are pairs of neighbouring word shapes: the kinds of a word's first, second and
last character and whether it repeats the word before. Unlike the words themselves, shapes are
few enough to learn from some hundred documents. Counts go to ``BUCKETS`` hashed buckets. The
target model is smoothed towards that of all text.

Shapes don't tell an insult from any other word, so toxic documents are rejected before the draw
by a second ratio, of toxic to clean labelled documents, over hashed words and pairs of
neighbouring words. Only those count that a likelihood ratio test ties to toxic documents, and
the test is stricter the more of them there are, so chance finds among rare words stay out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.words import (mixed, slices, text_bytes, text_rows, unused_name,
                                 word_hashes, word_spans)
from panelflow.session import stage_table
from panelflow.tables import read_table

BUCKETS = 1 << 12
PSEUDO_COUNT = 32
LABELLED_ROWS = 20_000
LEAST_CHANCE = 0.01
HISTOGRAM_BINS = 1_000
SCORE_SCHEMA = "row long, doc_id long, n_words long, log_weight double"

_PLAIN = np.arange(256, dtype=np.uint8)  # all ASCII characters but letters and digits part words
_PLAIN[[k for k in range(128) if not chr(k).isalnum()]] = ord(" ")

_KIND = np.full(256, 7, np.uint64)  # of each byte: other marks
_KIND[ord("a"):ord("z") + 1] = 0
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_KIND[128:] = 3
_KIND[[ord(c) for c in ".,;:?'\""]] = 4
_KIND[[ord(c) for c in "-/_()"]] = 5


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and each text's first word with their number last."""
    words, begin, end, first = word_spans(texts)
    data, _ = text_bytes(texts)
    again = np.zeros(len(words), np.uint64)
    again[1:] = words[1:] == words[:-1]
    second = np.minimum(begin + 1, end - 1)
    shape = ((_KIND[data[begin]] * np.uint64(8) + _KIND[data[second]]) * np.uint64(8)
             + _KIND[data[end - 1]]) * np.uint64(2) + again
    before = np.full(len(words), 1024, np.uint64)
    before[1:] = shape[:-1]
    starts = first[:-1][first[:-1] < len(words)]
    before[starts] = 1024
    return (mixed(before * np.uint64(2048) + shape) % np.uint64(BUCKETS)).astype(np.int64), first


def _model_counts(docs: DataFrame, good: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket counts over all documents and over those of ``good``."""
    wanted = docs.sparkSession.sparkContext.broadcast(np.sort(np.array(good, np.int64)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches):
            buckets, first = features(batch.column("text"))
            total[0] += np.bincount(buckets, minlength=BUCKETS)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            mask = np.repeat(np.isin(ids, wanted.value), np.diff(first))
            total[1] += np.bincount(buckets[mask], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS)), pa.array(total[0]), pa.array(total[1])],
            names=["bucket", "raw", "target"])

    rows = text_rows(docs).mapInArrow(count, "bucket long, raw long, target long").groupBy(
        "bucket").agg(F.sum("raw"), F.sum("target")).collect()
    counts = np.zeros((2, BUCKETS))
    for bucket, raw, target in rows:
        counts[:, bucket] = raw, target
    return counts[0], counts[1]


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words and pairs of neighbouring words of all texts, hashed, and the text of each.

    The lowest bit is set for pairs. Punctuation doesn't count.
    """
    data, bounds = text_bytes(texts)
    words, first = word_hashes(pa.Array.from_buffers(pa.large_binary(), len(texts), [
        None, pa.py_buffer(bounds), pa.py_buffer(_PLAIN[data])]))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    inside = np.flatnonzero(text[1:] == text[:-1])
    pairs = mixed(words[inside] * np.uint64(3) + words[inside + 1]) | np.uint64(1)
    return (np.concatenate((words & ~np.uint64(1), pairs)).view(np.int64),
            np.concatenate((text, text[inside])))


def toxic_grams(docs: DataFrame, toxic: dict[int, bool]) -> tuple[np.ndarray, np.ndarray, float]:
    """The sorted hashes of what marks toxic documents, the log ratio of each, and the log odds
    of a toxic document. ``toxic`` has the labelled documents; equal texts count once."""
    none = np.zeros(0, np.int64), np.zeros(0), -math.inf
    spark = docs.sparkSession
    if not any(toxic.values()) or all(toxic.values()):
        return none
    ids = F.broadcast(spark.createDataFrame([(i,) for i in toxic], "doc_id long"))
    texts = {r.content: r.doc_id for r in text_rows(docs).join(ids, "doc_id").select(
        "doc_id", F.xxhash64("text").alias("content")).collect()}
    own = {i: toxic[i] for i in texts.values()}
    n_toxic, n_clean = sum(own.values()), len(own) - sum(own.values())
    if not n_toxic or not n_clean:
        return none
    labelled = spark.sparkContext.broadcast([
        np.array([i for i, t in own.items() if t == kind], np.int64) for kind in (True, False)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for k, wanted in enumerate(labelled.value):
                found, text = _grams(batch.column("text").filter(pa.array(np.isin(ids, wanted))))
                order = np.lexsort((text, found))
                found, text = found[order], text[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
                grams, n = np.unique(found[new], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams), pa.array(n * (k == 0)), pa.array(n * (k == 1))],
                    names=["gram", "toxic", "clean"])

    counts = stage_table(text_rows(docs).mapInArrow(
        count, "gram long, toxic long, clean long").groupBy("gram").agg(
            F.least(F.sum("toxic"), F.lit(n_toxic)).alias("toxic"),
            F.least(F.sum("clean"), F.lit(n_clean)).alias("clean")), "grams")
    kind, share = F.col("gram").bitwiseAND(F.lit(1)), n_toxic / (n_toxic + n_clean)
    tested = {r.kind: r.n for r in counts.groupBy(kind.alias("kind")).agg(
        F.count("*").alias("n")).collect()}
    have = F.col("toxic") + F.col("clean")
    cells = [(F.col("toxic"), have * share), (F.col("clean"), have * (1 - share)),
             (n_toxic - F.col("toxic"), (n_toxic + n_clean - have) * share),
             (n_clean - F.col("clean"), (n_toxic + n_clean - have) * (1 - share))]
    ratio = sum(F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)
                for seen, expected in cells)
    least = F.when(kind == 0, 2 * math.log(tested.get(0, 1))).otherwise(
        2 * math.log(tested.get(1, 1)))
    rows = counts.filter((F.col("toxic") > have * share) & (ratio > least)).orderBy("gram").collect()
    seen = np.array([(r.toxic, r.clean) for r in rows], float).reshape(-1, 2) + 0.5
    return (np.array([r.gram for r in rows], np.int64),
            np.log(seen[:, 0] / (n_toxic + 1) / (seen[:, 1] / (n_clean + 1))),
            math.log(n_toxic / n_clean))


def is_toxic(texts: pa.Array, grams: np.ndarray, ratios: np.ndarray, odds: float) -> np.ndarray:
    """Whether each text is rather toxic than clean, by the model of ``toxic_grams``."""
    if not len(grams):
        return np.zeros(len(texts), bool)
    found, text = _grams(texts)
    at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
    hit = grams[at] == found
    once = np.unique(text[hit] * len(grams) + at[hit])
    return odds + np.bincount(once // len(grams), ratios[once % len(grams)], len(texts)) > 0


def log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The logarithm of each bucket's target share over its share of all text."""
    share = (raw + 0.5) / (raw + 0.5).sum()
    prior = PSEUDO_COUNT * BUCKETS
    return np.log((target + prior * share) / (target.sum() + prior) / share)


def importance(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """``row``, ``doc_id``, ``n_words`` and ``log_weight`` of every document that isn't toxic, and
    the share of good ones among the labelled.

    Toxic are the documents labelled so and those that read like them. At most
    ``LABELLED_ROWS`` labelled documents, drawn by a hash of their ids, are read for the
    models. ``row`` numbers the rows of ``docs``, which must be read from a table.
    """
    drawn = labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce(
        "toxic", F.lit(0)) == 0)).alias("good"), "toxic").filter(
            "doc_id is not null and good is not null").orderBy(
                F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS).collect()
    good = [r.doc_id for r in drawn if r.good]
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(*_model_counts(docs, good)))
    marks = docs.sparkSession.sparkContext.broadcast(toxic_grams(
        docs, {r.doc_id: r.toxic != 0 for r in drawn if r.toxic is not None}))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            buckets, first = features(batch.column("text"))
            sums = np.concatenate(([0.0], np.cumsum(ratios.value[buckets])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.diff(first)),
                 pa.array(sums[first[1:]] - sums[first[:-1]])],
                names=["row", "doc_id", "n_words", "log_weight"]).filter(
                    pa.array(~is_toxic(batch.column("text"), *marks.value)))

    rows = text_rows(docs).withColumn("row", F.monotonically_increasing_id())
    known = labels.filter("toxic != 0").select("doc_id")
    return (rows.mapInArrow(score, SCORE_SCHEMA).join(known, "doc_id", "left_anti"),
            len(good) / max(1, len(drawn)))


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a column, found by histograms over narrowing ranges."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf")
    above = 0  # rows beyond the range
    while True:
        width = (high - low) / HISTOGRAM_BINS
        inside = rows.filter(F.col(column).between(low, high))
        if low + width <= low:
            return low
        bins = inside.groupBy(F.least(F.floor((F.col(column) - low) / width),
                                      F.lit(HISTOGRAM_BINS - 1)).alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        ).orderBy(F.desc("bin")).collect()
        for b in bins:
            if above + b.n >= k:
                if above + b.n == k or b.low == b.high:
                    return b.low
                low, high = b.low, b.high
                break
            above += b.n
        else:
            return low


def resample(docs: DataFrame, labels: DataFrame, keep: int | None = None) -> DataFrame:
    """The documents drawn: ``row``, ``doc_id``, ``n_words``, ``log_weight`` and ``sum_key``.

    ``keep`` defaults to the number of documents whose chance of being good, given the weights
    and the share of good ones among the labelled, is ``LEAST_CHANCE`` or more. Ties at the last place all stay. Noise depends on
    ``doc_id`` alone, so runs repeat. Toxic documents and those without words are never drawn. Without
    labelled documents all weights are equal and all others stay.
    """
    scored, share = importance(docs, labels)
    uniform = (F.xxhash64(F.lit("gumbel"), "doc_id") / 2.0**64 + 0.5) * (1 - 2.0**-50) + 2.0**-52
    keyed = stage_table(scored.filter("n_words > 0").withColumn(
        "sum_key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    if keep is None:
        keep = keyed.filter(F.col("log_weight") >= math.log(LEAST_CHANCE / (share or 1.0))).count()
    return keyed.filter(F.col("sum_key") >= kth_largest(keyed, "sum_key", keep))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws, with their columns unchanged."""
    row = unused_name(docs, "row_number")
    kept = resample(docs, labels).select(F.col("row").alias(row))
    return docs.withColumn(row, F.monotonically_increasing_id()).join(
        kept, row, "left_semi").drop(row)


def selected_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents that resampling keeps, with their weights."""
    return resample(read_table(spark, base, "documents"),
                    read_table(spark, base, "labels")).drop("row")
