"""Exact duplicates of arriving documents against immutable snapshots.

Each snapshot gets static binary fuse filters (Graf and Lemire, 2022) over the digests of its
texts, in shards of bounded size. An arriving text whose digest passes its shard's filter is
looked up in the snapshot's exact buckets; the others cannot be there. Copies within the
arriving batch are grouped on their own.

Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty.
Equality is decided on the whole SHA-256 of the normalised bytes, so no text is shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.words import LOWER, mixed, text_rows, unused_name
from panelflow.session import stage_table
from panelflow.tables import read_table

SHARD_KEYS = 1 << 14
ARRIVING_SHARE = 4
_LOWER_TABLE = LOWER.tobytes()


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        digests = [hashlib.sha256(t.as_py().translate(_LOWER_TABLE)).digest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(digests, pa.binary())],
            names=["row", "doc_id", "digest"])


def text_digests(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and the digest of every text.

    ``row`` numbers the rows, so that rows which repeat a ``doc_id`` stay apart. It is stable
    for documents read from a table.
    """
    rows = text_rows(docs).withColumn("row", F.monotonically_increasing_id())
    return rows.mapInArrow(_digest_batches, "row long, doc_id long, digest binary")


def _positions(keys: np.ndarray, seed: int, segment: int, count: int) -> np.ndarray:
    """The three slots of each key, in three neighbouring segments."""
    first = mixed(keys + np.uint64(seed))
    start = (first >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
    second = mixed(first)
    mask = np.uint64(segment - 1)
    within = (first & mask, second & mask, (second >> np.uint64(32)) & mask)
    return np.stack([(start + np.uint64(k)) * np.uint64(segment) + w
                     for k, w in enumerate(within)]).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(56)).astype(np.uint8)


def fuse_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """Seed, segment length, number of first segments and slots of a filter over distinct keys."""
    n = max(2, len(keys))
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * math.log(1_000_000) / math.log(n))
    count = max(1, math.ceil(n * factor / segment) - 2)
    for seed in range(1, 1_000):
        if seed % 10 == 0:
            count += 1
        where = _positions(keys, seed, segment, count)
        slots, rounds = (count + 2) * segment, []
        uses = np.bincount(where.ravel(), minlength=slots)
        owner = np.zeros(slots, np.int64)  # xor of the keys' numbers that use a slot
        for row in where:
            np.bitwise_xor.at(owner, row, np.arange(len(keys)))
        left = len(keys)
        while left:
            single = np.flatnonzero(uses == 1)
            if not len(single):
                break
            peeled, at = np.unique(owner[single], return_index=True)
            rounds.append((peeled, single[at]))
            for row in where[:, peeled]:
                np.subtract.at(uses, row, 1)
                np.bitwise_xor.at(owner, row, peeled)
            left -= len(peeled)
        if left:
            continue
        table, prints = np.zeros(slots, np.uint8), _fingerprints(keys)
        for peeled, slot in reversed(rounds):
            a, b, c = where[:, peeled]
            table[slot] = 0
            table[slot] = prints[peeled] ^ table[a] ^ table[b] ^ table[c]
        return seed, segment, count, table.tobytes()
    raise ValueError("the keys of a filter must be distinct")


def passes(keys: np.ndarray, seed: int, segment: int, count: int, table: bytes) -> np.ndarray:
    """Whether each key may be among those of the filter; true for all that are."""
    slots = np.frombuffer(table, np.uint8)
    a, b, c = _positions(keys, seed, segment, count)
    return slots[a] ^ slots[b] ^ slots[c] ^ _fingerprints(keys) == 0


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), "<u8")


def _filter_of_shard(shard: pa.Table) -> pa.Table:
    seed, segment, count, table = fuse_filter(np.unique(_keys(shard.column("digest"))))
    return pa.table({"shard": shard.column("shard")[:1], "seed": pa.array([seed], pa.int64()),
                     "segment": pa.array([segment], pa.int64()),
                     "segments": pa.array([count], pa.int64()),
                     "slots": pa.array([table], pa.binary())})


def _screen_shard(arriving: pa.Table, filters: pa.Table) -> pa.Table:
    if not arriving.num_rows or not filters.num_rows:
        return arriving.slice(0, 0)
    f = filters.to_pylist()[0]
    seen = passes(_keys(arriving.column("digest")), f["seed"], f["segment"], f["segments"],
                  f["slots"])
    return arriving.filter(pa.array(seen))


def snapshot_filters(groups: DataFrame) -> DataFrame:
    """One filter for each shard of a snapshot's distinct digests."""
    return groups.select("shard", "digest").groupBy("shard").applyInArrow(
        _filter_of_shard, "shard long, seed long, segment long, segments long, slots binary")


def duplicate_groups(snapshot: DataFrame, arriving: DataFrame) -> DataFrame:
    """``digest``, ``keep`` (the row with the largest ``doc_id``) and ``size`` of each group of
    equal texts in the snapshot and the batch together. Both have ``text_digests``' columns."""
    shards = max(1, -(-snapshot.count() // SHARD_KEYS))

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.groupBy("digest").agg(
            F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("size")
        ).withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))

    old, new = grouped(snapshot), grouped(arriving)
    found = new.select("shard", "digest").groupBy("shard").cogroup(
        snapshot_filters(old).groupBy("shard")).applyInArrow(
            _screen_shard, "shard long, digest binary")
    maybe = new.join(found.select("digest", F.lit(True).alias("maybe")), "digest", "left")
    maybe = stage_table(maybe, "screened")
    old_side = old.select("digest", "keep", "size", F.lit(True).alias("old"))
    hits = maybe.filter("maybe").select(
        "digest", F.col("keep").alias("new_keep"), F.col("size").alias("new_size"))
    buckets = old_side.join(hits, "digest", "full").select(
        "digest", F.greatest("keep", "new_keep").alias("keep"),
        (F.coalesce("size", F.lit(0)) + F.coalesce("new_size", F.lit(0))).alias("size"))
    return buckets.unionByName(maybe.filter("maybe is null").select("digest", "keep", "size"))


def copies(docs: DataFrame) -> DataFrame:
    """Every row with its group: ``row``, ``doc_id``, ``digest``, ``keep`` and ``size``.

    A quarter of the documents, chosen by a hash of ``doc_id``, counts as the arriving batch
    and the rest as the snapshot; the groups are the same for any such division.
    """
    rows = stage_table(text_digests(docs), "digests")
    arrives = F.pmod(F.xxhash64("doc_id"), F.lit(ARRIVING_SHARE)) == 0
    groups = duplicate_groups(rows.filter(~arrives), rows.filter(arrives))
    return rows.join(groups, "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest ``doc_id``.

    Of rows that repeat both, one stays. Rows and columns are otherwise unchanged.
    """
    row = unused_name(docs, "row_number")
    gone = copies(docs).filter(F.col("row") != F.col("keep.row")).select(F.col("row").alias(row))
    return docs.withColumn(row, F.monotonically_increasing_id()).join(
        gone, row, "left_anti").drop(row)


def documents_with_copies(spark: SparkSession, base: str) -> DataFrame:
    """Each document with the one that stays of its equal texts, and their number."""
    return copies(read_table(spark, base, "documents")).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
