"""Ranked search for words over an inverted index, with Block-Max MaxScore.

``build_index`` deals documents into shards, one after another within each task, and writes one row
for every shard and term. A term's documents lie in blocks of ``BLOCK``; each block is packed by
itself and keeps its last document, its most occurrences and its shortest document, which together
bound every score in it from above. One more row per shard lists its documents.

``search`` brings every shard's lists for the searched terms together with the queries and ranks each
shard by itself. A query's terms are taken by falling bound. Once all terms left could not lift a
document above the tenth best score so far, only documents seen by then stay candidates; their
remaining terms are looked up block by block, and a block is unpacked only if its bound can still
bring one of its candidates into the best. The shards' best documents are merged at the end. Nothing
is left out: documents are passed over only when their bound lies below the score of enough others.

Terms are runs of ASCII letters, digits and any characters outside ASCII, with A-Z lower-cased, known
by a 64-bit hash. A document's score for a term is ``weight * (10**9 * tf div (1000 * tf + 8 * m))``
with ``m = 10 + 90 * length * documents div all_terms``, and ``weight`` the floor of
``1000 * ln((2 * documents + 2) / (2 * df + 1))``. Null and empty texts have no terms: such documents
are never found and such queries find nothing. Rows without an id are left out. Repeated document rows
are documents of their own; rows of one query id are one query with the terms of them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.llm.words import slices, text_bytes, word_hashes
from panelflow.session import stage_table
from panelflow.tables import read_table

BLOCK = 128
SHARD_DOCUMENTS = 16_384
SHARD_BYTES = 1 << 24
QUERY_GROUP = 4_096

_INDEX = pa.schema([("shard", pa.int64()), ("term", pa.int64()), ("df", pa.int64()),
                    ("n_terms", pa.int64()), ("last", pa.list_(pa.int32())),
                    ("most", pa.list_(pa.int64())), ("shortest", pa.list_(pa.int64())),
                    ("ends", pa.list_(pa.int64())), ("packed", pa.binary()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])
INDEX_SCHEMA = ("shard long, term long, df long, n_terms long, last array<int>, most array<long>, "
                "shortest array<long>, ends array<long>, packed binary, doc_ids array<long>, "
                "lengths array<long>")

_letters = np.arange(256)
_GAP = (_letters < 128) & ~np.isin(_letters, np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
_TERM_BYTES = np.where(_GAP, 32, _letters).astype(np.uint8)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and each text's first term, with the number of terms last."""
    data, bounds = text_bytes(texts)
    spaced = pa.Array.from_buffers(pa.large_binary(), len(texts), [
        None, pa.py_buffer(bounds), pa.py_buffer(_TERM_BYTES[data])])
    hashes, first = word_hashes(spaced)
    return hashes.view(np.int64), first


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative numbers in as many 7-bit bytes as each needs, and where each begins."""
    sizes = np.ones(len(numbers), np.int64)
    for bits in range(7, 63, 7):
        sizes += numbers >> bits > 0
    starts = np.concatenate(([0], np.cumsum(sizes)))
    packed = np.zeros(starts[-1], np.uint8)
    for k in range(int(sizes.max(initial=0))):
        some = sizes > k
        packed[starts[:-1][some] + k] = (numbers[some] >> (7 * k) & 127) | np.where(
            sizes[some] > k + 1, 128, 0)
    return packed, starts


def unpack(packed: np.ndarray) -> np.ndarray:
    """The numbers of ``pack``."""
    ends = np.flatnonzero(packed < 128)
    starts = np.concatenate(([0], ends[:-1] + 1))
    place = np.arange(len(packed)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((packed & 127).astype(np.int64) << (7 * place), starts)


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def _shard_rows(shard: int, ids: np.ndarray, lengths: np.ndarray, docs: np.ndarray,
                terms: np.ndarray, block: int) -> Iterator[pa.RecordBatch]:
    """The rows of one shard, given the document number and hash of every term occurrence."""
    order = np.argsort(terms, kind="stable")  # documents stay in order within each term
    docs, terms = docs[order], terms[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(terms)))
    docs, terms = docs[at], terms[at]
    lists = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))) if len(at) else at
    sizes = np.diff(np.append(lists, len(at)))
    inside = np.arange(len(at)) - np.repeat(lists, sizes)
    blocks = np.flatnonzero(inside % block == 0)
    gaps = docs.copy()
    gaps[1:] -= docs[:-1]
    gaps[blocks] = docs[blocks]
    packed, starts = pack(np.column_stack((gaps, counts)).ravel())
    block_bounds = np.append(np.searchsorted(blocks, lists), len(blocks))
    last_of_block = np.append(blocks[1:], len(at)) - 1
    list_starts = starts[2 * np.append(lists, len(at))]
    ends = starts[2 * (last_of_block + 1)] - np.repeat(list_starts[:-1], np.diff(block_bounds))
    none = lambda kind, n: pa.nulls(n, kind)
    if len(at):
        n = len(lists)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(n, shard)), pa.array(terms[lists]), pa.array(sizes.astype(np.int64)),
            none(pa.int64(), n), _lists(docs[last_of_block], block_bounds, pa.int32()),
            _lists(np.maximum.reduceat(counts, blocks), block_bounds, pa.int64()),
            _lists(np.minimum.reduceat(lengths[docs], blocks), block_bounds, pa.int64()),
            _lists(ends, block_bounds, pa.int64()),
            pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(
                list_starts.astype(np.int32)), pa.py_buffer(packed)]),
            none(_INDEX.field("doc_ids").type, n), none(_INDEX.field("lengths").type, n)],
            schema=_INDEX)
    whole = np.array([0, len(ids)])
    header = {"shard": pa.array([shard]), "df": pa.array([int((lengths > 0).sum())]),
              "n_terms": pa.array([int(lengths.sum())]), "doc_ids": _lists(ids, whole, pa.int64()),
              "lengths": _lists(lengths, whole, pa.int64())}
    yield pa.RecordBatch.from_arrays([header.get(f.name, none(f.type, 1)) for f in _INDEX],
                                     schema=_INDEX)


def build_index(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per shard and term, and one per shard, whose ``term`` is null, for its documents.

    A block holds at most ``block`` documents of a term.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        parts, held, size = [], 0, 0
        for batch in slices(batches, most=SHARD_BYTES):
            hashes, first = term_hashes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            lengths = np.diff(first)
            numbers = np.repeat(np.arange(len(ids)), lengths)
            weight = pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
            if parts and (size + weight > SHARD_BYTES or held + len(ids) > SHARD_DOCUMENTS):
                yield from _shard_rows(shard, *map(np.concatenate, zip(*parts)), block)
                shard, parts, held, size = shard + 1, [], 0, 0
            parts.append((ids, lengths, numbers + held, hashes))
            held, size = held + len(ids), size + weight
        if parts:
            yield from _shard_rows(shard, *map(np.concatenate, zip(*parts)), block)

    rows = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(shards, INDEX_SCHEMA)


def query_terms(queries: DataFrame) -> DataFrame:
    """``(item_id, term)``: every query's distinct terms."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = term_hashes(batch.column("text"))
            ids = batch.column("item_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, np.diff(first)), pa.int64()),
                                              pa.array(hashes)], names=["item_id", "term"])

    rows = queries.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("long").alias("item_id"),
        F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(split, "item_id long, term long").distinct()


class _Lists:
    """The posting lists of one shard for the searched terms."""

    def __init__(self, rows: pa.Table, documents: int, all_terms: int) -> None:
        header = pc.is_null(rows.column("term"))
        top = rows.filter(header)
        self.ids = top.column("doc_ids").combine_chunks().flatten().to_numpy()
        self.lengths = top.column("lengths").combine_chunks().flatten().to_numpy()
        self.norms = 10 + 90 * documents * self.lengths // all_terms
        lists = rows.filter(pc.invert(header)).combine_chunks()
        self.rows = {term: i for i, term in enumerate(lists.column("term").to_pylist())}
        self.blocks, self.bounds = {}, {}
        for name in ("last", "most", "shortest", "ends"):
            column = lists.column(name).combine_chunks()
            self.blocks[name] = column.flatten().to_numpy()
            starts = np.concatenate(([0], np.cumsum(pc.list_value_length(column).to_numpy())))
        self.starts = starts.astype(np.int64)
        self.packed = lists.column("packed")
        norms = 10 + 90 * documents * self.blocks["shortest"] // all_terms
        self.block_bounds = impact(self.blocks["most"], norms)

    def postings(self, row: int, some: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The documents and impacts of all blocks of a list, or of those numbered ``some``."""
        ends = self.blocks["ends"][self.starts[row]:self.starts[row + 1]]
        data = np.frombuffer(self.packed[row].as_buffer(), np.uint8)
        if some is not None:
            begins = np.concatenate(([0], ends[:-1]))
            data = np.concatenate([data[begins[b]:ends[b]] for b in some])
            ends = np.cumsum(ends[some] - begins[some])
        numbers = unpack(data)
        gaps, counts = numbers[::2], numbers[1::2]
        first = np.concatenate(([0], np.cumsum(data < 128)[ends[:-1] - 1] // 2))
        docs = np.cumsum(gaps)
        docs -= np.repeat(docs[first] - gaps[first], np.diff(np.append(first, len(gaps))))
        return docs, impact(counts, self.norms[docs])


def impact(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term's occurrences add to a document's score, before the term's weight."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * norms)


def best_of_shard(lists: _Lists, terms: list[int], weights: list[int],
                  most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of a query's ``most`` best documents of a shard, equal scores by id."""
    found = []
    for term, weight in zip(terms, weights):
        row = lists.rows.get(term)
        if row is not None and weight > 0:
            span = slice(lists.starts[row], lists.starts[row + 1])
            found.append((weight * int(lists.block_bounds[span].max()), weight, row))
    found.sort(reverse=True)
    left = sum(bound for bound, _, _ in found)
    scores = np.zeros(len(lists.ids), np.int64)
    least, k = 1, 0
    while k < len(found) and left >= least:  # essential lists: any of their documents may rank
        bound, weight, row = found[k]
        docs, impacts = lists.postings(row)
        scores[docs] += weight * impacts
        left, k = left - bound, k + 1
        if len(scores) > most:
            least = max(least, int(np.partition(scores, -most)[-most]))
    docs = np.flatnonzero(scores + left >= max(least, left + 1))
    for bound, weight, row in found[k:]:
        span = slice(lists.starts[row], lists.starts[row + 1])
        left -= bound
        block = np.searchsorted(lists.blocks["last"][span], docs)
        bounds = np.append(weight * lists.block_bounds[span], 0)[block]
        stays = scores[docs] + bounds + left >= least
        docs, block, bounds = docs[stays], block[stays], bounds[stays]
        wanted = np.unique(block[bounds > 0])
        if len(wanted):
            there, impacts = lists.postings(row, wanted)
            place = np.minimum(np.searchsorted(there, docs), len(there) - 1)
            scores[docs] += np.where(there[place] == docs, weight * impacts[place], 0)
        if len(docs) > most:
            least = max(least, int(np.partition(scores[docs], -most)[-most]))
    docs = docs[scores[docs] >= least]
    order = np.lexsort((lists.ids[docs], -scores[docs]))[:most]
    return lists.ids[docs[order]], scores[docs[order]]


def search(index: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: each query's ``most`` best documents with a score above 0.

    ``index`` is a stored result of ``build_index``; it is read several times. ``queries`` holds
    ``item_id`` and ``text``. Equal scores rank by ascending ``doc_id``.
    """
    terms = stage_table(query_terms(queries), "query_terms")
    headers = index.where(F.col("term").isNull())
    documents, all_terms, shards = headers.agg(
        F.coalesce(F.sum("df"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0)),
        F.count(F.lit(1))).first()
    groups = terms.agg(F.count_distinct("item_id")).first()[0] // QUERY_GROUP + 1
    searched = index.join(terms.select("term").distinct(), "term", "left_semi")
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2).cast("double")
                                  / (2 * F.sum("df") + 1).cast("double")))
    weights = searched.groupBy("term").agg(weight.alias("weight"))
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups)).cast("int").alias("part")
    items = terms.join(weights, "term").groupBy("item_id").agg(
        F.collect_list(F.struct("term", "weight")).alias("terms")).select(
            group, "item_id", F.col("terms.term").alias("terms"),
            F.col("terms.weight").alias("weights"))
    each = F.explode(F.sequence(F.lit(0), F.lit(groups - 1).cast("int"))).alias("part")
    asked = items.join(headers.select("shard", each), "part")
    columns = [c for c in index.columns if c not in ("shard", "df", "n_terms")]
    lists = headers.unionByName(searched.select(*index.columns)).select("shard", each, *columns)

    def rank(rows: pa.Table, items: pa.Table) -> pa.Table:
        ids, docs, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if items.num_rows:
            shard = _Lists(rows, documents, max(all_terms, 1))
            for item, own, weights in zip(*(items.column(c).to_pylist()
                                            for c in ("item_id", "terms", "weights"))):
                best, score = best_of_shard(shard, own, weights, most)
                ids += [item] * len(best)
                docs.append(best)
                scores.append(score)
        return pa.table({"item_id": pa.array(ids, pa.int64()), "doc_id": np.concatenate(docs),
                         "score": np.concatenate(scores)})

    tasks = max(1, min(shards * groups, 10_000))
    keys = ["shard", "part"]
    best = lists.repartition(tasks, *keys).groupBy(*keys).cogroup(
        asked.repartition(tasks, *keys).groupBy(*keys)).applyInArrow(
            rank, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    index = stage_table(build_index(read_table(spark, base, "documents")), "index")
    return search(index, read_table(spark, base, "benchmark"))


def reference_sql() -> str:
    """SQL (DuckDB dialect) that states what ``ranked_documents`` returns."""
    return Path(__file__).with_name("sql").joinpath("ranked_documents.sql").read_text()
