"""Near duplicates: a Jaccard join on the sets of five-word runs of all documents.

Documents meet in tiles. A tile holds documents that share one of ``BANDS`` keys, each made of
``KEY_HASHES`` min-hashes, and whose set sizes lie in the same or the next size band: sets that
differ by more than a third in size cannot be similar enough. Inside a tile the differing bits
of two hashed bitmaps bound the overlap from above. Pairs that pass are decided on the sorted
sets themselves.

Families of copies are first joined through one document of each key, so that the pairs inside
a family are never listed. The tiles then look only for links between different families: first
each document outside its key's main family is compared with the nearest one of another family,
which joins most of what belongs together, then all pairs still apart that may be linked.

Every reported link is exact. A pair right at the threshold shares no key, and is missed, with
a probability of about 2 in a million; more similar pairs are missed still more rarely.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.components import connected_components
from panelflow.llm.words import mixed, shingle_sets, slices, text_rows, unused_name
from panelflow.session import stage_table
from panelflow.tables import read_table

BANDS, KEY_HASHES = 24, 3
BITMAP_BITS = 2048
SIZE_RATIO = 4 / 3
TILE_DOCS = 2048
GROUP_SHINGLES = 1 << 21
_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, (BANDS * KEY_HASHES, 1), dtype=np.uint64) | np.uint64(1)

SKETCH_SCHEMA = ("doc_id long, size long, set_hash long, keys array<long>, bits binary")


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, hashes, keys, bits = [], [], [], []
        for own in shingle_sets(batch.column("text")):
            sizes.append(len(own))
            hashes.append(int(own.sum(dtype=np.uint64).view(np.int64)))
            least = np.full((len(_FACTORS), 1), 2**64 - 1, np.uint64)
            for low in range(0, len(own), 4096):
                least = np.minimum(least, (own[low:low + 4096] * _FACTORS).min(
                    axis=1, keepdims=True))
            rows = mixed(least.reshape(BANDS, KEY_HASHES))
            keys.append(mixed(rows[:, 0] + rows[:, 1] * np.uint64(3) + rows[:, 2] * np.uint64(5)))
            mask = np.zeros(BITMAP_BITS, bool)
            mask[own >> np.uint64(64 - 11)] = True
            bits.append(np.packbits(mask).tobytes())
        flat = np.concatenate(keys).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()),
             pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, flat),
             pa.array(bits, pa.binary())],
            names=["doc_id", "size", "set_hash", "keys", "bits"])


def sketches(docs: DataFrame) -> DataFrame:
    """Set size, a hash of the whole set, the tile keys and the bitmap of every document."""
    return text_rows(docs).mapInArrow(_sketch_batches, SKETCH_SCHEMA)


def differing_bits(bits_a: np.ndarray, bits_b: np.ndarray) -> np.ndarray:
    """How many bits of two bitmaps differ."""
    return np.bitwise_count(bits_a ^ bits_b).sum(axis=-1, dtype=np.int64)


def may_link(size_a: np.ndarray, size_b: np.ndarray, differing: np.ndarray) -> np.ndarray:
    """Whether the sizes and the differing bits allow a similarity of 0.75.

    Each differing bit needs an element that only one set has, and a similarity of 3/4 leaves
    at most a seventh of all elements to only one set.
    """
    small, large = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    return (7 * differing <= size_a + size_b) & (4 * small >= 3 * large)


def _bitmaps(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(
        len(column), BITMAP_BITS // 64)


def _possible_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            size = [batch.column(c).to_numpy() for c in ("size_a", "size_b")]
            bits = [_bitmaps(batch.column(c)) for c in ("bits_a", "bits_b")]
            yield batch.select(["a", "b", "size_a", "size_b"]).filter(
                pa.array(may_link(*size, differing_bits(*bits))))


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``-``b`` that sizes and bitmaps do not rule out."""
    for end in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(end), F.col("size").alias(
            f"size_{end}"), F.col("bits").alias(f"bits_{end}")), end)
    near = F.least("size_a", "size_b") * 4 >= F.greatest("size_a", "size_b") * 3
    return pairs.filter(near).select("a", "b", "size_a", "size_b", "bits_a", "bits_b").mapInArrow(
        _possible_batches, "a long, b long, size_a long, size_b long")


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [own.tobytes() for own in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("part"), batch.column("doc_id"),
             pa.array(sets, pa.binary())], names=["a", "part", "doc_id", "set"])


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted, the set of ``a`` before those it is compared with."""
    center, against = None, np.zeros(0, np.uint64)
    for batch in batches:
        links = []
        for a, doc_id, packed in zip(*(batch.column(c).to_pylist() for c in ("a", "doc_id",
                                                                            "set"))):
            own = np.frombuffer(packed, np.uint64)
            if a == doc_id:
                center, against = a, own
            elif a == center and len(against) and len(own):
                at = np.minimum(np.searchsorted(against, own), len(against) - 1)
                common = int(np.count_nonzero(against[at] == own))
                if 100 * common >= 75 * (len(own) + len(against) - common):
                    links.append((a, doc_id))
        ends = list(zip(*links)) or [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends],
                                         names=["a", "b"])


def exact_links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a``-``b`` (with ``size_b``) whose sets have a similarity of 0.75 or more.

    Pairs with the same ``a`` are compared in parts of about ``GROUP_SHINGLES`` elements, each
    of which gets the set of ``a``.
    """
    parts = pairs.groupBy("a").agg(
        F.ceil(F.sum("size_b") / GROUP_SHINGLES).cast("int").alias("parts"))
    members = pairs.join(parts, "a").select(
        "a", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"),
        F.col("b").alias("doc_id"))
    centers = parts.select("a", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"),
                           F.col("a").alias("doc_id"))
    rows = members.union(centers).join(text_rows(docs), "doc_id")
    return (rows.select("a", "part", "doc_id", "text")
            .mapInArrow(_set_batches, "a long, part int, doc_id long, set binary")
            .repartition("a", "part")
            .sortWithinPartitions("a", "part", F.col("a") != F.col("doc_id"))
            .mapInArrow(_compare_batches, "a long, b long").distinct())


def _tiles(nearest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by tile; pairs of different families that may be linked go out."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            tile = table.column("tile").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(tile)) + 1).tolist()]
            for low, high in zip(cuts, cuts[1:]):
                yield from _tile_pairs(table.slice(low, high - low), nearest)
            rest = table.slice(cuts[-1]).combine_chunks() if table.num_rows else None
        if rest is not None:
            yield from _tile_pairs(rest, nearest)

    return pairs


def _tile_pairs(tile: pa.Table, nearest: bool) -> Iterator[pa.RecordBatch]:
    own, main = (tile.column(c).to_numpy(zero_copy_only=False) for c in ("own", "main"))
    if own.all() or not own.any():
        return
    doc, size, family = (tile.column(c).to_numpy() for c in ("doc_id", "size", "family"))
    bits = _bitmaps(tile.column("bits").combine_chunks())
    at = np.flatnonzero(own)
    for k in np.flatnonzero(~own).tolist():
        differing = differing_bits(bits[k], bits[at])
        good = may_link(size[k], size[at], differing) & (family[at] != family[k])
        if nearest and good.any():
            share = np.where(good, differing / (size[k] + size[at]), np.inf)
            to = at[[np.argmin(share)]]
        else:  # of two visitors, the one with the smaller id lists their pair
            to = at[good & (main[at] | (doc[at] > doc[k]))]
        if len(to):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(doc[k], doc[to])), pa.array(np.maximum(doc[k], doc[to]))],
                names=["a", "b"])


def _pairs_between(families: DataFrame, sets: DataFrame, keys: DataFrame,
                   nearest: bool) -> DataFrame:
    """Possible links between documents of different families that share a key.

    The family of a key's smallest document is its main one. Documents of other families visit
    all tiles of the key with sets of like size; those of the main family stay in their own.
    With ``nearest``, a visitor gives only its best pair in each tile.
    """
    known = sets.join(families, sets.doc_id == families.node, "left").select(
        "doc_id", "size", F.coalesce("component", "doc_id").alias("family"))
    rows = keys.join(known, "doc_id")
    split = rows.groupBy("band", "key").agg(
        F.count("*").alias("docs"), F.min("family").alias("low"), F.max("family").alias("high"),
        F.min(F.when(F.col("doc_id") == F.col("a"), F.col("family"))).alias("main_family")
    ).filter("low != high").select(
        "band", "key", "main_family", F.ceil(F.col("docs") / TILE_DOCS).cast("int").alias("chunks"))
    rows = rows.join(split, ["band", "key"]).withColumns({
        "size_band": F.floor(F.log(F.col("size").cast("double")) / math.log(SIZE_RATIO)),
        "main": F.col("family") == F.col("main_family")})
    own = rows.withColumn("own", F.lit(True)).withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
    visiting = (rows.filter("not main").withColumn("own", F.lit(False))
                .withColumn("size_band", F.explode(F.expr("sequence(size_band - 1, size_band + 1)")))
                .withColumn("chunk", F.explode(F.expr("sequence(0, chunks - 1)"))))
    tiles = own.unionByName(visiting).select(
        F.xxhash64("band", "key", "size_band", "chunk").alias("tile"), "own", "main", "doc_id",
        "size", "family")
    return (tiles.join(sets.select("doc_id", "bits"), "doc_id")
            .repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(_tiles(nearest), "a long, b long").distinct())


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents whose sets have a Jaccard similarity of 0.75 or more are linked;
    ``component_id`` is the smallest ``doc_id`` reachable by links. A text of one to four words
    has one element, the whole text. One without words has none and is linked with nothing.
    Rows that repeat a ``doc_id`` are the same node.
    """
    sketch = stage_table(sketches(docs), "sketches")
    filled = sketch.filter("size > 0 and doc_id is not null")
    same = filled.groupBy("set_hash", "size").agg(F.min("doc_id").alias("a"))
    equal = filled.join(same, ["set_hash", "size"]).filter("doc_id != a").select(
        "a", F.col("doc_id").alias("b"))
    sets = stage_table(filled.join(same.select(F.col("a").alias("doc_id"), "set_hash", "size"),
                                   ["doc_id", "set_hash", "size"]).dropDuplicates(["doc_id"]),
                       "sets")
    keys = sets.select("doc_id", F.posexplode("keys").alias("band", "key"))
    shared = keys.groupBy("band", "key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n"))
    keys = stage_table(keys.join(shared.filter("n > 1").drop("n"), ["band", "key"]), "keys")
    stars = keys.filter("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct()
    links, compared = stage_table(exact_links(docs, _possible(stars, sets)), "links"), stars
    for nearest in (True, False):
        pairs = _pairs_between(connected_components(links), sets, keys, nearest)
        pairs = stage_table(pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        links = links.union(stage_table(exact_links(docs, _possible(pairs, sets)), "links"))
        compared = compared.union(pairs)
    classes = connected_components(equal.union(links))
    return sketch.join(classes, sketch.doc_id == classes.node, "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest ``doc_id``.

    Columns are unchanged, and so are rows without a ``doc_id``.
    """
    doc_id = unused_name(docs, "dropped_id")
    gone = near_duplicate_classes(docs).filter("doc_id != component_id").select(
        F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(gone, docs.doc_id == gone[doc_id], "left_anti")


def documents_with_classes(spark: SparkSession, base: str) -> DataFrame:
    """Each document with its set size and near-duplicate class."""
    return near_duplicate_classes(read_table(spark, base, "documents"))
