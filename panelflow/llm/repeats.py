"""Long passages that occur more than once in a corpus, found byte for byte.

Every string of ``LENGTH`` bytes is assigned to an anchor: of the ``GRAM``-byte strings inside
it, the one with the smallest hash. Equal strings have equal anchors, so only strings with the
same anchor need comparing. The stretch of text that an anchor answers for is its context.

* Contexts that occur twice as a whole are repeated from end to end.
* Equal strings agree on everything around their anchor, and so on one of ``FRAMES`` shorter strings
  that lie at fixed places around it. A context that shares none of these with another one of its
  anchor holds no repeat and is left out.
* The other contexts of an anchor are compared through an enhanced suffix array. A scan with a
  stack walks its tree of common-prefix intervals. An interval whose occurrences differ in the
  byte before them is a maximal repeat, and all its occurrences are reported.
* An anchor with more than ``MANY_CONTEXTS`` different contexts is too large for one array. The
  hashes of all its strings are dealt out over the cluster and those that meet are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.words import mixed, powers, slices, text_bytes
from panelflow.session import stage_table
from panelflow.tables import read_table

LENGTH = 400
GRAM = 48
FRAMES = 4
ARRAY_BYTES = 1 << 20
MANY_CONTEXTS = 4096
SYMBOLS = 7  # nine-bit symbols in a 64-bit number
_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
FRAME_COLUMNS = [f"frame{k}" for k in range(FRAMES)]
ANCHOR_SCHEMA = ", ".join(f"{name} long" for name in (
    "row", "low", "high", "key", "context", *FRAME_COLUMNS))
SPAN_SCHEMA = "row long, low long, high long"


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * powers(len(data) + 1)[0][:len(data)], out=total[1:])
    return total


def string_hashes(total: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hashes of the strings from ``low`` to ``high``, given the text's prefix sums."""
    return mixed((total[high] - total[low]) * powers(len(total))[1][low] + (
        high - low).astype(np.uint64))


def anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last-plus-one string start of each anchor, its hash, its context's hash and those of
    its frames, 0 for frames that reach beyond the context."""
    starts = len(data) - LENGTH + 1
    if starts <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * (2 + FRAMES)
    total = _prefix_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = string_hashes(total, at, at + GRAM)
    least, width, wanted = grams, 1, LENGTH - GRAM + 1
    while width < wanted:  # minima of ever wider windows
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    # the first place of each minimum: a gram's next window either holds it or begins anew
    order = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    low, high, places = [], [], []
    for begin, end in zip(order.tolist(), [*order[1:].tolist(), starts]):
        where = np.flatnonzero(grams[begin:end + wanted - 1] == least[begin]) + begin
        if len(where) == 1:
            low.append(begin)
            high.append(end)
            places.append(int(where[0]))
        else:  # the same gram again: each of its places answers for the starts up to it
            ends = np.minimum(where + 1, end)
            ends = ends[np.concatenate(([True], ends[1:] > ends[:-1]))]
            ends = ends[ends > begin]
            if not len(ends) or ends[-1] < end:
                ends = np.append(ends, end)
            low += [begin, *ends[:-1].tolist()]
            high += ends.tolist()
            places += where[np.searchsorted(where, low[-len(ends):])].tolist()
    low, high, places = np.array(low), np.array(high), np.array(places)
    stops = high - 1 + LENGTH
    frames = []
    for k in range(FRAMES):  # for strings that start up to a step further from the anchor
        begins = places - (LENGTH - GRAM) * k // FRAMES
        ends = places + LENGTH - (LENGTH - GRAM) * (k + 1) // FRAMES
        frames.append(string_hashes(total, np.maximum(begins, 0), np.minimum(ends, len(data)))
                      * ((begins >= low) & (ends <= stops)))
    return low, high, least[low], string_hashes(total, low, stops), *frames


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, bounds = text_bytes(batch.column("text"))
        out = []
        for row, begin, end in zip(batch.column("row").to_pylist(), bounds[:-1], bounds[1:]):
            low, high, *hashes = anchors(data[begin:end])
            out.append((np.full(len(low), row), low, high, *(h.view(np.int64) for h in hashes)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c)) for c in zip(*out)],
            names=[c.split()[0] for c in ANCHOR_SCHEMA.split(", ")])


def suffix_array(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` in order and each one's common prefix with the one before.

    ``ends`` holds, for every place, the end of the part that its suffix belongs to.
    """
    places = np.arange(len(text))
    symbols = np.concatenate((text.astype(np.uint64) + np.uint64(1), np.zeros(SYMBOLS, np.uint64)))
    room = ends - places
    code = np.zeros(len(text), np.uint64)
    for k in range(SYMBOLS):
        code = code << np.uint64(9) | np.where(room > k, symbols[k:k + len(text)], np.uint64(0))
    levels, size, longest = [], SYMBOLS, int(room.max(initial=0))
    rank = np.unique(code, return_inverse=True)[1]
    levels.append((size, rank))
    while size < longest:
        after = np.zeros(len(text), np.int64)
        inside = room > size
        after[inside] = rank[places[inside] + size] + 1
        rank = np.unique(rank * np.int64(len(text) + 1) + after, return_inverse=True)[1]
        size *= 2
        levels.append((size, rank))
    order = np.argsort(rank, kind="stable")
    one, two = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(one), np.int64)
    for size, rank in reversed(levels):
        live = (one < ends[order[:-1]]) & (two < ends[order[1:]])
        same = live & (rank[np.minimum(one, len(text) - 1)] == rank[np.minimum(two, len(text) - 1)])
        one[same] += size
        two[same] += size
        common[same] += size
    # what is left is shorter than a symbol group
    for _ in range(SYMBOLS):
        live = (one < ends[order[:-1]]) & (two < ends[order[1:]])
        same = live & (text[np.minimum(one, len(text) - 1)] == text[np.minimum(two, len(text) - 1)])
        one[same] += 1
        two[same] += 1
        common[same] += 1
    common = np.minimum(common, np.minimum(room[order[:-1]], room[order[1:]]))
    return order, np.concatenate(([0], common))


def maximal_repeats(order: np.ndarray, common: np.ndarray, before: np.ndarray,
                    least: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """Length, first and last-plus-one place in ``order`` of every maximal repeat.

    ``before`` has the byte before each suffix, and a different negative number where there is
    none. Runs of suffixes that all follow the same byte hold no maximal repeat and are skipped.
    """
    joined = common >= least
    changes = np.concatenate(([0], np.cumsum(before[order[1:]] != before[order[:-1]])))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], joined, [False])).astype(np.int8)))
    for begin, end in edges.reshape(-1, 2).tolist():
        begin -= 1
        if changes[end - 1] == changes[begin]:
            continue
        stack = [(0, begin)]
        for place, size in zip(range(begin + 1, end + 1), [*common[begin + 1:end].tolist(), 0]):
            left = place - 1
            while stack[-1][0] > size:
                length, left = stack.pop()
                if changes[place - 1] != changes[left]:
                    yield length, left, place
            if size > stack[-1][0]:
                stack.append((size, left))


def joined_spans(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> dict[str, np.ndarray]:
    """The same spans with those of a row that touch or overlap made one."""
    order = np.lexsort((low, rows))
    rows, low, high = rows[order], low[order], high[order]
    fresh = np.concatenate(([True], rows[1:] != rows[:-1]))[:len(rows)]
    shift = np.cumsum(fresh) << 40  # keeps the rows apart
    reach = np.maximum.accumulate(high + shift) if len(rows) else high
    begins = np.flatnonzero(fresh | np.concatenate(([True], (low + shift)[1:] > reach[:-1]))[
        :len(rows)])
    ends = np.append(begins[1:], len(rows))[:len(begins)] - 1
    return {"row": rows[begins], "low": low[begins], "high": (reach - shift)[ends]}


def _repeats_of(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    """The repeated spans among contexts ``(row, low, text)``."""
    sizes = np.array([len(r[2]) for r in rows])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(r[2] for r in rows), np.uint8)
    order, common = suffix_array(text, np.repeat(ends, sizes))
    before = np.concatenate(([-1], text[:-1].astype(np.int64)))
    before[ends - sizes] = -1 - np.arange(len(rows))
    found = sorted(maximal_repeats(order, common, before))
    reach = np.zeros(len(text), np.int64)
    for length, first, last in found:  # the longest one that starts at a place comes last
        reach[order[first:last]] = length
    at = np.flatnonzero(reach)
    owner = np.searchsorted(ends, at, side="right")
    shift = np.array([r[1] for r in rows]) - (ends - sizes)
    low = at + shift[owner]
    return pa.RecordBatch.from_pydict(joined_spans(
        np.array([r[0] for r in rows])[owner], low, low + reach[at]))


def _array_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by key; whole keys are gathered into arrays of some size."""
    rows, size, last = [], 0, None
    for batch in batches:
        for key, row, low, text in zip(*(batch.column(c).to_pylist() for c in (
                "key", "row", "low", "text"))):
            if key != last and size >= ARRAY_BYTES:
                yield _repeats_of(rows)
                rows, size = [], 0
            rows.append((row, low, text))
            size, last = size + len(text), key
    if rows:
        yield _repeats_of(rows)


def _string_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of all strings of each context, gathered by the part they are dealt to."""
    for batch in slices(batches, most=1 << 18):
        parts = np.uint64(batch.column("parts")[0].as_py())
        out = []
        for row, low, text in zip(*(batch.column(c).to_pylist() for c in ("row", "low", "text"))):
            at = np.arange(len(text) - LENGTH + 1)
            out.append((string_hashes(_prefix_sums(np.frombuffer(text, np.uint8)), at,
                                      at + LENGTH), np.full(len(at), row), at + low))
        hashes, rows, starts = (np.concatenate(c) for c in zip(*out))
        part = (hashes % parts).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(int(parts) + 1))
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[k]:cuts[k + 1]]
            packed = np.stack([hashes[own].view(np.int64), rows[own], starts[own]])
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([packed.tobytes()])],
                                             names=["part", "strings"])


def _meeting_strings(part: pa.Table) -> pa.Table:
    hashes, rows, starts = np.concatenate([np.frombuffer(s, np.int64).reshape(
        3, -1) for s in part.column("strings").to_pylist()], axis=1)
    _, back, count = np.unique(hashes, return_inverse=True, return_counts=True)
    again = count[back] > 1
    return pa.table(joined_spans(rows[again], starts[again], starts[again] + LENGTH))


def _context_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the wanted contexts of each document."""
    for batch in slices(batches):
        out = []
        for row, text, wanted in zip(batch.column("row").to_pylist(), batch.column(
                "text").cast(pa.binary()).to_pylist(), batch.column("wanted").to_pylist()):
            out += [(w["key"], w["many"], row, w["low"], text[w["low"]:w["high"] - 1 + LENGTH])
                    for w in wanted]
        for low in range(0, len(out), 4096):
            columns = zip(*out[low:low + 4096])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                             names=["key", "many", "row", "low", "text"])


def _with_company(contexts: DataFrame) -> DataFrame:
    """The contexts that share a frame with another one of their anchor."""
    frames = contexts.select("key", "context", F.posexplode("frames").alias("frame", "hash")).filter(
        "hash <> 0")
    shared = frames.groupBy("key", "frame", "hash").agg(F.count("*").alias("n")).filter("n > 1")
    met = frames.join(shared, ["key", "frame", "hash"], "left_semi")
    return contexts.join(met, ["key", "context"], "left_semi")


def repeated_spans(rows: DataFrame) -> DataFrame:
    """``row``, ``low`` and ``high`` of repeated byte spans; those of a row may overlap.

    ``rows`` has a unique ``row`` and a ``text``. Together the spans cover every byte of each
    ``LENGTH``-byte string that also starts elsewhere.
    """
    found = stage_table(rows.mapInArrow(_anchor_batches, ANCHOR_SCHEMA), "anchors")
    contexts = found.groupBy("key", "context").agg(F.count("*").alias("copies"))
    keys = contexts.groupBy("key").agg(F.sum("copies").alias("n"), F.count("*").alias("contexts"))
    repeated = stage_table(contexts.join(keys.filter("n > 1"), "key"), "repeated")
    known = stage_table(found.join(repeated, ["key", "context"]), "known")
    whole = known.filter("copies > 1").select("row", "low", (F.col("high") - 1 + LENGTH).alias(
        "high"))
    # one occurrence stands for all equal contexts
    wanted = stage_table(known.filter("contexts > 1").groupBy("key", "context").agg(
        F.min(F.struct("row", "low", "high")).alias("one"), F.first("contexts").alias("contexts"),
        F.first(F.array(*FRAME_COLUMNS)).alias("frames")), "single")
    wanted = _with_company(wanted).select("one.row", F.struct(
        "key", (F.col("contexts") > MANY_CONTEXTS).alias("many"), "one.low", "one.high"
    ).alias("wanted")).groupBy("row").agg(F.collect_list("wanted").alias("wanted"))
    texts = stage_table(rows.join(wanted, "row").mapInArrow(
        _context_batches, "key long, many boolean, row long, low long, text binary"), "contexts")
    arrays = texts.filter("not many").select("key", "row", "low", "text").repartition(
        "key").sortWithinPartitions("key").mapInArrow(_array_batches, SPAN_SCHEMA)
    many = texts.filter("many")
    parts = 1 + many.count() // MANY_CONTEXTS
    met = many.select("row", "low", "text", F.lit(parts).alias("parts")).mapInArrow(
        _string_batches, "part long, strings binary").groupBy("part").applyInArrow(
            _meeting_strings, SPAN_SCHEMA)
    return whole.union(arrays).union(met)


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        out = []
        for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column(
                "text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
            joined: list[list[int]] = []
            for span in sorted((s["low"], s["high"]) for s in spans or ()):
                if joined and span[0] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], span[1])
                else:
                    joined.append(list(span))
            edges = [0, *(e for span in joined for e in span), len(text)]
            rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((doc_id, len(text), rest, [{"low": a, "high": b} for a, b in joined]))
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct(
            [("low", pa.int64()), ("high", pa.int64())])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
            names=["doc_id", "n_bytes", "kept", "spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (the bytes left) and ``spans`` (those removed) of each row.

    Every byte covered by a ``LENGTH``-byte string that also starts elsewhere in the corpus, the
    same document included, is removed. A null text is empty. ``docs`` must be read from a table.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast(
        "long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(rows.select("row", "text")).groupBy("row").agg(
        F.collect_set(F.struct("low", "high")).alias("spans"))
    return rows.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut_batches, "doc_id long, n_bytes long, kept binary, "
                      "spans array<struct<low: long, high: long>>")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document, as a digest, and how much was removed."""
    return remove_repeats(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
