"""Hashes of words and word runs over Arrow text columns, computed in numpy.

Words are runs of bytes other than the ASCII white space ``\\x20`` and ``\\x09``-``\\x0d``, with
A-Z lower-cased and all other characters left alone. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 18
SLICE_BYTES = 1 << 22
SHINGLE_WORDS = 5

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 2**64))
_WORD_FACTOR = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with null texts as empty ones."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in runs of about ``most`` bytes of ``column``; a longer text goes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < batch.num_rows:
            done = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(low, high - low)
            low = high


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and each text's start, with the end last."""
    texts = pc.fill_null(texts, "" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and its inverse modulo 2**64 for every ``i`` below ``length``."""
    if not _powers or len(_powers["up"]) < length:
        size = max(length, PIECE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _UNBASE)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[name] = np.cumprod(row, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every word a 64-bit hash, its first byte and the byte after its last one, and each
    text's first word, with the number of words last. Bytes count as in ``text_bytes``."""
    data, bounds = text_bytes(texts)
    hashes, begins, ends, low = [], [], [], 0
    while low < len(data):
        high = min(low + PIECE_BYTES, len(data))
        while high < len(data):  # cut where no word is cut
            gaps = np.flatnonzero(SPACE[data[low:high]])
            if len(gaps):
                high = low + int(gaps[-1]) + 1
                break
            high = min(high + PIECE_BYTES, len(data))
        piece = data[low:high]
        edge = np.zeros(len(piece) + 1, bool)
        edge[bounds[(bounds >= low) & (bounds <= high)] - low] = True
        edge[0] = edge[-1] = True
        space = SPACE[piece]
        first, last = edge[:-1].copy(), edge[1:].copy()
        first[1:] |= space[:-1]
        last[:-1] |= space[1:]
        begin, end = np.flatnonzero(first & ~space), np.flatnonzero(last & ~space) + 1
        up, down = powers(len(piece))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[piece] * up[:len(piece)], out=total[1:])
        hashes.append(mixed((total[end] - total[begin]) * down[begin]))
        begins.append(begin + low)
        ends.append(end + low)
        low = high
    if not hashes:
        return (np.zeros(0, np.uint64), *(np.zeros(n, np.int64) for n in (0, 0, len(bounds))))
    begins = np.concatenate(begins)
    return (np.concatenate(hashes), begins, np.concatenate(ends),
            np.searchsorted(begins, bounds))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and each text's first word, of ``word_spans``."""
    hashes, _, _, first = word_spans(texts)
    return hashes, first


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of five words.

    A text of one to four words has one run, the whole text; one without words has none.
    """
    words, first = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k, factor in enumerate(_WORD_FACTOR):
        runs += words[k:k + len(runs)] * factor
    runs = mixed(runs)
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= SHINGLE_WORDS:
            own = np.sort(runs[low:high - SHINGLE_WORDS + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif high > low:
            short = (words[low:high] * _WORD_FACTOR[:high - low]).sum(dtype=np.uint64)
            yield mixed(np.array([short + np.uint64(high - low)]))
        else:
            yield words[:0]
