"""Harmonic packing of tokenised documents into fixed-length training sequences.

A document is cut into pieces whose lengths are reciprocals of the capacity (the whole, a half,
a third, ...), and a short rest. Pieces of class ``j`` go ``j`` to a sequence, whatever the
other classes hold, so every task packs its own documents without looking at any other
(Lee and Lee, 1985). Short rests fill sequences one after the other and are cut at their ends.
What a task has left over at its end forms sequences of lengths that are powers of two, which
need no padding.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.words import slices, text_rows
from panelflow.tables import read_table

CAPACITY = 2048
CLASSES = 16
END_OF_DOCUMENT = 1
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                "offset long, ids binary")


def byte_level_encoding(path: str):
    """An encoder with the vocabulary and the added tokens of a byte-level BPE tokenizer file."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in told["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


class HarmonicPacker:
    """Packs the documents of one task; ``add`` and ``finish`` return completed sequences.

    A piece is ``(doc_id, start, ids, doc_tokens)``; a sequence is a list of pieces.
    """

    def __init__(self, capacity: int = CAPACITY, classes: int = CLASSES) -> None:
        self.capacity, self.classes = capacity, classes
        self.open: dict[int, list] = defaultdict(list)
        self.rest: list = []
        self.rest_size = 0

    def add(self, doc_id: int, ids: np.ndarray) -> list[list]:
        done, start, total = [], 0, len(ids)
        while total - start > self.capacity // self.classes:
            share = -(-self.capacity // min(self.capacity, total - start))
            size = self.capacity // share
            self.open[share].append((doc_id, start, ids[start:start + size], total))
            if len(self.open[share]) == share:
                done.append(self.open.pop(share))
            start += size
        if start < total:
            done += self._fill((doc_id, start, ids[start:], total), self.capacity)
        return done

    def _fill(self, piece: tuple, size: int) -> list[list]:
        """Put a piece behind the rests, cut wherever they reach ``size``."""
        done, (doc_id, start, ids, total) = [], piece
        while len(ids):
            cut = ids[:size - self.rest_size]
            self.rest.append((doc_id, start, cut, total))
            self.rest_size += len(cut)
            start, ids = start + len(cut), ids[len(cut):]
            if self.rest_size == size:
                done.append(self.rest)
                self.rest, self.rest_size = [], 0
        return done

    def finish(self) -> list[list]:
        done = []
        for share in sorted(self.open):
            for piece in self.open[share]:
                done += self._fill(piece, self.capacity)
        left, size = self.rest, self.rest_size
        self.open.clear()
        self.rest, self.rest_size = [], 0
        for piece in left:
            while len(piece[2]):
                power = 1 << (size.bit_length() - 1)
                room = power - self.rest_size
                done += self._fill((*piece[:2], piece[2][:room], piece[3]), power)
                piece = (piece[0], piece[1] + room, piece[2][room:], piece[3])
                if not self.rest_size:
                    size -= power
        return done


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of each document, with its token ids and its place.

    ``ids`` holds little-endian unsigned 32-bit ids. Every document ends with
    ``END_OF_DOCUMENT``, so an empty or null text has one token. Rows that repeat a ``doc_id``
    are packed each on its own. Memory holds one batch of documents and less than a sequence
    for each class.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = byte_level_encoding(tokenizer), HarmonicPacker(capacity)
        number = TaskContext.get().partitionId() << 40

        def rows(sequences: list[list]) -> pa.RecordBatch:
            nonlocal number
            out = []
            for pieces in sequences:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    out.append((doc_id, start, len(ids), total, number, offset, ids.tobytes()))
                    offset += len(ids)
                number += 1
            columns = list(zip(*out)) or [[]] * 7
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in slices(batches):
            done = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("text").to_pylist()):
                ids = encoding.encode(text, allowed_special="all")
                ids.append(END_OF_DOCUMENT)
                done += packer.add(doc_id, np.array(ids, "<u4"))
            yield rows(done)
        yield rows(packer.finish())

    return text_rows(docs).mapInArrow(run, PIECE_SCHEMA)


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The places of all pieces, with a checksum in place of the ids."""
    return pack(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences with the tokenizer in ``$TOKENIZER_DIR``."""
    return packed_pieces(read_table(spark, base, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
