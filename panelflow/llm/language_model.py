"""A log-bilinear language model over word classes, and word probabilities within classes.

The probability of a word is that of its class, given the classes of the two words before it,
times that of the word in its class. The most frequent words and the end of a text are classes
of their own; the others are classed by their last two bytes. The class model is log-bilinear
(Mnih and Hinton, 2007) and trained by noise-contrastive estimation (Mnih and Teh, 2012): each
task trains on all its documents and the tasks' parameters are averaged. Matrix products over
all pairs of context classes then give the exact normalisers, so probabilities sum to one.

Word counts cover all training documents. Those of frequent words fit a table of fixed size;
the others are counted in parts, to which every document sends its words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.words import LOWER, slices, text_bytes, text_rows, word_spans
from panelflow.session import stage_table
from panelflow.tables import read_table

FREQUENT = 1 << 14
OWN_CLASSES, SUFFIX_CLASSES = 767, 256
CLASSES = 1 + OWN_CLASSES + SUFFIX_CLASSES  # the first is the end of a text
SIZE = 24
ROUNDS, BATCH, NOISE, RATE = 2, 4096, 64, 0.1
PART_TOKENS = 4_000_000
TABLE_BITS = 20


class Vocabulary:
    """Frequent words by rank, found through a table of one slot for each hash ending."""

    def __init__(self, hashes: np.ndarray) -> None:
        slot = (hashes & np.uint64(2**TABLE_BITS - 1)).astype(np.int64)
        hashes = hashes[np.sort(np.unique(slot, return_index=True)[1])][:FREQUENT]
        self.hashes = np.append(hashes, np.uint64(0))
        self.table = np.full(2**TABLE_BITS, len(hashes), np.int32)
        self.table[(hashes & np.uint64(2**TABLE_BITS - 1)).astype(np.int64)] = np.arange(
            len(hashes))

    def ranks(self, words: np.ndarray) -> np.ndarray:
        """Each word's rank, or -1 if it isn't frequent."""
        found = self.table[(words & np.uint64(2**TABLE_BITS - 1)).astype(np.int64)]
        return np.where((self.hashes[found] == words) & (found < len(self.hashes) - 1), found, -1)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Hashes, ranks and classes of all words, and each text's first word."""
        words, _, end, first = word_spans(texts)
        data = text_bytes(texts)[0]
        ranks = self.ranks(words)
        last = LOWER[data[end - 1]].astype(np.int64)
        suffix = (last * 31 + LOWER[data[np.maximum(end - 2, 0)]]) % SUFFIX_CLASSES
        classes = np.where((ranks >= 0) & (ranks < OWN_CLASSES), ranks + 1,
                           suffix + OWN_CLASSES + 1)
        return words, ranks, classes, first


def contexts(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every token's class with the classes one and two before it, ends of texts included, and
    each text's first token."""
    tokens = np.insert(classes, first[1:], 0)
    starts = first + np.arange(len(first))
    one = np.concatenate(([0], tokens[:-1]))
    two = np.concatenate(([0], one[:-1]))
    two[starts[:-1]] = 0
    return tokens, one, two, starts


class LogBilinear:
    """Class vectors for both context places and for the predicted class, with its bias last."""

    def __init__(self, shares: np.ndarray) -> None:
        self.noise = shares
        self.tables = np.random.default_rng(5).normal(0, 0.1, (3, CLASSES, SIZE + 1))
        self.tables[:2, :, -1] = 1 / 2  # both context vectors together give the bias a factor 1
        self.tables[2, :, -1] = np.log(shares)
        self.tables = self.tables.astype(np.float32)
        self.squares = np.full(self.tables.shape, 1e-2, np.float32)

    def train(self, tokens: np.ndarray, one: np.ndarray, two: np.ndarray,
              random: np.random.Generator) -> None:
        """One step of noise-contrastive estimation for each batch of tokens."""
        level = np.log(NOISE * self.noise).astype(np.float32)
        for low in range(0, len(tokens), BATCH):
            w, a, b = (x[low:low + BATCH] for x in (tokens, one, two))
            noise = random.choice(CLASSES, NOISE, p=self.noise)
            hidden = self.tables[0, a] + self.tables[1, b]
            true, false = self.tables[2, w], self.tables[2, noise]
            up = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, true) - level[w]))
            down = 1 / (1 + np.exp(level[noise] - hidden @ false.T))
            pull = up[:, None] * true - down @ false
            pull[:, -1] = 0
            for table, at, slope in ((0, a, pull), (1, b, pull), (2, w, up[:, None] * hidden),
                                     (2, noise, -down.T @ hidden)):
                self._step(table, at, slope)

    def _step(self, table: int, at: np.ndarray, slope: np.ndarray) -> None:
        order = np.argsort(at.astype(np.int16), kind="stable")
        classes, begins = np.unique(at[order], return_index=True)
        total = np.add.reduceat(slope[order], begins, axis=0)
        self.squares[table, classes] += total**2
        self.tables[table, classes] += RATE * total / np.sqrt(self.squares[table, classes])

    def normalisers(self) -> np.ndarray:
        """The logarithm of the sum over all classes, for each pair of context classes."""
        out = np.empty((CLASSES, CLASSES), np.float32)
        one, two, predicted = self.tables.astype(np.float32)
        for k in range(CLASSES):
            scores = (one[k] + two) @ predicted.T
            top = scores.max(axis=1, keepdims=True)
            out[k] = np.log(np.exp(scores - top).sum(axis=1)) + top[:, 0]
        return out


def in_training(doc_id: Column) -> Column:
    """Whether a document is learnt from; a fifth, chosen by a checksum, is held out."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) != 1,
                      F.lit(True))


def frequent_words(rows: DataFrame) -> Vocabulary:
    """The words most frequent in the tasks' own lists of frequent words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in slices(batches):
            words, back = np.unique(np.concatenate((known, word_spans(batch.column("text"))[0])),
                                    return_inverse=True)
            total = np.bincount(back, np.concatenate((counts, np.ones(len(back) - len(known)))),
                                len(words)).astype(np.int64)
            top = np.argsort(-total, kind="stable")[:2 * FREQUENT]
            known, counts = words[top], total[top]
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(counts)],
                                         names=["word", "n"])

    top = rows.filter("train").select("text").mapInArrow(count, "word long, n long").groupBy(
        "word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(
            FREQUENT + FREQUENT // 8).collect()
    return Vocabulary(np.array([r.word for r in top], np.int64).view(np.uint64))


def count_frequent(rows: DataFrame, vocabulary: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Training counts of each frequent word and then of each class, and the words' classes."""
    size = FREQUENT + CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, kind = np.zeros((2, size), np.int64)
        for batch in slices(batches):
            _, ranks, classes, _ = vocabulary.value.read(batch.column("text"))
            total += np.bincount(ranks[ranks >= 0], minlength=size)
            total += np.bincount(classes + FREQUENT, minlength=size)
            total[FREQUENT] += batch.num_rows
            kind[ranks[ranks >= 0]] = classes[ranks >= 0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size)), pa.array(total), pa.array(kind)], names=["at", "n", "kind"])

    out = np.zeros((2, size), np.int64)
    for at, n, kind in rows.filter("train").select("text").mapInArrow(
            count, "at long, n long, kind long").groupBy("at").agg(
                F.sum("n"), F.max("kind")).collect():
        out[:, at] = n, kind
    return out[0], out[1, :FREQUENT]


def train_model(rows: DataFrame, vocabulary: Broadcast, class_counts: np.ndarray) -> LogBilinear:
    """Train on every training document; after each round the tasks' parameters are averaged."""
    model = LogBilinear((class_counts + 1) / (class_counts + 1).sum())
    columns = range(SIZE + 1)
    for turn in range(ROUNDS):
        shared = rows.sparkSession.sparkContext.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = shared.value, 0
            own.tables, own.squares = own.tables.copy(), own.squares.copy()
            random = np.random.default_rng(turn)
            for batch in slices(batches):
                _, _, classes, first = vocabulary.value.read(batch.column("text"))
                tokens, one, two, _ = contexts(classes, first)
                own.train(tokens, one, two, random)
                seen += len(tokens)
            if seen:
                flat = own.tables.reshape(-1, SIZE + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat))), pa.array(np.full(len(flat), float(seen))),
                     pa.array(list(flat.astype(np.float64)))], names=["at", "seen", "vector"])

        means = [F.sum(F.col("vector")[k] * F.col("seen")) / F.sum("seen") for k in columns]
        for at, *vector in rows.filter("train").select("text").mapInArrow(
                train, "at long, seen double, vector array<double>").groupBy("at").agg(
                    *means).collect():
            model.tables[at // CLASSES, at % CLASSES] = vector
    return model


def rare_words(rows: DataFrame, vocabulary: Broadcast, parts: int) -> DataFrame:
    """Counts of all words that aren't frequent, brought back to the documents.

    Rows with a ``row`` hold ``logs`` (the sum over its rare words of log10(count + 0.5)) and
    ``known`` (how many were in training). The others hold, for a class -1 - ``row``, the number
    of different training words in ``known``.
    """
    reply = {"ids": np.int64, "logs": np.float64, "known": np.uint32}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 24):
            words, ranks, classes, first = vocabulary.value.read(batch.column("text"))
            rare = ranks < 0
            doc = np.repeat(np.arange(batch.num_rows), np.diff(first))[rare]
            unique, at, back = np.unique(words[rare], return_index=True, return_inverse=True)
            pairs, counts = np.unique(back * batch.num_rows + doc, return_counts=True)
            owner, doc = np.divmod(pairs, max(1, batch.num_rows))
            train = batch.column("train").to_numpy(zero_copy_only=False)
            learnt = np.bincount(owner, counts * train[doc], len(unique)).astype(np.uint32)
            kind = (classes[rare][at] - OWN_CLASSES - 1).astype(np.uint8)
            many = np.bincount(owner, minlength=len(unique)).astype(np.uint32)
            part = (unique % np.uint64(parts)).astype(np.int64)
            # The rows of a slice are numbered in sequence, so its first number tells them all.
            ids = batch.column("row").to_numpy()
            if len(ids) and ids[-1] - ids[0] != len(ids) - 1:
                raise ValueError("rows must be read from a table, not filtered or moved")
            for k in np.unique(part).tolist():
                mine = part == k
                own = mine[owner]
                yield pa.RecordBatch.from_arrays([pa.array([k]), *(pa.array([x.tobytes()]) for x in (
                    unique[mine], learnt[mine], kind[mine], many[mine], ids[:1],
                    doc[own].astype(np.uint32), counts[own].astype(np.uint32)))],
                    names=["part", *(f"c{i}" for i in range(7))])

    def meet(part: pa.Table) -> pa.Table:
        kinds = (np.uint64, np.uint32, np.uint8, np.uint32, np.int64, np.uint32, np.uint32)
        sent = [[np.frombuffer(x, kind) for x in part.column(f"c{i}").to_pylist()]
                for i, kind in enumerate(kinds)]
        words, learnt, classes = (np.concatenate(sent[i]) for i in range(3))
        unique, at, back = np.unique(words, return_index=True, return_inverse=True)
        count = np.bincount(back, learnt, len(unique))
        distinct = np.bincount(classes[at], count > 0, SUFFIX_CLASSES)
        replies, low = [(-1 - part.column("part")[0].as_py(), -1 - np.arange(SUFFIX_CLASSES),
                         np.zeros(SUFFIX_CLASSES), distinct)], 0
        for _, _, _, many, ids, doc, times in zip(*sent):
            c = np.repeat(count[back[low:low + len(many)]], many)
            low += len(many)
            own = np.unique(doc)
            replies.append((ids[0], ids[0] + own, *(np.bincount(doc, times * x)[own]
                                                    for x in (np.log10(c + 0.5), c > 0))))
        return pa.table({"home": [r[0] for r in replies]} | {
            name: [r[k].astype(kind).tobytes() for r in replies]
            for k, (name, kind) in enumerate(reply.items(), 1)})

    def gather(home: pa.Table) -> pa.Table:
        ids, logs, known = (np.concatenate([np.frombuffer(x, kind) for x in home.column(
            name).to_pylist()]) for name, kind in reply.items())
        unique, back = np.unique(ids, return_inverse=True)
        return pa.table({"row": unique, "logs": np.bincount(back, logs, len(unique)),
                         "known": np.bincount(back, known, len(unique)).astype(np.int64)})

    packed = rows.select("row", "train", "text").mapInArrow(
        send, "part long, " + ", ".join(f"c{i} binary" for i in range(7)))
    replies = packed.groupBy("part").applyInArrow(
        meet, "home long, ids binary, logs binary, known binary")
    return replies.groupBy("home").applyInArrow(
        gather, "row long, logs double, known long").groupBy("row").agg(F.sum("logs").alias("logs"), F.sum("known").alias("known"))


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every text, its end included, by the model and by word counts.

    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``. A null text is empty and has one token. Rows
    without a ``doc_id`` are learnt from. ``docs`` must be read from a table.
    """
    context = docs.sparkSession.sparkContext
    rows = text_rows(docs).withColumns({
        "row": F.monotonically_increasing_id(), "train": in_training(F.col("doc_id"))})
    vocabulary = context.broadcast(frequent_words(rows))
    counts, kinds = count_frequent(rows, vocabulary)
    frequent, classes = counts[:FREQUENT], counts[FREQUENT:]
    total = int(classes.sum())
    model = train_model(rows, vocabulary, classes)
    rare = stage_table(rare_words(rows, vocabulary, 1 + total // PART_TOKENS), "rare_words")

    # different words by suffix class: the frequent ones without a class of their own, the rare
    distinct = np.bincount(kinds[kinds > OWN_CLASSES] - OWN_CLASSES - 1,
                           minlength=SUFFIX_CLASSES)
    for row, known in rare.filter("row < 0").select("row", "known").collect():
        distinct[-1 - row] += known
    n_words = int(distinct.sum() + (classes[:OWN_CLASSES + 1] > 0).sum())
    within = np.log10(classes[OWN_CLASSES + 1:] + 0.5 * (distinct + 1))
    shared = context.broadcast((model.tables, model.normalisers(), within, np.log10(
        frequent + 0.5), frequent > 0))
    base = np.log10(total + 0.5 * (n_words + 1))
    end = np.log10(classes[0] + 0.5)
    end_known = int(classes[0] > 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, normaliser, within, logs, seen = shared.value
        for batch in slices(batches):
            _, ranks, classes, first = vocabulary.value.read(batch.column("text"))
            tokens, one, two, starts = contexts(classes, first)
            level = np.empty(len(tokens))
            for low in range(0, len(tokens), 1 << 16):
                w, a, b = (x[low:low + (1 << 16)] for x in (tokens, one, two))
                level[low:low + len(w)] = np.einsum(
                    "ij,ij->i", tables[0, a] + tables[1, b], tables[2, w]) - normaliser[a, b]
            common = ranks >= 0
            own = np.where(common, logs[ranks], 0.0)
            grouped = classes > OWN_CLASSES
            inner = np.where(grouped, own - within[np.where(
                grouped, classes - OWN_CLASSES - 1, 0)], 0.0)
            sums = lambda x, at: np.diff(np.concatenate(([0.0], np.cumsum(x)))[at])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("train"),
                 pa.array(np.diff(starts)), pa.array(sums(common & seen[ranks], first).astype(
                     np.int64)), pa.array(sums(own, first)),
                 pa.array(sums(level / np.log(10), starts) + sums(inner, first))],
                names=["row", "doc_id", "train", "n_tokens", "common", "own", "model"])

    scored = rows.mapInArrow(score, "row long, doc_id long, train boolean, n_tokens long, "
                                    "common long, own double, model double")
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens",
        (F.col("common") + F.coalesce("known", F.lit(0)) + end_known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("own") + logs + float(end) - F.col("n_tokens") * float(base)).alias("base_score"),
        (F.col("model") + logs).alias("score"))


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's score under a model trained on four fifths of them."""
    return score_documents(read_table(spark, base, "documents"))
