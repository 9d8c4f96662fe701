"""Lines that follow a template which recurs across documents, found and dropped.

Lines are parsed as in a log-template tree of fixed depth (He et al., 2017): the first level
is the number of tokens, the next ``DEPTH`` levels are the leading tokens, and tokens with a
digit count as a variable field. The other tokens of a line are cut into four equal runs, and
lines of a leaf follow one template if two of these runs agree or more; lines with fewer than four
other tokens must agree in all of them. A template recurs when at least ``LEAST_TEXTS`` different
texts have it, so copies of a document don't make its own lines recur.

A line of ``LONG_WORDS`` tokens or more recurs from two texts on, if they have the
whole line in common, fields included, and aren't all near copies: near copies share their long
lines without those being boilerplate. Texts are compared by the ``SKETCH`` least hashes of their
word pairs. Only DataFrame functions are used, and only hashes are shuffled to find the templates.
Texts are known by two hashes, never by their place in the input.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.words import unused_name
from panelflow.session import stage_table
from panelflow.tables import read_table

DEPTH = 4
RUNS = 4
LEAST_TEXTS = 10
LONG_WORDS = 50
SKETCH = 64
NEAR_COPY = 0.5
FIELD = "<*>"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def leaf(line: Column) -> Column:
    """``leaf``, where a line falls in the template tree, ``runs``, the hashes of the runs of its
    other tokens, or one hash of them all if they are too few, and ``whole``, the hash of a long line
    as it stands; null for a blank line."""
    def parsed(tokens: Column) -> Column:
        rest = F.greatest(F.size(tokens) - DEPTH, F.lit(0))
        cuts = [F.floor(rest * k / RUNS).cast("int") for k in range(RUNS + 1)]
        runs = [F.hash(F.slice(tokens, low + DEPTH + 1, high - low))
                for low, high in zip(cuts, cuts[1:])]
        return F.when(F.size(tokens) > 0, F.struct(
            F.xxhash64(F.size(tokens), F.slice(tokens, 1, DEPTH)).alias("leaf"),
            F.when(rest >= RUNS, F.array(*runs)).otherwise(F.array(F.hash(F.slice(
                tokens, DEPTH + 1, RUNS)))).alias("runs"),
            F.when(F.size(tokens) >= LONG_WORDS, F.xxhash64(line)).alias("whole")))

    tokens = F.transform(F.array_remove(F.split(line, r"[\x20\x09-\x0D]+"), ""), lambda t: F.when(
        t.rlike("[0-9]"), FIELD).otherwise(t))
    return F.get(F.transform(F.array(tokens), parsed), F.lit(0))


def _recurring(lines: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that at least ``LEAST_TEXTS`` different texts have."""
    return lines.select(key, "content").distinct().groupBy(key).agg(
        F.count("*").alias("texts")).filter(F.col("texts") >= LEAST_TEXTS).select(key)


def _text_keys(text: Column) -> dict[str, Column]:
    """Two independent hashes by which equal texts are known."""
    return {"content": F.xxhash64(text), "check": F.hash(text)}


def sketch(text: Column) -> Column:
    """The least distinct hashes of a text's pairs of neighbouring words."""
    def pairs(words: Column) -> Column:
        return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))

    hashes = F.get(F.transform(F.array(F.split(text, r"[\x20\x09-\x0D]+")), pairs), F.lit(0))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH)


def similarity(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two texts' word pairs, estimated from their sketches."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(least, a), b)) / F.size(least)


def _long_recurring(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """``whole`` of the long lines that fewer than ``LEAST_TEXTS`` texts share, not all of which
    are near copies. More texts than that make a template in any case."""
    held = lines.filter("whole is not null").select("whole", "content").distinct()
    shared = held.groupBy("whole").agg(F.count("*").alias("texts")).filter(
        F.col("texts").between(2, LEAST_TEXTS - 1)).select("whole")
    sketches = docs.select(F.xxhash64("text").alias("content"), sketch(F.col("text")).alias(
        "sketch")).dropDuplicates(["content"])
    texts = stage_table(held.join(shared, "whole"), "shared_long_lines").join(sketches, "content")
    return texts.groupBy("whole").agg(F.collect_list("sketch").alias("sketches")).filter(F.exists(
        "sketches", lambda other: similarity(F.get("sketches", F.lit(0)), other) < NEAR_COPY)
    ).select("whole")


def template_lines(docs: DataFrame) -> DataFrame:
    """``content`` and ``check``, the hashes of a text, and ``dropped``, the numbers from 0 of its
    lines that follow a recurring template. Texts without such lines are left out."""
    text = ["content", "check"]
    lines = docs.select(*(c.alias(n) for n, c in _text_keys(F.col("text")).items()), F.posexplode(
        F.transform(lines_of(F.col("text")), leaf)).alias("line", "parsed")).filter(
            "parsed is not null").select(*text, "line", "parsed.*")
    lines = stage_table(lines, "lines")
    long = lines.filter("whole is not null").join(
        _long_recurring(lines, docs), "whole").select(*text, "line")
    lines = stage_table(lines.drop("whole").join(_recurring(lines, "leaf"), "leaf"), "crowded")
    pairs = F.array(*(
        F.xxhash64("leaf", F.lit(a), F.lit(b), F.get("runs", F.lit(a)), F.get("runs", F.lit(b)))
        for a, b in combinations(range(RUNS), 2)))
    lines = lines.select(*text, "line", F.explode(F.when(
        F.size("runs") == RUNS, pairs).otherwise(F.array(F.xxhash64("leaf", "runs")))).alias(
            "template"))
    return lines.join(_recurring(lines, "template"), "template").select(*text, "line").union(
        long).groupBy(*text).agg(F.collect_set("line").alias("dropped"))


def drop_template_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` freed of recurring lines, and ``n_lines`` and ``n_dropped``.

    All rows stay, also those that lose every line; their text is then empty. Blank lines stay.
    Columns that have one of the two names are replaced.
    """
    gone = unused_name(docs, "dropped")
    keys = {name: unused_name(docs, name) for name in _text_keys(F.col("text"))}
    found = template_lines(docs).withColumnsRenamed({**keys, "dropped": gone})
    joined = docs.drop("n_lines", "n_dropped").withColumns({
        keys[name]: value for name, value in _text_keys(F.col("text")).items()}).join(
            found, list(keys.values()), "left")

    def rest(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
        return F.array_join(F.transform(numbers, lambda k: F.get(lines, k)), "\n")

    text = F.when(F.col(gone).isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.get(F.transform(F.array(lines_of(F.col("text"))), rest), F.lit(0)))
    return joined.withColumns({
        "n_lines": F.size(lines_of(F.col("text"))), "text": text,
        "n_dropped": F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone))}).drop(*keys.values(), gone)


def documents_without_templates(spark: SparkSession, base: str) -> DataFrame:
    """All documents without their template lines."""
    return drop_template_lines(read_table(spark, base, "documents").select(
        "doc_id", "text"))
