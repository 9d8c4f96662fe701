"""Benchmark items that leaked into documents, found with DataFrame functions alone.

A leak is a window of a document, as many words long as the item, whose five-word runs have a
weighted Jaccard similarity (each run weighted by its occurrences) of 0.75 or more with the
item's runs. The search has three steps.

1. Windows are placed wherever document and item share a run. At that similarity some run of
   at least three neighbouring positions is shared, so every third position is enough.
2. Each window gets a 64-bit SimHash. Two fingerprints that differ in at most ``RADIUS`` bits
   differ in at most ``RADIUS // BLOCKS`` bits in one of ``BLOCKS`` equal blocks, so a join on
   blocks, with the item's blocks varied by that much, finds every pair within the radius.
3. The weighted similarity of the pairs found is computed exactly.

An item of fewer than seven words has at most two runs, so only its very words reach that similarity:
such items are looked up whole, at every word of every document. Items without words never match.
Words are separated by ASCII white space and compared without regard to case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.words import unused_name
from panelflow.session import stage_table
from panelflow.tables import read_table

RUN_WORDS = 5
LEAST_WORDS = 7
STRIDE = 3
SIMILARITY = 0.75
RADIUS, BLOCKS, BLOCK_BITS = 23, 8, 8
COUNTERS, COUNTER_BITS = 32, 32


def words_of(text: Column) -> Column:
    """The lower-cased words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"),
                          "")


def run_hashes(words: Column, step: int) -> Column:
    """Hashes of the five-word runs that start at every ``step``-th word, in order.

    The outer ``transform`` binds ``words`` to a variable, so that they are split once for a
    text and not once for each run.
    """
    def runs(own: Column) -> Column:
        last = F.size(own) - RUN_WORDS
        starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(
            *(F.get(own, i + k) for k in range(RUN_WORDS))))

    return F.get(F.transform(F.array(words), runs), F.lit(0))


def short_leaks(rows: DataFrame, items: DataFrame) -> DataFrame:
    """``row, doc_id, item, start`` of every document row that holds the words of a short item.

    ``items`` has at most ``LEAST_WORDS - 1`` different lengths, and documents are cut only into runs
    of these. Without short items they aren't read.
    """
    wanted = items.select("item", "words", F.size("words").alias("n")).filter(
        F.col("n").between(1, LEAST_WORDS - 1))
    sizes = sorted(n for n, in wanted.select("n").distinct().collect())
    if not sizes:
        return rows.sparkSession.createDataFrame([], "row long, doc_id long, item long, start int")

    def runs(words: Column, n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.struct(
            i.alias("start"), F.xxhash64(F.slice(words, i + 1, n)).alias("run")))

    def cut(words: Column) -> Column:
        return F.concat(*(runs(words, n) for n in sizes))

    found = rows.select("row", "doc_id", F.inline(F.get(F.transform(F.array(words_of(
        F.col("text"))), cut), F.lit(0))))
    return found.join(wanted.select("item", F.xxhash64("words").alias("run")), "run").groupBy(
        "row", "doc_id", "item").agg(F.min("start").alias("start"))


def simhashes(runs: DataFrame, keys: list[str]) -> DataFrame:
    """The SimHash of each group's ``run`` values, repeated ones counting each time.

    Each of the sums counts two of the 64 bits, in its lower and its upper half.
    """
    mask = F.lit(1 + (1 << COUNTER_BITS))
    sums = [F.sum(F.shiftrightunsigned("run", k).bitwiseAND(mask)).alias(f"c{k}")
            for k in range(COUNTERS)]

    def bit(k: int) -> Column:
        count = F.shiftrightunsigned(f"c{k % COUNTERS}", COUNTER_BITS * (k // COUNTERS)).bitwiseAND(
            F.lit((1 << COUNTER_BITS) - 1))
        return F.when(count * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), k)).otherwise(
            F.lit(0).cast("long"))

    total = bit(0)
    for k in range(1, 64):
        total = total.bitwiseOR(bit(k))
    return runs.groupBy(*keys).agg(F.count("*").alias("n"), *sums).select(
        *keys, total.alias("fingerprint"))


def blocks(fingerprint: Column) -> Column:
    """The equal blocks of a fingerprint, lowest bits first."""
    return F.array(*(F.shiftrightunsigned(fingerprint, BLOCK_BITS * k).bitwiseAND(
        F.lit(2**BLOCK_BITS - 1)).cast("int") for k in range(BLOCKS)))


def within_radius(windows: DataFrame, items: DataFrame) -> DataFrame:
    """The windows whose fingerprint lies within ``RADIUS`` bits of their item's."""
    varied = items.select("item", F.col("fingerprint").alias("item_print"),
                          F.posexplode(blocks(F.col("fingerprint"))).alias("block", "bits"))
    varied = varied.withColumn("value", F.explode(F.sequence(
        F.lit(0), F.lit(2**BLOCK_BITS - 1)))).filter(
            F.bit_count(F.col("value").bitwiseXOR(F.col("bits"))) <= RADIUS // BLOCKS)
    keyed = windows.select("row", "item", "start", "fingerprint",
                           F.posexplode(blocks(F.col("fingerprint"))).alias("block", "value"))
    return keyed.join(varied.drop("bits"), ["item", "block", "value"]).filter(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS
    ).select("row", "item", "start").distinct()


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document row and benchmark item that leaked into it.

    ``row`` numbers the rows of ``docs``, which must be read from a table. ``doc_id``,
    ``item_id``, ``similarity``, ``start`` (the first word of the most similar window) and
    ``n_words`` follow. A document shorter than the item is one window.
    """
    texts = benchmark.select("item_id", words_of(F.col("text")).alias("words")).withColumn(
        "item", F.xxhash64("item_id", "words"))
    texts = stage_table(texts.dropDuplicates(["item"]), "items")
    item_runs = texts.filter(F.size("words") >= LEAST_WORDS).select("item", F.size("words").alias("n_words"),
                             F.posexplode(run_hashes(F.col("words"), 1)).alias("at", "run"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = rows.select("row", F.posexplode(run_hashes(
        words_of(F.col("text")), STRIDE)).alias("step", "run"))
    places = stage_table(found.join(item_runs, "run").select(
        "row", "item", "n_words", (F.col("step") * STRIDE - F.col("at")).alias("start")
    ).distinct(), "places")
    lists = places.groupBy("row").agg(
        F.collect_set(F.struct("item", "n_words", "start")).alias("places"))
    # The few lists are hashed; texts are dealt out once, unsorted, at every corpus size.
    windows = rows.join(lists.hint("shuffle_hash"), "row").withColumn("words", words_of(F.col("text"))).select(
            "row", "doc_id", "words", F.inline("places"))
    latest = F.greatest(F.size("words") - F.col("n_words"), F.lit(0))
    windows = windows.withColumn("start", F.greatest(F.least("start", latest), F.lit(0)))
    window_runs = stage_table(windows.select(
        "row", "doc_id", "item", "start", run_hashes(F.slice(
            "words", F.col("start") + 1, F.col("n_words")), 1).alias("runs")).distinct(),
        "windows").withColumn("run", F.explode("runs")).drop("runs")

    prints = simhashes(item_runs.select("item", "run"), ["item"])
    near = within_radius(simhashes(window_runs, ["row", "item", "start"]), prints)
    weights = window_runs.join(near, ["row", "item", "start"]).groupBy(
        "row", "doc_id", "item", "start", "run").agg(F.count("*").alias("weight"))
    item_weights = item_runs.groupBy("item", "run").agg(F.count("*").alias("item_weight"))
    totals = item_runs.groupBy("item").agg(F.count("*").alias("item_total"))
    common = weights.join(item_weights, ["item", "run"], "left").groupBy(
        "row", "doc_id", "item", "start").agg(
            F.sum("weight").alias("total"),
            F.sum(F.least("weight", F.coalesce("item_weight", F.lit(0)))).alias("shared"))
    similar = common.join(totals, "item").withColumn(
        "similarity", F.col("shared") / (F.col("total") + F.col("item_total") - F.col("shared")))
    best = similar.filter(F.col("similarity") >= SIMILARITY).groupBy("row", "doc_id", "item").agg(
        F.max(F.struct("similarity", -F.col("start"))).alias("best"))
    best = best.select("row", "doc_id", "item", "best.similarity", (-F.col("best.col2")).alias("start"))
    short = short_leaks(rows, texts).withColumn("similarity", F.lit(1.0))
    return best.unionByName(short).join(texts, "item").select(
        "row", "doc_id", "item_id", "similarity", "start", F.size("words").alias("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows into which an item of ``benchmark`` leaked."""
    row = unused_name(docs, "row_number")
    gone = leaks(docs, benchmark).select(F.col("row").alias(row)).distinct()
    return docs.withColumn(row, F.monotonically_increasing_id()).join(
        gone, row, "left_anti").drop(row)


def leaked_items(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return leaks(read_table(spark, base, "documents"),
                 read_table(spark, base, "benchmark")).drop("row")
