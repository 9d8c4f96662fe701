"""Captures of web pages checked against dated URL lists, as the lists stood at fetch time.

Each change of a list (an entry added or removed on a date) becomes the start of a validity
interval that lasts until the pattern's next change. An as-of join then finds, for every
capture, the entries whose interval holds its fetch time. Intervals are cut at month ends, so
the join has equal keys (pattern and month) and a capture meets only that month's changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.words import unused_name


def _plain(url: Column) -> Column:
    """Host and path of a URL without scheme, user, port, query and fragment."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    rest = F.regexp_replace(rest, r"[?#].*$|\s+$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(rest, r"^[^/]*", 0), r"^.*@|:\d*$|\.$", ""))
    return F.struct(host.alias("host"), F.regexp_extract(rest, r"/.*$", 0).alias("path"))


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host, the domains above it, and its host with each
    run of leading path segments. Null and blank URLs have none."""
    def patterns(parts: Column) -> Column:
        labels = F.split(parts["host"], r"\.")
        domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(
            F.slice(labels, k, F.size(labels)), "."))
        segments = F.filter(F.split(parts["path"], "/"), lambda s: s != "")
        paths = F.transform(F.sequence(F.lit(0), F.size(segments)), lambda k: F.concat(
            parts["host"], F.lit("/"), F.array_join(F.slice(segments, 1, k), "/")))
        return F.when(parts["host"] != "", F.array_distinct(F.concat(
            domains, F.filter(paths, lambda p: ~p.endswith("/")))))

    return F.get(F.transform(F.array(_plain(url)), patterns), F.lit(0))


def _entry(pattern: Column) -> Column:
    """A list entry written as ``url_patterns`` writes the patterns of a URL.

    Null for an entry with a query, since those of URLs aren't compared.
    """
    def joined(parts: Column) -> Column:
        return F.array_join(F.concat(F.array(parts["host"]), F.filter(
            F.split(parts["path"], "/"), lambda s: s != "")), "/")

    return F.when(~F.contains(pattern, F.lit("?")), F.get(
        F.transform(F.array(_plain(pattern)), joined), F.lit(0)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``pattern``, ``valid_from`` and ``valid_to`` (null: still valid) of every entry.

    ``changes`` has ``pattern``, ``action`` (``add`` or ``remove``) and ``changed_at``. Of
    changes at the same time a removal counts. Rows with a null are ignored. Repeated additions
    start no new interval. Case counts in paths, not in hosts.
    """
    clean = changes.select(_entry(F.col("pattern")).alias("pattern"), "action", "changed_at").filter(
        F.col("action").isin("add", "remove")).dropna().groupBy("pattern", "changed_at").agg(
            F.max("action").alias("action"))
    history = Window.partitionBy("pattern").orderBy("changed_at")
    turns = clean.withColumn("before", F.lag("action").over(history)).filter(
        "before is null or before != action")
    return turns.withColumn("valid_to", F.lead("changed_at").over(history)).filter(
        "action = 'add'").select("pattern", F.col("changed_at").alias("valid_from"), "valid_to")


def match_lists(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``blocked``, ``n_entries`` and ``entry`` (the longest matching pattern).

    ``captures`` has ``url`` and ``fetched_at``; a null in either matches nothing. All rows and
    columns stay; a column that has one of the three names is replaced. Rows are numbered, so
    ``captures`` must be read from a table.
    """
    row = unused_name(captures, "row_number")
    numbered = captures.drop("blocked", "n_entries", "entry").withColumn(
        row, F.monotonically_increasing_id())
    last = captures.agg(F.max("fetched_at")).first()[0]
    month = lambda time: F.trunc(time, "month")
    end = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))
    entries = validity_intervals(changes).filter(F.col("valid_from") <= F.lit(last)).withColumn(
        "month", F.explode(F.sequence(month("valid_from"), month(end), F.expr("interval 1 month"))))
    keys = numbered.select(row, "fetched_at", month("fetched_at").alias("month"),
                           F.explode(url_patterns(F.col("url"))).alias("pattern"))
    found = keys.join(entries, ["pattern", "month"]).filter(
        "fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    best = found.groupBy(row).agg(
        F.count("*").alias("n_entries"),
        F.max(F.struct(F.length("pattern").alias("length"), "pattern")).alias("best"))
    return numbered.join(best, row, "left").withColumns({
        "blocked": F.col("best").isNotNull(), "n_entries": F.coalesce("n_entries", F.lit(0)),
        "entry": F.col("best.pattern")}).drop(row, "best")
