"""Credentials in texts: known forms, and strings that look random.

Three forms are searched by pattern: ``assign`` (a name such as ``password`` or ``api_key`` with a
value of six characters or more), ``access`` (access key ids) and ``hex`` (24 hexadecimal digits or
more). Keys of no known form show by their entropy. Candidates are runs of ``WINDOW`` characters or
more of one class, hexadecimal digits or base 64. A window slides over each candidate; at every step
the counts of the character that enters and of the one that leaves change by one, and with them the
Shannon entropy. Windows at or above the class's threshold give a span from the first one's start to
the last one's end. Candidates on the allow list (words, numbers, paths, alphabets) are left out, and
so are spans that overlap one of a known form.

Everything is a column expression over one row, so nothing is shuffled and a text of any length is
searched whole. Positions count code points, ends are exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.tables import read_table

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
FORMS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
LEAST_VALUE = 6
WINDOW = 20
# Bits per character. Random hexadecimal windows have about 3.3, random base 64 ones about 4.1, and
# long words at most 3.8.
CLASSES = {"hex_entropy": ("[0-9A-Fa-f]{20,}", 2.8), "base64_entropy": ("[A-Za-z0-9+/]{20,}", 3.9)}
ALLOWED = ("^[A-Z]?[a-z]+$", "^[A-Z]+$", "^[0-9]+$", "^[A-Za-z]+([/+][A-Za-z]+)+$",
           "(?i)abcdefgh|01234567|12345678")
KINDS = (*FORMS, *CLASSES)
_SPAN = "struct<start:int,kind:int,end:int>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _spans(text: Column, kind: str, pattern: str,
           judge: Callable[[Column], Column]) -> Column:
    """The matches of ``pattern`` in order, each narrowed to the part of it that ``judge`` returns as
    ``struct(low, high)``, or left out where that is null."""
    def of_matches(around: Column) -> Column:
        steps = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                            lambda match, i: F.struct(F.length(F.get(around, i)).alias("gap"),
                                                      F.length(match).alias("size"),
                                                      judge(match).alias("part")))

        def step(state: Column, match: Column) -> Column:
            start = state["at"] + match["gap"]
            span = F.struct((start + match["part"]["low"]).alias("start"),
                            F.lit(KINDS.index(kind)).alias("kind"),
                            (start + match["part"]["high"]).alias("end"))
            return F.struct((start + match["size"]).alias("at"),
                            F.when(match["part"].isNull(), state["spans"]).otherwise(
                                F.concat(state["spans"], F.array(span))).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
        return F.when(F.size(around) > 1, F.aggregate(steps, start, step, lambda s: s["spans"]))

    return F.coalesce(_with(F.split(text, pattern, -1), of_matches),
                      F.array().cast(f"array<{_SPAN}>"))


def _whole(match: Column) -> Column:
    return F.struct(F.lit(0).alias("low"), F.length(match).alias("high"))


def _long_value(match: Column) -> Column:
    return F.when(F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= LEAST_VALUE, _whole(match))


def _random_part(threshold: float, allowed: tuple[str, ...]) -> Callable[[Column], Column]:
    """From the first to the last window of a match with an entropy of ``threshold`` bits or more."""
    bits = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])

    def judge(match: Column) -> Column:
        codes = F.transform(F.split(match, ""), lambda c: F.ascii(c))

        def scan(codes: Column) -> Column:
            def step(state: Column, i: Column) -> Column:
                enters, leaves = F.get(codes, i), F.get(codes, i - WINDOW)
                gained = F.get(state["counts"], enters)
                lost = F.get(state["counts"], leaves)
                change = F.when(F.coalesce(enters == leaves, F.lit(False)), 0.0).otherwise(
                    F.get(bits, gained + 1) - F.get(bits, gained)
                    + F.coalesce(F.get(bits, lost - 1) - F.get(bits, lost), F.lit(0.0)))
                counts = F.transform(state["counts"], lambda n, code: n + (code == enters).cast(
                    "int") - F.coalesce((code == leaves).cast("int"), F.lit(0)))
                total = state["total"] + change
                high = (i >= WINDOW - 1) & (math.log2(WINDOW) - total / WINDOW >= threshold)
                return F.struct(counts.alias("counts"), total.alias("total"),
                                F.when(high & state["low"].isNull(), i - WINDOW + 1).otherwise(
                                    state["low"]).alias("low"),
                                F.when(high, i + 1).otherwise(state["high"]).alias("high"))

            start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"),
                             F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("low"),
                             F.lit(None).cast("int").alias("high"))
            return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step,
                               lambda s: F.when(s["low"].isNotNull(), F.struct(
                                   s["low"].alias("low"), s["high"].alias("high"))))

        known = F.lit(False)
        for pattern in allowed:
            known = known | match.rlike(pattern)
        return F.when(~known, _with(codes, scan))

    return judge


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """``array<struct<start, kind, end>>`` of all secrets in ``text``, by start, then kind.

    ``kind`` is a position in ``KINDS``. ``allowed`` are patterns of candidates that are no secrets
    however random they look; spans of known forms always stay.
    """
    text = F.coalesce(text, F.lit(""))
    known = F.concat(*[_spans(text, kind, pattern, _long_value if kind == "assign" else _whole)
                       for kind, pattern in FORMS.items()])
    random = F.concat(*[_spans(text, kind, pattern, _random_part(threshold, allowed))
                        for kind, (pattern, threshold) in CLASSES.items()])
    return _with(known, lambda known: F.array_sort(F.concat(known, F.filter(
        random, lambda r: ~F.exists(known, lambda k: (k["start"] < r["end"])
                                    & (r["start"] < k["end"]))))))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` each, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``secrets`` as in ``secret_spans``, one row per row of ``docs``."""
    return docs.select("doc_id", secret_spans(F.col("text")).alias("secrets"))


def documents_with_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every document's secrets: counts and a digest of those of known forms, and all spans."""
    known = F.filter("secrets", lambda s: s["kind"] < len(FORMS))
    counts = [F.expr(f"CAST(size(filter(secrets, s -> s.kind = {i})) AS bigint)").alias(f"n_{kind}")
              for i, kind in enumerate(FORMS)]
    return find_secrets(read_table(spark, base, "documents")).select(
        "doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
