"""Main text of web pages, from page templates deduced per host.

Template deduction follows Arasu and Garcia-Molina (2003). The tokens of a page are its tags
and its text runs, each told apart by the elements around it. Tokens of one host with the same
occurrence vector (how often each page has them) form an equivalence class. A class that is
large and frequent enough belongs to the host's template; classes nest by the elements around
their tokens. What the template leaves open are slots, and the main text is what fills them.

An occurrence vector is held as a 64-bit fingerprint, the exclusive or of one hash for each
page, so a host with any number of pages is counted by partial aggregation.

Tag names choose among the slots: if an ``article`` or ``main`` element has any, the main text is
there alone, and menus, headers, footers, sidebars, notices, adverts, forms and reader comments
never hold it. These are known by their tag, or by a class, id or role that says nothing else:
``comment-list`` names comments, but ``content-with-comments`` doesn't. Inside an article a block goes only as a whole, so that sentences stay complete,
and an article that repeats from end to end is a copy, not a template, and stays.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.words import slices
from panelflow.session import stage_table
from panelflow.tables import read_table

LEAST_PAGES = 3
LEAST_CLASS = 3
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select"
                   r"|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([A-Za-z][A-Za-z0-9-]*)"
                   r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements without content, and inline elements, which do not end a block.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements whose end tag may be missing; they hold no part of the layout.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option colgroup".split())
OTHER = frozenset("nav header footer aside form button dialog menu head".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer header menu nav navbar navigation newsletter notice notices "
    "promo promotion related share sharing sidebar social sponsor sponsored subscribe "
    "complementary contentinfo search".split())
# Words that say where or how an element is laid out, not what it holds.
LAYOUT_NAMES = frozenset(
    "area bar block body bottom box container content entry form global group inner item items left "
    "link links list main outer page panel post primary right secondary section site slot thread top "
    "unit widget wrap wrapper".split())


def holds_no_main_text(tag: str, names: set[str]) -> bool:
    """Whether an element's tag or one of its whole names tells that no main text is in it."""
    if tag in ("html", "body"):
        return False
    words = [set(re.findall("[a-z]+", name)) for name in names]
    return tag in OTHER or any(w & OTHER_NAMES and w <= OTHER_NAMES | LAYOUT_NAMES for w in words)


def text_runs(page: str) -> Iterator[tuple[str, str, int]]:
    """The text runs of a page: the elements around each, its text, and its region.

    The region is 1 in an article, 0 elsewhere and -1 in an element that holds no main text.
    An empty run ends a block.
    """
    stack: list[tuple[str, str, int]] = []
    path, region = "", 0
    for token in TOKEN.finditer(page):
        name = token[3]
        if name is None:
            if token[0][0] != "<" or token[0] == "<":
                yield path, token[0], region
            continue
        name = name.lower()
        if name not in INLINE:
            yield path, "", region
        if name in VOID or name in INLINE and not NAMED.search(token[4]) and not token[2]:
            continue
        if token[2]:
            if any(name == s[0] for s in stack):
                while stack:
                    opened, path, region = stack.pop()
                    if opened == name:
                        break
        elif name not in LOOSE and not token[4].endswith("/"):
            stack.append((name, path, region))
            names = {w for m in NAMED.finditer(token[4])
                     for w in re.sub("(?<=[a-z])(?=[A-Z])", "-", m[1]).strip("\"'").lower().split()}
            if holds_no_main_text(name, names):
                region = -1
            elif name in ("article", "main") and region == 0:
                region = 1
            path = f"{path}/{name}.{'.'.join(sorted(names))}" if names else f"{path}/{name}"


def _hashed(*parts: object) -> int:
    told = "\0".join(map(str, parts)).encode("utf-8", "surrogatepass")
    return (zlib.crc32(told) << 32 | zlib.crc32(told, 0x9E3779B9)) - (1 << 63)


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        rows = []
        for page_id, url, host, page in zip(*(batch.column(c).to_pylist() for c in (
                "page_id", "url", "host", "html"))):
            counts: Counter[tuple[str, str]] = Counter()
            for path, text, region in text_runs(page):
                if region >= 0:
                    counts[path, " ".join(text.split())] += 1
            capture = _hashed(page_id if url is None else url)
            rows += [(host, _hashed(*token), capture, _hashed(capture, n),
                      max(1, len(token[1].split()))) for token, n in counts.items()]
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.string(), *[pa.int64()] * 4))],
            names=["host", "token", "page", "vector", "words"])


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, the tokens of its valid equivalence classes.

    A class is valid with ``LEAST_CLASS`` tags and words or more that are on at least half of
    the host's pages, and on ``LEAST_PAGES`` at least. Captures of one URL count as one page.
    Text inside elements that never hold main text needs no template and is left out.
    """
    tokens = pages.mapInArrow(
        _token_batches, "host string, token long, page long, vector long, words long")
    tokens = tokens.groupBy("host", "token", "page").agg(
        F.min("vector").alias("vector"), F.max("words").alias("words")).groupBy(
            "host", "token").agg(
                F.bit_xor("vector").alias("vector"), F.count("*").alias("on_pages"),
                F.max("words").alias("words")).filter(F.col("on_pages") >= LEAST_PAGES)
    sizes = pages.select("host", F.coalesce("url", F.col("page_id").cast("string")).alias(
        "page")).distinct().groupBy("host").agg(F.count("*").alias("pages"))
    frequent = stage_table(tokens.join(sizes, "host").filter("2 * on_pages >= pages"), "tokens")
    classes = frequent.groupBy("host", "vector", "on_pages").agg(F.sum("words").alias("n")).filter(
        F.col("n") >= LEAST_CLASS)
    return frequent.join(classes, ["host", "vector", "on_pages"]).groupBy("host").agg(
        F.collect_set("token").alias("template"))


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The main text of a page: its blocks in order, joined by one space."""
    runs = list(text_runs(page))
    wanted = 1 if any(region == 1 and text.strip() for _, text, region in runs) else 0
    blocks, own, block, new = [], [], [], False
    for path, text, region in [*runs, ("", "", 0)]:
        if not text:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            if new:
                own.append(blocks[-1])
            block, new = [], False
        elif region == wanted:
            open_ = _hashed(path, " ".join(text.split())) not in template
            new = new or open_ and bool(text.strip())
            if wanted or open_:
                block.append(text)
    return " ".join(b for b in (own if wanted and any(own) else blocks) if b)


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(page, frozenset(template or ())) for page, template in zip(
            batch.column("html").to_pylist(), batch.column("template").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
            names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row; a null page counts as empty.

    Pages with a null URL share the template of the empty host.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url",
        F.coalesce("html", F.lit("")).alias("html"), F.lower(F.regexp_extract(
            F.coalesce("url", F.lit("")), r"^(?:[^/]*//)?([^/?#]*)", 1)).alias("host"))
    templates = stage_table(host_templates(rows), "templates")
    return rows.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        _text_batches, "page_id long, url string, text string")


def pages_with_text(spark: SparkSession, base: str) -> DataFrame:
    """Every page with its main text and the text's length."""
    return extract_main_text(read_table(spark, base, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
