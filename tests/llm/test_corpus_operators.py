"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelflow.llm import (contamination, exact_dedup, language_model, line_templates,
                           near_duplicates, packing, page_text, quality, repeats, url_lists)

WORDS = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, row long, digest string, dropped int"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices([f"w{k}é" for k in range(400)], k=n))


def edited(text: str, every: int) -> str:
    return " ".join("other" if k % every == 0 else w for k, w in enumerate(text.split(" "), 1))


BENCHMARK = [(1, prose(90, 40)), (2, prose(91, 25)), (3, "too short"), (4, None)]
# Made-up texts: copies, near copies, empty, null, blank and short ones, a leak and a long text.
TEXTS = [prose(1, 120), prose(1, 120).upper().replace("É", "é"), edited(prose(1, 120), 60),
         edited(prose(1, 120), 9), prose(2, 300), "", None, " \n\t ", "Two words", "two  WORDS",
         "a b c d e", prose(3, 30) + " " + BENCHMARK[0][1] + " " + prose(4, 30),
         edited(BENCHMARK[1][1], 24), prose(5, 20_000), "x" * 900, "\x0b".join("abcdef"), prose(2, 300)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Documents with extra columns whose names the operators use themselves."""
    path = str(tmp_path_factory.mktemp("docs"))
    rows = [(i, t, 5, "x", 1) for i, t in enumerate(TEXTS)]
    spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3).write.parquet(path + "/t")
    return spark.read.parquet(path + "/t")


@pytest.fixture(scope="module")
def none(spark, docs):
    return docs.filter("false")


def test_exact_copies(docs, none):
    groups = defaultdict(list)
    for i, t in [*enumerate(TEXTS), (4, TEXTS[4])]:
        groups[hashlib.sha256((t or "").translate(LOWER).encode()).digest()].append(i)
    for r in exact_dedup.copies(docs).collect():
        own = groups[bytes(r.digest)]
        assert r.doc_id in own and r["size"] == len(own) and r.keep.doc_id == max(own)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.drop_copies(none).count() == 0


@pytest.mark.parametrize("n", [1, 2, 30, 5000])
def test_fuse_filter_has_no_false_negatives(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64))
    made = exact_dedup.fuse_filter(keys)
    assert exact_dedup.passes(keys, *made).all()
    assert exact_dedup.passes(keys + np.uint64(1), *made).mean() < 0.05 or n < 100


def shingles(text: str | None) -> set:
    words = WORDS.findall((text or "").translate(LOWER))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, none):
    sets = [shingles(t) for t in TEXTS]
    label = list(range(len(sets)))
    for _ in sets:
        for a, b in itertools.combinations(range(len(sets)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    for r in near_duplicates.near_duplicate_classes(docs).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), label[r.doc_id])
    kept = {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()}
    assert kept == set(label)
    assert near_duplicates.near_duplicate_classes(none).count() == 0


def test_large_families_of_near_duplicates(spark, tmp_path):
    # Made-up copies of one text, each with its own edits: some are linked only with a few others.
    base, rows = prose(50, 150).split(" "), []
    for i in range(300):
        random_ = random.Random(i)
        own = list(base)
        for k in random_.sample(range(150), random_.choice((1, 2, 3, 4, 5))):
            own[k] = f"edit{i}"
        rows.append((i, " ".join(own)))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    sets, label = [shingles(t) for _, t in rows], list(range(300))
    links = [(a, b) for a, b in itertools.combinations(range(300), 2)
             if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for a, b in links * 3:
        label[a] = label[b] = min(label[a], label[b])
    got = near_duplicates.near_duplicate_classes(spark.read.parquet(str(tmp_path / "t"))).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(label))


def test_benchmark_leaks(spark, docs, none):
    items = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.leaks(docs, items).collect()}
    assert found == {(11, 1), (12, 2)}
    kept = contamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert contamination.leaks(none, items).count() == 0
    assert contamination.leaks(docs, items.filter("false")).count() == 0


def test_short_items_match_word_for_word(spark, tmp_path):
    # Made-up documents and items of one to six words.
    rows = [(1, "a b c D e f g"), (2, "a b c d e x g"), (3, "Alone"), (4, None), (5, ""), (6, "b  c")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    items = spark.createDataFrame([(1, "a b c d e f"), (2, "c d e x"), (3, "alone"), (4, "b c"),
                                   (5, ""), (6, None), (7, "g a")], "item_id long, text string")
    found = contamination.leaks(spark.read.parquet(str(tmp_path / "t")), items).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.similarity) for r in found) == [
        (1, 1, 0, 1.0), (1, 4, 1, 1.0), (2, 2, 2, 1.0), (2, 4, 1, 1.0), (3, 3, 0, 1.0), (6, 4, 0, 1.0)]


def test_token_ids_equal_those_of_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x <|endoftext", " é\t\n  ñ 12's ",
             "  <|endoftext|>\n\n 😀 it's", "", "\x00\u2028 \u3000x"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {i: Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids + [1]
            for i, t in enumerate(texts)}
    parts = defaultdict(list)
    for r in packing.pack(table, path).collect():
        parts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    assert {i: [t for _, piece in sorted(p) for t in piece] for i, p in parts.items()} == want


def test_packing_is_a_round_trip(docs, none):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoding, parts, places = packing.byte_level_encoding(tokenizer), defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, tokenizer).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        parts[r.doc_id].append((r.start, ids))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        if i != 4:  # that document comes twice
            ids = [t for _, piece in sorted(parts[i]) for t in piece]
            assert ids == [*encoding.encode_ordinary(text or ""), 1]
    padding = 0
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    assert padding < 0.01 * sum(n for own in places.values() for _, n in own)
    assert packing.pack(none, tokenizer).count() == 0


def test_repeated_passages(docs, none):
    texts = [(t or "").encode() for t in TEXTS] + [(TEXTS[4]).encode()]
    seen = defaultdict(int)
    for t in texts:
        for k in range(len(t) - 399):
            seen[t[k:k + 400]] += 1
    want = []
    for i, t in enumerate(texts):
        gone = bytearray(len(t))
        for k in range(len(t) - 399):
            if seen[t[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        want.append((min(i, 4 if i == len(TEXTS) else i), bytes(b for b, g in zip(t, gone) if not g)))
    got = repeats.remove_repeats(docs).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in got) == sorted(want)
    assert repeats.remove_repeats(none).count() == 0


def test_very_common_anchors_give_the_same_spans(docs, monkeypatch):
    spans = {(r.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "MANY_CONTEXTS", 1)
    assert {(r.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()} == spans


def test_language_model_scores(docs, none):
    tokens = {i: [*WORDS.findall((t or "").translate(LOWER)), None] for i, t in enumerate(TEXTS)}
    counts, total = defaultdict(int), 0
    for i in [*tokens, 4]:
        if zlib.crc32(str(i).encode()) % 5 != 1:
            total += len(tokens[i])
            for t in tokens[i]:
                counts[t] += 1
    for r in language_model.score_documents(docs).collect():
        base = sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (sum(
            c > 0 for c in list(counts.values())) + 1))) for t in tokens[r.doc_id])
        assert r.n_tokens == len(tokens[r.doc_id]) and r.train_tokens == total
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score_documents(none).count() == 0


def test_class_probabilities_sum_to_one():
    model = language_model.LogBilinear(np.full(language_model.CLASSES, 1 / language_model.CLASSES))
    scores = (model.tables[0, 3] + model.tables[1, 8]) @ model.tables[2].T
    assert np.exp(scores - model.normalisers()[3, 8]).sum() == pytest.approx(1, abs=1e-3)


def test_quality_keeps_held_out_good_documents(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    learnt, held = labels.filter("doc_id % 2 = 0"), labels.filter("doc_id % 2 = 1").collect()
    kept = {r.doc_id for r in quality.resample(texts, learnt).collect()}
    share = lambda q: np.mean([r.doc_id in kept for r in held if r.quality == q and not r.toxic])
    assert share(1) > 0.95 and share(0) < 0.1
    assert quality.keep_good(texts.filter("false"), labels).count() == 0


def test_quality_rejects_held_out_toxic_documents(spark, tmp_path):
    # Made-up texts: toxic ones are good prose with an invented insult, some with punctuation.
    insults = ["Blorgface", "snarfwit,", "GRUMBLEHEAD!"]
    text = lambda i: prose(i, 150) + (f" {insults[i // 4 % 3]} " + prose(-i, 20) if i % 4 == 0 else "")
    spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string").write.parquet(
        str(tmp_path / "t"))
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)],
                                   "doc_id long, quality int, toxic int")
    table = spark.read.parquet(str(tmp_path / "t"))
    kept = {r.doc_id for r in quality.resample(table, labels, keep=400).collect()}
    assert kept == {i for i in range(400) if i % 4}


def test_recurring_line_templates_are_dropped(spark, tmp_path):
    # Made-up licence lines that differ in one number, between lines without digits.
    plain = lambda i, n: prose(i, n).translate(str.maketrans("0123456789", "abcdefghij"))
    rows = [(i, f"{plain(i, 12)}\nCopyright {1990 + i} by the same authors\n\nend of {plain(i, 3)}")
            for i in range(12)] + [(90, None), (91, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    for r in line_templates.drop_template_lines(table).collect():
        lines = (dict(rows)[r.doc_id] or "").split("\n")
        assert r.text == "\n".join(x for x in lines if not x.startswith("Copyright"))
        assert r.n_lines == len(lines)
    assert line_templates.drop_template_lines(table.filter("false")).count() == 0


def test_lines_that_only_begin_alike_stay(spark, tmp_path):
    # Made-up lines: all open alike with equal length, but only the second of each text recurs.
    plain = lambda i: prose(i, 16).translate(str.maketrans("0123456789", "abcdefghij"))
    rows = [(i, f"This is one of {plain(i)}\nThis is one of {plain(99)} by author{'abcdefghijkl'[i]}")
            for i in range(12)]
    rows = [(i, t.replace("\n", " at last\n")) for i, t in rows]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    for r in line_templates.drop_template_lines(spark.read.parquet(str(tmp_path / "t"))).collect():
        assert (r.text, r.n_dropped) == (dict(rows)[r.doc_id].split("\n")[0], 1)


def test_short_lines_are_compared_whole(spark, tmp_path):
    # Made-up lines of five to seven words that open alike; only the last one of each text recurs.
    name = "abcdefghijkl"
    rows = [(i, f"This is one of {name[i] * 4}\nThis is one of {name[i] * 3} now\nThis is one of "
                f"{name[i]} in {name[i] * 2}\nThis is one of us") for i in range(12)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    for r in line_templates.drop_template_lines(spark.read.parquet(str(tmp_path / "t"))).collect():
        assert r.text == "\n".join(dict(rows)[r.doc_id].split("\n")[:3])


def test_url_lists_as_they_stood(spark, tmp_path):
    day = lambda n: dt.datetime(2023, 1, 1) + dt.timedelta(n)
    changes = spark.createDataFrame(
        [("bad.example", "add", day(10)), ("bad.example", "remove", day(50)),
         ("Bad.example", "add", day(90)), ("ok.example/ads", "add", day(0)), (None, "add", day(0)),
         ("OK.example/Blog/", "add", day(0))],
        "pattern string, action string, changed_at timestamp")
    rows = [(1, "http://www.bad.example/a", day(9)), (2, "https://Bad.example:80/?x", day(10)),
            (3, "http://bad.example", day(50)), (4, "http://bad.example", day(200)),
            (5, "http://ok.example/ads/1?q", day(3)), (6, "http://ok.example/adsense", day(3)),
            (7, None, day(3)), (8, "http://bad.example", None),
            (9, "http://ok.example/Blog/1", day(3)), (10, "http://ok.example/blog/1", day(3))]
    spark.createDataFrame(rows, "id long, url string, fetched_at timestamp").write.parquet(
        str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    got = {r.id: r.blocked for r in url_lists.match_lists(table, changes).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True, 5: True, 6: False, 7: False, 8: False,
                   9: True, 10: False}
    assert url_lists.match_lists(table.filter("false"), changes).count() == 0


def test_main_text_of_pages(spark):
    # Made-up pages of one host: a menu without a telling name, and articles with clutter.
    plain = "<html><body><div>Home</div><div>About us</div><div>Terms</div><div>{}</div></body>"
    rows = [(i, f"http://a.example/{i}", plain.format(f"Story {i} &amp; more<br>text {i}")) for i in range(5)]
    rows += [(9, "http://b.example", "<nav>Menu</nav><article><h1>Title</h1><p>One  <b>t</b>wo"
              "<script>var a='</p>'</script><aside>Related</aside><p>Three<div class='comments'>"
              "Nice!</div></article><footer>End</footer>"), (10, None, None), (11, "http://c.example", "")]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} & more text {i}" for i in range(5)} | {9: "Title One two Three", 10: "", 11: ""}


def test_text_that_repeats_inside_articles_is_left_out(spark):
    # Made-up articles of one host with the same notice and advert, and one article captured often.
    page = "<article><p>Story {0} of <b>the</b> day</p><p>Sign up <a>for our letter</a></p>{1}</article>"
    rows = [(i, f"http://a.example/{i}", page.format(i, "<div>Buy two hats now</div>" * (1 - i % 2)))
            for i in range(7)]
    rows += [(10 + i, "http://b.example/x", f"<main><p>One long story</p><p>Read {i} times</p></main>")
             for i in range(4)]
    rows += [(20 + i, f"http://c.example/{i}", "<main><p>The same story</p></main>") for i in range(4)]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} of the day" for i in range(7)} | {
        10 + i: f"One long story Read {i} times" for i in range(4)} | {
        20 + i: "The same story" for i in range(4)}


def test_names_that_only_mention_other_parts_keep_the_article():
    # Made-up pages.
    keep = ['<body class="single has-sidebar"><article>A b</article></body>',
            '<div id="content-with-comments"><p>A b</p></div>',
            '<article class="post share-enabled">A b</article>', "<body id=header>A b</body>"]
    drop = ['<article class="comment">Nice</article>', '<div class="comment-list"><p>Nice</div>',
            "<div id=siteHeader>Menu</div>", '<section role="navigation">Menu</section>',
            '<div class="x ad">Buy</div>']
    assert [page_text.main_text(p) for p in keep] == ["A b"] * len(keep)
    assert [page_text.main_text(p + "<main>A b</main>" * (i == 0)) for i, p in enumerate(drop)] == [
        "A b", *[""] * (len(drop) - 1)]


def test_long_lines_recur_from_two_texts_unless_these_are_near_copies(spark, tmp_path):
    passage, own = prose(700, 60), prose(701, 60)
    rows = {1: f"{prose(710, 80)}\n{passage}\n{prose(711, 9)}",
            2: f"{passage}\n{prose(712, 90)}",
            3: f"{own}\n{prose(713, 60)} one", 4: f"{own}\n{prose(713, 60)} two",
            5: f"{prose(714, 20)}\n{prose(715, 30)}", 6: f"{prose(714, 20)}\n{prose(716, 30)}",
            7: f"{prose(717, 3000)}\n{prose(718, 55)}", 8: "", 9: None}
    spark.createDataFrame([*rows.items(), (1, rows[1])], "doc_id long, text string").withColumns({
        "content": F.lit(1), "check": F.lit(2), "whole": F.lit(3)}).write.parquet(
            str(tmp_path / "t"))
    got = line_templates.drop_template_lines(spark.read.parquet(str(tmp_path / "t"))).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        lines = (rows[r.doc_id] or "").split("\n")
        assert r.text == "\n".join(line for line in lines if line != passage)
        assert (r.content, r.check, r.whole, r.n_lines) == (1, 2, 3, len(lines))


def test_sketches_estimate_the_overlap_of_word_pairs(spark):
    def pairs(text):
        words = text.split()
        return set(zip(words, words[1:]))

    texts = [(prose(k, 900), edited(prose(k, 900), every)) for k, every in enumerate((3, 9, 40))]
    got = spark.createDataFrame([*texts, ("", "one"), ("a b", "a b")], "a string, b string").select(
        "a", "b", line_templates.similarity(line_templates.sketch(F.col("a")),
                                            line_templates.sketch(F.col("b"))).alias("s")).collect()
    for r in got[:3]:
        a, b = pairs(r.a), pairs(r.b)
        assert abs(r.s - len(a & b) / len(a | b)) < 0.2
    assert got[4].s == 1


def test_the_template_decides_what_tags_leave_open(spark):
    # Made-up pages of one host, whose menu, notice and footer have no telling tags or names.
    page = "<div>Home</div><div>All news</div><div><p>Story {0} begins</p><p>Sign up here</p></div>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(5)]
    got = page_text.extract_main_text(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"Story {i} begins" for i in range(5)}
    assert page_text.main_text(rows[0][2]) == "Home All news Story 0 begins Sign up here"
