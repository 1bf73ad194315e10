"""Corpus operators against plain versions on made-up rows: nulls, empty and repeated texts, ties, long lines."""

import collections
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow.compute
import pytest
import xxhash

from rollcall.llm import (decontamination, fingerprints, html_text, language, line_dedup, near_duplicates, packing,
                          repeated_passages, token_counts, toxicity)
from rollcall.llm.cuckoo import CuckooFilter
from rollcall.llm.tokenizing import WordTokenizer
from pyspark.sql import functions as F

rng = random.Random(7)
WORDS = ["ka", "lo", "miré", "tan", "sol", "ÜBER", "vex", "ri", "don't", "9", "of"]


def prose(n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


BASE = [prose(n) for n in (3, 40, 90, 200, 600)]
TEXTS = [None, "", " \n", "\n\n", *BASE, BASE[3], BASE[3] + " end", BASE[1] + "\n" + BASE[2], BASE[2] + "\nshort\n" + BASE[1],
         "x" * 900, "A shared line here\nown " + BASE[0], "  a SHARED line here\t\nother", BASE[4][:-30], BASE[3][50:1100]]
ROWS = [(i * 3, t) for i, t in enumerate(TEXTS)] + [(None, BASE[2])]


@pytest.fixture(scope="module")
def docs(spark):
    # columns with names that operators use themselves
    rows = [(i, t, "x", 1, 2, "d", "h", "p") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, places string, row int, n_lines int, _doc string, "
                                       "_hash string, _places string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def deduplicated(rows):
    held = collections.defaultdict(set)
    last = 1 << 62
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 10:
                held[key(line)].add(last if i is None else i)
    return {i: "\n".join(x for x in (t or "").split("\n") if len(held.get(key(x), ())) < 2
                         or min(held[key(x)]) == (last if i is None else i)) for i, t in rows}


def test_lines_stay_in_their_first_document(spark, docs, empty):
    got = by_id(line_dedup.without_repeated_lines(docs))
    assert {i: r["text"] for i, r in got.items()} == deduplicated(ROWS)
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_line_index_takes_documents_in_and_out(spark, docs):
    index = line_dedup.LineIndex.empty(spark).insert(docs.filter("doc_id % 2 = 0")).insert(
        docs.filter("doc_id % 2 > 0 or doc_id is null"))
    assert {i: r["text"] for i, r in by_id(line_dedup.without_repeated_lines(docs, index)).items()} == deduplicated(ROWS)
    gone = docs.filter("doc_id < 20")
    rest = docs.filter("doc_id >= 20 or doc_id is null")
    got = by_id(line_dedup.without_repeated_lines(rest, index.delete(gone)))
    assert {i: r["text"] for i, r in got.items()} == deduplicated([(i, t) for i, t in ROWS if i is None or i >= 20])


def test_cuckoo_filter_forgets_only_what_is_removed():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    held = CuckooFilter.sized(len(keys))
    held.add(keys)
    assert held.has(keys).all()
    held.remove(keys[:12_000])
    assert held.has(keys[12_000:]).all() and held.has(keys[:12_000]).mean() < 0.01


def test_deleting_lines_forgets_no_others():
    import pyarrow as pa
    keys = np.random.default_rng(3).integers(0, 1 << 62, 400_000)
    table = lambda keys, **more: pa.table({"shard": pa.array([0] * len(keys), pa.int32()), "key": keys} | {
        name: [value] * len(keys) if isinstance(value, bool) else value for name, value in more.items()})
    filters = lambda rows: rows.filter(pa.compute.is_valid(rows["layer"]))
    stored = filters(line_dedup._meet((0,), table(keys[:200_000], several=False), line_dedup._rows(0, [], keys[:0])))
    both = filters(line_dedup._meet((0,), table(keys[200_000:], several=False), stored))
    left = line_dedup._leave((0,), table(keys, gone=np.arange(len(keys)) >= 200_000), both)
    layers = line_dedup._layers(left)
    assert np.any([x.has(keys[:200_000].view(np.uint64)) for x in layers], axis=0).all()
    assert np.any([x.has(keys[200_000:].view(np.uint64)) for x in layers], axis=0).mean() < 0.01


def test_benchmark_passages(spark, docs, empty):
    items = [(1, BASE[2][:200]), (2, "of"), (3, None), (4, ""), (5, BASE[1]), (5, BASE[1]), (10, prose(20)), (6, "ka lo")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for i, t in items:
        w = words(t)
        for j in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[j:j + 13])].add(i)
    for block in (8 << 20, 100):
        got = by_id(decontamination.shared_passages(docs, bench, block_bytes=block))
        for i, t in ROWS:
            w, hit, found = words(t), set(), set()
            for n in {len(k) for k in windows}:
                for j in range(len(w) - n + 1):
                    if tuple(w[j:j + n]) in windows:
                        found |= windows[tuple(w[j:j + n])]
                        hit |= set(range(j, j + n))
            assert (got[i]["n_words"], set(got[i]["hits"]), set(got[i]["items"])) == (len(w), hit, found)
    assert decontamination.contamination(docs, bench.limit(0)).filter("contaminated").count() == 0
    assert decontamination.contamination(empty, bench).count() == 0


def test_near_duplicates(docs, empty):
    got = by_id(near_duplicates.near_duplicates(docs))
    prints = {}
    for i, t in ROWS:
        w = (t or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[j:j + 3]), 42) for j in range(max(1, len(w) - 2))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = {i: i for i in prints}
    order = lambda i: 1 << 62 if i is None else i
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = min(group[a], group[b], key=order)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeated_passages(docs, empty):
    seen = collections.Counter()
    data = [(i, (t or "").encode()) for i, t in ROWS]
    for _, b in data:
        seen.update(b[j:j + 400] for j in range(len(b) - 399))
    got = by_id(repeated_passages.without_repeated_passages(docs))
    for i, b in data:
        gone = set()
        for j in range(len(b) - 399):
            if seen[b[j:j + 400]] > 1:
                gone |= set(range(j, j + 400))
        assert bytes(got[i]["kept"]) == bytes(x for j, x in enumerate(b) if j not in gone)
        assert got[i]["n_removed"] == len(gone)
    assert repeated_passages.without_repeated_passages(empty).count() == 0


def test_fingerprints_add_up_and_meet_the_next_document(docs, empty):
    one = lambda t: fingerprints.written(*fingerprints.fingerprints([t]))[0]
    assert one("a b c\nd") == one("d\na b c") != one("a b c\nd\nd")
    assert fingerprints.combined(one("a b c\nd"), one("d"), -1) == one("a b c")
    got = by_id(fingerprints.edited_fingerprints(docs))
    rows = [(i, t or "") for i, t in sorted(ROWS, key=lambda r: (r[0] is None, r[0]))]
    for (i, t), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(t) // 2
        edited = t[:len(t) - half] + after[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["fingerprint"] == one(t) and 0 <= got[i]["near_next"] <= 1
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_fingerprints_of_long_repetitive_texts():
    own, edited = fingerprints.fingerprints(["ha " * 40_000, "ha " * 20_000 + "ho " * 20_000])[1]
    assert fingerprints.likeness(own[None], edited[None])[0] > 0.6
    one = lambda t: fingerprints.written(*fingerprints.fingerprints([t]))[0]
    assert fingerprints.combined(one("ha " * 40_000), one("ho")) == one("ha " * 40_000 + "\nho")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_library(name):
    own = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    odd = ["  a", "a   b  ", "x\n y\n\n z", "I'M", "İ Σας", "\x1c r\x1f s", "a<|endoftext|> b", "日本 4,5", " \n b", "½²³"]
    for text in [t or "" for t in TEXTS] + odd:
        ids = own.library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids and own.count(text) == len(ids)


def test_packing_places_every_token_once(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = WordTokenizer(path).encode
    pieces = packing.pack_documents(docs, path, capacity=256).collect()
    parts, bins = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        parts[p["doc_id"]].append(p)
        bins[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, t in ROWS:
        ids, at = [*encode(t or "").tolist(), 2], 0
        for p in sorted(parts[i], key=lambda p: p["start"]):
            raw = b"".join(x.to_bytes(4, "little") for x in ids[at:at + p["length"]])
            assert (p["start"], p["ids_crc32"], p["doc_tokens"]) == (at, zlib.crc32(raw), len(ids))
            at += p["length"]
        assert at == len(ids)
    for rows in bins.values():
        at = 0
        for offset, length in sorted(rows):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack_documents(empty, path).count() == 0
    assert token_counts.count_tokens(empty, path).count() == 0


def test_languages_and_rejection(spark, empty):
    say = {"aa": ["kalo", "mira", "sola"], "bb": ["wurx", "zept", "quog"]}
    rows = [(i, " ".join(rng.choice(say[lang]) for _ in range(30)), lang) for i in range(60) for lang in say]
    rows = [(i, t, lang) for i, (_, t, lang) in enumerate(rows)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(known, F.col("doc_id") % 5 != 0)
    got = by_id(language.identify(known, model))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    far = spark.createDataFrame([(1, "dyf chyf ghyd " * 9)], "doc_id long, text string")
    assert language.identify(far, model).first()["lang_pred"] == "und"
    assert language.identify(far, model, least=0.0).first()["lang_pred"] in say
    odd = spark.createDataFrame([(1, None), (2, "12 + 3"), (3, "")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.identify(odd, model).collect()} == {"und"}
    assert language.fit(known.limit(0), F.lit(True)).languages == []


def test_toxic_passages(spark, empty):
    # "grunk" and "blarg" are made-up insults
    rows = [(i, prose(40) + (" Grunk you blarg " if i % 3 == 0 else " ") + prose(9), int(i % 3 == 0)) for i in range(90)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = known.select("doc_id", "toxic")
    got = by_id(toxicity.toxicity(known.select("doc_id", "text"), labels))
    assert all(got[i]["predicted"] == t for i, _, t in rows)
    assert toxicity.toxicity(empty, labels).count() == 0
    assert toxicity.segments([2, 3, 9], [3.0, 2.0, 4.0], -1.0) == [(2, 3, 5.0), (9, 9, 4.0)]
    assert toxicity.segments([2, 4], [3.0, 2.0], -1.0) == [(2, 4, 4.0)]


def test_scattered_insults_do_not_make_a_long_text_toxic():
    # "grunk" and "blarg" are made-up insults
    model = toxicity.Model({"grunk": 9.0, "blarg": 9.0}, -0.02, ())
    short = [("ka lo " * n + "grunk you blarg " * (i % 2), i % 2) for n in range(20, 220) for i in range(2)]
    x = np.array([toxicity.features(text, model) for text, _ in short])
    weights = toxicity.calibrated(x, np.array([toxic for _, toxic in short], float), np.ones(len(short)))
    chance = lambda text: 1 / (1 + np.exp(-np.dot(toxicity.features(text, model), weights)))
    assert chance(("ka lo " * 10_000 + "grunk ") * 8) < 0.5 < 0.7 < chance("ka lo " * 100 + "grunk you blarg")


def test_main_text():
    page = ("<html><body><nav><a>Home</a> <a>News</a></nav><header>Site</header><div class='cookie-notice'>We use cookies</div>"
            "<div id=content><h2>A&amp;B title</h2><p>One two <i>th</i>ree four.<div class=ad>buy now</div>"
            "<p>Five\n six seven eight.<ul><li>item one</li></ul></div><div id='comments'><p>Nice post! Like it</div>"
            "<script>var x='<p>';</script><footer>&copy; us</footer>")
    assert html_text.main_text(page, {}) == "A&B title\nOne two three four.\nFive six seven eight.\nitem one"
    assert html_text.main_text(None, {}) == html_text.main_text("", {}) == ""


def test_articles_in_wrappers_they_share_with_menus(spark):
    page = ("<div class=container><div class=menu-row>{0} one two three four five six</div><article><p>Story {0} has a text."
            "</article><div class=links>see also this and that</div></div>")
    pages = spark.createDataFrame([(i, "u", page.format(i)) for i in range(100)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()} == {
        i: f"Story {i} has a text." for i in range(100)}


def test_names_of_wrappers_do_not_drop_the_article():
    story = "<p>A story of eight words is told here."
    for wrapper in ("content-sidebar-wrap", "page no-sidebar"):
        for page in (f"<div class='{wrapper}'><article>{story}</article><ul class=menu><li>Home</ul></div>",
                     f"<div class='{wrapper}'><div class=text>{story}</div><ul class=menu><li>Home</ul></div>"):
            assert html_text.main_text(page, {}) == "A story of eight words is told here."
    # what pages teach counts more than a name
    page = f"<div class=widget>{story}</div><div class=text><p>Eight other words stand in this other part.</div>"
    assert html_text.main_text(page, {"div.widget": 3.0, "div.text": -3.0}) == "A story of eight words is told here."


def test_rare_parts_keep_their_weights(spark):
    # each site has its own name for a box that labelled pages show beside the article
    labelled = "<article><p>Story {0} has a text.</article><div class=box{0}>" + "buy this now " * 30 + "</div>"
    plain = "<p>Story {0} has another text that is a little longer.</p><div class=box{0}>buy this now</div>"
    pages = spark.createDataFrame([(i, "u", (labelled if i < 6 else plain).format(i % 6)) for i in range(12)] + [(12, "u", None)],
                                  "page_id long, url string, html string").coalesce(2)
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages, most=2).collect()}
    assert got == {i: f"Story {i % 6} has " + ("a text." if i < 6 else "another text that is a little longer.")
                   for i in range(12)} | {12: ""}


def test_tags_that_are_not_closed_or_quoted_well():
    text = lambda page: html_text.main_text(page, {})
    assert text('<p title="5" tall">A story.<p class=\'a>b\' x="c>d">More of it.') == "A story.\nMore of it."
    assert text("<p>A story.<p title='it") == text("<p>A story.<!-- no end") == text("<p>A story.<script x") == "A story."
    start = time.process_time()
    for part in ("<a ", "<script ", "<!", '<p title="', "<div>x", "<div class = ", "</div ", "<!-- "):
        text("<p>A story." + part * (200_000 // len(part)))
    assert time.process_time() - start < 60
