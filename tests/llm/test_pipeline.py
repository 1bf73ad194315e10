"""Each pipeline stage against a plain version, and all of them in a row, on texts made up for the test."""

import os
import random

import pytest

import corpus_pipeline
from rollcall.llm.near_duplicates import simhash
from rollcall.llm.tokenizing import WordTokenizer
from tests.llm.test_corpus import deduplicated

rng = random.Random(11)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _doc string, _hash string"


def prose(n):
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(n))


QUESTION = prose(30)
FOOTER = "all rights reserved by " + prose(4)
PLAIN = [prose(rng.randint(20, 80)) + "\n" + FOOTER for _ in range(40)]
# "grunk" and "blarg" are made-up insults
TOXIC = [prose(15) + " grunk you blarg " + prose(6) for _ in range(25)]
LONG = prose(300)
ODD = [None, "", "  ", LONG, LONG, LONG + " again", prose(10) + " " + QUESTION, QUESTION.upper()]
TEXTS = dict(enumerate([*PLAIN, *TOXIC, *ODD]))


def rows(texts):
    return [(i, t, None if i % 7 == 0 else "xx", "web", len(t or ""), f"doc {i}", f"hash {i}") for i, t in texts.items()]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    save = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    save("documents", rows(TEXTS), COLUMNS)
    save("labels", [(i, 1, int(t in TOXIC)) for i, t in TEXTS.items() if t], "doc_id long, quality int, toxic int")
    save("benchmark", [(1, QUESTION), (2, None), (3, "")], "item_id long, text string")
    return path


def kept(spark, root, stage, data):
    """The rows a stage keeps of ``data``; what isn't text must stay as it was."""
    found = stage(spark, spark.createDataFrame(data, COLUMNS), root)
    assert found.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    found = [tuple(r) for r in found.collect()]
    assert {r[:1] + r[2:4] + r[5:] for r in found} <= {r[:1] + r[2:4] + r[5:] for r in data}
    return sorted((r[0], r[1], r[4]) for r in found)


def plain(data):
    return sorted((r[0], r[1], r[4]) for r in data)


def test_toxic_documents_go(spark, root):
    clean = {i: t for i, t in TEXTS.items() if t not in TOXIC}
    got = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(rows(TEXTS), COLUMNS), root).collect()
    assert {r.doc_id: r.text for r in got} == clean
    assert all(r._doc == f"doc {r.doc_id}" and r._hash == f"hash {r.doc_id}" for r in got)


def test_repeated_lines_go(spark, root):
    data = rows(TEXTS)
    want = deduplicated([r[:2] for r in data])
    assert kept(spark, root, corpus_pipeline.drop_repeated_lines, data) == sorted(
        (i, t, len(t)) for i, t in want.items())


def test_first_of_near_duplicates_stays(spark, root):
    texts = {1: LONG, 2: PLAIN[0], 5: LONG, 6: LONG.upper(), 7: "", 8: "  ", 9: PLAIN[1]}
    data = rows(texts)
    assert kept(spark, root, corpus_pipeline.drop_near_duplicates, data) == plain(r for r in data if r[0] in (1, 2, 7, 9))


def test_benchmark_texts_go(spark, root):
    texts = {1: QUESTION, 2: "so: " + QUESTION.upper(), 3: " ".join(QUESTION.split()[:12]), 4: "", 5: PLAIN[3],
             6: prose(700) + " " + QUESTION}
    data = rows(texts) * 2  # repeated rows are judged alike
    assert kept(spark, root, corpus_pipeline.drop_benchmark_texts, data) == plain(r for r in data if r[0] > 2)


def test_stages_take_empty_tables(spark, root):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], COLUMNS), root).count() == 0


def test_all_stages_in_a_row(spark, root):
    pieces = corpus_pipeline.run(spark, root).collect()
    clean = {i: t for i, t in TEXTS.items() if t not in TOXIC}
    texts = deduplicated(sorted(clean.items()))
    prints = {i: simhash(t, 3, 42) for i, t in texts.items()}
    copies = {i for i in prints for j in prints if j < i and (prints[i] ^ prints[j]).bit_count() <= 2}
    asked = {i for i, t in clean.items() if QUESTION in (t or "").lower()}
    want = {i: t for i, t in texts.items() if i not in copies | asked}
    assert copies and asked and LONG in want.values()
    encode = WordTokenizer(corpus_pipeline.tokenizer_file("word_bpe_49k.json")).encode
    assert {p.doc_id: p.doc_tokens for p in pieces} == {i: len(encode(t)) + 1 for i, t in want.items()}
    assert sum(p.length for p in pieces) == sum(len(encode(t)) + 1 for t in want.values())
