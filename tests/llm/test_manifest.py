"""The Merkle manifest against a plain tree, on made-up rows with nulls, repeats and ids far apart."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rollcall.llm import manifest

COLUMNS = "doc_id long, lang string, text string, hash int, part int"


def joined(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(i, text):
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)])


def levels(hashes):
    found = [hashes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def beside(found, i):
    for level in found[:-1]:
        run = i // 8 * 8
        yield level[run:i], level[i + 1:run + 8]
        i //= 8


def rows():
    for i in range(150):
        yield i * 3, "en", f"text {i}"
    for i in (-70, -1, 0, 63, 64, (1 << 62) + 63, -(1 << 63)):
        yield i, None, None if i % 2 else "é"
    yield 5, "", "a lone leaf"
    for i in (9, 9, 9, None, None, 8, 127):  # repeated and null ids
        yield i, "zz", "same" if i != 8 else ""


def test_leaves_roots_and_proofs(spark):
    docs = spark.createDataFrame([(i, lang, text, 1, 2) for i, lang, text in rows()], COLUMNS).repartition(5)
    got = manifest.manifest(docs, "doc_id", "lang", ["doc_id", "text"], small=F.length("text"))
    found = sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["small"],
                    tuple((s["left"], s["right"]) for s in r["path"])) for r in got.collect())
    groups = {}
    for i, lang, text in rows():
        groups.setdefault(lang, []).append((i is None, i or 0, leaf(i, text), i, text))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: levels([r[2] for r in sorted(groups[name], key=lambda r: r[:3])]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    want = []
    for k, name in enumerate(names):
        for place, (_, _, own, i, text) in enumerate(sorted(groups[name], key=lambda r: r[:3])):
            path = [*beside(trees[name], place), *beside(top, k)]
            want.append((str(i), own, trees[name][-1][0], top[-1][0], None if text is None else len(text),
                         tuple(("".join(a), "".join(b)) for a, b in path)))
    assert found == sorted(want)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "en", f"text {i}", 1, 2) for i in range(20)], COLUMNS)
    forged = F.when(F.col("doc_id") == 7, manifest.row_hash("doc_id", F.lit("forged")))
    got = manifest.manifest(docs, "doc_id", "lang", ["doc_id", "text"], forged=forged)
    folded = manifest.folded(F.coalesce("forged", "leaf"), F.col("path"))
    assert [r["doc_id"] for r in got.filter(folded != F.col("root")).collect()] == [7]
    assert len({r["p"] for r in got.select(manifest.proof(F.col("path")).alias("p")).collect()}) == 20


@pytest.mark.parametrize("n", [0, 1])
def test_few_rows(spark, n):
    docs = spark.createDataFrame([(1, None, None, 1, 2)], COLUMNS).limit(n)
    got = manifest.manifest(docs, "doc_id", "lang", ["text"]).collect()
    assert [tuple(r) for r in got] == [(1, joined("-"), joined("-"), joined("-"), [])][:n]
