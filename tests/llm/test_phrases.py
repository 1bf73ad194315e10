"""Phrase counts and scores against plain Python, on made-up texts with ties, repeats, nulls and long lines."""

import collections
import random
import re

import pytest

from rollcall.llm import phrases

rng = random.Random(3)
WORDS = ["ka", "KA", "lo", "é", "É", "x\x0by", "of", "mi\x00", "-", "zu"]


def text(n):
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "!? "]) for _ in range(n))


ROWS = [(i, text(n), lang) for i, (n, lang) in enumerate(
    (n, lang) for n in (0, 1, 2, 40, 40, 300, 2000) for lang in ("en", "fr", None))]
ROWS += [(None, "new york city hall " * 30, "en"), (50, None, None), (51, "a\n b", "und"), *ROWS[-3:]]


def plain(rows, least, covered, top, longest):
    counts, totals, found = collections.defaultdict(collections.Counter), collections.Counter(), []
    for _, t, lang in rows:
        low = (t or "").translate({a: a + 32 for a in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(zip(*[w[i:] for i in range(k)]))
    for lang, c in counts.items():
        common = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        around = collections.Counter()
        for p, a in common.items():
            for q in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                around[q] = max(around[q], a)
        ranked = []
        for p, a in common.items():
            if q := around[p]:
                if 100 * q >= covered * a:
                    continue
            score, _, left, right = min((10 ** 6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]])
                                        for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("longest", [3, 4])
def test_collocations(spark, monkeypatch, longest):
    # tables that split and spill all the time
    monkeypatch.setattr(phrases, "BURST", 3)
    monkeypatch.setattr(phrases, "HELD", 20)
    docs = spark.createDataFrame([(*r, 1, "p") for r in ROWS], "doc_id long, text string, lang string, n int, phrase string")
    for top in (2000, 5):
        got = phrases.collocations(docs.repartition(3), longest=longest, least=4, top=top)
        assert sorted(tuple(r) for r in got.collect()) == plain(ROWS, 4, 50, top, longest)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_trie_gives_up_whole_subtrees(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 4)
    trie, want = phrases.Trie(), collections.Counter()
    spilled = []
    for _ in range(20):
        part = collections.Counter(rng.choice([b"hot", b"a", b"b"])[:1] * 3 + rng.randbytes(2) for _ in range(50))
        want += part
        keys = sorted(part)
        trie.add(keys, [part[k] for k in keys])
        assert trie.size == sum(map(len, phrases.tables(trie.root)))
        if trie.size > 100:
            spilled += trie.spill(60)
            assert trie.size <= 60
    spilled += trie.spill(0)
    assert all(run == sorted(run) for run in spilled) and trie.size == 0
    total = collections.Counter()
    for run in spilled:
        for key, n in run:
            total[key] += n
    assert total == want
