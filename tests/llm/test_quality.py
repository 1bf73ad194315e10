"""The quality classifier on made-up texts: slopes, held-out accuracy and odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import quality

rng = random.Random(5)
SYLLABLES = ["ka", "lo", "mi", "tan", "sol", "vex", "ri", "um"]


def prose(n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)) + "."


def junk(n):
    return " ".join(w.upper() + "!!" for w in prose(n).split())


def test_slopes_equal_differences():
    x = np.random.default_rng(2).normal(size=(9, 5))
    bags, good, each = np.array([0, 1, 5]), np.array([1.0, 0.0, 1.0]), np.array([1.0, 3.0, 0.5])
    w = {k: v.astype(float) for k, v in quality.trained(x, bags, good, each, steps=3).items()}

    def loss(w):
        chance, _ = quality.scored(w, x, bags)
        return -(each * np.log(np.where(good == 1, chance, 1 - chance))).sum() / each.sum()

    slopes = quality.scored(w, x, bags, good, each)[1]
    for name, values in w.items():
        for place in np.ndindex(values.shape):
            near = []
            for step in (1e-5, -1e-5):
                moved = {k: v.copy() for k, v in w.items()}
                moved[name][place] += step
                near.append(loss(moved))
            assert slopes[name][place] == pytest.approx((near[0] - near[1]) / 2e-5, abs=1e-6)


def test_passages_cover_whole_texts():
    texts = [None, "", "  \n", "one", prose(quality.PASSAGE), prose(quality.PASSAGE + 1), prose(100_000), " x"]
    x, bags = quality.encoded(pa.RecordBatch.from_pydict({"text": texts}))
    assert np.diff(np.r_[bags, len(x)]).tolist() == [1, 1, 1, 1, 1, 2, quality.MOST_PASSAGES, 1]
    assert not x[:3].any() and x[3:].any(axis=1).all()
    # texts don't depend on those beside them
    for i, text in enumerate(texts):
        alone, _ = quality.encoded(pa.RecordBatch.from_pydict({"text": pa.array([text], pa.string())}))
        assert np.allclose(alone, x[bags[i]:][:len(alone)])


def test_junk_in_part_of_a_text_is_found(spark):
    rows = [(i, prose(200) if i % 2 else prose(120) + "\n" + junk(60) + "\n" + prose(20)) for i in range(240)]
    odd = [(1000, None), (1001, ""), (None, prose(60)), (3, rows[3][1])]
    docs = spark.createDataFrame([(*r, 1.0, True) for r in rows + odd], "doc_id long, text string, score double, good boolean")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(1001, None), (None, 1)], "doc_id long, quality int")
    got = quality.held_out_quality(docs, labels).collect()
    assert len(got) == len(rows) + len(odd)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 1000]
    assert len(held) > 20 and all(r["predicted"] == r["doc_id"] % 2 for r in held)
    assert all(0 <= r["score"] <= 1 for r in got)
    assert {r["score"] for r in quality.held_out_quality(docs, labels.filter("quality = 1")).collect()} == {1.0}
    assert {r["score"] for r in quality.held_out_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.held_out_quality(docs.limit(0), labels).count() == 0
