"""Toxic passages as maximum-scoring segments of token log-odds.

Every word has a score: how much likelier toxic documents use it than clean
ones, smoothed by a Dirichlet prior that follows the words' overall use. Words
that don't tell the classes apart share one small negative score. A single
pass over a text finds all maximal segments with a positive sum, its toxic
passages. Long texts reach high sums by chance. By the extreme-value statistics
of segment scores, the best passage of a clean text grows with the log of the
text's length, and log-odds need no further scale. A text is therefore judged
by how far its best passage exceeds that log, and insults scattered over a book
don't add up.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrow import each, map_texts, texts

WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    scores: dict[str, float]
    #: Score of every word that is not in ``scores``; below 0.
    other: float
    #: Weights of the best passage's excess over chance, and 1.
    weights: tuple[float, float]


def segments(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal positive segments ``(first, last, sum)`` of a text whose remaining words score ``other``.

    Each step adds one scored word. A candidate keeps the sums left and right of
    it; it joins earlier ones as long as that raises its sum.
    """
    found, total, at = [], 0.0, -1
    for place, score in zip(places, scores):
        total += other * (place - at - 1)
        at = place
        if score <= 0:
            total += score
            continue
        first, left, right = place, total, total + score
        total = right
        while found:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j -= 1
            if j < 0 or found[j][3] >= right:
                break
            first, left = found[j][0], found[j][2]
            del found[j:]
        found.append((first, place, left, right))
    return [(first, last, right - left) for first, last, left, right in found]


def passages(text: str, model: Model) -> tuple[int, list[tuple[int, int, float]]]:
    """The number of words and the toxic passages, as word positions with their scores."""
    words = WORD.findall(text.lower())
    known = model.scores
    places = [i for i, word in enumerate(words) if word in known]
    return len(words), segments(places, [known[words[i]] for i in places], model.other) if places else []


def features(text: str, model: Model) -> tuple[float, float]:
    n, found = passages(text, model)
    return max((s for _, _, s in found), default=0.0) - math.log(n + 1), 1.0


def sample(labels: DataFrame, usable: Column, most: int) -> DataFrame:
    """Up to ``most`` usable labels of each class, the same ones on every run."""
    usable = labels.filter(usable & F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") > 0).alias("_toxic"))
    mixed = [F.xxhash64(F.col("doc_id")), F.col("doc_id")]
    return usable.filter("_toxic").orderBy(*mixed).limit(most).unionByName(
        usable.filter("not _toxic").orderBy(*mixed).limit(most)).dropDuplicates(["doc_id"])


def fit(docs: DataFrame, labels: DataFrame, usable: Column, most_labels: int = 5000,
        least_g: float = 20.0, prior: float = 500.0) -> Model:
    """Learn word scores and the calibration from labelled documents.

    At most ``most_labels`` documents of each class are used, and all their
    words that tell the classes apart by a likelihood ratio of ``least_g`` or more. A word counts once for all texts whose word
    pairs have the same least hash, so copies of one text weigh hardly more
    than the text itself.
    With labels of one class only, every text gets that class.
    """
    chosen = F.broadcast(sample(labels, usable, most_labels))  # 2 * most_labels rows at most
    known = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.coalesce("text", F.lit("")).alias("text"),
                                                                        "_toxic").distinct()
    totals = {r["_toxic"]: r["n"] for r in known.groupBy("_toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(totals) < 2:
        rate = 0.999 if True in totals else 0.001
        return Model({}, -1e-3, (0.0, math.log(rate / (1 - rate))))

    def word_sets(batch: pa.RecordBatch) -> dict:
        rows = []
        for text, toxic in zip(texts(batch, "text"), batch.column("_toxic").to_pylist()):
            words = WORD.findall(text.lower())
            alike = min((zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])), default=0)
            rows += [(toxic, alike, word) for word in set(words)]
        return dict(zip(("_toxic", "alike", "word"), map(list, zip(*rows)))) if rows else None

    used = map_texts(known, word_sets, "_toxic boolean, alike long, word string").distinct()
    counts = used.groupBy("word").agg(F.count_if("_toxic").alias("bad"), F.count_if(~F.col("_toxic")).alias("good"))
    sums = counts.agg(F.sum("bad"), F.sum("good")).first()
    n_bad, n_good = float(sums[0] or 1), float(sums[1] or 1)
    both = F.col("bad") + F.col("good")
    share = prior * both / (n_bad + n_good)
    bad, good = F.col("bad") + share, F.col("good") + share
    score = F.log(bad / (n_bad + prior - bad)) - F.log(good / (n_good + prior - good))
    surprise = [F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) * (n_bad + n_good) / (both * n))).otherwise(0.0)
                for c, n in (("bad", n_bad), ("good", n_good))]
    scored = counts.select("word", score.alias("score"), (2 * (surprise[0] + surprise[1])).alias("g"), "bad", "good")
    best = scored.filter(F.col("g") >= least_g).collect()  # words of 2 * most_labels texts at most
    toxic = [r for r in best if r["score"] > 0]
    other = math.log((1 - sum(r["bad"] for r in toxic) / n_bad) / (1 - sum(r["good"] for r in toxic) / n_good)) \
        if toxic else 0.0
    model = Model({r["word"]: r["score"] for r in best}, min(other, -1e-3), (0.0, 0.0))

    def run(batch: pa.RecordBatch) -> dict:
        rows = [features(text, model) for text in texts(batch, "text")]
        return {"excess": [r[0] for r in rows], "toxic": batch.column("_toxic")}

    seen = map_texts(known, run, "excess double, toxic boolean").toPandas()
    shares = labels.filter(usable).groupBy((F.col("toxic") > 0).alias("t")).count().collect()
    shares = {r["t"]: r["count"] for r in shares if r["t"] is not None}
    each = np.where(seen["toxic"], shares[True] / totals[True], shares[False] / totals[False])
    return Model(model.scores, model.other, calibrated(
        np.stack([seen["excess"], np.ones(len(seen))], axis=1), seen["toxic"].to_numpy(float), each))


def calibrated(x: np.ndarray, y: np.ndarray, each: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Logistic weights by Newton's method; ``each`` says how many documents a row stands for."""
    w, hold = np.zeros(x.shape[1]), ridge * np.diag([1.0] * (x.shape[1] - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (each * p * (1 - p))[:, None]).T @ x + hold, x.T @ (each * (y - p)) - hold @ w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w)


def toxicity_score(model: Model, text: str = "text") -> Column:
    """The score (0 to 1) of each text; a null text has no words."""
    weights = np.array(model.weights)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        x = np.array([features(value, model) for value in each(column)]).reshape(-1, 2) @ weights
        return pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))

    return score(text)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every document with a model learned from the two thirds that are not held out."""
    out = held_out(3, 1)
    scored = docs.select("doc_id", toxicity_score(fit(docs, labels, ~out)).alias("score"))
    return scored.select("doc_id", out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
