"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter triples, weighted by how often each
occurs and how few texts have it, and scaled to length 1. Labelled texts of a
language are clustered into a few centroids, since one language is written in
several ways. A text gets the language of the centroid with the largest cosine,
unless it is farther from it than texts of that language are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrow import map_texts, staged, texts
from rollcall.llm.hashing import mixed, utf8
from rollcall.llm.toxicity import WORD

WIDTH = 2048
ROWS = 1000
UNKNOWN = "und"
#: Bytes as letters: lower case, everything that is no letter as one blank.
LETTER = np.array([b + 32 if 65 <= b <= 90 else b if b >= 97 and b != 127 and not 123 <= b <= 126 else 32
                   for b in range(256)], np.uint64)


@dataclass
class Model:
    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    #: For each centroid the least cosine at which a text counts as its language.
    least: np.ndarray


def triples(batch: pa.RecordBatch) -> np.ndarray:
    """For each text how often it has letter triples of each of ``WIDTH`` hash values."""
    data, starts = utf8(batch, "text")
    counts = np.zeros((batch.num_rows, WIDTH), np.float32)
    if len(data) > 2:
        low = LETTER[data]
        code = mixed(low[:-2] << np.uint64(16) | low[1:-1] << np.uint64(8) | low[2:]) % np.uint64(WIDTH)
        row = np.repeat(np.arange(batch.num_rows), np.diff(starts))
        inside = row[:-2] == row[2:]
        flat = row[:-2][inside] * WIDTH + code[inside].astype(np.int64)
        counts += np.bincount(flat, minlength=counts.size).reshape(counts.shape)
    return counts


def scaled(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def clustered(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` centroids of unit vectors; starts from the vectors that are farthest from earlier ones."""
    centres = scaled(x.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[(x @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (x @ centres.T).argmax(axis=1)
        centres = scaled(np.stack([x[own == i].mean(axis=0) if (own == i).any() else centres[i]
                                   for i in range(len(centres))]))
    return centres


def fit(docs: DataFrame, usable: Column, most: int = 500, clusters: int = 3, slack: float = 0.8) -> Model:
    """Learn centroids from about ``most`` usable labelled texts of each language.

    A text is later taken for a language down to ``slack`` times the cosine that
    99 of 100 labelled texts of it reach.
    """
    known = docs.filter(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    rates = known.groupBy("lang").agg((F.lit(float(most)) / F.count(F.lit(1))).alias("_rate"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = known.select("doc_id", "lang", "text").join(F.broadcast(rates), "lang").filter(  # a row for each language
        chance < F.col("_rate")).select("lang", "text")

    def vectors(batch: pa.RecordBatch) -> dict:
        return {"lang": batch.column("lang"), "vector": [x.tobytes() for x in triples(batch)]}

    chosen = staged(map_texts(chosen, vectors, "lang string, vector binary"), "languages")

    def used(batches):
        total = np.zeros(WIDTH + 1)
        for batch in batches:
            for x in batch.column("vector").to_pylist():
                total += np.append(np.frombuffer(x, np.float32) > 0, 1)
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    rows = chosen.coalesce(8).mapInArrow(used, "total binary").collect()
    total = sum((np.frombuffer(r["total"]) for r in rows), np.zeros(WIDTH + 1))
    weights = np.log((1 + total[-1]) / (1 + total[:-1])) + 1

    def centroids(table: pa.Table) -> pa.Table:
        x = np.stack([np.frombuffer(v, np.float32) for v in table["vector"].to_pylist()])
        x = scaled(np.log1p(x) * weights)
        found = clustered(x, clusters)
        least = slack * float(np.quantile((x @ found.T).max(axis=1), 0.01))
        return pa.table({"lang": [table["lang"][0].as_py()] * len(found), "centre": [c.tobytes() for c in found],
                         "least": [least] * len(found)})

    found = sorted(chosen.groupBy("lang").applyInArrow(centroids, "lang string, centre binary, least double").collect())
    return Model(weights, np.array([np.frombuffer(r["centre"]) for r in found]).reshape(-1, WIDTH),
                 [r["lang"] for r in found], np.array([r["least"] for r in found]))


def identify(docs: DataFrame, model: Model, least: float | None = None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; ``score`` is the cosine of the nearest centroid.

    Texts without letters and null ones are ``und``, and so are those whose cosine
    is below ``least``, by default the learned one of the language; so is every
    text if nothing was learned.
    """
    bounds = model.least if least is None else np.full(len(model.languages), least)

    def run(batch: pa.RecordBatch) -> dict:
        languages, scores = [], []
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            if model.languages:
                near = scaled(np.log1p(triples(part)) * model.weights) @ model.centroids.T
            else:
                near = np.full((part.num_rows, 1), -1.0)
            best = near.argmax(axis=1)
            for text, i, cosine in zip(texts(part, "text"), best, near.max(axis=1)):
                known = model.languages and cosine >= bounds[i] and WORD.search(text)
                languages.append(model.languages[i] if known else UNKNOWN)
                scores.append(min(max(float(cosine), 0.0), 1.0) if known else 0.0)
        return {"doc_id": batch.column("doc_id"), "lang_pred": languages, "score": scores}

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, lang_pred string, score double")
