"""Document quality from labelled documents, by attention over their passages.

A document is a bag of passages, and only the whole bag has a label: one page of
junk can spoil a good text. Each passage is encoded from the kinds of characters
that follow each other in it and from how its words repeat. A gated attention
learns which passages matter, and the weighted mean of their codes is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrow import map_texts
from rollcall.llm.hashing import Spans, utf8, words
from rollcall.llm.toxicity import held_out

#: Words of a passage at least, and passages of a text at most.
PASSAGE, MOST_PASSAGES = 50, 64
#: Kinds of characters; all others, and parts of longer characters, are kind 0.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:'\"()-", b"!?",
         b"#$%&*+=@^~", b"|/\\<>[]{}_`"]
KIND = np.zeros(256, np.int64)
for number, characters in enumerate(KINDS, 1):
    KIND[list(characters)] = number
N_KINDS = len(KINDS) + 1
WIDTH = N_KINDS ** 2 + 4
CODE, GATE = 16, 8
Weights = dict[str, np.ndarray]


@dataclass
class Model:
    weights: Weights
    mean: np.ndarray
    spread: np.ndarray


def encoded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Features of the passages of all texts in order, and the first passage of each text.

    A text without words is one passage of zeros.
    """
    data, starts = utf8(batch, "text")
    first, last, row = words(data, starts, ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)]))
    n = np.bincount(row, minlength=batch.num_rows)
    size = np.maximum(PASSAGE, -(-n // MOST_PASSAGES))
    bags = np.r_[0, np.cumsum(np.maximum(-(-n // size), 1))]
    own = bags[row] + (np.arange(len(row)) - (np.cumsum(n) - n)[row]) // size[row]
    x = np.zeros((bags[-1], WIDTH), np.float32)
    if not len(first):
        return x, bags[:-1]
    new = np.flatnonzero(np.diff(own, prepend=-1))
    start, length = first[new], last[np.r_[new[1:], len(own)] - 1] - first[new] - 1  # of each passage, in pairs of bytes
    at = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
    pairs = np.bincount(np.repeat(own[new], length) * N_KINDS ** 2 + KIND[data[at]] * N_KINDS + KIND[data[at + 1]],
                        minlength=len(x) * N_KINDS ** 2)
    x[:, :N_KINDS ** 2] = pairs.reshape(len(x), -1)
    x /= np.maximum(x.sum(axis=1, keepdims=True), 1)
    ids, n = Spans(data).hash(first, last), np.bincount(own, minlength=len(x))
    count = np.maximum(n, 1)
    order = np.lexsort((ids, own))
    again = (np.diff(ids[order]) == 0) & (np.diff(own[order]) == 0)
    follows = (ids[1:] == ids[:-1]) & (own[1:] == own[:-1])
    x[:, -4] = np.bincount(own[order][1:][again], minlength=len(x)) / count
    x[:, -3] = np.bincount(own[1:][follows], minlength=len(x)) / count
    x[:, -2] = np.bincount(own, last - first, minlength=len(x)) / count / 100
    x[:, -1] = np.minimum(n, PASSAGE) / PASSAGE / 10
    return np.sqrt(x), bags[:-1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scored(w: Weights, x: np.ndarray, bags: np.ndarray, good: np.ndarray | None = None,
           each: np.ndarray | None = None) -> tuple[np.ndarray, Weights]:
    """The chance that each bag is good; with ``good`` also how the mean loss changes with each weight."""
    owner = np.repeat(np.arange(len(bags)), np.diff(np.r_[bags, len(x)]))
    summed = lambda values: np.add.reduceat(values, bags)
    code = np.tanh(x @ w["encode"] + w["shift"])
    signal, gate = np.tanh(code @ w["signal"]), sigmoid(code @ w["gate"])
    strength = signal * gate @ w["attend"]
    strength = np.exp(strength - np.maximum.reduceat(strength, bags)[owner])
    share = (strength / summed(strength)[owner])[:, None]
    whole = summed(share * code)
    chance = sigmoid(whole @ w["judge"] + w["bias"])
    if good is None:
        return chance, {}
    off = (each * (chance - good) / each.sum())[:, None]
    pull = (off * w["judge"])[owner]
    worth = (code * pull).sum(axis=1, keepdims=True)
    d_strength = share * (worth - summed(share * worth)[owner])
    d_signal = d_strength * w["attend"] * gate * (1 - signal ** 2)
    d_gate = d_strength * w["attend"] * signal * gate * (1 - gate)
    d_code = (share * pull + d_signal @ w["signal"].T + d_gate @ w["gate"].T) * (1 - code ** 2)
    return chance, {"encode": x.T @ d_code, "shift": d_code.sum(axis=0), "signal": code.T @ d_signal,
                    "gate": code.T @ d_gate, "attend": (signal * gate).T @ d_strength[:, 0],
                    "judge": whole.T @ off[:, 0], "bias": off.sum(axis=0)}


def trained(x: np.ndarray, bags: np.ndarray, good: np.ndarray, each: np.ndarray, steps: int = 300,
            rate: float = 0.02, decay: float = 1e-4) -> Weights:
    """Weights by Adam on all bags at once; ``each`` says how many documents a bag stands for."""
    rng = np.random.default_rng(1)
    shapes = {"encode": (x.shape[1], CODE), "shift": (CODE,), "signal": (CODE, GATE), "gate": (CODE, GATE),
              "attend": (GATE,), "judge": (CODE,), "bias": (1,)}
    w = {k: (rng.normal(size=s) / np.sqrt(s[0]) * (len(s) > 1 or k in ("attend", "judge"))).astype(np.float32)
         for k, s in shapes.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, slope in scored(w, x, bags, good, each)[1].items():
            slope = slope + decay * w[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope ** 2
            w[k] = w[k] - (rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return w


def fit(docs: DataFrame, labels: DataFrame, usable: Column, most_labels: int = 1500) -> Model | float:
    """Learn from up to ``most_labels`` usable labelled documents of each class, the same ones on every run.

    With labels of one class only, the model is that class; without any, it is 0.5.
    """
    known = labels.filter(usable & F.col("quality").isNotNull()).groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    shares = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    if len(shares) < 2:
        return float(next(iter(shares), 0.5))
    chosen = [known.filter(F.col("good") == good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
              for good in shares]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))  # 2 * most_labels rows at most

    def run(batch: pa.RecordBatch) -> dict:
        x, bags = encoded(batch)
        return {"good": batch.column("good"), "x": [part.tobytes() for part in np.split(x, bags[1:])]}

    rows = map_texts(docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id").select("text", "good"), run,
                     "good boolean, x binary").collect()
    parts = [np.frombuffer(r["x"], np.float32).reshape(-1, WIDTH) for r in rows]
    good = np.array([r["good"] for r in rows], np.float32)
    if len(set(good.tolist())) < 2:
        return float(good[0]) if len(good) else 0.5
    x = np.concatenate(parts)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 0.01
    each = np.where(good == 1, shares[True] / good.sum(), shares[False] / (1 - good).sum()).astype(np.float32)
    bags = np.cumsum([0, *map(len, parts[:-1])])
    return Model(trained((x - mean) / spread, bags, good, each), mean, spread)


def quality(docs: DataFrame, model: Model | float) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the chance (0 to 1) that it is good. A null text is empty."""

    def run(batch: pa.RecordBatch) -> dict:
        if isinstance(model, float):
            return {"doc_id": batch.column("doc_id"), "score": np.full(batch.num_rows, model)}
        x, bags = encoded(batch)
        chance, _ = scored(model.weights, (x - model.mean) / model.spread, bags)
        return {"doc_id": batch.column("doc_id"), "score": chance.astype(float)}

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, score double")


def held_out_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document with a model learned from the four fifths that are not held out."""
    out = held_out(5, 0)
    return quality(docs, fit(docs, labels, ~out)).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
