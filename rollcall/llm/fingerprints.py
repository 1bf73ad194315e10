"""Document fingerprints that can be added and subtracted.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors modulo powers of two. The order of paragraphs
therefore doesn't matter, and a paragraph can be inserted or deleted without
reading the rest. The first ``EXACT`` numbers (modulo 2^64) tell equal
documents; the ``ROUGH`` others (modulo 2^32) count word triples with random
signs, so the cosine of two fingerprints estimates how much text they share.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.arrow import doc_key, map_texts, texts
from rollcall.llm.hashing import Spans, grams, mixed, utf8, words

EXACT, ROUGH = 4, 256
SALTS = mixed(np.arange(1, EXACT + 2, dtype=np.uint64))
SECOND = mixed(np.arange(1000, 1256, dtype=np.uint64))
SOLID = np.array([b > 32 for b in range(256)])


def fingerprints(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The exact and the rough part of every text's fingerprint, a row each."""
    batch = pa.RecordBatch.from_pydict({"text": pa.array(values, pa.large_string())})
    data, starts = utf8(batch, "text")
    breaks = np.flatnonzero(data == 10)
    first = np.sort(np.r_[starts[:-1], breaks + 1])
    last = np.sort(np.r_[starts[1:], breaks])
    ends = np.searchsorted(breaks, starts) + np.arange(len(starts))  # paragraphs before each text
    row = np.repeat(np.arange(len(values)), np.diff(ends))
    spans = Spans(data)
    own = spans.hash(first, last)
    other = Spans(data, SECOND).hash(first, last) + (last - first).astype(np.uint64)
    exact = np.zeros((len(values), EXACT), np.uint64)
    for i in range(EXACT):
        total = np.r_[np.uint64(0), np.cumsum(mixed(own * (SALTS[i] | np.uint64(1)) + mixed(other ^ SALTS[i + 1])))]
        exact[:, i] = total[ends[1:]] - total[ends[:-1]]
    begin, end, text = words(data, starts, SOLID)
    paragraph = np.searchsorted(first, begin, "right")
    keys, whole = grams(spans.hash(begin, end), paragraph, 3)
    keys, text = np.r_[keys[whole], own[last > first]], np.r_[text[:len(whole)][whole], row[last > first]]
    place = text * ROUGH + (keys % np.uint64(ROUGH)).astype(np.int64)
    sign = np.where(keys >> np.uint64(63), 1.0, -1.0)
    rough = np.bincount(place, sign, len(values) * ROUGH).astype(np.int64).astype(np.int32)
    return exact, rough.reshape(-1, ROUGH)


def written(exact: np.ndarray, rough: np.ndarray) -> list[str]:
    return [base64.b64encode(a.tobytes() + b.tobytes()).decode() for a, b in zip(exact, rough)]


def parsed(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw[:8 * EXACT], np.uint64), np.frombuffer(raw[8 * EXACT:], np.int32)


def combined(fingerprint: str, change: str, sign: int = 1) -> str:
    """The fingerprint after the paragraphs of ``change`` were inserted (or, with -1, deleted)."""
    (a, b), (c, d) = parsed(fingerprint), parsed(change)
    return written(*([x + y] if sign > 0 else [x - y] for x, y in ((a, c), (b, d))))[0]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row the cosine of rough parts, from 0 to 1; 1 if they are equal."""
    x, y = a.astype(float), b.astype(float)
    cosine = (x * y).sum(axis=1) / np.maximum(np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1), 1e-12)
    return np.where((a == b).all(axis=1), 1.0, np.clip(cosine, 0.0, 1.0))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each text beside that of the next larger id; the last meets the first.

    Ids are dealt into ranges of similar size, and the first text of each range
    is also sent to the range before it, so texts move once.
    """
    keyed = docs.select("doc_id", doc_key().alias("_key"), F.coalesce("text", F.lit("")).alias("text"))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = np.unique(keyed.approxQuantile("_key", [i / parts for i in range(1, parts)], 0.1 / parts)).astype(np.int64)
    heads = keyed.select("_key").distinct()

    @F.arrow_udf("int")
    def part(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cut, key.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    # a row for each range
    heads = sorted(heads.groupBy(part("_key").alias("part")).agg(F.min("_key").alias("first")).collect())
    before = {r["first"]: heads[i - 1]["part"] for i, r in enumerate(heads)}
    keys = np.array(sorted(before), np.int64)
    owners = np.array([before[int(k)] for k in keys], np.int32)

    @F.arrow_udf("int")
    def owner(key: pa.Array) -> pa.Array:
        """The range before the one that starts with the key, or null."""
        values = key.to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
        return pa.array(owners[at], mask=keys[at] != values)

    goes = keyed.withColumns({"_part": part("_key"), "_owner": owner("_key")})
    to = F.array_compact(F.array(F.struct(F.lit(False).alias("copy"), F.col("_part").alias("part")), F.when(
        F.col("_owner").isNotNull(), F.struct(F.lit(True).alias("copy"), F.col("_owner").alias("part")))))
    sent = goes.select("doc_id", "_key", "text", F.explode(to).alias("_to"))
    order = Window.partitionBy("_to.part").orderBy("_to.copy", "_key", F.xxhash64("text"))
    return sent.withColumn("next_text", F.lead("text").over(order)).filter(~F.col("_to.copy")).select(
        "doc_id", "text", "next_text")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and of the texts with their second half replaced.

    The last half of each text gives way to the start of the next document's.
    ``near_edited`` and ``near_next`` say how like the text's fingerprint is to
    the edited text's and to the next document's. A null text is empty.
    """

    def run(batch: pa.RecordBatch) -> dict:
        own, after = texts(batch, "text"), texts(batch, "next_text")
        edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(own, after)]
        (exact, rough), (new, changed) = fingerprints(own), fingerprints(edited)
        following = fingerprints(after)[1]
        return {"doc_id": batch.column("doc_id"), "n_chars": [len(a) for a in own],
                "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                "fingerprint": written(exact, rough), "edited_fingerprint": written(new, changed),
                "near_edited": likeness(rough, changed), "near_next": likeness(rough, following)}

    return map_texts(with_next_text(docs), run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double")
