"""Finding benchmark passages in documents by winnowing.

In every run of ``gram`` word groups next to each other, the one with the least
hash is kept as a fingerprint. A passage shared by a document and a benchmark
item has the same words, so it keeps the same fingerprints on both sides, and
any passage of a full window holds at least one. Fingerprints that meet are
extended to the windows around them, which are then compared in full.

The benchmark is small beside the corpus: it is indexed in blocks of bounded
size, and each block is held against all documents, which are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrow import map_texts, without
from rollcall.llm.hashing import Spans, grams, utf8, words

#: Words are runs of digits, letters and whatever lies beyond ASCII.
LETTER = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
FOUND = "doc_id long, text_hash long, n_words long, hits array<long>, items array<long>"


def word_hashes(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the slice, and its row."""
    data, starts = utf8(batch, column)
    first, last, row = words(data, starts, LETTER)
    return Spans(LOWER[data]).hash(first, last), row


def winnowed(hashes: np.ndarray, row: np.ndarray, gram: int, window: int) -> np.ndarray:
    """Positions of the word groups with the least hash (the first one of equals) in each full window."""
    keys, whole = grams(hashes, row, gram)
    run = window - gram + 1
    if len(keys) < run:
        return np.zeros(0, np.int64)
    n = len(keys) - run + 1
    least, at = keys[:n].copy(), np.arange(n)
    for i in range(1, run):
        smaller = keys[i:i + n] < least
        least[smaller], at[smaller] = keys[i:i + n][smaller], np.flatnonzero(smaller) + i
    return np.unique(at[row[:n] == row[window - 1:window - 1 + n]])


class Passages:
    """The windows of a block of benchmark items, ready to be looked up."""

    def __init__(self, ids: list[int], texts: list[str], window: int, gram: int):
        self.window, self.gram = window, gram
        hashes, row = word_hashes(pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())}), "text")
        sizes = np.bincount(row, minlength=len(texts))
        keys, whole = grams(hashes, row, gram)
        self.prints = np.unique(keys[winnowed(hashes, row, gram, window)])
        self.tables = {}
        for n in sorted({min(int(s), window) for s in sizes if s}):
            keys, whole = grams(hashes, row, n)
            wanted = whole & ((sizes[row[:len(keys)]] == n) | (n == window))
            pairs = np.unique(np.rec.fromarrays([keys[wanted], np.array(ids, np.int64)[row[:len(keys)][wanted]]],
                                                names="key,item"))
            self.tables[n] = (np.ascontiguousarray(pairs["key"]), np.ascontiguousarray(pairs["item"]))

    def starts(self, hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of ``n``-word windows that may be in the block."""
        keys, whole = grams(hashes, row, n)
        if n < self.window:
            at = np.flatnonzero(whole)
        else:
            picked = winnowed(hashes, row, self.gram, n)
            own = grams(hashes, row, self.gram)[0][picked]
            picked = picked[member(own, self.prints)]
            at = np.unique((picked[:, None] - np.arange(n - self.gram + 1)).ravel())
            at = at[(at >= 0) & (at < len(keys))]
            at = at[whole[at]]
        return at, keys[at]

    def find(self, hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are hit, and the pairs of row and item that share a window."""
        edge = np.zeros(len(hashes) + 1, np.int64)
        rows, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n, (keys, item) in self.tables.items():
            at, own = self.starts(hashes, row, n)
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            at, low, many = at[high > low], low[high > low], (high - low)[high > low]
            np.add.at(edge, at, 1)
            np.add.at(edge, at + n, -1)
            inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            rows.append(np.repeat(row[at], many))
            items.append(item[np.repeat(low, many) + inner])
        return np.cumsum(edge[:-1]) > 0, np.concatenate(rows), np.concatenate(items)


def member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def blocks(benchmark: DataFrame, most_bytes: int) -> Iterator[tuple[list[int], list[str]]]:
    """The items with text, in runs of about ``most_bytes`` at most."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.select(F.col("item_id").cast("long"), "text").filter(
            "item_id is not null and text is not null").toLocalIterator():
        if ids and size + len(text) > most_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text)
    yield ids, texts


def shared_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, gram: int = 7,
                    block_bytes: int = 8 << 20) -> DataFrame:
    """Words of ``docs`` that lie in a ``window``-word passage of a benchmark item.

    Items of fewer words count as one passage. Returns ``doc_id, text_hash,
    n_words, hits, items`` for every row: positions of hit words and ids of the
    items found.
    A null text has no words; items without id or text are left out.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def against(ids: list[int], texts: list[str]) -> DataFrame:
        block = context.broadcast(Passages(ids, texts, window, gram))

        def run(batch: pa.RecordBatch) -> dict:
            hashes, row = word_hashes(batch, "text")
            hit, rows, items = block.value.find(hashes, row)
            size = np.bincount(row, minlength=batch.num_rows)
            before = np.cumsum(size) - size
            at = np.flatnonzero(hit)
            pairs = np.unique(np.stack([rows, items], axis=1), axis=0)
            return {"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "n_words": size,
                    "hits": lists(row[at], at - before[row[at]], batch.num_rows),
                    "items": lists(pairs[:, 0], pairs[:, 1], batch.num_rows)}

        return map_texts(docs, run, FOUND)

    parts = [against(*block) for block in blocks(benchmark, block_bytes)]
    if len(parts) == 1:
        return parts[0]
    merged = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "text_hash", "n_words").agg(
        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        (F.count(F.lit(1)) / len(parts)).cast("int").alias("_same"))
    # rows that are equal in id and text were merged above and come apart again here
    return merged.withColumn("_same", F.explode(F.sequence(F.lit(1), "_same"))).drop("_same")


def lists(row: np.ndarray, values: np.ndarray, rows: int) -> pa.ListArray:
    """``values``, sorted by ``row``, as one list for each row."""
    ends = np.r_[0, np.cumsum(np.bincount(row.astype(np.int64), minlength=rows))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64()))


def contamination(docs: DataFrame, benchmark: DataFrame, share: int = 20) -> DataFrame:
    """How much of every document is benchmark text.

    A document is contaminated if at least one in ``share`` of its words lies in
    a shared passage. ``items_sha256`` is the digest of the found items' ids,
    sorted as strings and joined by commas.
    """
    found = shared_passages(docs, benchmark)
    hit = F.size("hits").cast("long")
    ids = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        ((hit > 0) & (hit * share >= F.col("n_words"))).alias("contaminated"), "text_hash")


def without_benchmarks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones; all columns stay.

    Documents without words, null ones too, stay, and so do all of an empty benchmark.
    Each of several equal rows is judged alike.
    """
    return without(docs, contamination(docs, benchmark).filter("contaminated"))
