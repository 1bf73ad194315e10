"""Removing lines that earlier documents hold already, so that it can be undone.

An index has three tables. ``lines`` is the exact record of who refers to which
line: a row for every long enough line of every document. ``filters`` holds
cuckoo filters of the lines' keys, one part (shard) of the keys each. ``shared``
has the keys that a filter had seen before when they came again. Most lines
occur once; the filters keep those out of all further work, and only shared
keys are counted exactly, which also removes the filters' rare false alarms.

Documents can be added and taken out at any time: when the document that kept a
shared line goes, the next one that holds the line keeps it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollcall.llm.arrow import doc_key, map_texts, spare, staged, texts
from rollcall.llm.cuckoo import SLOTS, CuckooFilter
from rollcall.llm.hashing import Spans, mixed, utf8, words

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
#: Two independent numbers for each byte, for keys of 128 bits.
VALUES = [mixed(LOWER.astype(np.uint64) + np.uint64(1000 * i)) for i in (1, 2)]
LINES = "doc long, text_hash long, place long, key long, check long"
KEYS = "shard int, layer int, key long, slots binary, stash binary"


def line_keys(docs: DataFrame, least: int) -> DataFrame:
    """Keys of all lines with at least ``least`` characters between white space, and where they stand."""

    def run(batch: pa.RecordBatch) -> dict:
        data, starts = utf8(batch, "text")
        edge = np.r_[0, np.cumsum(data == 10)]  # line breaks before each byte
        solid = np.flatnonzero(~SPACE[data])
        first, last, row = words(data, starts, np.arange(256) != 10)
        low, high = np.searchsorted(solid, first), np.searchsorted(solid, last) - 1
        full = low <= high
        first, last, row = solid[low[full]], solid[high[full]] + 1, row[full]
        chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        long = chars[last] - chars[first] >= least
        first, last, row = first[long], last[long], row[long]
        keys = [Spans(data, v).hash(first, last).view(np.int64) for v in VALUES]
        return {"doc": batch.column("doc").to_numpy()[row], "text_hash": batch.column("text_hash").to_numpy()[row],
                "place": edge[first] - edge[starts[row]], "key": keys[0], "check": keys[1]}

    return map_texts(docs.select(doc_key().alias("doc"), F.xxhash64("text").alias("text_hash"), "text"), run, LINES)


def _shard(shards: int):
    return F.pmod(F.shiftrightunsigned("key", 40), F.lit(shards)).cast("int").alias("shard")


def _layers(rows: pa.Table) -> list[CuckooFilter]:
    rows = rows.sort_by("layer")
    return [CuckooFilter(np.frombuffer(a, np.uint16).reshape(-1, SLOTS).copy(), np.frombuffer(b, np.uint64).copy())
            for a, b in zip(rows["slots"].to_pylist(), rows["stash"].to_pylist())]


def _rows(shard: int, layers: list[CuckooFilter], again: np.ndarray) -> pa.Table:
    n, k = len(layers), len(again)
    return pa.table({
        "shard": pa.array([shard] * (n + k), pa.int32()), "layer": pa.array([*range(n), *[None] * k], pa.int32()),
        "key": pa.array([*[None] * n, *again.tolist()], pa.int64()),
        "slots": pa.array([*[f.slots.tobytes() for f in layers], *[None] * k], pa.binary()),
        "stash": pa.array([*[f.stash.tobytes() for f in layers], *[None] * k], pa.binary())})


def _add(layers: list[CuckooFilter], fresh: np.ndarray) -> None:
    if len(fresh):
        if not layers or layers[-1].room() < len(fresh):
            layers.append(CuckooFilter.sized(len(fresh)))
        layers[-1].add(fresh)


def _meet(key: tuple, new: pa.Table, stored: pa.Table) -> pa.Table:
    """Add a shard's new keys to its filters; tell those that were there, or came more than once."""
    layers = _layers(stored)
    keys, at, count = np.unique(new["key"].to_numpy().view(np.uint64), return_index=True, return_counts=True)
    known = np.zeros(len(keys), bool)
    for layer in layers:
        known |= layer.has(keys)
    several = np.unique(new["key"].to_numpy()[new["several"].to_numpy(zero_copy_only=False)].view(np.uint64))
    _add(layers, keys[~known])
    again = keys[known | (count > 1) | np.isin(keys, several)]
    shard = new["shard"][0].as_py() if new.num_rows else stored["shard"][0].as_py()
    return _rows(shard, layers, again.view(np.int64))


def _leave(key: tuple, keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Take the keys marked ``gone``, which no document refers to any more, out of a shard's filters.

    A key that a filter only seemed to hold takes out the mark of another one.
    The other keys of the shard are therefore looked up, and lost ones added.
    """
    layers, gone = _layers(stored), keys["gone"].to_numpy(zero_copy_only=False)
    numbers = keys["key"].to_numpy().view(np.uint64)
    leaving, held = numbers[gone], numbers[~gone]
    for layer in layers:
        here = layer.has(leaving)
        layer.remove(leaving[here])
        leaving = leaving[~here]
    for layer in layers:
        held = held[~layer.has(held)]
    _add(layers, held)
    return _rows((stored if stored.num_rows else keys)["shard"][0].as_py(), layers, np.zeros(0, np.int64))


@dataclass
class LineIndex:
    lines: DataFrame
    filters: DataFrame
    shared: DataFrame
    shards: int
    least: int

    @classmethod
    def empty(cls, spark, shards: int | None = None, least: int = 10) -> LineIndex:
        """An index without documents. ``shards`` should grow with the corpus; default: 4 for each shuffle partition."""
        shards = shards or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        keys = spark.createDataFrame([], KEYS)
        return cls(spark.createDataFrame([], LINES), keys, keys.select("key"), shards, least)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with the lines of ``docs`` added."""
        added = staged(line_keys(docs, self.least), "lines")

        def once(batches):
            # each key once for a batch, so a line that all documents hold stays a few rows
            for batch in batches:
                key, doc = batch.column("key").to_numpy(), batch.column("doc").to_numpy()
                order = np.lexsort((doc, key))
                key, doc = key[order], doc[order]
                first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
                last = np.r_[first[1:], len(key)] - 1 if len(key) else first
                yield pa.RecordBatch.from_pydict({"key": key[first], "several": doc[first] != doc[last]})

        keys = added.select("key", "doc").mapInArrow(once, "key long, several boolean")
        keys = keys.select(_shard(self.shards), "key", "several")
        met = staged(keys.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(_meet, KEYS), "filters")
        return LineIndex(self.lines.unionByName(added), met.filter("layer is not null"),
                         self.shared.unionByName(met.filter("layer is null").select("key")).distinct(),
                         self.shards, self.least)

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ``doc_id`` is in ``ids``."""
        ids = ids.select(doc_key().alias("doc")).distinct()
        kept = staged(self.lines.join(ids, "doc", "left_anti"), "lines")
        left = self.lines.join(ids, "doc", "left_semi").select("key", F.lit(True).alias("gone")).unionByName(
            kept.select("key", F.lit(False).alias("gone"))).groupBy("key").agg(F.bool_and("gone").alias("gone"))
        left = left.select(_shard(self.shards), "key", "gone").groupBy("shard").cogroup(
            self.filters.groupBy("shard")).applyInArrow(_leave, KEYS)
        return LineIndex(kept, staged(left, "filters"), self.shared, self.shards, self.least)

    def references(self) -> DataFrame:
        """Exact counts of the lines that several documents hold, and the first of these documents."""
        return self._counted(self._held())

    def _held(self) -> DataFrame:
        # each step is written before it is joined: joins can then split a line that very many documents hold
        return staged(self.lines.join(staged(self.shared, "shared"), "key"), "held")

    @staticmethod
    def _counted(held: DataFrame) -> DataFrame:
        return held.groupBy("key", "check").agg(
            F.count(F.lit(1)).alias("lines"), F.min("doc").alias("first"), F.max("doc").alias("last")).filter(
            F.col("first") != F.col("last"))

    def surplus(self) -> DataFrame:
        """For each document the places of the lines that an earlier document keeps."""
        held = self._held()
        extra = held.join(staged(self._counted(held), "references"), ["key", "check"]).filter(
            F.col("doc") != F.col("first"))
        return extra.groupBy("doc", "text_hash").agg(F.collect_set("place").alias("places"))


def without_repeated_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """``docs`` with each shared line only in its first document, and ``n_lines`` and ``n_dropped``.

    ``index`` must hold the lines of ``docs``; by default it is built from them.
    All columns stay. A null text counts as one empty line and becomes empty; a
    null id counts as the last document; rows with one id are one document.
    """
    index = index or LineIndex.empty(docs.sparkSession).insert(docs)
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    doc, text_hash, gone_at = (spare(docs, name) for name in ("_doc", "_hash", "_places"))
    found = docs.select(*names, doc_key().alias(doc), F.xxhash64("text").alias(text_hash)).join(
        index.surplus().select(F.col("doc").alias(doc), F.col("text_hash").alias(text_hash),
                               F.col("places").alias(gone_at)),
        [doc, text_hash], "left").select(*names, gone_at)

    def kept(batch: pa.RecordBatch) -> dict:
        out, lines, dropped = [], [], []
        for text, places in zip(texts(batch, "text"), batch.column(gone_at).to_pylist()):
            lines.append(text.count("\n") + 1)
            dropped.append(len(places or ()))
            if places:
                gone = set(places)
                text = "\n".join([x for i, x in enumerate(text.split("\n")) if i not in gone])
            out.append(text)
        return {n: batch.column(n) for n in names} | {"text": out, "n_lines": lines, "n_dropped": dropped}

    return map_texts(found, kept, StructType([*docs.select(*names).schema, StructField("n_lines", LongType()),
                                              StructField("n_dropped", LongType())]))
