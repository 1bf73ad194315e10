"""Near-duplicate texts by SimHash fingerprints, found by meeting in the middle.

Two fingerprints within ``distance`` bits have a value between them that is at
most half that far from either. Every distinct fingerprint therefore emits all
values within half the distance, and fingerprints that meet at a value are
linked to the smallest of them there. At most 65 distinct 64-bit fingerprints
can meet within one bit of a value, so no group grows with the data, whatever
the number of copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.graph import connected_components
from rollcall.llm.arrow import LAST_ID, doc_key, map_texts, staged, without

#: Shingles whose bits are counted at once.
COUNTED = 1 << 16


def simhash(text: str | None, shingle: int, seed: int) -> int:
    """The fingerprint of a text's word shingles, repeats included; no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(min(shingle, len(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(x), seed) for x in zip(*parts)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED):
        part = np.array(hashes[i:i + COUNTED], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``src, dst`` of distinct fingerprints that connect all within ``distance`` bits of each other."""
    half, rest = distance // 2, (distance + 1) // 2
    masks = [(sum(1 << b for b in bits), n <= half) for n in range(rest + 1) for bits in combinations(range(64), n)]
    masks = [(m - (1 << 64) if m >> 63 else m, near) for m, near in masks]
    flips = F.explode(F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(near).alias("near"))
                                for m, near in masks]))
    met = prints.select("print", flips.alias("_f")).select(
        "print", F.col("_f.near").alias("near"), F.col("print").bitwiseXOR(F.col("_f.mask")).alias("middle"))
    hub = F.min(F.when(F.col("near"), F.col("print"))).over(Window.partitionBy("middle"))
    met = met.select("print", hub.alias("hub")).filter(F.col("hub") != F.col("print"))
    return met.filter(F.bit_count(F.col("hub").bitwiseXOR(F.col("print"))) <= distance).select(
        F.col("print").alias("src"), F.col("hub").alias("dst")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint, component_id, text_hash`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included. Texts without words (null ones too) share fingerprint 0. A null
    id counts as the largest.
    """

    def run(batch: pa.RecordBatch) -> dict:
        prints = [simhash(text, shingle, seed) for text in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "print": prints, "text_hash": batch.column("text_hash")}

    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    prints = staged(map_texts(hashed, run, "doc_id long, print long, text_hash long"), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min(doc_key()).alias("first"))
    groups = connected_components(staged(links(distinct, distance), "links"))
    grouped = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "label", F.coalesce("label", "print"))
    least = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    found = grouped.select("print", "label").join(least, "label").select("print", "component_id")
    return prints.join(found, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("component_id") != LAST_ID, F.col("component_id")).alias("component_id"), "text_hash")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without those near a document of smaller id; all columns stay.

    Rows that share the smallest id of a group all stay. Texts without words, null
    ones too, are one group.
    """
    found = near_duplicates(docs)
    later = found.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return without(docs, later)
