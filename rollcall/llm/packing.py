"""Packing token sequences by harmonic classes.

A piece whose length lies just under ``capacity / j`` belongs to class ``j``,
and every bin of that class takes exactly ``j`` pieces. Bins of a class
therefore need no search: a piece's rank in its class says which bin it goes
to, and ranks come from counts, so all workers fill bins at once. Lengths that
would waste more than ``slack`` of their share are cut at the next smaller
share first. What doesn't fill a last bin of its class (at most one bin for
each class, whatever the input's size) is packed best-fit, longest first.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.arrow import doc_key, map_texts, staged, texts
from rollcall.llm.tokenizing import tokenizer

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, share int"
#: Pieces that are ranked together at most, about.
RANKED = 100_000


def cuts(tokens: int, capacity: int, slack: float) -> list[tuple[int, int]]:
    """Lengths and classes of the pieces of one document, in order."""
    out = [(capacity, 1)] * (tokens // capacity)
    left = tokens % capacity
    while left:
        share = capacity // left
        if left * share >= (1 - slack) * capacity:
            out.append((left, share))
            break
        out.append((capacity // (share + 1), share + 1))
        left -= capacity // (share + 1)
    return out


def token_pieces(docs: DataFrame, encode: Callable[[str], np.ndarray], end_id: int, capacity: int,
                 slack: float) -> DataFrame:
    """Every document's tokens, closed by ``end_id``, cut into pieces with their class."""

    def run(batch: pa.RecordBatch) -> dict:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")):
            ids = np.append(encode(text), end_id).astype("<u4")
            start = 0
            for length, share in cuts(len(ids), capacity, slack):
                rows.append((doc, start, length, zlib.crc32(ids[start:start + length].tobytes()), len(ids), share))
                start += length
        return dict(zip(("doc_id", "start", "length", "ids_crc32", "doc_tokens", "share"), map(list, zip(*rows))))

    return map_texts(docs.select("doc_id", "text"), run, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin number for each length: longest first, into the fullest bin with room.

    ``free`` has one bit for each amount of room that some bin has left.
    """
    bins, open_bins, free, used = np.zeros(len(lengths), np.int64), {}, 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        fits = free >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                free &= ~(1 << room)
        else:
            room, at, used = capacity, used, used + 1
        bins[i] = at
        if room > n:
            open_bins.setdefault(room - n, []).append(at)
            free |= 1 << (room - n)
    return bins


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``length`` and ``share`` besides ``doc_id`` and ``start``,
    which order the pieces. Repeated rows are packed like any others.
    """
    groups = max(64, pieces.count() // RANKED)
    order = [doc_key(), F.col("start"), F.col("ids_crc32")]
    ranked = pieces.withColumn("_g", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups)))
    ranked = ranked.withColumn("_n", F.row_number().over(Window.partitionBy("share", "_g").orderBy(*order)))
    counts = pieces.groupBy("share", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups)).alias("_g")).agg(
        F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("share").orderBy("_g")
    counts = counts.select("share", "_g", (F.sum("_c").over(before) - F.col("_c")).alias("_before"))
    full = pieces.groupBy("share").agg(F.floor(F.count(F.lit(1)) / F.col("share")).alias("_full"))
    classes = full.withColumn("_first", F.sum("_full").over(Window.orderBy("share")) - F.col("_full"))
    placed = (ranked.join(counts, ["share", "_g"]).join(F.broadcast(classes), "share")  # a row for each class
              .withColumn("_rank", F.col("_before") + F.col("_n") - 1)
              .withColumn("_bin", F.floor(F.col("_rank") / F.col("share"))))
    placed = staged(placed.select(*pieces.columns, "_rank", "_bin", "_full", "_first"), "packing")
    inside = Window.partitionBy("sequence_id").orderBy("_rank")
    whole = placed.filter(F.col("_bin") < F.col("_full")).withColumn("sequence_id", F.col("_first") + F.col("_bin"))
    whole = whole.withColumn("offset", F.sum("length").over(inside) - F.col("length"))
    used = placed.groupBy("share").agg(F.first("_full").alias("_full")).agg(F.sum("_full")).first()[0] or 0

    def last_bins(frames):
        frames = list(frames)
        if not frames:
            return
        rest = pd.concat(frames, ignore_index=True)
        rest = rest.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
        rest["sequence_id"] = used + best_fit(rest["length"].to_numpy(), capacity)
        rest["offset"] = rest.groupby("sequence_id")["length"].cumsum() - rest["length"]
        yield rest

    names = [*pieces.columns, "sequence_id", "offset"]
    rest = placed.filter(F.col("_bin") >= F.col("_full")).select(*pieces.columns)
    rest = rest.repartition(1).mapInPandas(last_bins, whole.select(*names).schema)
    return whole.select(*names).unionByName(rest)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096,
                   slack: float = 0.02) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row for each piece: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``. A null or empty text is its end token
    alone; an empty table gives no rows; rows that share an id stay apart.
    """
    pieces = staged(token_pieces(docs, lambda text: tokenizer(tokenizer_file).encode(text), end_id, capacity, slack),
                    "pieces")
    return pack(pieces, capacity).drop("share")
