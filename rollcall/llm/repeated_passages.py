"""Removing every passage that occurs more than once, wherever it starts.

A byte goes if a string of ``LENGTH`` bytes around it starts at two places or
more. Windows of that length are grouped by the least hash among the shorter
strings (``GRAM`` bytes) inside them, which equal windows share. Neighbouring
windows with the same least string form a run, about one for every hundred
bytes. Runs whose least string occurs once can't repeat. Runs that are equal as
a whole repeat in all their windows. Only where runs agree in part, at the ends
of repeated passages, are windows compared one by one, with one run standing
for all of its copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrow import map_texts, staged
from rollcall.llm.hashing import Spans, mixed, utf8

LENGTH, GRAM = 400, 200


def least_places(keys: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbours the place of the least one, the first of equals."""
    place, reach = np.arange(len(keys), dtype=np.int32), 1

    def joined(keys: np.ndarray, place: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        later = keys[step:] < keys[:-step]
        return np.where(later, keys[step:], keys[:-step]), np.where(later, place[step:], place[:-step])

    while 2 * reach <= width:
        keys, place = joined(keys, place, reach)
        reach *= 2
    return joined(keys, place, width - reach)[1] if reach < width else place


def runs(docs: DataFrame) -> DataFrame:
    """Runs of windows: the hash of their least string, of their whole text, and where they stand."""

    def run(batch: pa.RecordBatch) -> dict | None:
        data, starts = utf8(batch, "text")
        if len(data) < LENGTH:
            return None
        spans, at = Spans(data), np.arange(len(data) - GRAM + 1)
        place = least_places(spans.hash(at, at + GRAM), LENGTH - GRAM + 1)
        row = np.repeat(np.arange(batch.num_rows), np.diff(starts))
        first = np.flatnonzero(row[:len(place)] == row[LENGTH - 1:])
        if not len(first):
            return None
        new = np.r_[True, (np.diff(place[first]) != 0) | (np.diff(row[first]) != 0)]
        size = np.diff(np.r_[np.flatnonzero(new), len(first)])
        first = first[new]
        least = place[first].astype(np.int64)
        whole = mixed(spans.hash(first, first + size - 1 + LENGTH) + (least - first).astype(np.uint64))
        return {"least": spans.hash(least, least + GRAM).view(np.int64), "whole": whole.view(np.int64),
                "row": batch.column("row").to_numpy()[row[first]], "start": first - starts[row[first]], "size": size}

    return map_texts(docs.select("row", "text"), run, "least long, whole long, row long, start int, size int")


def windows(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """A hash for every window of the runs in ``asked``."""
    asked = asked.groupBy("row").agg(F.collect_list(F.struct("start", "size", "alone")).alias("runs"))

    def run(batch: pa.RecordBatch) -> dict:
        data, starts = utf8(batch, "text")
        lists = batch.column("runs")
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
        start, size, alone = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        place = np.repeat(start, size) + inner
        first = np.repeat(starts[row], size) + place
        return {"window": Spans(data).hash(first, first + LENGTH).view(np.int64), "start": place,
                "row": np.repeat(batch.column("row").to_numpy()[row], size), "alone": np.repeat(alone, size)}

    texts = docs.select("row", "text").join(asked, "row").dropDuplicates(["row"])
    return map_texts(texts, run, "window long, row long, start int, alone boolean")


def repeated(docs: DataFrame) -> DataFrame:
    """``row`` and ``spans``: starts of repeated windows, as runs of ``size`` neighbours."""
    found = runs(docs)
    several = found.groupBy("least").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("a"),
                                         F.max("whole").alias("b")).filter("n > 1")
    # written before it is joined: the join can then split a string that very many documents hold
    several = staged(several.select("least", (F.col("a") != F.col("b")).alias("differ")), "several")
    found = staged(found.join(several, "least"), "runs")
    forms = found.groupBy("least", "whole", "differ").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start", "size")).alias("one"))
    forms = staged(forms, "forms")
    copied = found.join(forms.filter("n > 1").select("least", "whole"), ["least", "whole"]).select(
        "row", "start", "size")
    asked = forms.filter("differ").select("one.*", (F.col("n") == 1).alias("alone"))
    single = staged(windows(docs, asked), "windows")
    again = staged(single.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window"), "again")
    partly = single.filter("alone").join(again, "window").select("row", "start", F.lit(1).alias("size"))
    return copied.unionByName(partly).groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``kept`` has the remaining bytes of the text in UTF-8; a cut may split a
    character. A null text is empty, and rows that are equal in id and text are
    copies of each other like any others.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row"))

    def run(batch: pa.RecordBatch) -> dict:
        out = {"doc_id": batch.column("doc_id"), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            gone = np.zeros(len(data) + 1, np.int64)
            if spans.is_valid:
                start, size = (x.to_numpy() for x in spans.values.flatten())
                np.add.at(gone, start, 1)
                np.add.at(gone, start + size - 1 + LENGTH, -1)
            gone = np.cumsum(gone[:-1]) > 0
            out["n_bytes"].append(len(data))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            out["kept"].append(data[~gone].tobytes())
        return out

    return map_texts(docs.join(repeated(docs), "row", "left"), run,
                     "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
