"""Phrases whose words stand together far more often than chance would have it.

Words are numbered by a 64-bit hash, and a phrase is the string of its words'
numbers. Each task counts phrases in burst tries: hash tables that split into a
table for each next byte when they grow too large. A full trie gives up its
largest subtrees as sorted runs, which Spark adds up. Longer phrases can't be
more frequent than those inside them, so texts are read once for each length,
and a bitmap of fixed size says which shorter phrases may be frequent. On a huge
corpus the bitmap fills up and lets more phrases through to the exact counts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.arrow import slices, staged
from rollcall.llm.hashing import Spans, grams, mixed, utf8, words

#: Words end at white space and phrases at punctuation and line ends too.
BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
LETTER = ~BREAK & ~np.isin(np.arange(256), [0x20, 0x09])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
VALUES = mixed(LOWER.astype(np.uint64) + np.uint64(1))
#: Entries of a table before it splits, entries of a task, and bits of the bitmap.
BURST, HELD, BITS = 1 << 14, 200_000, 1 << 25
WORD = 8
#: Parts of a language's phrases that are ranked on their own first.
PARTS = 64
#: Bytes of text counted at once: little, as a trie keeps the memory between such passing arrays from being given back.
SLICE = 1 << 18
COUNTS = "lang string, phrase binary, n long"


class Trie:
    """Counts of byte strings of which none is the start of another."""

    def __init__(self):
        self.root: dict | list = {}
        self.size = 0

    def add(self, keys: list[bytes], counts: list[int]) -> None:
        """Add sorted, distinct ``keys``."""
        self.root = self._add(self.root, 0, keys, counts, 0, len(keys))

    def _add(self, node: dict | list, depth: int, keys: list[bytes], counts: list[int], start: int, end: int) -> dict | list:
        if isinstance(node, dict):
            before = len(node)
            for i in range(start, end):
                node[keys[i]] = node.get(keys[i], 0) + counts[i]
            self.size += len(node) - before
            return self._burst(node, depth) if len(node) > BURST else node
        while start < end:
            byte = keys[start][depth]
            stop = bisect_left(keys, byte + 1, start, end, key=lambda k: k[depth])
            node[byte] = self._add(node[byte], depth + 1, keys, counts, start, stop)
            start = stop
        return node

    def _burst(self, table: dict, depth: int) -> list:
        node: list = [{} for _ in range(256)]
        for key, n in table.items():
            node[key[depth]][key] = n
        return [self._burst(x, depth + 1) if len(x) > BURST else x for x in node]

    def spill(self, rest: int) -> Iterator[list[tuple[bytes, int]]]:
        """Take out whole subtrees, the largest first, as sorted runs until ``rest`` entries are left."""
        subtrees = self.root if isinstance(self.root, list) else [self.root]
        found = sorted(((sum(map(len, tables(x))), i) for i, x in enumerate(subtrees)), reverse=True)
        for n, i in found:
            if self.size <= rest or not n:
                break
            yield sorted(item for table in tables(subtrees[i]) for item in table.items())
            subtrees[i] = {}
            self.size -= n
        if not isinstance(self.root, list):
            self.root = subtrees[0]


def tables(node: dict | list) -> Iterator[dict]:
    if isinstance(node, dict):
        yield node
    else:
        for child in node:
            yield from tables(child)


def places(ids: np.ndarray, row: np.ndarray, k: int, lang: np.ndarray) -> np.ndarray:
    """For every ``k`` consecutive words their place in the bitmap."""
    return (mixed(grams(ids, row, k)[0] + lang[:max(len(ids) - k + 1, 0)]) % np.uint64(BITS)).astype(np.int64)


def language_number(lang: str) -> int:
    return int.from_bytes(lang.encode()[:8].ljust(8, b"\0"), "little")


def phrase_counts(docs: DataFrame, k: int, frequent: Broadcast | None = None) -> DataFrame:
    """How often each language has each ``k`` words in a row, in parts to add up.

    ``frequent`` is the bitmap of phrases of ``k - 1`` words. The text of a
    single word follows its number.
    """

    def found(part: pa.RecordBatch) -> Iterator[tuple[str, list[bytes], list[int]]]:
        data, starts = utf8(part, "text")
        first, last, row = words(data, starts, LETTER)
        if len(first) < k:
            return
        ids = Spans(data, VALUES).hash(first, last)
        piece = np.cumsum(BREAK[data], dtype=np.int32)[first] + row  # grows where a phrase ends
        langs = part.column("lang").dictionary_encode()
        names, lang = langs.dictionary.to_pylist(), langs.indices.to_numpy()[row]
        usable = piece[:len(ids) - k + 1] == piece[k - 1:]
        if frequent is not None:
            numbers = np.array([language_number(x) for x in names], np.uint64)[lang]
            place = places(ids, row, k - 1, numbers)
            known = frequent.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
            usable &= known[:-1] & known[1:]
        at = np.flatnonzero(usable)
        columns = [ids[at + i] for i in range(k)]
        order = np.lexsort([*columns[::-1], lang[at]])
        at, columns = at[order], [lang[at][order], *[c[order] for c in columns]]
        new = np.flatnonzero(reduce(np.logical_or, [np.diff(c, prepend=~c[:1]) != 0 for c in columns]))
        counts = np.diff(np.r_[new, len(at)]).tolist()
        keys = np.stack([c[new] for c in columns[1:]], axis=1).astype(">u8").view(f"V{WORD * k}").ravel().tolist()
        if k == 1:
            low = LOWER[data].tobytes()
            keys = [key + low[a:b] for key, a, b in zip(keys, first[at[new]].tolist(), last[at[new]].tolist())]
        ends = np.searchsorted(columns[0][new], np.arange(len(names) + 1))
        for name, a, b in zip(names, ends, ends[1:]):
            yield name, keys[a:b], counts[a:b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, Trie] = {}

        def spilled(rest: float) -> Iterator[pa.RecordBatch]:
            for name, trie in tries.items():
                for items in trie.spill(int(rest * trie.size)):
                    phrases, counts = zip(*items)
                    yield pa.RecordBatch.from_pydict({"lang": [name] * len(items), "phrase": phrases, "n": counts})

        for part in slices(batches, "text", SLICE):
            for name, keys, counts in found(part):
                tries.setdefault(name, Trie()).add(keys, counts)
            if sum(trie.size for trie in tries.values()) > HELD:
                yield from spilled(0.5)
        yield from spilled(0)

    return docs.mapInArrow(run, COUNTS)


def bitmap(phrases: DataFrame, k: int) -> np.ndarray:
    """``BITS`` bits, one set for each of the ``phrases`` of ``k`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.frombuffer(b"".join(x[:WORD * k] for x in batch.column("phrase").to_pylist()), ">u8").astype(np.uint64)
            lang = np.array([language_number(x) for x in batch.column("lang").to_pylist()], np.uint64)
            place = places(ids, np.zeros(len(ids)), k, np.repeat(lang, k))[::k]
            yield pa.RecordBatch.from_pydict({"place": place + 1})

    rows = phrases.select("lang", "phrase").mapInArrow(run, "place long").groupBy(
        F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    found = np.zeros(BITS >> 3, np.uint8)
    for r in rows.collect():  # of fixed size in all
        part = np.frombuffer(r["bits"], np.uint8)
        found[(r["bucket"] - 1) * len(part):][:len(part)] = part
    return found


def _inside(longest: int, levels: list[DataFrame]) -> DataFrame:
    """The phrases inside longer ones, with the largest count of such a longer phrase."""
    rows = [levels[k - 1].select("lang", "n", F.explode(F.array(*[
        F.expr(f"substring(phrase, {WORD * start + 1}, {WORD * size})")
        for size in range(2, k) for start in range(k - size + 1)])).alias("phrase")) for k in range(3, longest + 1)]
    return reduce(DataFrame.unionByName, rows).groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` (3 or more) words of each language.

    Returns ``lang, rank, phrase, a, l, r, n, score``. A phrase that occurs
    ``a`` times, ``least`` or more, is cut in two where its parts, which occur
    ``l`` and ``r`` times, explain it best: ``score`` is ``a * a / (l * r)`` in
    millionths. ``n`` counts all words of the language. Phrases inside a longer
    one that occurs ``covered`` percent as often or more are left out. Null texts
    have no words, a null language is ``und``, and repeated rows count each time.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    spark, levels, frequent = docs.sparkSession, [], None
    for k in range(1, longest + 1):
        # runs are dealt out as they are: counting them before that again would take much memory for few rows less
        counts = phrase_counts(docs, k, frequent).repartition("lang", "phrase").groupBy("lang", "phrase").agg(
            F.sum("n").alias("n"))
        counts = staged(counts if k == 1 else counts.filter(F.col("n") >= least), f"phrases-{k}")
        if k == 1:
            totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
            counts = counts.filter(F.col("n") >= least)
        levels.append(counts)
        if k < longest:
            frequent = spark.sparkContext.broadcast(bitmap(counts, k))
    single = levels[0].select("lang", F.expr(f"substring(phrase, 1, {WORD})").alias("id"), "n",
                              F.decode(F.expr(f"substring(phrase, {WORD + 1})"), "UTF-8").alias("word"))
    found = reduce(DataFrame.unionByName, levels[1:])
    parts = single.select("lang", F.col("id").alias("part"), "n").unionByName(found.withColumnRenamed("phrase", "part"))
    size = (F.octet_length("phrase") / WORD).cast("int")
    cuts = found.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr(f"substring(phrase, 1, {WORD} * cut)"),
                             "right": F.expr(f"substring(phrase, {WORD} * cut + 1)")})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("cast(cast(a as decimal(16)) * cast(a as decimal(16)) * 1000000 as decimal(38))"
                   " div cast(cast(l as decimal(16)) * cast(r as decimal(16)) as decimal(38))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    best = best.join(_inside(longest, levels), ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True)))
    named = best.select("lang", "phrase", "a", "best.*")
    for i in range(longest):
        named = named.withColumn("id", F.expr(f"substring(phrase, {WORD * i + 1}, {WORD})")).join(
            single.select("lang", "id", F.col("word").alias(f"word{i}")), ["lang", "id"], "left").drop("id")
    named = named.withColumn("phrase", F.concat_ws(" ", *[f"word{i}" for i in range(longest)]))
    named, order = named.withColumn("part", F.pmod(F.hash("phrase"), F.lit(PARTS))), [F.desc("score"), F.desc("a"), "phrase"]
    for key in (["lang", "part"], ["lang"]):  # the best of each part first, so that no language meets in one task
        rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
        named = named.withColumn("rank", rank).filter(F.col("rank") <= top)
    return named.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
