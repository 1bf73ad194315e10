"""A Merkle tree over a dataset, so that any row can be proven to be in it unchanged.

Rows are the leaves of one tree for each group (a language, say), and the
groups' roots are the leaves of a last tree. A leaf's place is the number of
smaller ids in its group. Ids are kept as a bitmap in words of 64 bits, empty
ones left out; a directory says how many ids lie before each word, and counting
the bits below an id in its word gives its place, without sorting any rows.
Nodes are then gathered by the number of their run into arrays of ``FAN`` slots,
which become the nodes of the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.arrow import staged

FAN = 8
#: Stands for the word of null ids: after those of all real ids.
LAST_WORD = 1 << 62


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def row_hash(*fields: Column | str) -> Column:
    """The digest of a row: each field as its length in bytes and its text, or ``-`` if it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered_words(rows: DataFrame) -> DataFrame:
    """The bitmap of each ``part`` in words, with the number of rows ``before`` each word.

    Words are spread over tasks by range, so that only one sum for each task
    is added up in one place.
    """
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    words = rows.groupBy("part", "word").agg(F.bit_or(bit).alias("bits"), F.count(F.lit(1)).alias("n"))
    words = staged(words.repartitionByRange("part", "word").withColumn("task", F.spark_partition_id()), "bitmap")
    earlier = Window.partitionBy("part").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sums = words.groupBy("part", "task").agg(F.sum("n").alias("sum")).select(
        "part", "task", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part", "task").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    return words.join(sums, ["part", "task"]).select(
        "part", "word", "bits", (F.col("base") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("before"),
        F.coalesce(F.bit_count("bits") == F.col("n"), F.lit(False)).alias("unique"))


def placed(rows: DataFrame) -> DataFrame:
    """``rows`` (``part, id, hash`` and others) with ``pos``, their place in their part by id.

    Where ids repeat, or are null (they come last), the hash decides.
    """
    rows = rows.withColumn("word", F.coalesce(F.shiftright("id", 6), F.lit(LAST_WORD)))
    words = staged(numbered_words(rows), "directory")
    below = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))")
    order = Window.partitionBy("part", "word").orderBy(F.asc_nulls_last("id"), "hash")
    found = rows.join(words.filter("unique"), ["part", "word"]).withColumn("pos", F.col("before") + below)
    repeated = rows.join(words.filter("not unique"), ["part", "word"]).withColumn(
        "pos", F.col("before") + F.row_number().over(order) - 1)
    return found.unionByName(repeated).drop("word", "bits", "before", "unique")


def tree(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold the ``nodes`` (``part, pos, hash, item``) of each part to its top.

    Every ``FAN`` consecutive nodes become the digest of their hashes, until
    one is left. Returns ``part, item, hash, top, path`` for every node, where
    ``path`` has the hashes left and right of it and of the nodes above it, and
    ``part, hash`` for every top.
    """
    powers = F.array(*[F.lit(FAN ** i) for i in range(21)])
    sizes = nodes.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.size(F.filter(powers, lambda p: p < F.col("n"))).alias("height"))
    level = staged(nodes.join(sizes, "part"), "leaves")
    known = level.filter("height = 0").select("part", "pos", "item", "hash")
    tops, runs = [known], []
    for i in range(sizes.agg(F.max("height")).first()[0] or 0):
        slots = F.array_sort(F.collect_list(F.struct("pos", "hash", *(["item"] if i == 0 else []))))
        level = staged(level.filter(F.col("height") > i).groupBy(
            "part", "height", F.floor(F.col("pos") / FAN).alias("run")).agg(slots.alias("slots")).select(
            "part", "height", F.col("run").alias("pos"), "slots", digest(F.concat_ws("", "slots.hash")).alias("hash")),
            "level")
        runs.append(level)
        tops.append(level.filter(F.col("height") == i + 1).select("part", "pos", "hash"))
    step = "struct<left: string, right: string>"
    start = [F.col("hash").alias("top"), F.array().cast(f"array<{step}>").alias("path")]
    above = tops[-1].select("*", *start)
    for i in reversed(range(len(runs))):
        beside = F.transform("slots", lambda slot, k: F.struct(slot.alias("slot"), F.struct(
            F.concat_ws("", F.slice(F.col("slots.hash"), F.lit(1), k)).alias("left"),
            F.concat_ws("", F.slice(F.col("slots.hash"), k + 2, F.lit(FAN))).alias("right")).alias("step")))
        below = runs[i].select("part", "pos", beside.alias("slots")).join(
            above.select("part", "pos", "top", "path"), ["part", "pos"])
        below = below.select("part", "top", "path", F.explode("slots").alias("s")).select(
            "part", "s.slot.*", "top", F.concat(F.array("s.step"), "path").alias("path"))
        above = below.unionByName(tops[i].select("*", *start))
    ends = reduce(DataFrame.unionByName, [top.select("part", "hash") for top in tops])
    return above.drop("pos"), ends


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the hashes beside its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof(path: Column) -> Column:
    """The digest of all hashes beside a path, from the leaf up and left to right."""
    return digest(F.concat_ws("", F.transform(path, lambda step: F.concat(step["left"], step["right"]))))


def manifest(docs: DataFrame, id: str, group: str, fields: list[str], **extra: Column) -> DataFrame:
    """``id, leaf, subroot, root, path`` for every row of ``docs``, and the columns in ``extra``.

    ``id`` must be a whole number. Groups are ordered by name as UTF-8 bytes,
    null first. Null fields differ from empty ones. Equal rows are leaves of
    their own. An empty table has no root.
    """
    part = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    item = F.struct(F.col(id).alias("id"), *[value.alias(name) for name, value in extra.items()])
    rows = staged(docs.select(part.alias("part"), F.col(id).cast("long").alias("id"), item.alias("item"),
                              row_hash(*fields).alias("hash")), "rows")
    leaves, subroots = tree(placed(rows).drop("id"))
    order = Window.partitionBy(F.lit(0)).orderBy("part")  # a row for each group
    groups, _ = tree(subroots.select(F.lit("").alias("part"), (F.row_number().over(order) - 1).cast("long").alias("pos"),
                                     "hash", F.col("part").alias("item")))
    roots = groups.select(F.col("item").alias("part"), F.col("top").alias("root"), F.col("path").alias("rest"))
    return leaves.join(roots, "part").select(
        F.col("item.id").alias(id), F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("path", "rest").alias("path"), *[F.col("item")[name].alias(name) for name in extra])
