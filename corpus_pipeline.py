"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, root)``, where
``root`` holds the side tables, and returns the documents that stay, with all
their columns; the last returns the packed pieces. ``run`` writes every step's
result to the shared folder, so a lost executor costs a part of one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.arrow import staged
from rollcall.llm.decontamination import without_benchmarks
from rollcall.llm.line_dedup import without_repeated_lines
from rollcall.llm.near_duplicates import one_of_each
from rollcall.llm.packing import pack_documents
from rollcall.llm.queries import read, tokenizer_file
from rollcall.llm.toxicity import fit, toxicity_score

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below ``TOXIC``; the model learns from all their labels."""
    model = fit(docs, read(spark, root, "labels"), F.lit(True))
    return docs.filter(toxicity_score(model) < TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that earlier documents hold; ``n_chars`` follows the text."""
    kept = without_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of."""
    return without_benchmarks(docs, read(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the remaining documents and their places in the sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
