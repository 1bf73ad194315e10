"""Corpus jobs by name: each reads its tables under ``root`` and returns one row for each document or page."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import language
from rollcall.llm.decontamination import contamination
from rollcall.llm.fingerprints import edited_fingerprints
from rollcall.llm.html_text import extract_text
from rollcall.llm.line_dedup import without_repeated_lines
from rollcall.llm.manifest import folded, manifest, proof, row_hash
from rollcall.llm.near_duplicates import near_duplicates
from rollcall.llm.packing import pack_documents
from rollcall.llm.phrases import collocations
from rollcall.llm.quality import held_out_quality
from rollcall.llm.repeated_passages import without_repeated_passages
from rollcall.llm.token_counts import count_tokens
from rollcall.llm.toxicity import held_out, toxicity
from rollcall.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document, an edited copy and how like they are."""
    return edited_fingerprints(read(spark, root, "documents"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document and the digest of what stays."""
    kept = without_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in benchmark passages."""
    return contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    return near_duplicates(read(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that occur elsewhere too, and the digest of the others."""
    kept = without_repeated_passages(read(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from the four fifths that are not held out.

    Every text with a letter gets a language, however far it is from all of them.
    """
    docs, out = read(spark, root, "documents"), held_out(5, 0)
    found = language.identify(docs, language.fit(docs, ~out), least=0.0)
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(read(spark, root, "pages"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity(read(spark, root, "documents"), read(spark, root, "labels"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return count_tokens(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each document's leaf in the dataset's Merkle tree, its proof, and whether a check finds it unchanged.

    A third of the documents is checked with a text whose capitals are lost.
    """
    docs, fields = read(spark, root, "documents"), ["doc_id", "source", "lang", "n_chars", "text"]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_hash(*fields[:-1], small))
    rows = manifest(docs, "doc_id", "lang", fields, changed=changed)
    return rows.select("doc_id", "leaf", "subroot", "root", proof(F.col("path")).alias("proof_sha256"),
                       folded(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The most telling phrases of each language."""
    return collocations(read(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality."""
    return held_out_quality(read(spark, root, "documents"), read(spark, root, "labels"))
