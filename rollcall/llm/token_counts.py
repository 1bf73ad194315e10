"""Counting tokens without building them.

A byte-pair tokenizer starts afresh at every word, so as a transducer it is
back in its first state there: each distinct word is one arc that carries the
number of tokens it emits. The map of a chunk of text is then the constant
first state with a sum, and chunks of any length compose by addition. Arcs are
compiled when a word is first met, by the tokenizer's own merges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollcall.llm.arrow import map_texts, texts
from rollcall.llm.tokenizing import tokenizer


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``; a null text is empty."""

    def run(batch: pa.RecordBatch) -> dict:
        counts = np.array([tokenizer(tokenizer_file).count(text) for text in texts(batch, "text")], np.int64)
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0)
        return {"doc_id": batch.column("doc_id"), "n_bytes": size.cast(pa.int64()), "n_tokens": pa.array(counts),
                "over_limit": pa.array(counts > limit)}

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
