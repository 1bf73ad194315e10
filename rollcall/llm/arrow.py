"""Small helpers to run a Python function over Arrow batches of a DataFrame.

Rows travel in the order Spark's partitions give them; a batch is cut into
slices of bounded text size, so one task never holds more than a slice (or one
very long text) besides the batch itself.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.sources.tables import new_run_dir

SLICE_BYTES = 1 << 20
#: Stands for a null document id: after every real one.
LAST_ID = (1 << 63) - 1


def doc_key(column: str = "doc_id") -> Column:
    """The document id as a number; a null id counts as the last document."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST_ID))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces whose ``column`` holds about ``most`` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_binary())
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + most, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column as Python strings, null as the empty string."""
    return [x or "" for x in batch.column(column).to_pylist()]


def each(column: pa.Array) -> Iterator[str]:
    """The column's texts one after the other, null as the empty string, without holding all at once."""
    for start in range(0, len(column), 100):
        for value in column.slice(start, 100).to_pylist():
            yield value or ""


def map_texts(df: DataFrame, fn: Callable[[pa.RecordBatch], dict | None], schema: str | StructType,
              column: str = "text") -> DataFrame:
    """Apply ``fn`` to slices of ``df``; it returns the columns of ``schema`` by name, or None for no rows."""
    names = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            out = fn(part)
            if out is not None:
                yield pa.RecordBatch.from_arrays(
                    [out[f.name] if isinstance(out[f.name], pa.Array) and out[f.name].type == f.type
                     else pa.array(out[f.name], f.type) for f in names], schema=names)

    return df.mapInArrow(run, schema)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps don't compute it again."""
    path = os.path.join(new_run_dir(df.sparkSession, name), "part")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text are in ``rows`` (``doc_id`` and ``text_hash``)."""
    doc, text_hash = spare(docs, "_doc"), spare(docs, "_hash")
    rows = rows.select(doc_key().alias(doc), F.col("text_hash").alias(text_hash)).distinct()
    keyed = docs.withColumns({doc: doc_key(), text_hash: F.xxhash64("text")})
    return keyed.join(rows, [doc, text_hash], "left_anti").select(*docs.columns)
