"""Reading the cached tables and request logs, and locating shared storage.

Every table is read with its declared schema so Parquet prunes columns and
pushes filters into the scan. Paths are always arguments: a table ``name``
lives at ``{root}/{name}.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` under ``root`` with its declared types.

    Columns absent from the files come back null; columns the schema does not
    declare are not read at all.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(root, name))
    path = os.path.join(root, f"{name}.{fmt}")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


class Tables:
    """Lazy accessor for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session with no
    such setting gets a fresh folder of its own; on a cluster the setting is
    required, because executors must all reach it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="rollcall-")
    sc.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "rollcall", f"{job}-{uuid.uuid4().hex[:12]}")
