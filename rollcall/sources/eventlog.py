"""Writers for the date-partitioned tables: the event log and the rollups.

The event log is insert-only. An append first removes ids already stored in
the dates the batch touches, so replaying a batch (or an overlapping one)
adds nothing. Rollup tables are rewritten one whole date partition at a time
with dynamic partition overwrite, so untouched dates are never rewritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.sources.schemas import EVENT_LOG


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def touched_dates(df: DataFrame, col: str = "date") -> list:
    """Distinct dates of a batch: at most one per calendar day, so always small."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def date_folder(path: str, date) -> str:
    return child(path, f"date={date.isoformat()}")


def date_files(spark: SparkSession, path: str, dates: list) -> dict:
    """The names of the files of those ``dates`` that the table at ``path`` has a folder for; each write has names of its own."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    wanted = {f"date={d.isoformat()}": d for d in dates}
    folders = [f.getPath() for f in fs.listStatus(root)]
    return {wanted[f.getName()]: {x.getPath().getName() for x in fs.listStatus(f)} for f in folders if f.getName() in wanted}


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_LOG).parquet(path)


def by_date(df: DataFrame, col: str = "date") -> DataFrame:
    """Rows of one date together, while adaptive execution splits large dates among several tasks."""
    return df.hint("rebalance", col)


def append_events(spark: SparkSession, events: DataFrame, path: str, schema: StructType = EVENT_LOG,
                  unique: bool = False, dates: list | None = None) -> int:
    """Append events whose id is not yet stored; returns the number of dates touched.

    ``unique`` says that no id occurs twice in ``events``, which saves looking for copies;
    ``dates`` are the dates of ``events``, where they are known.

    Only the partitions of the batch's own dates are read to find stored ids,
    so the check costs one day's rows, not the whole log. A new log is written
    at once, without looking at the events first.
    """
    events = events.select(*schema.fieldNames())
    if not unique:
        events = events.dropDuplicates(["id"])
    exists = table_exists(spark, path)
    if exists:
        dates = touched_dates(events) if dates is None else dates
        if not dates:
            return 0
        stored = read_event_log(spark, path).filter(F.col("date").isin(dates)).select("id", "date")
        events = events.join(stored, ["id", "date"], "left_anti")
    (by_date(events).sortWithinPartitions("date", "school_id", "recorded_at")
     .write.mode("append").partitionBy("date").parquet(path))
    return len(dates if exists else touched_dates(read_event_log(spark, path)))


def overwrite_dates(df: DataFrame, path: str, partition_col: str = "date") -> None:
    """Replace exactly the date partitions present in ``df`` and leave the others."""
    (by_date(df, partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def write_partitioned(df: DataFrame, path: str, partition_col: str = "date") -> None:
    by_date(df, partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(path)


def staged(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage.

    Used before a job rewrites a table it also reads from.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def child(path: str, name: str) -> str:
    return os.path.join(path, name)
