"""A live view of today: who has come to each school, who is late and who is still inside.

The view follows the event log that check-in streams append to. After each
batch only the days that the batch touched are read again, so late and repeated
events change nothing but their own day, and past days leave no state behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.rollup import DAILY_CUTOFF, DAILY_KEY, attendance_daily, is_late
from rollcall.sources import eventlog

LIVE_COLUMNS = ["school_id", "person_id", "person_type", "date", "first_check_in", "last_check_out", "status",
                "total_events", "last_event_at", "last_device_id", "on_site"]


def live_day(events: DataFrame) -> DataFrame:
    """The daily row of each person in ``events`` with lateness, their latest event and whether they are inside."""
    last = events.filter(F.col("person_id").isNotNull()).groupBy(*DAILY_KEY).agg(
        F.max(F.struct("recorded_at", "id", "device_id", "event_type")).alias("_last"))
    late = F.when(is_late("first_check_in", F.lit(DAILY_CUTOFF)), "Terlambat").otherwise(F.col("status"))
    return attendance_daily(events).withColumn("status", late).join(last, DAILY_KEY).select(
        *LIVE_COLUMNS[:8], F.col("_last.recorded_at").alias("last_event_at"), F.col("_last.device_id").alias("last_device_id"),
        (F.col("_last.event_type") == "check_in").alias("on_site"))


def versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The numbered versions of the view at ``path`` and whether each is complete."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return {int(n): eventlog.table_exists(spark, eventlog.child(eventlog.child(path, n), "_SUCCESS"))
            for n in names if n.isdigit()}


def read_live_day(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of the view, or None before the first."""
    done = [n for n, complete in versions(spark, path).items() if complete]
    return spark.read.parquet(eventlog.child(path, str(max(done)))).select(*LIVE_COLUMNS) if done else None


class LiveDay:
    """A hook for ``EventLogWriter`` that keeps the view at ``view_path`` up to date.

    Each batch writes a new version whole, so readers never see half a view and
    a batch that dies leaves the last one in place. Versions that this object
    wrote go once two newer ones exist.
    """

    def __init__(self, log_path: str, view_path: str):
        self.log_path, self.view_path = log_path, view_path
        self.made: list[str] = []

    def __call__(self, spark: SparkSession, dates: list) -> None:
        if not dates:
            return
        events = eventlog.read_event_log(spark, self.log_path).filter(F.col("date").isin(dates))
        before = read_live_day(spark, self.view_path)
        days = events.select("school_id", "date")
        if before is not None:
            days = days.unionByName(before.select("school_id", "date"))
        today = days.groupBy("school_id").agg(F.max("date").alias("date"))
        view = live_day(events.join(today, ["school_id", "date"], "left_semi"))
        if before is not None:
            view = view.unionByName(before.filter(~F.col("date").isin(dates)).join(today, ["school_id", "date"], "left_semi"))
        path = eventlog.child(self.view_path, str(max(versions(spark, self.view_path), default=0) + 1))
        view.select(*LIVE_COLUMNS).write.parquet(path)
        self.made.append(path)
        if len(self.made) > 2:
            old = spark._jvm.org.apache.hadoop.fs.Path(self.made.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
