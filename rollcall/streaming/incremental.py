"""Incremental maintenance of the event log and of the tables derived from it.

``EventLogWriter`` takes one batch of raw requests (a micro-batch of a
stream, or a static batch) and brings the date-partitioned event log to the
state a full rebuild over everything seen so far would give:

* ids already stored are skipped, so replays and redelivered copies add nothing;
* the repeat-scan rule sees the stored scans of the batch's dates (and the
  day either side), so flags hold across batch boundaries;
* a late row can change the flag of a stored scan that follows it. When that
  happens the affected date partitions are rebuilt and swapped in with a
  dynamic partition overwrite; otherwise the batch is a plain append.

After each batch the writer calls hooks with the dates it touched, so derived
tables (scan rates, late alerts) are recomputed for those dates only; daily rows
are merged from sums of the log's files. Everything a batch writes is keyed by ids and dates, so re-running a
batch after a failure leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.columns import wall_clock
from rollcall.operators import checkin, rollup
from rollcall.sources import eventlog
from rollcall.sources.schemas import DAILY_SUMS, EVENT_LOG
from rollcall.sources.tables import Tables, new_run_dir

Hook = Callable[[SparkSession, list], None]

DEVICE_COLUMNS = ["request_id", "received_at", "device_key", "body"]
TEACHER_COLUMNS = ["request_id", "received_at", "claims", "x_forwarded_for", "remote_addr", "body"]


class EventLogWriter:
    """Apply batches of device and teacher requests to the event log at ``log_path``.

    ``channels`` names the logs that a unioned stream holds, so that no work is done for the other.
    """

    def __init__(self, dims_root: str, log_path: str, hooks: list[Hook] | None = None,
                 channels: tuple[str, ...] = ("device", "teacher")):
        self.dims_root, self.log_path, self.hooks, self.channels = dims_root, log_path, hooks or [], channels

    # one micro-batch of the unioned request stream
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # small batches need few tasks, which adaptive execution sees to; streams start without it
        adaptive = spark.conf.get("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        try:
            dev, tea = [batch.filter(F.col("channel") == channel).select(*columns) if channel in self.channels else None
                        for channel, columns in (("device", DEVICE_COLUMNS), ("teacher", TEACHER_COLUMNS))]
            self.apply(spark, dev, tea, batch_id)
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)

    def apply(self, spark: SparkSession, device_requests: DataFrame | None,
              teacher_requests: DataFrame | None, batch_id: int = 0) -> list:
        t = Tables(spark, self.dims_root)
        exists = eventlog.table_exists(spark, self.log_path)
        parts, seen = [], set()
        if device_requests is not None:
            scans = checkin.recognised_scans(device_requests, t.devices, t.credentials)
            if exists:
                dates = eventlog.touched_dates(device_requests.select(F.to_date(wall_clock("received_at")).alias("date")))
                stored = eventlog.read_event_log(spark, self.log_path).filter(
                    F.col("date").isin(_around(dates)) & (F.col("method") != "manual"))
                # the day after may hold scans whose flags depend on this batch
                judged = sorted({d + dt.timedelta(days=n) for d in dates for n in (0, 1)})
                seen = set(eventlog.date_files(spark, self.log_path, judged))
                history = stored.select(F.col("id").alias("request_id"), "recorded_at", "person_id", "person_type",
                                        "method", "flagged_reason", F.col("date").alias("_stored_date"))
                flagged = checkin.flag_repeat_scans(scans, history, keep_history=True)
                # the day before is context only: its own predecessors aren't at hand
                reflagged = F.col("_stored_date").isin(judged) & (
                    F.col("is_repeat") != F.col("flagged_reason").isNotNull())
                scans = flagged.filter(F.col("_new") | reflagged).drop("flagged_reason", "_stored_date")
            else:
                scans = checkin.flag_repeat_scans(scans).withColumn("_new", F.lit(True))
            parts.append(checkin.device_events(checkin.finish_scans(scans, t.people_ref, t.schedules_ref), "_new"))
        if teacher_requests is not None:
            tv = checkin.teacher_checkin(teacher_requests, t.schools_ref, t.school_networks)
            parts.append(checkin.teacher_events(tv).withColumn("_new", F.lit(True)))
        if not parts:
            return []
        events = parts[0]
        for p in parts[1:]:
            events = events.unionByName(p)
        if exists:
            touched = seen | self._add(spark, eventlog.staged(spark, events, new_run_dir(spark, f"batch-{batch_id}")))
        else:
            eventlog.append_events(spark, events, self.log_path, unique=True)
            touched = eventlog.touched_dates(eventlog.read_event_log(spark, self.log_path))
        # with the dates of rows stored before, so a batch that died before its hooks is made good by a replay
        touched = sorted(touched)
        for hook in self.hooks:
            hook(spark, touched)
        return touched

    def _add(self, spark: SparkSession, events: DataFrame) -> set:
        """Add the new ``events`` to the log and give stored ones (``_new`` is false) their new flags; returns the dates."""
        found = {(r["date"], r["_new"]) for r in events.select("date", "_new").distinct().collect() if r["date"] is not None}
        rewrite = sorted({date for date, new in found if not new})
        added = sorted({date for date, _ in found} - set(rewrite))
        if rewrite:
            self._rewrite(spark, events.filter(F.col("date").isin(rewrite)), rewrite)
        eventlog.append_events(spark, events.filter(F.col("date").isin(added)), self.log_path, unique=True, dates=added)
        return {*rewrite, *added}

    def _rewrite(self, spark: SparkSession, events: DataFrame, dates: list) -> None:
        """Rebuild whole date partitions whose stored flags changed; they are swapped in once all are written."""
        stored = eventlog.read_event_log(spark, self.log_path).filter(F.col("date").isin(dates))
        changed = events.filter(~F.col("_new")).select("id", F.struct("flagged_reason").alias("_now"))
        fixed = stored.join(changed, "id", "left").withColumn("flagged_reason", F.when(
            F.col("_now").isNull(), F.col("flagged_reason")).otherwise(F.col("_now.flagged_reason")))
        fresh = events.filter("_new").join(stored.select("id"), "id", "left_anti")
        rows = fixed.select(*EVENT_LOG.fieldNames()).unionByName(fresh.select(*EVENT_LOG.fieldNames()))
        (eventlog.by_date(rows).sortWithinPartitions("date", "school_id", "recorded_at")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(self.log_path))


def _around(dates: list) -> list:
    out = set()
    for d in dates:
        out.update({d - dt.timedelta(days=1), d, d + dt.timedelta(days=1)})
    return sorted(out)


def replace_dates(spark: SparkSession, result: DataFrame, dates: list, out_path: str) -> None:
    """Make ``result`` the rows of ``dates`` in the table at ``out_path``; other dates stay as they are."""
    before = eventlog.date_files(spark, out_path, dates)
    eventlog.overwrite_dates(result, out_path)
    # a stored date whose result became empty still has its old files: it is cleared with an empty partition of its own
    after = eventlog.date_files(spark, out_path, list(before))
    for date in sorted(d for d, files in before.items() if after.get(d) == files):
        result.filter(F.lit(False)).drop("date").write.mode("overwrite").parquet(eventlog.date_folder(out_path, date))


def derived_table_hook(log_path: str, out_path: str,
                       build: Callable[[DataFrame], DataFrame]) -> Hook:
    """A hook that recomputes ``build(log rows of the touched dates)`` and replaces those dates in ``out_path``."""

    def hook(spark: SparkSession, dates: list) -> None:
        if dates:
            rows = eventlog.read_event_log(spark, log_path).filter(F.col("date").isin(dates))
            replace_dates(spark, build(rows), dates, out_path)

    return hook


def daily_hook(log_path: str, daily_path: str, sums_path: str) -> Hook:
    """A hook that keeps the daily table at ``daily_path`` current without reading stored events again.

    The log only gains files, so the events of each file are summed once, into
    ``sums_path``, and a day's rows are merged from the sums of its files.
    Files are known by their path: a batch that is repeated, or that died half
    way, counts nothing twice and leaves nothing out. Where the log replaced a
    day's files because flags changed, that day is summed anew.
    """

    def hook(spark: SparkSession, dates: list) -> None:
        if not dates:
            return
        log = eventlog.read_event_log(spark, log_path).filter(F.col("date").isin(dates)).withColumn(
            "source", F.col("_metadata.file_path"))
        known = set()
        if eventlog.table_exists(spark, sums_path):
            known = sources(spark.read.schema(DAILY_SUMS).parquet(sums_path).filter(F.col("date").isin(dates)))
        present = sources(log)
        replaced = {date for date, _ in known - present}
        for again in (True, False):
            new = [source for date, source in present - (set() if again else known) if (date in replaced) == again]
            if new:
                # the sums of a file are written by one task, so they appear together or not at all
                (rollup.daily_sums(log.filter(F.col("_metadata.file_path").isin(new)), "source").repartition("source")
                 .write.mode("overwrite" if again else "append").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("date").parquet(sums_path))
        sums = spark.read.schema(DAILY_SUMS).parquet(sums_path).filter(F.col("date").isin(dates))
        replace_dates(spark, rollup.merged_daily(sums), dates, daily_path)

    return hook


def sources(rows: DataFrame) -> set:
    """The dates and log files that ``rows`` come from: a few for each batch and date."""
    return {(r["date"], r["source"]) for r in rows.select("date", "source").distinct().collect()}
