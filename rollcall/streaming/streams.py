"""Structured Streaming jobs over the request logs.

All streams read folders of Parquet files with declared schemas, in file
order, files of a bounded total size per micro-batch, and keep their progress
and state in a checkpoint folder, so a stopped query resumes exactly where
it left off. ``run`` drives a query with ``availableNow``: it consumes what
has arrived in as many micro-batches as needed and stops.

* The check-in stream unions both logs and hands each micro-batch to
  ``EventLogWriter`` (exact duplicate flags regardless of arrival order, an
  idempotent append-only log) plus hooks that refresh derived tables for the
  touched dates.
* The repeat-scan stream keeps each person's history by method and day in
  ``applyInPandasWithState`` instead of re-reading the log.
* Heartbeats are a plain streaming aggregate; outages keep per-device beat
  times in state.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from rollcall.functions.columns import epoch_ntz, epoch_seconds_of_wall_clock, hms_of, hms_to_seconds, minute_of
from rollcall.operators import checkin
from rollcall.operators.devices import credited_heartbeats
from rollcall.sources import eventlog
from rollcall.sources.schemas import SCHEMAS
from rollcall.sources.tables import Tables
from rollcall.streaming.incremental import DEVICE_COLUMNS, TEACHER_COLUMNS, EventLogWriter, derived_table_hook

#: The bytes of files that one micro-batch reads of each log; a larger file is a batch of its own.
BATCH_SIZE = 512 * 1024 * 1024

UNION_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()), T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("device_key", T.StringType()),
    T.StructField("claims", SCHEMAS["teacher_requests"]["claims"].dataType),
    T.StructField("x_forwarded_for", T.StringType()), T.StructField("remote_addr", T.StringType()),
    T.StructField("body", T.StringType())])


def log_stream(spark: SparkSession, folder: str, table: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """A request log folder read as a stream with its declared schema, in file order."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", batch_size)
            .parquet(folder))


def request_stream(spark: SparkSession, device_dir: str | None, teacher_dir: str | None,
                   batch_size: int = BATCH_SIZE) -> DataFrame:
    """Both request logs as one stream with a ``channel`` column."""
    parts = []
    if device_dir:
        d = log_stream(spark, device_dir, "device_requests", batch_size)
        parts.append(d.select(F.lit("device").alias("channel"), *DEVICE_COLUMNS))
    if teacher_dir:
        t = log_stream(spark, teacher_dir, "teacher_requests", batch_size)
        parts.append(t.select(F.lit("teacher").alias("channel"), *TEACHER_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*[F.col(f.name).cast(f.dataType) if f.name in out.columns
                        else F.lit(None).cast(f.dataType).alias(f.name) for f in UNION_SCHEMA])


#: State is kept in so many parts, each with files of its own for every micro-batch, however many tasks batch jobs use.
STATE_PARTS = 32


def run_stateful(spark: SparkSession, writer, checkpoint: str, parts: int = STATE_PARTS) -> None:
    """``run`` for a stream with state; a new checkpoint splits its state into ``parts`` and keeps to that."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        run(writer, checkpoint)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def run(writer, checkpoint: str) -> None:
    """Start a configured ``DataStreamWriter`` with ``availableNow`` and wait until it has caught up."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---------------------------------------------------------------- check-ins into the event log
def stream_checkin(spark: SparkSession, device_dir: str | None, teacher_dir: str | None, dims_root: str,
                   log_path: str, checkpoint: str, hooks=None, batch_size: int = BATCH_SIZE) -> None:
    """Append both channels' events to the date-partitioned log at ``log_path``."""
    channels = tuple(name for name, folder in (("device", device_dir), ("teacher", teacher_dir)) if folder)
    writer = EventLogWriter(dims_root, log_path, hooks, channels)
    stream = request_stream(spark, device_dir, teacher_dir, batch_size)
    run(stream.writeStream.foreachBatch(writer), checkpoint)


def scan_rate(rows: DataFrame) -> DataFrame:
    """Logged device scans per school and minute, and how many were flagged."""
    d = rows.filter(F.col("method") != "manual")
    return (d.groupBy("school_id", minute_of("recorded_at").alias("minute_start"), "date")
            .agg(F.count(F.lit(1)).alias("scans"), F.count(F.col("flagged_reason")).alias("flagged")))


def scan_rate_hook(log_path: str, out_path: str):
    return derived_table_hook(log_path, out_path, scan_rate)


def late_alerts(rows: DataFrame, cutoff: str = "07:00:00") -> DataFrame:
    """Students whose earliest device check-in of the day is after the cutoff, per school and day."""
    d = rows.filter((F.col("method") != "manual") & (F.col("person_type") == "student")
                    & (F.col("event_type") == "check_in"))
    first = d.groupBy("school_id", "date", "person_id").agg(F.min("recorded_at").alias("_first"))
    late = first.filter(hms_to_seconds(hms_of("_first")) > hms_to_seconds(F.lit(cutoff)))
    g = late.groupBy("school_id", "date").agg(F.countDistinct("person_id").alias("late_students"),
                                              F.min("_first").alias("_f"))
    return g.select("school_id", "date", "late_students", hms_of("_f").alias("first_late_at"))


def late_alerts_hook(log_path: str, out_path: str):
    return derived_table_hook(log_path, out_path, late_alerts)


def read_derived(spark: SparkSession, path: str) -> DataFrame:
    """A table written by the hooks (one folder per date)."""
    return spark.read.option("basePath", path).parquet(path)


# ---------------------------------------------------------------- repeat-scan flags with state
DAY_S = 86400
FLAG_OUT = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("person_id", T.StringType()),
    T.StructField("person_type", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("t", T.LongType()), T.StructField("flagged", T.BooleanType())])
#: People in order, with their number of scans, and the times and ids of all these scans in the same order.
FLAG_STATE = T.StructType([
    T.StructField("people", T.ArrayType(T.StringType())), T.StructField("scans", T.ArrayType(T.LongType())),
    T.StructField("times", T.ArrayType(T.LongType())), T.StructField("ids", T.ArrayType(T.LongType()))])
#: Each day's people are dealt out to so many states, as calling Python for each person costs more than its work.
PEOPLE_GROUPS = 16


def _repeat_flag_state(window_s: int):
    """The per-key state function: re-flag the history merged with the new scans.

    State holds the times of all scans of a share of the people, by person type,
    method and day, so a scan may come however late: it re-decides its successor,
    which is emitted again with its new flag, and redelivered scans are known.
    Scans of the day before, which the first ones of the day may repeat, are
    never emitted here.
    """

    def repeats(scans: pd.DataFrame) -> np.ndarray:
        person, t = scans["person_id"].to_numpy(), scans["t"].to_numpy()
        return np.r_[False, (person[1:] == person[:-1]) & (t[1:] - t[:-1] < window_s)][:len(scans)]

    def update(key, pdfs, state):
        _, person_type, method, day = key
        parts = [pdf[["person_id", "t", "request_id"]].assign(before=-1) for pdf in pdfs]
        if state.exists:
            people, scans, times, ids = state.get
            old = pd.DataFrame({"person_id": np.repeat(np.array(people, dtype=object), scans), "t": times, "request_id": ids})
            parts.insert(0, old.assign(before=repeats(old).astype(int)))
        rows = pd.concat(parts).drop_duplicates(["person_id", "request_id"]).sort_values(
            ["person_id", "t", "request_id"], ignore_index=True)
        flagged = repeats(rows)
        if (rows["before"] == -1).any():
            counts = rows.groupby("person_id", sort=True).size()
            state.update((counts.index.tolist(), counts.tolist(), rows["t"].tolist(), rows["request_id"].tolist()))
        rows = rows.assign(person_type=person_type, method=method, flagged=flagged)[
            (rows["before"] != flagged) & (rows["t"] >= day * DAY_S)]
        if len(rows):
            yield rows[FLAG_OUT.fieldNames()]

    return update


def stream_duplicate_flag(spark: SparkSession, device_dir: str, dims_root: str, out_path: str,
                          checkpoint: str, batch_size: int = BATCH_SIZE) -> None:
    """Flag repeat scans continuously; each emitted row supersedes earlier ones of its request.

    State is kept by person type, method, day and group of people, so a batch
    reads and writes only the days it has scans of. A scan in the last seconds of a day also goes to
    the next day, as a possible predecessor.
    """
    t = Tables(spark, dims_root)
    stream = log_stream(spark, device_dir, "device_requests", batch_size)
    pre = checkin.device_prechecks(stream, t.devices, t.credentials, dedupe=False)
    scans = pre.filter(F.col("status").isNull()).select(
        "request_id", "person_id", "person_type", "method", epoch_seconds_of_wall_clock("recorded_at").alias("t"))
    days = F.array_distinct(F.transform(F.array(F.lit(0), F.lit(checkin.DUPLICATE_WINDOW_S)),
                                        lambda later: F.floor((F.col("t") + later) / DAY_S)))
    scans = scans.withColumn("day", F.explode(days))
    scans = scans.withColumn("people", F.pmod(F.hash("person_id"), F.lit(PEOPLE_GROUPS)))
    flags = scans.groupBy("people", "person_type", "method", "day").applyInPandasWithState(
        _repeat_flag_state(checkin.DUPLICATE_WINDOW_S), FLAG_OUT, FLAG_STATE, "append",
        GroupStateTimeout.NoTimeout)

    def sink(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out_path))

    run_stateful(spark, flags.writeStream.foreachBatch(sink), checkpoint)


def latest_flags(spark: SparkSession, out_path: str) -> DataFrame:
    """The current flag of every scan: its row from the latest batch that emitted it."""
    rows = spark.read.parquet(out_path)
    g = rows.groupBy("request_id").agg(F.max_by(F.struct("person_id", "person_type", "method", "t", "flagged"),
                                                "batch").alias("r"))
    return g.select("request_id", "r.person_id", "r.person_type", "r.method",
                    F.timestamp_add("SECOND", F.col("r.t"), epoch_ntz()).alias("recorded_at"), "r.flagged")


# ---------------------------------------------------------------- heartbeats
def stream_heartbeat(spark: SparkSession, heartbeat_dir: str, dims_root: str, out_path: str,
                     checkpoint: str, batch_size: int = BATCH_SIZE) -> None:
    """Last credited heartbeat and count per device, kept as a streaming aggregate.

    ``max`` never moves backwards, so late rows cannot rewind a device. The
    result (one row per device) is rewritten whole after each micro-batch.
    """
    t = Tables(spark, dims_root)
    beats = credited_heartbeats(log_stream(spark, heartbeat_dir, "device_heartbeats", batch_size),
                                t.devices, dedupe=False)
    agg = beats.groupBy("device_id").agg(F.max("beat_at").alias("last_heartbeat_at"),
                                         F.count(F.lit(1)).alias("heartbeats"))

    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_path)

    run_stateful(spark, agg.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)


OUTAGE_OUT = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("gap_start", T.LongType()),
    T.StructField("gap_end", T.LongType()), T.StructField("active", T.BooleanType())])
OUTAGE_STATE = T.StructType([
    T.StructField("starts", T.ArrayType(T.LongType())), T.StructField("ends", T.ArrayType(T.LongType()))])


def _outage_state(gap_s: int):
    """Per-device state function that emits outages opened or closed.

    State holds the stretches in which beats followed each other within
    ``gap_s``. That is exact for beats of any lateness, and there are only as
    many stretches as outages.
    """

    def update(key, pdfs, state):
        runs = list(zip(*state.get)) if state.exists else []
        beats = pd.concat(list(pdfs), ignore_index=True)["t"].astype("int64").tolist()
        merged = []
        for start, end in sorted([*runs, *((t, t) for t in beats)]):
            if merged and start - merged[-1][1] <= gap_s:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        before = {a[1]: b[0] for a, b in zip(runs, runs[1:])}
        after = {a[1]: b[0] for a, b in zip(merged, merged[1:])}
        rows = [(key[0], a, b, True) for a, b in after.items() if before.get(a) != b]
        rows += [(key[0], a, before[a], False) for a in before if a not in after]
        state.update(([a for a, _ in merged], [b for _, b in merged]))
        if rows:
            yield pd.DataFrame(rows, columns=["device_id", "gap_start", "gap_end", "active"])

    return update


def stream_device_outage(spark: SparkSession, heartbeat_dir: str, dims_root: str, out_path: str,
                         checkpoint: str, gap_s: int = 86400, batch_size: int = BATCH_SIZE) -> None:
    """Outages (more than ``gap_s`` between consecutive credited beats), updated as beats stream in."""
    t = Tables(spark, dims_root)
    beats = credited_heartbeats(log_stream(spark, heartbeat_dir, "device_heartbeats", batch_size),
                                t.devices, dedupe=False)
    beats = beats.select("device_id", epoch_seconds_of_wall_clock("beat_at").alias("t"))
    out = beats.groupBy("device_id").applyInPandasWithState(
        _outage_state(gap_s), OUTAGE_OUT, OUTAGE_STATE, "append", GroupStateTimeout.NoTimeout)

    def sink(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out_path))

    run_stateful(spark, out.writeStream.foreachBatch(sink), checkpoint)


def current_outages(spark: SparkSession, out_path: str) -> DataFrame:
    """Outages still open in the latest emitted state of each (device, gap start)."""
    if not eventlog.table_exists(spark, out_path):
        return spark.createDataFrame([], "device_id string, gap_start timestamp_ntz, gap_end timestamp_ntz, "
                                         "gap_s bigint")
    rows = spark.read.parquet(out_path)
    g = rows.groupBy("device_id", "gap_start").agg(F.max_by(F.struct("gap_end", "active"), "batch").alias("r"))
    g = g.filter("r.active")
    return g.select("device_id", F.timestamp_add("SECOND", F.col("gap_start"), epoch_ntz()).alias("gap_start"),
                    F.timestamp_add("SECOND", F.col("r.gap_end"), epoch_ntz()).alias("gap_end"),
                    (F.col("r.gap_end") - F.col("gap_start")).cast("bigint").alias("gap_s"))
