"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHOOL_ZONE = "Asia/Jakarta"
EARTH_RADIUS_M = 6371000.0


def epoch_ntz() -> Column:
    """``1970-01-01 00:00:00`` as a ``timestamp_ntz`` literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sha256_hex(c) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text, as stored for keys and credentials."""
    return F.sha2(col(c), 256)


def wall_clock(instant, zone: str = SCHOOL_ZONE) -> Column:
    """A UTC instant as school wall-clock ``timestamp_ntz``, cut to whole seconds.

    Works from epoch seconds, so the result never depends on the session time
    zone.
    """
    shifted = F.unix_seconds(F.from_utc_timestamp(col(instant), zone))
    return F.timestamp_add("SECOND", shifted, epoch_ntz())


def epoch_seconds_of_wall_clock(ts) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz`` wall clock."""
    return F.timestamp_diff("SECOND", epoch_ntz(), col(ts))


def second_of_day(ts) -> Column:
    """Seconds since midnight of a ``timestamp_ntz``."""
    t = col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def minute_of(ts) -> Column:
    """A ``timestamp_ntz`` cut to the minute; ``date_trunc`` would tie it to the session zone."""
    return F.timestamp_add("SECOND", -F.second(col(ts)), col(ts))


def hms_of(ts) -> Column:
    """``HH:mm:ss`` text of a ``timestamp_ntz``, independent of the session zone."""
    t = col(ts)
    return F.when(t.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t)))


def hms_to_seconds(hms) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` string; null when malformed."""
    parts = F.split(col(hms), ":")
    ok = col(hms).rlike(r"^\d{2}:\d{2}:\d{2}$")
    secs = (parts[0].cast("int") * 3600 + parts[1].cast("int") * 60 + parts[2].cast("int"))
    return F.when(ok, secs)


def seconds_to_hms(secs) -> Column:
    s = col(secs)
    return F.when(s.isNotNull(), F.format_string(
        "%02d:%02d:%02d", F.floor(s / 3600).cast("int"), F.floor(s % 3600 / 60).cast("int"),
        (s % 60).cast("int")))


def iso_weekday(ts) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return F.weekday(col(ts)) + 1


def week_start(d) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(col(d), F.weekday(col(d)))


def haversine_m(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,000 m."""
    la1, la2 = F.radians(col(lat1)), F.radians(col(lat2))
    dla, dlo = la2 - la1, F.radians(col(lng2)) - F.radians(col(lng1))
    a = F.pow(F.sin(dla / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin(dlo / 2), 2)
    # clamp against rounding above 1; a null input stays null
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(a))


def client_ip(x_forwarded_for, remote_addr) -> Column:
    """Client address: first forwarded entry, else the remote address without port.

    The forwarded header wins when it is not empty; its first comma-separated
    entry is trimmed of white space. A remote ``host:port`` or ``[v6]:port``
    loses its port; an address without a port is returned unchanged.
    """
    xff = col(x_forwarded_for)
    first = F.regexp_replace(F.substring_index(xff, ",", 1), r"^\s+|\s+$", "")
    ra = col(remote_addr)
    bracketed = F.regexp_extract(ra, r"^\[([^\]]*)\]:[^:]*$", 1)
    host_port = F.regexp_extract(ra, r"^([^:]*):[^:]*$", 1)
    no_port = (F.when(ra.rlike(r"^\[[^\]]*\]:[^:]*$"), bracketed)
               .when(ra.rlike(r"^[^:]*:[^:]*$"), host_port)
               .otherwise(ra))
    return F.when(F.coalesce(xff, F.lit("")) != "", first).otherwise(no_port)


def join_reasons(*pairs: tuple[str, Column]) -> Column:
    """Comma-joined names of the conditions that hold, in the given order; null if none."""
    arr = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))
    return F.when(F.size(arr) > 0, F.array_join(arr, ","))


def blank(c) -> Column:
    """True for null or empty text."""
    return F.coalesce(col(c), F.lit("")) == ""
