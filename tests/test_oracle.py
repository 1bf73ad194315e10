"""Jobs against their expected-result SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from rollcall.plans import jobs
from rollcall.plans.oracle import ORACLE_SQL

TABLES = ["schools_ref", "people_ref", "schedules_ref", "school_networks", "devices", "credentials",
          "attendance_correction_log", "device_heartbeats", "face_vectors"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_dir, sf, name):
    root = os.path.join(data_dir, sf)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    want = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in want.description]
    want = rows(want.fetchall())
    got = rows(tuple(r) for r in getattr(jobs, name)(spark, root).select(*cols).collect())
    assert got == want
