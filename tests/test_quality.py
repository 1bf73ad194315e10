import datetime as dt

from rollcall.operators import quality
from rollcall.sources.schemas import SCHEMAS
from tests.fixtures import dims


def test_planted_violations_are_found(spark):
    d = dims(spark)
    bad_lesson = ("L9", "s", "c", "x" * 151, "t", 8, "07:00:00", "08:00:00", True, dt.datetime(2026, 1, 1))
    tables = {n: spark.createDataFrame([], SCHEMAS[n]) for n in quality.CHECKED_TABLES}
    tables.update({k: v for k, v in d.items() if k in tables})
    tables["schedules_ref"] = spark.createDataFrame([bad_lesson, bad_lesson], SCHEMAS["schedules_ref"])
    found = {(r.table_name, r.column_name, r.rule) for r in quality.constraint_check(tables).collect()}
    assert ("schedules_ref", "day_of_week", "range") in found
    assert ("schedules_ref", "subject_name", "length") in found
    dup = quality.unique_key_check(tables).collect()
    assert [(r.table_name, r.key_name, r.rows) for r in dup] == [("schedules_ref", "schedule_id", 2)]
