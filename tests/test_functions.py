import random
import statistics

from pyspark.sql import functions as F

from rollcall.functions.columns import hms_of, wall_clock


def test_wall_clock_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2026-07-20 02:00:00.7 UTC' AS t")
    r = df.select(wall_clock("t").alias("w")).select(hms_of("w").alias("h"), F.to_date("w").alias("d")).first()
    assert r.h == "09:00:00" and str(r.d) == "2026-07-20"
