"""Expected-result SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the tables as views named after them and returns the
same columns as the job of the same name; tests compare the two.
"""

SHARED_CREDENTIAL_HASHES_SQL = """
WITH holders AS (
  SELECT DISTINCT method, credential_hash, school_id, person_id, person_type
  FROM credentials WHERE is_active AND credential_hash IS NOT NULL)
SELECT method, credential_hash, count(*) AS holders, count(DISTINCT school_id) AS schools,
       count(*) > count(DISTINCT school_id) AS same_school_clash
FROM holders GROUP BY method, credential_hash HAVING count(*) > 1
"""

FACE_MODEL_MIGRATION_SQL = """
WITH held AS (
  SELECT id AS credential_id, school_id, person_id, person_type FROM credentials
  WHERE is_active AND method = 'face' AND (person_id, person_type) IN (
    SELECT (person_id, person_type) FROM people_ref WHERE is_active)),
t AS (SELECT *, model_version = 'face-v2' AND embedding IS NOT NULL AS usable FROM face_vectors
      WHERE credential_id IS NOT NULL),
best AS (
  SELECT credential_id, id, row_number() OVER (
    PARTITION BY credential_id ORDER BY quality_score DESC NULLS LAST, created_at DESC NULLS LAST, id) AS place
  FROM t WHERE usable),
c AS (SELECT h.*, count(*) FILTER (WHERE model_version <> 'face-v2') AS old_templates,
             count(*) FILTER (WHERE usable) AS new_templates
      FROM held h LEFT JOIN t USING (credential_id) GROUP BY ALL)
SELECT c.*, b.id AS best_template_id,
       sum(new_templates) OVER (PARTITION BY school_id, person_id, person_type) = 0 AS must_enroll
FROM c LEFT JOIN best b ON b.credential_id = c.credential_id AND b.place = 1
"""

CREDENTIAL_HYGIENE_SQL = """
WITH p AS (
  SELECT person_id, person_type, bool_or(is_active) AS p_active, min(school_id) AS p_school
  FROM people_ref GROUP BY person_id, person_type),
c AS (SELECT c.*, p.p_active, p.p_school, p.person_id IS NOT NULL AS found
      FROM credentials c LEFT JOIN p USING (person_id, person_type)),
probs AS (
  SELECT id, 'revoked_but_active' AS problem, school_id, person_id, method FROM c
   WHERE is_active AND revoked_at IS NOT NULL
  UNION ALL SELECT id, 'inactive_unrevoked', school_id, person_id, method FROM c
   WHERE NOT is_active AND revoked_at IS NULL
  UNION ALL SELECT id, 'person_missing', school_id, person_id, method FROM c WHERE NOT found
  UNION ALL SELECT id, 'person_inactive', school_id, person_id, method FROM c WHERE found AND NOT p_active
  UNION ALL SELECT id, 'other_school', school_id, person_id, method FROM c WHERE found AND p_school <> school_id)
SELECT id AS credential_id, problem, school_id, person_id, method FROM probs
"""

CREDENTIAL_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT school_id, person_id, person_type FROM people_ref WHERE is_active),
u AS (SELECT school_id, person_id, person_type, bool_or(method = 'rfid') AS card, bool_or(method = 'qr') AS qr
      FROM credentials WHERE is_active AND method IN ('rfid', 'qr') AND credential_hash IS NOT NULL
      GROUP BY ALL),
j AS (SELECT p.*, coalesce(u.card, false) AS card, coalesce(u.qr, false) AS qr
      FROM p LEFT JOIN u USING (school_id, person_id, person_type))
SELECT school_id, person_type, count(*) AS people, count(*) FILTER (WHERE card) AS with_card,
       count(*) FILTER (WHERE qr) AS with_qr, count(*) FILTER (WHERE NOT card AND NOT qr) AS with_none,
       (count(*) - count(*) FILTER (WHERE NOT card AND NOT qr)) / count(*) AS share_usable
FROM j GROUP BY school_id, person_type
"""

SCHEDULE_OVERLAPS_SQL = """
WITH s AS (
  SELECT schedule_id, class_id, teacher_id, day_of_week,
         CAST(substr(start_time,1,2) AS INT)*3600 + CAST(substr(start_time,4,2) AS INT)*60
           + CAST(substr(start_time,7,2) AS INT) AS st,
         CAST(substr(end_time,1,2) AS INT)*3600 + CAST(substr(end_time,4,2) AS INT)*60
           + CAST(substr(end_time,7,2) AS INT) AS en
  FROM schedules_ref WHERE is_active),
v AS (SELECT * FROM s WHERE en > st)
SELECT 'class' AS kind, a.schedule_id AS schedule_a, b.schedule_id AS schedule_b, a.day_of_week,
       CAST(least(a.en, b.en) - greatest(a.st, b.st) AS INT) AS overlap_s
FROM v a JOIN v b ON a.class_id = b.class_id AND a.day_of_week = b.day_of_week
 AND a.schedule_id < b.schedule_id AND a.st <= b.en AND b.st <= a.en
UNION ALL
SELECT 'teacher', a.schedule_id, b.schedule_id, a.day_of_week,
       CAST(least(a.en, b.en) - greatest(a.st, b.st) AS INT)
FROM v a JOIN v b ON a.teacher_id = b.teacher_id AND a.day_of_week = b.day_of_week
 AND a.schedule_id < b.schedule_id AND a.st <= b.en AND b.st <= a.en
"""

CORRECTION_REVIEW_STATS_SQL = """
WITH c AS (
  SELECT *, split_part(source_id, '|', 1) AS school_id,
         count(*) OVER (PARTITION BY source_table, source_id) AS n_all,
         CASE WHEN reviewed_at IS NOT NULL THEN epoch(reviewed_at - created_at) / 3600.0 END AS hours
  FROM attendance_correction_log)
SELECT school_id, source_table, status, count(*) AS requests, count(DISTINCT source_id) AS targets,
       median(hours) AS median_review_h,
       count(DISTINCT CASE WHEN n_all > 1 THEN source_id END) AS contested
FROM c GROUP BY school_id, source_table, status
"""

ORACLE_SQL = {
    "face_model_migration": FACE_MODEL_MIGRATION_SQL,
    "shared_credential_hashes": SHARED_CREDENTIAL_HASHES_SQL,
    "credential_hygiene": CREDENTIAL_HYGIENE_SQL,
    "credential_coverage": CREDENTIAL_COVERAGE_SQL,
    "schedule_overlaps": SCHEDULE_OVERLAPS_SQL,
    "correction_review_stats": CORRECTION_REVIEW_STATS_SQL,
}
