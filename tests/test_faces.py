"""Face matching and comparison against brute force; all vectors and people are made up for the tests."""

import datetime as dt

import numpy as np

from rollcall.operators import face, rollup
from rollcall.sources.schemas import SCHEMAS
from tests.fixtures import CLASS, LESSON, SCHOOL, STUDENT, T0, dims

VECTOR = "id string, credential_id string, model_version string, embedding array<float>"


def made_up_faces(spark, people=12):
    """Two templates for each person; every third person looks like the one before."""
    rng = np.random.default_rng(5)
    looks = rng.normal(size=(people, 8))
    looks[2::3] = looks[1::3] + 0.02
    rows = [(f"t{i:02}-{k}", f"c{i:02}", "m1", [float(x) for x in looks[i] + 0.01 * k])
            for i in range(people) for k in range(2)]
    odd = [("t-null", "c00", "m1", None), ("t-zero", "c00", "m1", [0.0] * 8), ("t-other-model", "c05", "m2", rows[0][3])]
    owners = [(f"c{i:02}", SCHOOL, f"p{i:02}", "student", "face", None, True, T0, None) for i in range(people)]
    return rows, spark.createDataFrame(rows + odd, VECTOR), spark.createDataFrame(owners, SCHEMAS["credentials"])


def cosine(a, b):
    a, b = np.float32(a).astype(float), np.float32(b).astype(float)
    return float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))


def test_duplicate_identities_equal_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(face, "BLOCK", 7)
    rows, templates, owners = made_up_faces(spark)
    want = {}
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            score = round(100 * cosine(a[3], b[3]), 2)
            if a[1] != b[1] and score >= 85:
                pair = tuple(sorted(("p" + a[1][1:], "p" + b[1][1:])))
                best, n = want.get(pair, (0, 0))
                want[pair] = max(best, score), n + 1
    found = face.duplicate_face_identities(templates, owners).collect()
    assert want and {(r.person_a, r.person_b): (r.confidence_score, r.template_pairs) for r in found} == want


def test_match_finds_the_best_template_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(face, "BLOCK", 5)
    rows, templates, owners = made_up_faces(spark)
    probes = [(i, SCHOOL, "m1", rows[i][3], True) for i in range(len(rows))]
    probes += [(100, SCHOOL, "m1", rows[0][3], False), (101, SCHOOL, "m1", None, True),
               (102, "elsewhere", "m1", rows[0][3], True)]
    got = {r.request_id: r for r in face.face_match(spark.createDataFrame(
        probes, "request_id long, school_id string, model_version string, embedding array<float>, is_live boolean"),
        templates, owners).collect()}
    assert len(got) == len(probes)
    assert all((got[i].result, got[i].person_id) == ("matched", "p" + rows[i][1][1:]) for i in range(len(rows)))
    assert [got[i].result for i in (100, 101, 102)] == ["liveness_failed", "no_match", "no_match"]


def test_few_groups_are_compared_and_the_best_is_found(spark, monkeypatch):
    monkeypatch.setattr(face, "BLOCK", 20)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16))
    near = lambda n: centres[np.arange(n) % 12] + 0.05 * rng.normal(size=(n, 16))
    rows = lambda vectors: [[float(x) for x in v] for v in vectors]
    templates = [(f"t{i:03}", "c1", "m1", v) for i, v in enumerate(rows(near(600)))]
    templates += [("t900", "c1", "m1", templates[7][3]), ("t901", "c1", "m1", rows(rng.normal(size=(1, 16)))[0])]  # a tie, and a stray
    probes = [(i, SCHOOL, "m1", v, True) for i, v in enumerate(rows(near(100)) + rows(rng.normal(size=(20, 16))) + [templates[7][3]])]
    owner = spark.createDataFrame([("c1", SCHOOL, "p1", "student", "face", None, True, T0, None)], SCHEMAS["credentials"])
    compared, plain = spark.sparkContext.accumulator(0), face.best_templates

    def counted(probes, templates):
        compared.add(len(probes) * len(templates))
        return plain(probes, templates)

    monkeypatch.setattr(face, "best_templates", counted)
    found = {}
    monkeypatch.setattr(face, "confidence", lambda cosine: face.F.col(cosine))  # unrounded
    for r in face.face_match(spark.createDataFrame(probes, "request_id long, school_id string, model_version string, "
                                                   "embedding array<float>, is_live boolean"),
                             spark.createDataFrame(templates, VECTOR), owner, match_threshold=-1.0).collect():
        found[r.request_id] = r.confidence_score
    every = np.array([[cosine(p[3], t[3]) for t in templates] for p in probes])
    assert np.allclose([found[i] for i in range(len(probes))], every.max(axis=1), atol=1e-12)
    assert 0 < compared.value < every.size / 2


def test_erasure_gives_the_first_reason(spark):
    make = lambda n, rows: spark.createDataFrame(rows, SCHEMAS[n])
    owner = lambda c, person, active=True, gone=None: (c, SCHOOL, person, "student", "face", None, active, T0, gone)
    later = dt.datetime(2027, 1, 1)
    owners = make("credentials", [owner("ok", "p1", gone=later), owner("off", "nobody", False), owner("gone", "p1", gone=T0),
                                  owner("lost", "nobody"), owner("left", "p2")])
    people = make("people_ref", [("p1", SCHOOL, "student", "A", None, None, True, T0),
                                 ("p2", SCHOOL, "student", "B", None, None, False, T0)])
    templates = spark.createDataFrame([(c, c, "m", [1.0]) for c in ("ok", "off", "gone", "lost", "left", "unknown")], VECTOR)
    got = face.face_template_erasure(templates, owners, people, "2026-10-05 00:00:00").collect()
    assert {r.template_id: r.reason for r in got} == {
        "ok": None, "off": "credential_revoked", "gone": "credential_revoked", "lost": "person_missing",
        "left": "person_inactive", "unknown": "credential_missing"}


def test_students_who_miss_a_lesson_are_absent(spark):
    d = dims(spark)
    person = lambda p, group, active=True: (p, SCHOOL, "student", p, group, None, active, T0)
    people = spark.createDataFrame([person(STUDENT, CLASS), person("absent", CLASS), person("other class", "x"),
                                    person("no class", None), person("left", CLASS, False)], SCHEMAS["people_ref"])
    events = spark.createDataFrame([(1, SCHOOL, LESSON, STUDENT, "student", "rfid", "check_in", None, T0, T0.date())],
                                   "id long, school_id string, schedule_id string, person_id string, person_type string, "
                                   "method string, event_type string, flagged_reason string, recorded_at timestamp_ntz, date date")
    got = rollup.lesson_absence_fill(rollup.attendance_period(events), events, d["schedules_ref"], people,
                                     d["schools_ref"]).collect()
    assert sorted((r.person_id, r.status, r.total_events) for r in got) == [("absent", "Alpa", 0), (STUDENT, "Hadir", 1)]
