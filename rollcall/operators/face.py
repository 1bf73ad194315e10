"""Matching, comparing and erasing faces by their precomputed embeddings.

Faces are compared within one school and model version only. Both sides are
cut into blocks of about ``BLOCK`` vectors, and each pair of blocks is one
matrix product in one task, so no task grows with the size of a school.

To find the best template of a probe, few blocks are needed. Some templates are
pivots, and each template belongs to the nearest one. No template of a pivot is
nearer to a probe than the angle between probe and pivot less the widest angle
within the pivot's group, and the best is no farther than the nearest pivot, so
groups that can't hold the best are skipped, without changing any result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import epoch_ntz

BLOCK = 4096
GROUP = ["school_id", "model_version", "_size"]


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that have a direction: not null, without null or NaN values, not all zero. Adds ``_size``."""
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return vectors.filter((length > 0) & (length < float("inf"))).withColumn("_size", F.size("embedding"))


def block_counts(vectors: DataFrame, name: str) -> DataFrame:
    return vectors.groupBy(*GROUP).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))


def blocked(vectors: DataFrame, counts: DataFrame, row_id: str, name: str) -> DataFrame:
    """``vectors`` with the block each row is in; ``counts`` has the number of blocks as ``name``."""
    return vectors.join(counts, GROUP).withColumn(name, F.pmod(F.xxhash64(row_id), F.col(name)).cast("int"))


def unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def confidence(cosine: str) -> Column:
    return F.round(100 * F.greatest(F.col(cosine), F.lit(0.0)), 2)


def active_faces(templates: DataFrame, credentials: DataFrame) -> DataFrame:
    """Templates of active face credentials with their owner."""
    owners = credentials.filter(F.col("is_active") & (F.col("method") == "face")).select(
        F.col("id").alias("credential_id"), "school_id", "person_id", "person_type")
    return templates.select("id", "credential_id", "model_version", "embedding").join(owners, "credential_id")


def apart(df: DataFrame) -> DataFrame:
    """``df`` under columns of its own, so that Spark tells it from another table made of the same rows."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def angles(vectors: pd.DataFrame, pivots: pd.DataFrame) -> np.ndarray:
    return np.arccos(np.clip(unit(vectors["embedding"]) @ unit(pivots["embedding"]).T, -1, 1))


def pivots_of(templates: DataFrame) -> DataFrame:
    """About one template in ``BLOCK`` of each group, and at least one."""
    place = F.xxhash64("id")
    chosen = F.struct(F.col("id").alias("pivot"), "embedding")
    first = templates.groupBy(*GROUP).agg(F.min_by(chosen, F.struct(place, "id")).alias("c"))
    return templates.filter(F.pmod(place, F.lit(BLOCK)) == 0).select(*GROUP, chosen.alias("c")).unionByName(first).select(
        *GROUP, "c.*").dropDuplicates([*GROUP, "pivot"])


def with_nearest_pivot(templates: DataFrame, pivots: DataFrame) -> DataFrame:
    """``templates`` (in blocks ``_t``) with their ``pivot`` and the ``angle`` to it."""
    def nearest(rows: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or pivots.empty:
            return rows.assign(pivot=None, angle=0.0)[[*GROUP, "id", "embedding", "pivot", "angle"]].head(0)
        angle = angles(rows, pivots)
        best = angle.argmin(axis=1)
        return rows[[*GROUP, "id", "embedding"]].assign(pivot=pivots["pivot"].to_numpy()[best], angle=angle.min(axis=1))

    key = [*GROUP, "_t"]
    blocks = pivots.join(templates.select(*key).distinct(), GROUP)
    return templates.select(*key, "id", "embedding").groupBy(*key).cogroup(apart(blocks).groupBy(*key)).applyInPandas(
        nearest, "school_id string, model_version string, _size int, id string, embedding array<float>, pivot string, angle double")


def promising(probes: DataFrame, groups: DataFrame) -> DataFrame:
    """Each probe (in blocks ``_p``) with the ``pivot`` of every group that may hold its best template.

    ``groups`` has the pivots with their embedding and the widest angle within
    their group as ``reach``.
    """
    def visited(rows: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        columns = [*GROUP, "_p", "request_id", "embedding"]
        if rows.empty or pivots.empty:
            return rows[columns].assign(pivot=None).head(0)
        angle = angles(rows, pivots)
        # rounding must not hide a template that is exactly as near
        i, j = np.nonzero(angle - pivots["reach"].to_numpy() <= angle.min(axis=1, keepdims=True) + 1e-6)
        return rows[columns].iloc[i].assign(pivot=pivots["pivot"].to_numpy()[j])

    key = [*GROUP, "_p"]
    blocks = groups.join(probes.select(*key).distinct(), GROUP)
    return probes.select(*key, "request_id", "embedding").groupBy(*key).cogroup(apart(blocks).groupBy(*key)).applyInPandas(
        visited, "school_id string, model_version string, _size int, _p int, request_id long, embedding array<float>, pivot string")


def best_templates(probes: pd.DataFrame, templates: pd.DataFrame) -> pd.DataFrame:
    """The most alike template of the block for each probe; the smallest id of equals."""
    if probes.empty or templates.empty:
        return pd.DataFrame({"request_id": pd.Series([], dtype="int64"), "template_id": [], "cosine": []})
    templates = templates.sort_values("id")
    alike = unit(probes["embedding"]) @ unit(templates["embedding"]).T
    best = alike.argmax(axis=1)
    return pd.DataFrame({"request_id": probes["request_id"], "template_id": templates["id"].to_numpy()[best],
                         "cosine": alike[np.arange(len(best)), best]})


def face_match(probes: DataFrame, templates: DataFrame, credentials: DataFrame,
               match_threshold: float = 80.0, confident_threshold: float = 90.0) -> DataFrame:
    """Result per probe: ``liveness_failed``, ``no_match`` or ``matched`` with a 0-100 confidence.

    ``probes``: request_id, school_id, model_version, embedding, is_live.
    ``templates``: id, credential_id, model_version, embedding. Only active
    face credentials of the probe's school count. A match below
    ``confident_threshold`` is flagged ``low_confidence``. A probe without a
    usable embedding matches nobody.
    """
    live = F.coalesce("is_live", F.lit(False))
    faces = active_faces(templates, credentials)
    p, t = usable(probes.filter(live)), usable(faces)
    p, t = blocked(p, block_counts(p, "_p"), "request_id", "_p"), blocked(t, block_counts(t, "_t"), "id", "_t")
    pivots = pivots_of(t)
    near = with_nearest_pivot(t, pivots)
    own = [*GROUP, "pivot"]
    sizes = near.groupBy(*own).agg(F.max("angle").alias("reach"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_parts"))
    asked = promising(p, pivots.join(sizes, own)).join(sizes.select(*own, "_parts"), own).withColumn(
        "_t", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    near = near.join(sizes.select(*own, "_parts"), own).withColumn("_t", F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int"))
    key = [*own, "_p", "_t"]
    held = near.join(asked.select(*key).distinct(), [*own, "_t"])
    found = asked.select(*key, "request_id", "embedding").groupBy(*key).cogroup(
        apart(held.select(*key, "id", "embedding")).groupBy(*key)).applyInPandas(
        best_templates, "request_id long, template_id string, cosine double")
    best = found.groupBy("request_id").agg(
        F.min_by(F.struct("template_id", "cosine"), F.struct(-F.col("cosine"), "template_id")).alias("b")).select(
        "request_id", "b.*")
    who = faces.select(F.col("id").alias("template_id"), "person_id", "person_type")
    scored = probes.join(best, "request_id", "left").join(who, "template_id", "left").withColumn(
        "_conf", F.when(live, confidence("cosine")))
    matched = F.coalesce(live & F.col("template_id").isNotNull() & (F.col("_conf") >= match_threshold), F.lit(False))
    return scored.select(
        "request_id", "school_id",
        F.when(~live, "liveness_failed").when(matched, "matched").otherwise("no_match").alias("result"),
        F.when(matched, F.col("person_id")).alias("person_id"),
        F.when(matched, F.col("person_type")).alias("person_type"),
        F.when(F.col("template_id").isNotNull(), F.col("_conf")).alias("confidence_score"),
        F.when(matched & (F.col("_conf") < confident_threshold), "low_confidence").alias("flagged_reason"))


def duplicate_face_identities(templates: DataFrame, credentials: DataFrame, threshold: float = 85.0) -> DataFrame:
    """Pairs of different people of a school who have templates at least ``threshold`` alike.

    ``template_pairs`` counts those pairs of templates, ``confidence_score``
    is the highest. Roles of one person are the same person.
    """
    t = usable(active_faces(templates, credentials))
    counts = block_counts(t, "_a")
    t = blocked(t, counts, "id", "_a").join(counts.withColumnRenamed("_a", "_n"), GROUP)
    key = [*GROUP, "_a", "_b"]
    columns = [*key, "id", "person_id", "embedding"]
    left = t.withColumn("_b", F.explode(F.sequence(F.col("_a"), F.col("_n") - 1))).select(*columns)
    right = t.withColumnRenamed("_a", "_b").withColumn("_a", F.explode(F.sequence(F.lit(0), F.col("_b")))).select(
        *[F.col(c).alias(c) for c in columns])  # aliases tell the two sides apart

    def alike(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"school_id": [], "one": [], "other": [], "cosine": []})
        cosine = unit(a["embedding"]) @ unit(b["embedding"]).T
        i, j = np.nonzero(np.floor(1e4 * cosine + 0.5) >= 100 * threshold)
        wanted = a["person_id"].to_numpy(object)[i] != b["person_id"].to_numpy(object)[j]
        if a["_a"].iloc[0] == a["_b"].iloc[0]:  # a block against itself holds each pair twice
            wanted &= a["id"].to_numpy(object)[i] < b["id"].to_numpy(object)[j]
        i, j = i[wanted], j[wanted]
        text = lambda frame, column, at: pd.Series(frame[column].to_numpy(object)[at], dtype=object)
        return pd.DataFrame({"school_id": text(a, "school_id", i), "one": text(a, "person_id", i),
                             "other": text(b, "person_id", j), "cosine": cosine[i, j]})

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        alike, "school_id string, one string, other string, cosine double")
    best = found.groupBy("school_id", F.least("one", "other").alias("person_a"),
                         F.greatest("one", "other").alias("person_b")).agg(
        F.max("cosine").alias("_cosine"), F.count(F.lit(1)).alias("template_pairs"))
    return best.select("school_id", "person_a", "person_b", confidence("_cosine").alias("confidence_score"),
                       "template_pairs")


def face_template_erasure(templates: DataFrame, credentials: DataFrame, people: DataFrame, as_of: str) -> DataFrame:
    """Why each template must go, the first reason that applies; ``reason`` is null for those that stay."""
    owners = credentials.select(F.col("id").alias("credential_id"), "person_id", "person_type", F.lit(True).alias("_known"),
                                (~F.col("is_active") | F.coalesce(F.col("revoked_at") <= F.lit(as_of).cast(
                                    "timestamp_ntz"), F.lit(False))).alias("_revoked"))
    active = people.groupBy("person_id", "person_type").agg(F.bool_or("is_active").alias("_active"))
    judged = templates.select(F.col("id").alias("template_id"), "credential_id").join(
        owners, "credential_id", "left").join(active, ["person_id", "person_type"], "left")
    reason = (F.when(F.col("_known").isNull(), "credential_missing").when(F.col("_revoked"), "credential_revoked")
              .when(F.col("_active").isNull(), "person_missing").when(~F.col("_active"), "person_inactive"))
    return judged.select("template_id", "credential_id", "person_id", "person_type", reason.alias("reason"))


def face_model_migration(templates: DataFrame, credentials: DataFrame, people: DataFrame, model: str) -> DataFrame:
    """For each active face credential of an active person what remains of it under the new ``model``.

    Templates of the new model with an embedding can be carried over; the best
    one has the highest quality, then the latest date, then the smallest id. A
    person without any at their school must be enrolled again.
    """
    known = people.filter("is_active").select("person_id", "person_type").distinct()
    held = credentials.filter(F.col("is_active") & (F.col("method") == "face")).join(
        known, ["person_id", "person_type"], "left_semi").select(
        F.col("id").alias("credential_id"), "school_id", "person_id", "person_type")
    new = F.col("model_version") == model
    usable = new & F.col("embedding").isNotNull()
    age = -F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col("created_at"))
    rank = F.struct(F.col("quality_score").isNull(), -F.col("quality_score"), F.col("created_at").isNull(), age, "id")
    counts = templates.groupBy("credential_id").agg(
        F.count_if(~new).alias("old_templates"), F.count_if(usable).alias("new_templates"),
        F.min_by("id", F.when(usable, rank)).alias("best_template_id"))
    rows = held.join(counts, "credential_id", "left").fillna(0, ["old_templates", "new_templates"])
    person = ["school_id", "person_id", "person_type"]
    ready = rows.filter("new_templates > 0").select(*person).distinct().withColumn("_ready", F.lit(True))
    return rows.join(ready, person, "left").select(
        "credential_id", *person, "old_templates", "new_templates", "best_template_id",
        F.col("_ready").isNull().alias("must_enroll"))
