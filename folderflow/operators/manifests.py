"""Manifests: checksums, nested manifests, version hashes and manifest checks.

A manifest lists a session's files sorted by relative path, each with size,
SHA-256 and ISO mtime text, plus counts and provenance. Its version id is the
SHA-256 of its canonical JSON (:mod:`folderflow.functions.manifest_json`).

Two shapes are used. Stored manifests (one row each, files nested) are
hashed row by row on the JVM. Manifests built from a listing are hashed from
their flat file entries: entries are spread by session, sorted by path within
each partition and fed through one running SHA-256 per session in an
Arrow-batched function, so even a folder holding millions of files is hashed
with bounded memory and is never gathered into one row.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folderflow.functions.manifest_json import (ENTRY_KEYS, canonical_struct, iso_utc,
                                                manifest_hash)
from folderflow.operators.spread import shuffled
from folderflow.schemas import MANIFEST_SCHEMA_VERSION

MANIFEST_COLUMNS = ["session_id", "machine_id", "lab_id", "session_path", "files",
                    "file_count", "total_bytes", "schema_version"]


def checksum_blobs(blobs: DataFrame) -> DataFrame:
    """Size and lowercase SHA-256 of every distinct stored file content.

    Hashing happens before deduplication, so only 64-character digests, not
    file bytes, are shuffled. A path with two different contents gives two rows.
    """
    return (blobs.select("session_path", "relative_path",
                         F.octet_length("content").cast("long").alias("size"),
                         F.sha2("content", 256).alias("sha256"))
            .distinct())


def hash_stored_manifests(manifests: DataFrame, by_session: bool = False) -> DataFrame:
    """Stored manifests with their version id, one row per distinct manifest.

    The hash covers all eight fields, so equal hashes mean equal rows. Columns
    that are used later are shuffled with it, also the nested entries. Jobs that
    go on to join or group them by session ask for ``by_session``: all versions
    of a session are then placed together, and no later step moves them again.
    """
    cols = {k: F.col(k) for k in MANIFEST_COLUMNS}
    hashed = manifests.select(*MANIFEST_COLUMNS,
                              manifest_hash(canonical_struct(cols)).alias("manifest_hash"))
    if by_session:
        return hashed.repartition("session_id").dropDuplicates(["session_id", "manifest_hash"])
    return hashed.dropDuplicates(["manifest_hash"])


def manifest_entries(hashed: DataFrame) -> DataFrame:
    """One row per file entry of each hashed manifest, with its position."""
    return hashed.select(
        "session_id", "session_path", "manifest_hash",
        F.posexplode("files").alias("pos", "entry")
    ).select("session_id", "session_path", "manifest_hash", "pos", "entry.*")


def known_checksums(blob_sums: DataFrame, files: DataFrame, stored: DataFrame) -> DataFrame:
    """Best known SHA-256 of each listed file.

    A stored blob counts when its length equals the listed size; otherwise an
    entry of an earlier manifest (``stored``, nested as saved) of the same
    folder with the same path, size and mtime text is reused. Files with
    neither keep a null checksum. ``files`` needs session_path,
    relative_path, size and modified_time.
    """
    keys = ["session_path", "relative_path", "size"]
    from_blobs = (blob_sums.groupBy(*keys).agg(F.min("sha256").alias("blob_sha")))
    from_cache = (stored.select("session_path", F.explode("files").alias("e"))
                  .select("session_path", "e.relative_path", "e.size", "e.modified_time",
                          "e.sha256")
                  .groupBy(*keys, "modified_time").agg(F.min("sha256").alias("cached_sha")))
    return (files.join(shuffled(from_blobs), keys, "left")
            .join(shuffled(from_cache), keys + ["modified_time"], "left")
            .withColumn("sha256", F.coalesce("blob_sha", "cached_sha"))
            .drop("blob_sha", "cached_sha"))


def listed_checksums(blob_sums: DataFrame, files: DataFrame, sums: DataFrame) -> DataFrame:
    """SHA-256 of each listed file: that of its stored bytes, else the one in ``sums(path, sha256)``.

    If several contents of a file are stored, the smallest digest counts.
    """
    file = ["session_path", "relative_path"]
    stored = blob_sums.groupBy(*file).agg(F.min("sha256").alias("blob_sha"))
    named = sums.select("path", F.col("sha256").alias("sum_sha"))
    return (files.join(shuffled(stored), file, "left")
            .withColumn("path", F.concat("session_path", F.lit("/"), "relative_path"))
            .join(shuffled(named), "path", "left")
            .withColumn("sha256", F.coalesce("blob_sha", "sum_sha"))
            .drop("path", "blob_sha", "sum_sha"))


def entry_rows(files: DataFrame) -> DataFrame:
    """Adds ``modified_time`` (ISO text of mtime) to listed files."""
    return files.withColumn("modified_time", iso_utc(F.col("mtime")))


def build_manifests(sessions: DataFrame, entries: DataFrame, machine_id: str,
                    lab_id: str) -> DataFrame:
    """Nested manifest per session.

    ``sessions`` holds session_path, profile and session_id; ``entries`` one
    row per kept file with session_path, profile, relative_path, size,
    sha256 and modified_time. Entries are sorted by relative path (binary
    order, which equals code point order). A session without files gets an
    empty list and zero counts.
    """
    keys = ["session_path", "profile"]
    entry = F.struct(*[F.col(c) for c in ["relative_path", "size", "sha256", "modified_time"]])
    grouped = entries.groupBy(*keys).agg(
        F.array_sort(F.collect_list(entry)).alias("files"),
        F.count("*").alias("file_count"),
        F.sum("size").alias("total_bytes"))
    empty = F.array().cast(T.ArrayType(entry_type()))
    return (sessions.select(*keys, "session_id").distinct()
            .join(grouped, keys, "left")
            .select("session_id", F.lit(machine_id).alias("machine_id"),
                    F.lit(lab_id).alias("lab_id"), "session_path", "profile",
                    F.coalesce("files", empty).alias("files"),
                    F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
                    F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
                    F.lit(MANIFEST_SCHEMA_VERSION).alias("schema_version")))


def entry_type() -> T.StructType:
    return T.StructType([T.StructField("relative_path", T.StringType()),
                         T.StructField("size", T.LongType()),
                         T.StructField("sha256", T.StringType()),
                         T.StructField("modified_time", T.StringType())])


# Characters that the JVM writer leaves as they are but canonical JSON escapes,
# and escape sequences the JVM writes in upper case.
_NEEDS_PYTHON = r"[^\x20-\x7e]|\\u"

_HASH_OUT = T.StructType([
    T.StructField("session_path", T.StringType()),
    T.StructField("profile", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("manifest_hash", T.StringType()),
    T.StructField("file_count", T.LongType()),
    T.StructField("total_bytes", T.LongType()),
])


def _json_text(value) -> str:
    """Canonical JSON of a scalar: ASCII-escaped strings, decimal integers, null."""
    if value is None or (isinstance(value, float) and value != value):
        return "null"
    if isinstance(value, str):
        return json.dumps(value)
    return str(int(value))


def _entry_text(row) -> str:
    if row.entry_json is not None:
        return row.entry_json
    entry = {"modified_time": row.modified_time, "relative_path": row.relative_path,
             "sha256": row.sha256, "size": None if pd.isna(row.size) else int(row.size)}
    return json.dumps(entry, sort_keys=True, separators=(",", ":"))


def _stream_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Running SHA-256 per session over path-sorted entries of one partition."""
    out: list[tuple] = []
    state: dict = {}

    def finish():
        if not state:
            return
        h = state["h"]
        h.update(("]," + state["tail"]).encode("ascii"))
        out.append((state["session_path"], state["profile"], state["session_id"],
                    h.hexdigest(), state["file_count"], state["total_bytes"]))
        state.clear()

    for pdf in batches:
        for row in pdf.itertuples(index=False):
            key = (row.session_path, row.profile)
            if state.get("key") != key:
                finish()
                head = f'{{"file_count":{int(row.file_count)},"files":['
                tail = ",".join([
                    f'"lab_id":{_json_text(row.lab_id)}',
                    f'"machine_id":{_json_text(row.machine_id)}',
                    f'"schema_version":{_json_text(row.schema_version)}',
                    f'"session_id":{_json_text(row.session_id)}',
                    f'"session_path":{_json_text(row.session_path)}',
                    f'"total_bytes":{int(row.total_bytes)}',
                ]) + "}"
                state.update(key=key, h=hashlib.sha256(head.encode("ascii")), tail=tail,
                             first=True, session_path=row.session_path, profile=row.profile,
                             session_id=row.session_id, file_count=int(row.file_count),
                             total_bytes=int(row.total_bytes))
            if row.relative_path is None:
                continue
            text = _entry_text(row)
            state["h"].update((text if state["first"] else "," + text).encode("ascii"))
            state["first"] = False
        if len(out) >= 1024:
            yield pd.DataFrame(out, columns=_HASH_OUT.fieldNames())
            out = []
    finish()
    if out:
        yield pd.DataFrame(out, columns=_HASH_OUT.fieldNames())


def stream_manifest_hashes(sessions: DataFrame, entries: DataFrame, machine_id: str,
                           lab_id: str) -> DataFrame:
    """Manifest hash, file count and bytes of each session, from flat entries.

    Equal to hashing the nested manifest of :func:`build_manifests`, but each
    session's entries stay separate rows: they are hash-partitioned by
    session, sorted by relative path within the partition, and folded into a
    running SHA-256. Memory per task is one Arrow batch, whatever the session
    size. Counts come from a window over the session keys; its shuffle also
    places each session in one partition, so the sort that follows is local.
    """
    keys = ["session_path", "profile"]
    entry_json = F.to_json(F.struct(*[F.col(k) for k in ENTRY_KEYS]),
                           {"ignoreNullFields": "false"})
    flat = (sessions.select(*keys, "session_id").distinct()
            .join(shuffled(entries.select(*keys, "relative_path", "size", "sha256", "modified_time")),
                  keys, "left"))
    per_session = Window.partitionBy(*keys)
    prepared = (flat
                .withColumn("file_count", F.count("relative_path").over(per_session))
                .withColumn("total_bytes",
                            F.coalesce(F.sum("size").over(per_session), F.lit(0)).cast("long"))
                .withColumn("entry_json", F.when(~F.regexp_like(entry_json, F.lit(_NEEDS_PYTHON)),
                                                 entry_json))
                .withColumn("machine_id", F.lit(machine_id))
                .withColumn("lab_id", F.lit(lab_id))
                .withColumn("schema_version", F.lit(MANIFEST_SCHEMA_VERSION))
                .sortWithinPartitions(*keys, F.col("relative_path").asc_nulls_first()))
    return prepared.mapInPandas(_stream_hashes, _HASH_OUT)


def manifest_version_diff(hashed: DataFrame) -> DataFrame:
    """Entries that differ between cached versions of the same session.

    Per (session_id, relative_path): versions of the session, versions listing
    the path, and distinct (size, sha256, modified_time) variants. Only
    sessions with two or more versions, and only paths missing from some
    version or listed with different values, are returned.
    """
    versions = (hashed.groupBy("session_id")
                .agg(F.count_distinct("manifest_hash").alias("n_versions"))
                .filter(F.col("n_versions") >= 2))
    entries = (manifest_entries(hashed.join(versions.select("session_id"), "session_id",
                                            "left_semi"))
               .select("session_id", "manifest_hash", "relative_path",
                       F.struct("size", "sha256", "modified_time").alias("variant")))
    per_path = (entries.groupBy("session_id", "relative_path")
                .agg(F.count_distinct("manifest_hash").alias("n_listing"),
                     F.count_distinct("variant").alias("n_variants")))
    return (per_path.join(versions, "session_id")
            .filter((F.col("n_listing") < F.col("n_versions")) | (F.col("n_variants") > 1))
            .select("session_id", "relative_path", "n_versions", "n_listing", "n_variants"))


def manifest_entry_consistency(hashed: DataFrame) -> DataFrame:
    """(session_id, manifest_hash, problem) for manifests contradicting their entries.

    Problems: ``count`` (file_count is not the number of entries), ``bytes``
    (total_bytes is not their size sum), ``order`` (entries not ascending by
    relative path), ``repeat`` (a path listed twice), ``version`` (schema
    version is not the current one).
    """
    paths = F.transform("files", lambda e: e["relative_path"])
    size_sum = F.aggregate("files", F.lit(0).cast("long"),
                           lambda acc, e: acc + F.coalesce(e["size"], F.lit(0).cast("long")))
    checks = {
        "count": F.col("file_count") != F.size("files"),
        "bytes": F.col("total_bytes") != size_sum,
        "order": ~F.coalesce(paths == F.array_sort(paths), F.lit(False)),
        "repeat": F.size(F.array_distinct(paths)) < F.size(paths),
        "version": ~F.col("schema_version").eqNullSafe(F.lit(MANIFEST_SCHEMA_VERSION)),
    }
    problems = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return (hashed.select("session_id", "manifest_hash", F.explode(problems).alias("problem"))
            .filter(F.col("problem").isNotNull()))


def verify_published_checksums(file_log: DataFrame, hashed: DataFrame) -> DataFrame:
    """Logged files whose checksum or size differs from the manifest of that version."""
    keys = ["session_id", "manifest_hash", "relative_path"]
    entries = (manifest_entries(hashed)
               .select(*keys, F.col("sha256").alias("m_sha256"), F.col("size").alias("m_size"))
               .distinct())
    logged = file_log.select(*keys, "sha256", "size").distinct()
    j = logged.join(entries, keys)
    problem = (F.when(~F.col("sha256").eqNullSafe(F.col("m_sha256")), "sha256")
               .when(~F.col("size").eqNullSafe(F.col("m_size")), "size"))
    return (j.select(*keys, problem.alias("problem"))
            .filter(F.col("problem").isNotNull()).distinct())


def duplicate_content_across_sessions(blob_sums: DataFrame) -> DataFrame:
    """Checksums held by two or more session folders, with folder and file counts."""
    return (blob_sums.groupBy("sha256")
            .agg(F.max("size").alias("size"),
                 F.count_distinct("session_path").alias("n_sessions"),
                 F.count_distinct("session_path", "relative_path").alias("n_files"))
            .filter(F.col("n_sessions") >= 2))


def successful_sessions(outcomes: DataFrame) -> DataFrame:
    """Ids with at least one copy outcome and no failed one."""
    return (outcomes.groupBy("session_id")
            .agg(F.count_if(~F.col("ok")).alias("n_failed"))
            .filter(F.col("n_failed") == 0).select("session_id"))


def file_log_rows(hashed: DataFrame, outcomes: DataFrame, file_log: DataFrame) -> DataFrame:
    """File-log rows for every entry of fully successful sessions, minus logged ones."""
    keys = ["session_id", "manifest_hash", "relative_path"]
    ok = successful_sessions(outcomes)
    rows = (manifest_entries(hashed.join(ok, "session_id", "left_semi"))
            .select(*keys, "sha256", "size", F.lit("uploaded").alias("upload_status"))
            .dropDuplicates(keys))
    return rows.join(file_log.select(*keys).distinct(), keys, "left_anti")


def folder_name(path: Column) -> Column:
    """Last segment of a folder path (the path itself when it has no '/')."""
    return F.substring_index(path, "/", -1)
