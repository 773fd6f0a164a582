"""Manifest jobs: checksums, building, hashing, saving and checking manifests.

Each job takes a SparkSession and the folder holding the tables. Jobs whose
result DuckDB can state carry a ``*_SQL`` constant; jobs that depend on the
canonical-JSON hash are checked against Python's ``json`` and ``hashlib``
instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folderflow.operators import manifests as ops
from folderflow.operators.discovery import resolve_session_ids, sessions_with_rules, with_known_paths
from folderflow.operators.inventory import (SESSION_KEYS, check_markers, filter_ignored_files,
                                            readable_files)
from folderflow.operators.spread import shuffled
from folderflow.plans.context import Tables
from folderflow.session import fresh_dir, materialize
from folderflow.sinks.manifest_files import write_manifest_files
from folderflow.sinks.tables import append_new

# Provenance written into manifests built by these jobs.
DEFAULT_MACHINE_ID = "ingest-01"
DEFAULT_LAB_ID = "lab-north"

# The machine whose published manifests a listing is compared with.
LISTED_MACHINE_ID = "acq-ws-03"


def checksum_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.checksum_blobs(Tables(spark, tables_dir).file_blobs)


CHECKSUM_FILES_SQL = """
SELECT DISTINCT session_path, relative_path, octet_length(content) AS size,
       sha256(content) AS sha256
FROM file_blobs"""


def hash_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    hashed = ops.hash_stored_manifests(Tables(spark, tables_dir).manifest_cache)
    return hashed.select("session_id", "session_path", "manifest_hash", "file_count",
                         "total_bytes")


def manifest_entries_of_sessions(t: Tables, sessions: DataFrame) -> DataFrame:
    """Kept files (manifest scope) of ``sessions`` with ISO mtime and best known checksum."""
    kept = filter_ignored_files(t.files, sessions, "manifest")
    return ops.known_checksums(ops.checksum_blobs(t.file_blobs), ops.entry_rows(kept),
                               t.manifest_cache)


def build_manifests(spark: SparkSession, tables_dir: str, machine_id: str = DEFAULT_MACHINE_ID,
                    lab_id: str = DEFAULT_LAB_ID) -> DataFrame:
    """Nested manifest of every session folder, with its version hash.

    Files are those a manifest keeps (base name and path tested against the
    ignore globs); checksums come from stored bytes or earlier manifests.
    """
    t = Tables(spark, tables_dir)
    ids = materialize(resolve_session_ids(t.sessions, t.file_blobs, t.rules))
    entries = materialize(manifest_entries_of_sessions(t, t.sessions))
    built = ops.build_manifests(ids, entries, machine_id, lab_id)
    hashes = ops.stream_manifest_hashes(ids, entries, machine_id, lab_id)
    return built.join(hashes.select(*SESSION_KEYS, "manifest_hash"), SESSION_KEYS)


def manifest_hash_from_listing(spark: SparkSession, tables_dir: str,
                               machine_id: str = LISTED_MACHINE_ID,
                               lab_id: str = DEFAULT_LAB_ID) -> DataFrame:
    """Version hash of every listed session, to tell which of them are published as they are now.

    Checksums come from stored bytes, else from the checksum table. No manifest is
    nested, so a folder with millions of files needs no more memory than a small one.
    """
    t = Tables(spark, tables_dir)
    entries = with_known_paths(t.fs_entries)
    sessions = materialize(sessions_with_rules(entries, t.rules))
    ids = resolve_session_ids(sessions, t.file_blobs, t.rules)
    kept = filter_ignored_files(readable_files(entries, sessions, newest_version=True), sessions, "manifest")
    rows = ops.listed_checksums(ops.checksum_blobs(t.file_blobs), ops.entry_rows(kept), t.file_checksums)
    return ops.stream_manifest_hashes(ids, rows, machine_id, lab_id).select(
        "session_path", "profile", "session_id", "file_count", "total_bytes", "manifest_hash")


def ready_session_manifests(spark: SparkSession, tables_dir: str,
                            machine_id: str = DEFAULT_MACHINE_ID,
                            lab_id: str = DEFAULT_LAB_ID) -> DataFrame:
    """Sessions whose markers are all present, with file count, bytes and manifest hash.

    Listing → rules → session folders → ids → markers → kept files →
    checksums → streamed manifest hash. Manifests are never nested here.
    """
    t = Tables(spark, tables_dir)
    marks = check_markers(t.fs_entries, t.sessions, t.rules).filter("markers_ok")
    ready = t.sessions.join(shuffled(marks.select(*SESSION_KEYS)), SESSION_KEYS, "left_semi")
    ids = resolve_session_ids(ready, t.file_blobs, t.rules)
    entries = manifest_entries_of_sessions(t, ready)
    hashes = ops.stream_manifest_hashes(ids, entries, machine_id, lab_id)
    return hashes.select("session_id", "session_path", "profile", "file_count",
                         "total_bytes", "manifest_hash")


def print_folder_manifest(spark: SparkSession, tables_dir: str,
                          folders: list[str] | None = None,
                          machine_id: str = DEFAULT_MACHINE_ID,
                          lab_id: str = DEFAULT_LAB_ID) -> DataFrame:
    """Manifest and hash of the named folders (all listed session folders by default).

    As a one-off inspection it uses the folder name as id and no ignore
    patterns, so its hash can differ from the one the ingestion cycle stores.
    """
    t = Tables(spark, tables_dir)
    dirs = (t.fs_entries.filter((F.col("relative_path") == "") & F.col("is_dir")
                                & F.col("error").isNull())
            .select("session_path").distinct())
    if folders is not None:
        wanted = spark.createDataFrame([(f,) for f in folders], "session_path string")
        dirs = dirs.join(wanted, "session_path", "left_semi")
    sessions = dirs.select("session_path", F.lit("").alias("profile"),
                           ops.folder_name(F.col("session_path")).alias("session_id"))
    files = (t.fs_entries
             .filter((F.col("is_dir") == F.lit(False)) & (F.col("relative_path") != "")
                     & F.col("error").isNull())
             .join(dirs, "session_path", "left_semi")
             .groupBy("session_path", "relative_path")
             .agg(F.max("size").alias("size"), F.max("mtime").alias("mtime"))
             .withColumn("profile", F.lit("")))
    entries = materialize(ops.known_checksums(ops.checksum_blobs(t.file_blobs),
                                              ops.entry_rows(files), t.manifest_cache))
    built = ops.build_manifests(sessions, entries, machine_id, lab_id)
    hashes = ops.stream_manifest_hashes(sessions, entries, machine_id, lab_id)
    return (built.join(hashes.select(*SESSION_KEYS, "manifest_hash"), SESSION_KEYS)
            .drop("profile"))


def write_manifests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save every distinct stored manifest as ``{session_id}_{manifest_hash}.json``."""
    hashed = ops.hash_stored_manifests(Tables(spark, tables_dir).manifest_cache)
    target = out_dir or fresh_dir(spark, "manifests")
    return write_manifest_files(hashed, target)


def manifest_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    hashed = ops.hash_stored_manifests(Tables(spark, tables_dir).manifest_cache)
    return ops.manifest_version_diff(hashed)


def manifest_entry_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    hashed = ops.hash_stored_manifests(Tables(spark, tables_dir).manifest_cache)
    return ops.manifest_entry_consistency(hashed)


def verify_published_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.verify_published_checksums(t.uploaded_files,
                                          ops.hash_stored_manifests(t.manifest_cache))


def duplicate_content_across_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_content_across_sessions(
        ops.checksum_blobs(Tables(spark, tables_dir).file_blobs))


DUPLICATE_CONTENT_ACROSS_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT session_path, relative_path, octet_length(content) AS size,
                  sha256(content) AS sha256 FROM file_blobs)
SELECT sha256, max(size) AS size, count(DISTINCT session_path) AS n_sessions,
       count(DISTINCT (session_path, relative_path)) AS n_files
FROM s GROUP BY sha256 HAVING count(DISTINCT session_path) >= 2"""


def record_files(spark: SparkSession, tables_dir: str, log_dir: str | None = None,
                 batch: str | None = None) -> DataFrame:
    """Append file-log rows for fully successful sessions; returns the appended rows.

    The log is the table's ``uploaded_files`` plus everything this job already
    appended under ``log_dir``; rows whose (session_id, manifest_hash,
    relative_path) it holds are skipped, so a rerun appends nothing.
    """
    t = Tables(spark, tables_dir)
    hashed = ops.hash_stored_manifests(t.manifest_cache)
    path = log_dir or fresh_dir(spark, "file-log")
    batch = batch or uuid.uuid4().hex
    rows = ops.file_log_rows(hashed, t.transfer_outcomes, t.uploaded_files)
    return append_new(rows, path, ["session_id", "manifest_hash", "relative_path"],
                      "batch", batch)
