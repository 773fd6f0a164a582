"""Publishing jobs and store checks over the ingestion tables.

Each job takes a SparkSession and the folder holding the tables; ``*_SQL``
constants state the same results in DuckDB SQL over the tables registered as
views.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folderflow.operators import discovery as disc
from folderflow.operators import publish as ops
from folderflow.operators.inventory import filter_ignored_files
from folderflow.operators.manifests import hash_stored_manifests
from folderflow.plans.context import DEFAULT_NOW, DEFAULT_PREFIX, Tables
from folderflow.plans.manifests import DEFAULT_LAB_ID
from folderflow.plans.sql_common import IDS_CTE, META_BLOBS_CTE, RULES_CTE
from folderflow.session import fresh_dir, materialize
from folderflow.sinks.objects import commit_objects
from folderflow.sinks.tables import append_new


def plan_object_keys(spark: SparkSession, tables_dir: str, prefix: str = "",
                     now=DEFAULT_NOW) -> DataFrame:
    t = Tables(spark, tables_dir)
    kept = filter_ignored_files(t.files, t.sessions, "manifest")
    return ops.plan_object_keys(t.candidates(now), kept, prefix)


def _plan_object_keys_sql() -> str:
    body = IDS_CTE + """,
files AS (
  SELECT s.session_path, s.profile, e.relative_path, any_value(s.ignore_patterns) AS ignore_patterns,
         max(e.name) AS name
  FROM fs_entries e JOIN sessions s ON e.session_path = s.session_path
  WHERE e.is_dir = false AND e.relative_path <> '' AND e.error IS NULL
  GROUP BY s.session_path, s.profile, e.relative_path),
kept AS (SELECT * FROM files f
         WHERE len(list_filter(f.ignore_patterns, lambda g: f.name GLOB g)) = 0
           AND len(list_filter(f.ignore_patterns, lambda g: f.relative_path GLOB g)) = 0)
SELECT k.session_path, k.profile, k.relative_path, i.session_id,
       k.session_path || '/' || k.relative_path AS source,
       i.session_id || '/' || k.relative_path AS key
FROM kept k JOIN ids i USING (session_path, profile)"""
    return "WITH" + body


PLAN_OBJECT_KEYS_SQL = _plan_object_keys_sql()


def summarize_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.summarize_transfers(Tables(spark, tables_dir).transfer_outcomes)


PATHS_CTE = """
paths AS (SELECT session_id, relative_path, bool_or(NOT ok) AS failed, max(size) AS size
          FROM (SELECT DISTINCT session_id, relative_path, size, ok, error FROM transfer_outcomes)
          GROUP BY ALL)"""

SUMMARIZE_TRANSFERS_SQL = "WITH" + PATHS_CTE + """
SELECT session_id, count(*) FILTER (WHERE failed) = 0 AS success,
       coalesce(list_sort(list(relative_path) FILTER (WHERE NOT failed)), []::VARCHAR[])
           AS uploaded_files,
       coalesce(list_sort(list(relative_path) FILTER (WHERE failed)), []::VARCHAR[])
           AS failed_files,
       coalesce(sum(size) FILTER (WHERE NOT failed), 0) AS total_bytes_uploaded,
       CASE WHEN count(*) FILTER (WHERE failed) > 0
            THEN (count(*) FILTER (WHERE failed))::VARCHAR || ' file(s) failed to upload' END
           AS error
FROM paths GROUP BY session_id"""


def commit_sessions(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Write the commit objects of each session with copy outcomes; the flags say what was written.

    First ``manifest.json``, for sessions of which anything was copied, then an
    empty ``_COMPLETE`` for those without a failed copy whose manifest was
    written. The manifest is the saved one of the ledger's version, else any saved
    one, else a list of the copied files.
    """
    t = Tables(spark, tables_dir)
    # Each step of the commit reads the plan, which has one short row per session.
    plan = materialize(ops.commit_plan(t.transfer_outcomes))
    current = t.session_ledger.select("session_id", F.col("manifest_hash").alias("current"))
    row = F.struct("machine_id", "lab_id", "session_path", "files", "file_count", "total_bytes", "schema_version", "manifest_hash")
    saved = (hash_stored_manifests(t.manifest_cache, by_session=True).join(current, "session_id", "left").groupBy("session_id")
             .agg(F.min_by(row, F.struct(~F.col("manifest_hash").eqNullSafe(F.col("current")), "manifest_hash")).alias("m")))
    copied = ops.copied_files_manifest(t.transfer_outcomes, DEFAULT_LAB_ID)
    manifests = copied.join(saved, "session_id", "left").select(
        "session_id", *[F.coalesce(F.col(f"m.{c}"), F.col(c)).alias(c) for c in copied.columns if c != "session_id"])
    written = commit_objects(plan, manifests, dest or fresh_dir(spark, "objects"), DEFAULT_PREFIX)
    return written.select("session_id", "manifest_written", "marker_written")


COMMIT_SESSIONS_SQL = "WITH" + PATHS_CTE + """
SELECT session_id, count(*) FILTER (WHERE NOT failed) > 0 AS manifest_written,
       count(*) FILTER (WHERE failed) = 0 AS marker_written
FROM paths GROUP BY session_id"""


def completion_events(spark: SparkSession, tables_dir: str,
                      outbox_dir: str | None = None) -> DataFrame:
    """Notification payloads of published sessions, appended once each to an outbox table."""
    t = Tables(spark, tables_dir)
    events = ops.completion_events(t.session_ledger, t.transfer_outcomes)
    path = outbox_dir or fresh_dir(spark, "outbox")
    append_new(events, path, ["name", "session_id", "manifest_hash"], "batch", uuid.uuid4().hex)
    return events


COMPLETION_EVENTS_SQL = "WITH" + PATHS_CTE + """,
per AS (SELECT session_id,
               coalesce(list_sort(list(relative_path) FILTER (WHERE NOT failed)), []::VARCHAR[])
                   AS uploaded_files,
               coalesce(sum(size) FILTER (WHERE NOT failed), 0) AS total_bytes
        FROM paths GROUP BY session_id)
SELECT l.session_id || '-' || substr(l.manifest_hash, 1, 8) AS name, l.session_id,
       l.manifest_hash, p.uploaded_files, len(p.uploaded_files) AS total_files, p.total_bytes
FROM session_ledger l JOIN per p USING (session_id) WHERE l.status = 'uploaded'"""


def committed_sessions(spark: SparkSession, tables_dir: str,
                       prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return ops.committed_sessions(Tables(spark, tables_dir).store_objects, prefix)


COMMITTED_SESSIONS_SQL = """
SELECT substr(key, 11, length(key) - 10 - 10) AS session_id, last_modified AS committed_at
FROM store_objects
WHERE starts_with(key, 'lab-north/') AND suffix(key, '/_COMPLETE') AND length(key) >= 20
  AND NOT contains(substr(key, 11, length(key) - 10 - 10), '/')"""


def archive_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive plan of uploaded sessions with the outcome of each move.

    The outcome is judged from the listing; :func:`folderflow.sinks.folders.
    move_folders` performs the moves on a mounted share.
    """
    t = Tables(spark, tables_dir)
    return ops.archive_plan(t.session_ledger, t.fs_entries)


ARCHIVE_SESSIONS_SQL = """
WITH p AS (
  SELECT session_id, session_path AS src,
         CASE WHEN contains(session_path, '/')
              THEN session_path[1:length(session_path) - length(split_part(session_path, '/', -1)) - 1]
              ELSE '' END AS parent,
         split_part(session_path, '/', -1) AS name
  FROM session_ledger WHERE status = 'uploaded')
SELECT session_id, src, parent || '/processed/' || name AS dest,
       CASE WHEN NOT EXISTS (SELECT 1 FROM fs_entries e
                             WHERE e.session_path = p.src AND e.relative_path = '')
            THEN 'source_not_found'
            WHEN EXISTS (SELECT 1 FROM fs_entries e WHERE e.session_path = p.parent || '/processed'
                         AND e.relative_path = p.name) THEN 'failed'
            ELSE 'moved' END AS outcome
FROM p"""


def reconcile_published_objects(spark: SparkSession, tables_dir: str,
                                prefix: str = DEFAULT_PREFIX) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.reconcile_published_objects(t.session_ledger, t.store_objects, prefix)


RECONCILE_PUBLISHED_OBJECTS_SQL = """
WITH u AS (SELECT session_id, file_count FROM session_ledger WHERE status = 'uploaded'),
o AS (SELECT u.session_id, substr(s.key, length('lab-north/' || u.session_id || '/') + 1) AS rest
      FROM u JOIN store_objects s ON starts_with(s.key, 'lab-north/' || u.session_id || '/')),
a AS (SELECT session_id, count(*) FILTER (WHERE rest NOT IN ('manifest.json', '_COMPLETE')) AS n_data,
             bool_or(rest = '_COMPLETE') AS has_marker, bool_or(rest = 'manifest.json') AS has_manifest
      FROM o GROUP BY 1),
j AS (SELECT u.session_id, u.file_count, coalesce(a.n_data, 0) AS n_data,
             coalesce(a.has_marker, false) AS has_marker, coalesce(a.has_manifest, false) AS has_manifest
      FROM u LEFT JOIN a USING (session_id))
SELECT session_id, 'missing_marker' AS problem, file_count, n_data FROM j WHERE NOT has_marker
UNION ALL SELECT session_id, 'missing_manifest', file_count, n_data FROM j WHERE NOT has_manifest
UNION ALL SELECT session_id, 'count_mismatch', file_count, n_data FROM j WHERE n_data <> file_count"""


def orphan_objects(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.orphan_objects(t.store_objects, t.session_ledger, prefix)


ORPHAN_OBJECTS_SQL = """
WITH o AS (SELECT key, substr(key, 11) AS rest, size, last_modified FROM store_objects
           WHERE starts_with(key, 'lab-north/'))
SELECT key, split_part(rest, '/', 1) AS session_id, size, last_modified FROM o
WHERE contains(rest, '/')
  AND split_part(rest, '/', 1) NOT IN (SELECT session_id FROM session_ledger)"""


def transfer_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.transfer_failure_reasons(Tables(spark, tables_dir).transfer_outcomes)


TRANSFER_FAILURE_REASONS_SQL = """
SELECT error, count(DISTINCT (session_id, relative_path)) AS n_files,
       count(DISTINCT session_id) AS n_sessions, sum(size) AS failed_bytes
FROM (SELECT DISTINCT * FROM transfer_outcomes WHERE NOT ok) GROUP BY error"""


def archive_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.archive_backlog(t.session_ledger, t.fs_entries)


ARCHIVE_BACKLOG_SQL = """
WITH f AS (SELECT DISTINCT session_path FROM fs_entries
           WHERE relative_path = '' AND is_dir AND folder <> 'processed'),
n AS (SELECT session_path, count(DISTINCT relative_path) AS n_entries FROM fs_entries
      WHERE session_path IN (SELECT session_path FROM f) GROUP BY 1)
SELECT l.session_id, l.session_path, l.uploaded_at, n.n_entries
FROM session_ledger l JOIN n USING (session_path) WHERE l.status = 'uploaded'"""


def late_writes_after_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.late_writes_after_upload(t.session_ledger, t.fs_entries)


LATE_WRITES_AFTER_UPLOAD_SQL = """
WITH f AS (SELECT DISTINCT session_path, relative_path, mtime, size FROM fs_entries
           WHERE is_dir = false AND relative_path <> '' AND error IS NULL)
SELECT l.session_id, f.relative_path, max(f.mtime) AS mtime, any_value(l.uploaded_at) AS uploaded_at,
       arg_max(f.size, row(f.mtime, f.size)) AS size
FROM session_ledger l JOIN f USING (session_path)
WHERE l.status = 'uploaded' AND f.mtime > l.uploaded_at
GROUP BY l.session_id, f.relative_path"""


def uploads_without_file_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.uploads_without_file_log(t.session_ledger, t.uploaded_files)


UPLOADS_WITHOUT_FILE_LOG_SQL = """
WITH g AS (SELECT session_id, manifest_hash, count(DISTINCT relative_path) AS n
           FROM uploaded_files GROUP BY ALL)
SELECT l.session_id, l.manifest_hash, l.file_count, coalesce(g.n, 0) AS n_logged
FROM session_ledger l LEFT JOIN g USING (session_id, manifest_hash)
WHERE l.status = 'uploaded' AND coalesce(g.n, 0) <> l.file_count"""


def duplicate_file_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_file_log_rows(Tables(spark, tables_dir).uploaded_files)


DUPLICATE_FILE_LOG_ROWS_SQL = """
SELECT session_id, manifest_hash, relative_path, count(*) AS n_rows,
       count(DISTINCT (sha256, size, upload_status)) AS n_variants
FROM uploaded_files GROUP BY ALL HAVING count(*) > 1"""


def approx_distinct_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.approx_distinct_content(t.uploaded_files, t.session_ledger)


# Exact figures; the estimate must lie within 5% of distinct_sha256.
APPROX_DISTINCT_CONTENT_EXACT_SQL = """
SELECT l.profile, count(DISTINCT u.sha256) AS distinct_sha256, count(*) AS n_rows
FROM uploaded_files u LEFT JOIN session_ledger l USING (session_id) GROUP BY 1"""


def processed_without_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return disc.processed_without_upload(t.fs_entries, t.file_blobs, t.rules, t.session_ledger)


PROCESSED_WITHOUT_UPLOAD_SQL = "WITH" + RULES_CTE + "," + META_BLOBS_CTE + """,
arch AS (SELECT DISTINCT root, session_path || '/' || relative_path AS archived_path,
                relative_path AS name
         FROM fs_entries
         WHERE folder = 'processed' AND is_dir AND relative_path <> ''
           AND NOT contains(relative_path, '/')),
tries AS (SELECT a.archived_path, r.profile, m.name AS meta, m.pos
          FROM arch a JOIN rules r USING (root),
               unnest(r.metadata_files) WITH ORDINALITY AS m(name, pos)),
hit AS (SELECT t.archived_path, t.profile, arg_min(b.meta_id, t.pos) AS meta_id
        FROM tries t JOIN meta_blobs b
          ON b.session_path = t.archived_path AND b.relative_path = t.meta
        GROUP BY ALL),
res AS (SELECT a.archived_path, min(coalesce(h.meta_id, a.name)) AS session_id
        FROM arch a LEFT JOIN rules r USING (root)
        LEFT JOIN hit h ON h.archived_path = a.archived_path AND h.profile = r.profile
        GROUP BY 1)
SELECT res.archived_path, res.session_id, l.status AS ledger_status
FROM res LEFT JOIN session_ledger l USING (session_id)
WHERE res.session_id NOT IN (SELECT session_id FROM session_ledger WHERE status = 'uploaded')"""
