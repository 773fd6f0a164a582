"""Ledger jobs: batch updates, replay of the change log, and ledger reports.

Each job takes a SparkSession and the folder holding the tables; ``*_SQL``
constants state the same results in DuckDB SQL over the tables registered as
views. Update jobs read their batch from the change log, so that they work on
real change rows of the share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folderflow.operators import ledger as ops
from folderflow.operators.manifests import hash_stored_manifests
from folderflow.plans.context import DEFAULT_NOW, Tables
from folderflow.plans.sql_common import IDS_CTE
from folderflow.session import fresh_dir
from folderflow.sinks.tables import write_quarantine, write_table

NOW_SQL = "TIMESTAMPTZ '2024-05-01 00:00:00+00'"


def upsert_sessions(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    t = Tables(spark, tables_dir)
    batch = ops.latest_per_id(t.ledger_changes, "upsert")
    return ops.upsert_sessions(t.session_ledger, batch, now)


UPSERT_SESSIONS_SQL = f"""
WITH b AS (SELECT session_id, arg_max(row(session_path, profile, manifest_hash, status,
                                           file_count, total_bytes), seq) AS r
           FROM (SELECT DISTINCT * FROM ledger_changes WHERE op = 'upsert') GROUP BY 1),
bb AS (SELECT session_id, r[1] AS session_path, r[2] AS profile, r[3] AS manifest_hash,
              r[4] AS status, r[5] AS file_count, r[6] AS total_bytes FROM b)
SELECT coalesce(bb.session_id, l.session_id) AS session_id,
       CASE WHEN bb.session_id IS NOT NULL THEN bb.session_path ELSE l.session_path END,
       CASE WHEN bb.session_id IS NOT NULL THEN bb.profile ELSE l.profile END,
       CASE WHEN bb.session_id IS NOT NULL THEN bb.manifest_hash ELSE l.manifest_hash END,
       CASE WHEN bb.session_id IS NOT NULL THEN bb.status ELSE l.status END,
       CASE WHEN bb.session_id IS NOT NULL THEN bb.file_count ELSE l.file_count END,
       CASE WHEN bb.session_id IS NOT NULL THEN bb.total_bytes ELSE l.total_bytes END,
       CASE WHEN l.session_id IS NOT NULL THEN l.retry_count ELSE 0 END AS retry_count,
       l.last_error,
       CASE WHEN l.session_id IS NOT NULL THEN l.created_at ELSE {NOW_SQL} END AS created_at,
       CASE WHEN bb.session_id IS NOT NULL THEN {NOW_SQL} ELSE l.updated_at END AS updated_at,
       l.uploaded_at
FROM session_ledger l FULL OUTER JOIN bb ON l.session_id = bb.session_id"""


def update_statuses(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    t = Tables(spark, tables_dir)
    batch = ops.latest_per_id(t.ledger_changes, "status")
    return ops.update_statuses(t.session_ledger, batch, now).select(
        "session_id", "status", "last_error", "updated_at", "uploaded_at", "retry_count")


UPDATE_STATUSES_SQL = f"""
WITH b AS (SELECT session_id, arg_max_null(row(status, error), seq) AS r
           FROM (SELECT DISTINCT * FROM ledger_changes WHERE op = 'status') GROUP BY 1)
SELECT l.session_id,
       CASE WHEN b.session_id IS NOT NULL THEN b.r[1] ELSE l.status END AS status,
       CASE WHEN b.session_id IS NOT NULL THEN b.r[2] ELSE l.last_error END AS last_error,
       CASE WHEN b.session_id IS NOT NULL THEN {NOW_SQL} ELSE l.updated_at END AS updated_at,
       CASE WHEN b.session_id IS NOT NULL AND b.r[1] = 'uploaded' THEN {NOW_SQL}
            ELSE l.uploaded_at END AS uploaded_at,
       l.retry_count
FROM session_ledger l LEFT JOIN b USING (session_id)"""


def increment_retries(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    t = Tables(spark, tables_dir)
    ids = t.ledger_changes.filter("op = 'retry'").select("session_id")
    return ops.increment_retries(t.session_ledger, ids, now).select(
        "session_id", "retry_count", "updated_at", "status")


INCREMENT_RETRIES_SQL = f"""
WITH b AS (SELECT DISTINCT session_id FROM ledger_changes WHERE op = 'retry')
SELECT l.session_id,
       l.retry_count + CASE WHEN b.session_id IS NOT NULL THEN 1 ELSE 0 END AS retry_count,
       CASE WHEN b.session_id IS NOT NULL THEN {NOW_SQL} ELSE l.updated_at END AS updated_at,
       l.status
FROM session_ledger l LEFT JOIN b USING (session_id)"""


def replay_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the ledger from the change log and store it as a Parquet table.

    The table is replaced as a whole, so a rerun gives the same table.
    """
    t = Tables(spark, tables_dir)
    path = out_dir or fresh_dir(spark, "ledger")
    write_table(ops.replay_ledger(t.ledger_changes), path)
    return spark.read.parquet(path)


APPLICABLE_CTE = """
d AS (SELECT DISTINCT * FROM ledger_changes WHERE op IN ('upsert', 'status', 'retry')),
f AS (SELECT session_id, min(seq) AS first_seq, arg_min(changed_at, seq) AS created_at
      FROM d WHERE op = 'upsert' GROUP BY 1),
c AS (SELECT d.*, f.first_seq, f.created_at FROM d JOIN f USING (session_id)
      WHERE d.seq >= f.first_seq)"""

REPLAY_LEDGER_SQL = "WITH" + APPLICABLE_CTE + """
SELECT session_id,
       arg_max_null(session_path, seq) FILTER (WHERE op = 'upsert') AS session_path,
       arg_max_null(profile, seq) FILTER (WHERE op = 'upsert') AS profile,
       arg_max_null(manifest_hash, seq) FILTER (WHERE op = 'upsert') AS manifest_hash,
       arg_max_null(status, seq) FILTER (WHERE op IN ('upsert', 'status')) AS status,
       arg_max_null(file_count, seq) FILTER (WHERE op = 'upsert') AS file_count,
       arg_max_null(total_bytes, seq) FILTER (WHERE op = 'upsert') AS total_bytes,
       count(*) FILTER (WHERE op = 'retry') AS retry_count,
       arg_max_null(CASE WHEN op = 'status' THEN error END, seq)
           FILTER (WHERE op = 'status' OR seq = first_seq) AS last_error,
       any_value(created_at) AS created_at,
       arg_max(changed_at, seq) AS updated_at,
       arg_max_null(CASE WHEN op = 'status' THEN changed_at END, seq)
           FILTER (WHERE (op = 'status' AND status = 'uploaded') OR seq = first_seq) AS uploaded_at
FROM c GROUP BY session_id"""


def ledger_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ledger_status_history(Tables(spark, tables_dir).ledger_changes)


LEDGER_STATUS_HISTORY_SQL = "WITH" + APPLICABLE_CTE + """,
s AS (SELECT *, lag(status) OVER (PARTITION BY session_id ORDER BY seq) AS prev,
             row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn
      FROM c WHERE op IN ('upsert', 'status')),
k AS (SELECT * FROM s WHERE rn = 1 OR status IS DISTINCT FROM prev)
SELECT session_id, seq, status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY session_id ORDER BY seq) AS valid_to
FROM k"""


def validate_ledger_changes(spark: SparkSession, tables_dir: str,
                            quarantine_dir: str | None = None) -> DataFrame:
    """Changes that cannot apply, with their problem; also written to quarantine."""
    problems = ops.validate_ledger_changes(Tables(spark, tables_dir).ledger_changes)
    path = quarantine_dir or fresh_dir(spark, "changes-quarantine")
    write_quarantine(problems, path)
    return spark.read.parquet(path)


VALIDATE_LEDGER_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM ledger_changes),
f AS (SELECT session_id, min(seq) AS first_upsert FROM d WHERE op = 'upsert' GROUP BY 1),
n AS (SELECT seq, count(*) AS n_same FROM d GROUP BY 1),
p AS (
  SELECT d.session_id, d.seq, d.op,
    CASE WHEN d.op IS NULL OR d.op NOT IN ('upsert', 'status', 'retry') THEN 'unknown_op'
         WHEN (d.op = 'upsert' AND (session_path IS NULL OR profile IS NULL OR manifest_hash IS NULL
                OR status IS NULL OR file_count IS NULL OR total_bytes IS NULL))
              OR (d.op = 'status' AND status IS NULL) THEN 'missing_fields'
         WHEN d.op <> 'upsert' AND (f.first_upsert IS NULL OR f.first_upsert >= d.seq)
              THEN 'before_upsert'
         WHEN n.n_same > 1 THEN 'seq_conflict' END AS problem
  FROM d LEFT JOIN f USING (session_id) JOIN n USING (seq))
SELECT * FROM p WHERE problem IS NOT NULL"""


def pending_sessions(spark: SparkSession, tables_dir: str,
                     statuses: list[str] | None = None) -> DataFrame:
    return ops.pending_sessions(Tables(spark, tables_dir).session_ledger, statuses)


PENDING_SESSIONS_SQL = """
SELECT session_id, session_path, status, retry_count, updated_at FROM session_ledger
WHERE status IN ('discovered', 'waiting_for_stable', 'ready_to_register', 'failed')"""


def retry_queue(spark: SparkSession, tables_dir: str,
                max_retries: int = ops.DEFAULT_MAX_RETRIES) -> DataFrame:
    return ops.retry_queue(Tables(spark, tables_dir).session_ledger, max_retries)


RETRY_QUEUE_SQL = """
SELECT session_id, session_path, retry_count, last_error, retry_count >= 10 AS exhausted
FROM session_ledger WHERE status = 'failed'"""


def stale_uploading_sessions(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                             max_age_seconds: float = 3600) -> DataFrame:
    return ops.stale_uploading_sessions(Tables(spark, tables_dir).session_ledger, now,
                                        max_age_seconds)


STALE_UPLOADING_SESSIONS_SQL = f"""
SELECT session_id, session_path, updated_at,
       (epoch_us({NOW_SQL}) - epoch_us(updated_at)) / 1e6 AS stuck_seconds
FROM session_ledger
WHERE status = 'uploading' AND updated_at <= {NOW_SQL} - INTERVAL 1 HOUR"""


def route_candidates(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.route_candidates(t.candidates(now), t.session_ledger)


def classify_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.classify_duplicates(hash_stored_manifests(t.manifest_cache), t.session_ledger)


def ledger_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ledger_status_summary(Tables(spark, tables_dir).session_ledger)


LEDGER_STATUS_SUMMARY_SQL = """
SELECT profile, status, count(*) AS n_sessions, sum(file_count) AS n_files,
       sum(total_bytes) AS total_bytes, max(retry_count) AS max_retry
FROM session_ledger GROUP BY ALL"""


def top_sessions_by_bytes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return ops.top_sessions_by_bytes(Tables(spark, tables_dir).session_ledger, k)


TOP_SESSIONS_BY_BYTES_SQL = """
SELECT * FROM (
  SELECT profile, row_number() OVER (PARTITION BY profile
                                     ORDER BY total_bytes DESC NULLS LAST, session_id) AS rank,
         session_id, total_bytes, status
  FROM session_ledger) WHERE rank <= 20"""


def daily_published_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_published_volume(Tables(spark, tables_dir).session_ledger)


DAILY_PUBLISHED_VOLUME_SQL = """
SELECT CAST(uploaded_at AS DATE) AS day, profile, count(*) AS n_sessions,
       sum(file_count) AS n_files, sum(total_bytes) AS total_bytes
FROM session_ledger WHERE status = 'uploaded' AND uploaded_at IS NOT NULL GROUP BY ALL"""


def retry_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.retry_backlog_daily(Tables(spark, tables_dir).ledger_changes)


RETRY_BACKLOG_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM ledger_changes
           WHERE (op = 'status' AND status = 'failed') OR op = 'retry')
SELECT CAST(changed_at AS DATE) AS day,
       count(*) FILTER (WHERE op = 'status') AS n_failed,
       count(*) FILTER (WHERE op = 'retry') AS n_retries,
       count(DISTINCT session_id) AS n_sessions
FROM d GROUP BY 1"""


ROUTE_CANDIDATES_SQL = "WITH" + IDS_CTE + """
SELECT i.session_id, i.session_path, i.profile, l.status AS existing_status,
       CASE WHEN l.status = 'uploaded' THEN 'archive' WHEN l.status = 'uploading' THEN 'skip'
            ELSE 'check' END AS route
FROM ids i LEFT JOIN session_ledger l ON l.session_id = i.session_id"""
