"""Completion jobs over the folder observation history.

Each job takes a SparkSession and the folder holding the tables; ``*_SQL``
constants state the same results in DuckDB SQL, as a plain one-level
window scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folderflow.operators import completion as ops
from folderflow.plans.context import DEFAULT_NOW, Tables
from folderflow.session import fresh_dir
from folderflow.sinks.tables import write_quarantine


def _decisions(spark, tables_dir, window_seconds=ops.DEFAULT_WINDOW_SECONDS):
    return ops.detect_completion(Tables(spark, tables_dir).folder_snapshots, window_seconds)


def detect_completion(spark: SparkSession, tables_dir: str,
                      window_seconds: float = ops.DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return _decisions(spark, tables_dir, window_seconds).select(
        "session_path", "snapshot_at", "anchor_at", "reason", "is_complete")


DECISIONS_CTE = """
d AS (SELECT DISTINCT * FROM folder_snapshots),
l AS (SELECT *, lag({'f': file_count, 't': total_size, 'm': max_mtime}) OVER w AS prev,
             row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY session_path
                          ORDER BY snapshot_at, file_count, total_size, max_mtime,
                                   markers_ok NULLS FIRST)),
c AS (SELECT *, prev IS NULL OR prev <> {'f': file_count, 't': total_size, 'm': max_mtime}
                AS changed FROM l),
a AS (SELECT *, max(CASE WHEN changed THEN snapshot_at END) OVER (
                  PARTITION BY session_path ORDER BY rn
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor_at FROM c),
decisions AS (
  SELECT *, CASE WHEN changed THEN 'not_stable'
                 WHEN epoch_us(snapshot_at) - epoch_us(anchor_at) < 300000000 THEN 'not_stable'
                 WHEN coalesce(markers_ok, false) THEN 'markers_present'
                 ELSE 'missing_markers' END AS reason
  FROM a)"""

DETECT_COMPLETION_SQL = "WITH" + DECISIONS_CTE + """
SELECT session_path, snapshot_at, anchor_at, reason, reason = 'markers_present' AS is_complete
FROM decisions"""


def completion_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.completion_latency(_decisions(spark, tables_dir))


COMPLETION_LATENCY_SQL = "WITH" + DECISIONS_CTE + """,
done AS (SELECT session_path, arg_min(anchor_at, snapshot_at) AS anchor_at,
                min(snapshot_at) AS completed_at
         FROM decisions WHERE reason = 'markers_present' GROUP BY 1)
SELECT f.session_path, f.first_seen, done.completed_at, done.anchor_at,
       (epoch_us(done.completed_at) - epoch_us(f.first_seen)) / 1e6 AS seconds_from_first,
       (epoch_us(done.completed_at) - epoch_us(done.anchor_at)) / 1e6 AS seconds_from_anchor
FROM (SELECT session_path, min(snapshot_at) AS first_seen FROM decisions GROUP BY 1) f
LEFT JOIN done USING (session_path)"""


LATEST_CTE = DECISIONS_CTE + """,
latest AS (SELECT session_path, min(snapshot_at) OVER (PARTITION BY session_path) AS first_seen,
                  snapshot_at, anchor_at, reason, file_count, total_size,
                  row_number() OVER (PARTITION BY session_path ORDER BY rn DESC) AS k
           FROM decisions)"""


def waiting_too_long(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                     max_age_seconds: float = 86_400) -> DataFrame:
    return ops.waiting_too_long(_decisions(spark, tables_dir), now, max_age_seconds)


WAITING_TOO_LONG_SQL = "WITH" + LATEST_CTE + """
SELECT session_path, first_seen, snapshot_at AS last_seen, reason AS last_reason, anchor_at
FROM latest WHERE k = 1 AND reason <> 'markers_present'
  AND first_seen <= TIMESTAMPTZ '2024-05-01 00:00:00+00' - INTERVAL 24 HOURS"""


def stuck_missing_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.stuck_missing_markers(_decisions(spark, tables_dir))


STUCK_MISSING_MARKERS_SQL = "WITH" + LATEST_CTE + """
SELECT session_path, anchor_at AS stable_since, snapshot_at AS last_seen, file_count, total_size
FROM latest WHERE k = 1 AND reason = 'missing_markers'"""


def clean_snapshots(spark: SparkSession, tables_dir: str,
                    quarantine_dir: str | None = None) -> DataFrame:
    """Valid distinct observations; impossible ones are quarantined with a reason."""
    valid, bad = ops.clean_snapshots(Tables(spark, tables_dir).folder_snapshots)
    write_quarantine(bad, quarantine_dir or fresh_dir(spark, "snapshots-quarantine"))
    return valid


CLEAN_SNAPSHOTS_SQL = """
SELECT DISTINCT * FROM folder_snapshots
WHERE file_count >= 0 AND total_size >= 0 AND NOT (file_count = 0 AND total_size > 0)
  AND max_mtime <= snapshot_at + INTERVAL 1 DAY"""


def publish_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long uploaded sessions took: first sight → first complete observation → upload.

    One row per uploaded ledger row whose folder has observations. Splits the
    wait into stabilising (until the first complete observation, window 300 s)
    and publishing (from there to ``uploaded_at``); the second part is null
    when no observation was complete.
    """
    t = Tables(spark, tables_dir)
    latency = ops.completion_latency(_decisions(spark, tables_dir))
    uploaded = t.session_ledger.filter(F.col("status") == "uploaded").select(
        "session_id", "session_path", "uploaded_at")

    def seconds(a, b):
        return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)

    return uploaded.join(latency, "session_path").select(
        "session_id", "session_path", "first_seen", "completed_at", "uploaded_at",
        seconds(F.col("completed_at"), F.col("first_seen")).alias("seconds_to_complete"),
        seconds(F.col("uploaded_at"), F.col("completed_at")).alias("seconds_to_upload"))


PUBLISH_LATENCY_SQL = "WITH" + DECISIONS_CTE + """,
done AS (SELECT session_path, min(snapshot_at) AS completed_at
         FROM decisions WHERE reason = 'markers_present' GROUP BY 1),
seen AS (SELECT session_path, min(snapshot_at) AS first_seen FROM decisions GROUP BY 1)
SELECT l.session_id, l.session_path, s.first_seen, d.completed_at, l.uploaded_at,
       (epoch_us(d.completed_at) - epoch_us(s.first_seen)) / 1e6 AS seconds_to_complete,
       (epoch_us(l.uploaded_at) - epoch_us(d.completed_at)) / 1e6 AS seconds_to_upload
FROM session_ledger l JOIN seen s USING (session_path) LEFT JOIN done d USING (session_path)
WHERE l.status = 'uploaded'"""


STABLE_WINDOWS = [60, 120, 300, 600, 1200]


def tune_stable_window(spark: SparkSession, tables_dir: str, windows: list[int] = STABLE_WINDOWS) -> DataFrame:
    """Folders that each stability window would publish, how many of them too early, and the mean wait."""
    return ops.compare_windows(Tables(spark, tables_dir).folder_snapshots, windows)


TUNE_STABLE_WINDOW_SQL = "WITH" + DECISIONS_CTE + f""",
judged AS (SELECT a.*, w.seconds, NOT changed AND coalesce(markers_ok, false)
                  AND epoch_us(snapshot_at) - epoch_us(anchor_at) >= w.seconds * 1000000 AS done
           FROM a, (SELECT unnest({STABLE_WINDOWS}) AS seconds) w),
folders AS (SELECT seconds, session_path, min(snapshot_at) AS seen, min(rn) FILTER (WHERE done) AS done_rn,
                   min(snapshot_at) FILTER (WHERE done) AS done_at FROM judged GROUP BY ALL),
early AS (SELECT DISTINCT f.seconds, f.session_path FROM folders f
          JOIN a first ON first.session_path = f.session_path AND first.rn = f.done_rn
          JOIN a later ON later.session_path = f.session_path AND later.rn > f.done_rn
          WHERE (later.file_count, later.total_size, later.max_mtime)
                <> (first.file_count, first.total_size, first.max_mtime))
SELECT seconds AS window_seconds, count(*) AS n_folders, count(done_rn) AS n_completed,
       count(e.session_path) AS n_premature,
       avg(epoch_us(done_at) - epoch_us(seen)) / 1e6 AS mean_wait_seconds
FROM folders LEFT JOIN early e USING (seconds, session_path) GROUP BY seconds"""
