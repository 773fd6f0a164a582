"""Jobs over the object store's listing: catalog, recovery of a lost ledger, archive space.

Each job takes a SparkSession and the folder holding the tables; ``*_SQL``
constants state the same results in DuckDB SQL over the tables registered as
views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folderflow.operators import store as ops
from folderflow.operators.manifests import hash_stored_manifests
from folderflow.plans.context import DEFAULT_PREFIX, Tables
from folderflow.plans.publish import COMMITTED_SESSIONS_SQL
from folderflow.session import fresh_dir
from folderflow.sinks.tables import write_table

COMMITTED_CTE = " committed AS (" + COMMITTED_SESSIONS_SQL + ")"

DATA_OBJECTS_CTE = """,
objects AS (
  SELECT key, size, split_part(substr(key, 11), '/', 1) AS session_id,
         substr(key, 12 + length(split_part(substr(key, 11), '/', 1))) AS relative_path
  FROM store_objects WHERE starts_with(key, 'lab-north/') AND contains(substr(key, 11), '/')),
data AS (SELECT o.*, c.committed_at FROM objects o JOIN committed c USING (session_id)
         WHERE relative_path NOT IN ('manifest.json', '_COMPLETE'))"""


def published_file_catalog(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX,
                           catalog_dir: str | None = None) -> DataFrame:
    """The table of published files that downstream jobs read, written to ``catalog_dir``."""
    t = Tables(spark, tables_dir)
    path = catalog_dir or fresh_dir(spark, "catalog")
    write_table(ops.published_file_catalog(t.store_objects, t.uploaded_files, prefix), path)
    return spark.read.parquet(path)


PUBLISHED_FILE_CATALOG_SQL = "WITH" + COMMITTED_CTE + DATA_OBJECTS_CTE + """,
logged AS (SELECT session_id, relative_path, size,
                  CASE WHEN count(DISTINCT sha256) = 1 THEN min(sha256) END AS sha256
           FROM uploaded_files GROUP BY ALL)
SELECT key, session_id, relative_path, size, sha256, committed_at
FROM data LEFT JOIN logged USING (session_id, relative_path, size)"""


def rebuild_ledger_from_store(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX,
                              ledger_dir: str | None = None) -> DataFrame:
    """Ledger rows recovered from the store, so that nothing published is uploaded again.

    They are written to ``ledger_dir/ledger``; ``ledger_dir/unmatched`` lists the
    sessions that no saved manifest describes.
    """
    t = Tables(spark, tables_dir)
    path = ledger_dir or fresh_dir(spark, "recovered")
    write_table(ops.rebuild_ledger(t.store_objects, hash_stored_manifests(t.manifest_cache), prefix), f"{path}/ledger")
    recovered = spark.read.parquet(f"{path}/ledger")
    write_table(recovered.filter(F.col("manifest_hash").isNull()), f"{path}/unmatched")
    return recovered


# The job's result without ``manifest_hash``, which SQL can't compute; ``versions`` counts matching manifests.
REBUILT_SESSIONS_SQL = "WITH" + COMMITTED_CTE + DATA_OBJECTS_CTE + """,
own AS (SELECT session_id, count(*) AS n, sum(size) AS bytes, list_sort(list({'p': relative_path, 's': size})) AS pairs
        FROM data GROUP BY 1),
saved AS (SELECT DISTINCT session_id, session_path,
                 list_sort(list_distinct(list_transform(files, lambda f: {'p': f.relative_path, 's': f.size}))) AS pairs
          FROM manifest_cache)
SELECT c.session_id, coalesce(n, 0) AS file_count, coalesce(bytes, 0) AS total_bytes, committed_at AS uploaded_at,
       EXISTS (SELECT 1 FROM saved s WHERE s.session_id = c.session_id
               AND (s.pairs = o.pairs OR (o.pairs IS NULL AND len(s.pairs) = 0))) AS matched
FROM committed c LEFT JOIN own o USING (session_id)"""


def reclaim_archive_space(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Archived folders with what the store lacks of them; nothing is deleted here."""
    t = Tables(spark, tables_dir)
    return ops.reclaim_archive_space(t.fs_entries, t.session_ledger, t.ingest_profiles, t.store_objects, prefix)


RECLAIM_ARCHIVE_SPACE_SQL = "WITH" + COMMITTED_CTE + """,
archived AS (SELECT *, split_part(relative_path, '/', 1) AS top FROM fs_entries
             WHERE folder = 'processed' AND relative_path <> ''),
folders AS (SELECT DISTINCT session_path || '/' || top AS archived_path,
                   regexp_replace(session_path, '/processed$', '') || '/' || top AS before_move
            FROM archived WHERE is_dir AND relative_path = top),
owned AS (SELECT f.archived_path, l.session_id, l.status, coalesce(p.ignore_patterns, []::VARCHAR[]) AS globs
          FROM folders f LEFT JOIN session_ledger l ON l.session_path IN (f.archived_path, f.before_move)
          LEFT JOIN ingest_profiles p USING (profile)),
files AS (SELECT session_path || '/' || top AS archived_path, substr(relative_path, length(top) + 2) AS path,
                 bool_or(error IS NOT NULL OR size IS NULL) AS unread, list_distinct(list(size)) AS sizes
          FROM archived WHERE is_dir = false AND relative_path <> top GROUP BY ALL),
kept AS (SELECT o.archived_path, o.session_id, f.path,
                f.unread OR s.key IS NULL OR len(list_filter(f.sizes, lambda x: x <> s.size)) > 0 AS missing
         FROM owned o JOIN files f USING (archived_path)
         LEFT JOIN store_objects s ON s.key = 'lab-north/' || o.session_id || '/' || f.path
         WHERE len(list_filter(o.globs, lambda g: f.path GLOB g OR split_part(f.path, '/', -1) GLOB g)) = 0),
counts AS (SELECT archived_path, session_id, count(*) AS n_files, count(*) FILTER (WHERE missing) AS n_missing
           FROM kept GROUP BY ALL)
SELECT o.archived_path, o.session_id, coalesce(n_files, 0) AS n_files, coalesce(n_missing, 0) AS n_missing,
       coalesce(o.status = 'uploaded' AND o.session_id IN (SELECT session_id FROM committed)
                AND coalesce(n_missing, 0) = 0, false) AS deletable
FROM owned o LEFT JOIN counts c ON c.archived_path = o.archived_path AND c.session_id IS NOT DISTINCT FROM o.session_id"""


def resume_uploads(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX,
                   max_retries: int = 10) -> DataFrame:
    """Transfer plan of failed and interrupted sessions that skips files the store already holds."""
    t = Tables(spark, tables_dir)
    return ops.resume_uploads(t.session_ledger, t.ingest_profiles, t.fs_entries, t.store_objects, prefix, max_retries)


RESUME_UPLOADS_SQL = """
WITH reserved AS (SELECT session_path FROM fs_entries WHERE is_dir = false AND relative_path IN ('manifest.json', '_COMPLETE')
                  AND session_path IS NOT NULL),
due AS (SELECT l.session_id, l.session_path, coalesce(p.ignore_patterns, []::VARCHAR[]) AS globs
        FROM session_ledger l JOIN ingest_profiles p USING (profile)
        WHERE (status = 'uploading' OR status = 'failed' AND retry_count < 10)
          AND session_id NOT IN ('', '.', '..') AND NOT contains(session_id, '/') AND NOT contains(session_id, '\\')
          AND NOT regexp_matches(session_id, '^\\s|\\s$|[\\x00-\\x1f\\x7f-\\x{9f}]')
          AND session_path NOT IN (FROM reserved)),
files AS (SELECT session_path, relative_path, size, mtime FROM fs_entries
          WHERE is_dir = false AND error IS NULL AND relative_path <> ''
          QUALIFY row_number() OVER (PARTITION BY session_path, relative_path
                                     ORDER BY mtime DESC NULLS LAST, size DESC NULLS LAST) = 1)
SELECT session_id, relative_path, session_path || '/' || relative_path AS source,
       'lab-north/' || session_id || '/' || relative_path AS key, f.size,
       NOT coalesce(o.size = f.size AND o.last_modified >= f.mtime, false) AS copy
FROM due JOIN files f USING (session_path)
LEFT JOIN store_objects o ON o.key = 'lab-north/' || session_id || '/' || relative_path
WHERE len(list_filter(globs, lambda g: relative_path GLOB g OR split_part(relative_path, '/', -1) GLOB g)) = 0"""


def session_content_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published sessions whose content other sessions also hold, such as copied or renamed folders."""
    return ops.session_content_overlap(Tables(spark, tables_dir).uploaded_files)


SESSION_CONTENT_OVERLAP_SQL = """
WITH logged AS (SELECT * FROM uploaded_files WHERE upload_status = 'uploaded'),
digests AS (SELECT sha256, max(size) AS size, count(DISTINCT session_id) AS holders
            FROM logged WHERE size > 0 GROUP BY 1),
content AS (SELECT DISTINCT session_id, sha256 FROM logged WHERE size > 0),
sets AS (SELECT session_id, count(*) AS n, sum(size) AS total,
                coalesce(sum(size) FILTER (WHERE holders = 1), 0) AS exclusive
         FROM content JOIN digests USING (sha256) GROUP BY 1),
common AS (SELECT a.session_id, b.session_id AS other, count(*) AS n
           FROM content a JOIN content b ON a.sha256 = b.sha256 AND a.session_id <> b.session_id GROUP BY ALL),
covering AS (SELECT c.session_id, c.other FROM common c JOIN sets s ON s.session_id = c.session_id AND s.n = c.n
             JOIN sets o ON o.session_id = c.other WHERE o.n > s.n OR o.session_id < s.session_id
             QUALIFY row_number() OVER (PARTITION BY c.session_id ORDER BY o.n DESC, c.other) = 1)
SELECT session_id, coalesce(total, 0)::BIGINT AS total_bytes, coalesce(exclusive, 0)::BIGINT AS exclusive_bytes,
       other AS covered_by
FROM (SELECT DISTINCT session_id FROM logged) LEFT JOIN sets USING (session_id) LEFT JOIN covering USING (session_id)"""
