"""SQL pieces shared by the DuckDB statements that state what jobs return.

Each statement runs over the ingestion tables registered as views under
their own names.
"""

RULES_CTE = """
rules AS (
  SELECT DISTINCT r.root, r.profile,
         coalesce(p.required_markers, []::VARCHAR[]) AS required_markers,
         coalesce(p.ignore_patterns, []::VARCHAR[]) AS ignore_patterns,
         coalesce(p.metadata_files, []::VARCHAR[]) AS metadata_files
  FROM watch_roots r JOIN ingest_profiles p ON r.profile = p.profile
)"""

SESSIONS_CTE = RULES_CTE + """,
sessions AS (
  SELECT DISTINCT e.root, u.profile, e.folder, e.session_path,
         u.required_markers, u.ignore_patterns, u.metadata_files
  FROM fs_entries e JOIN rules u ON e.root = u.root
  WHERE e.relative_path = '' AND e.is_dir AND e.error IS NULL AND e.folder <> 'processed'
    AND len(list_filter(u.ignore_patterns, lambda g: e.folder GLOB g)) = 0
)"""

FILES_CTE = SESSIONS_CTE + """,
files AS (
  SELECT s.session_path, s.profile, e.relative_path, any_value(s.ignore_patterns) AS ignore_patterns,
         max(e.name) AS name, max(e.size) AS size, max(e.mtime) AS mtime
  FROM fs_entries e JOIN sessions s ON e.session_path = s.session_path
  WHERE e.is_dir = false AND e.relative_path <> '' AND e.error IS NULL
  GROUP BY s.session_path, s.profile, e.relative_path
)"""

# Text id of a metadata blob, NULL when the file does not count.
META_ID_EXPR = """
CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' OR NOT json_exists(j, '$."session_id"') THEN NULL
     WHEN json_type(j, '$."session_id"') = 'VARCHAR' THEN j ->> '$."session_id"'
     WHEN json_type(j, '$."session_id"') IN ('BIGINT', 'UBIGINT') THEN j ->> '$."session_id"'
     WHEN json_type(j, '$."session_id"') = 'BOOLEAN' THEN
          CASE WHEN (j ->> '$."session_id"') = 'true' THEN 'True' ELSE 'False' END
     WHEN json_type(j, '$."session_id"') = 'NULL' THEN 'None'
     ELSE (j -> '$."session_id"')::VARCHAR END"""

META_BLOBS_CTE = """
meta_blobs AS (
  SELECT session_path, relative_path, min(meta_id) AS meta_id FROM (
    SELECT session_path, relative_path, """ + META_ID_EXPR + """ AS meta_id
    FROM (SELECT session_path, relative_path,
                 try_cast(try(decode(content)) AS JSON) AS j
          FROM (SELECT session_path, relative_path, arg_min(content, sha256(content)) AS content
                FROM file_blobs GROUP BY ALL))
  ) WHERE meta_id IS NOT NULL GROUP BY ALL
)"""

IDS_CTE = SESSIONS_CTE + "," + META_BLOBS_CTE + """,
meta_try AS (
  SELECT s.session_path, s.profile, m.pos, m.name
  FROM sessions s, unnest(s.metadata_files) WITH ORDINALITY AS m(name, pos)
),
meta_hit AS (
  SELECT t.session_path, t.profile, arg_min(b.meta_id, t.pos) AS meta_id,
         arg_min(t.name, t.pos) AS source
  FROM meta_try t JOIN meta_blobs b
    ON b.session_path = t.session_path AND b.relative_path = t.name
  GROUP BY ALL
),
ids AS (
  SELECT s.session_path, s.profile, s.folder,
         coalesce(h.meta_id, s.folder) AS session_id, h.source
  FROM (SELECT session_path, profile, min(folder) AS folder FROM sessions GROUP BY ALL) s
  LEFT JOIN meta_hit h ON h.session_path = s.session_path AND h.profile = s.profile
)"""


def with_known_paths(ctes: str) -> str:
    """The same expressions over a listing in which null session paths are filled from root and folder."""
    return """ listed AS (SELECT * REPLACE (coalesce(session_path, rtrim(root, '/') || '/' || folder) AS session_path)
                   FROM fs_entries),""" + ctes.replace("fs_entries", "listed")
