"""Jobs keyed by manifest hash agree with DuckDB, given hashes computed by Python.

The hashes come from Python's ``json`` and ``hashlib`` over the stored
manifests; DuckDB then states each job's result over them.
"""

from __future__ import annotations

import hashlib
import json
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from folderflow.plans import ledger as PL
from folderflow.plans import manifests as PM
from helpers import _norm, spark_rows, tables_dir

KEYS = ["file_count", "files", "lab_id", "machine_id", "schema_version", "session_id",
        "session_path", "total_bytes"]


def python_hash(row: dict) -> str:
    doc = {k: row[k] for k in KEYS}
    doc["files"] = [dict(f) for f in doc["files"]]
    text = json.dumps(doc, sort_keys=True, separators=(",", ":"))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ["manifest_cache", "session_ledger", "transfer_outcomes", "uploaded_files"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(folder, name + '.parquet')}')")
    table = pq.read_table(os.path.join(folder, "manifest_cache.parquet"))
    hashes = [python_hash(r) for r in table.to_pylist()]
    con.register("hashed_rows", table.append_column("manifest_hash", pa.array(hashes)))
    con.execute("CREATE VIEW hashed AS SELECT DISTINCT * FROM hashed_rows")
    return con


def rows_of(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


HASH_MANIFESTS = """
SELECT DISTINCT session_id, session_path, manifest_hash, file_count, total_bytes FROM hashed"""

VERSION_DIFF = """
WITH v AS (SELECT DISTINCT session_id, manifest_hash, files FROM hashed),
s AS (SELECT session_id, count(DISTINCT manifest_hash) AS n_versions FROM v GROUP BY 1
      HAVING count(DISTINCT manifest_hash) >= 2),
e AS (SELECT session_id, manifest_hash, unnest(files) AS f FROM v
      WHERE session_id IN (SELECT session_id FROM s))
SELECT e.session_id, e.f.relative_path, any_value(s.n_versions),
       count(DISTINCT e.manifest_hash) AS n_listing,
       count(DISTINCT (e.f.size, e.f.sha256, e.f.modified_time)) AS n_variants
FROM e JOIN s USING (session_id) GROUP BY 1, 2
HAVING count(DISTINCT e.manifest_hash) < any_value(s.n_versions)
    OR count(DISTINCT (e.f.size, e.f.sha256, e.f.modified_time)) > 1"""

ENTRY_CONSISTENCY = """
WITH v AS (SELECT DISTINCT session_id, manifest_hash, files, file_count, total_bytes,
                  schema_version, [x.relative_path for x in files] AS paths FROM hashed),
p AS (SELECT session_id, manifest_hash, unnest([
        CASE WHEN file_count <> len(files) THEN 'count' END,
        CASE WHEN total_bytes <> coalesce(list_sum([x.size for x in files]), 0) THEN 'bytes' END,
        CASE WHEN paths <> list_sort(paths) THEN 'order' END,
        CASE WHEN len(list_distinct(paths)) < len(paths) THEN 'repeat' END,
        CASE WHEN schema_version IS DISTINCT FROM '1.0' THEN 'version' END]) AS problem
      FROM v)
SELECT * FROM p WHERE problem IS NOT NULL"""

VERIFY_CHECKSUMS = """
WITH e AS (SELECT DISTINCT session_id, manifest_hash, f.relative_path, f.sha256 AS m_sha,
                  f.size AS m_size
           FROM (SELECT session_id, manifest_hash, unnest(files) AS f FROM hashed)),
u AS (SELECT DISTINCT session_id, manifest_hash, relative_path, sha256, size FROM uploaded_files)
SELECT DISTINCT u.session_id, u.manifest_hash, u.relative_path,
       CASE WHEN u.sha256 IS DISTINCT FROM e.m_sha THEN 'sha256' ELSE 'size' END
FROM u JOIN e USING (session_id, manifest_hash, relative_path)
WHERE u.sha256 IS DISTINCT FROM e.m_sha OR u.size IS DISTINCT FROM e.m_size"""

CLASSIFY = """
SELECT v.session_id, v.manifest_hash,
       coalesce(l.manifest_hash = v.manifest_hash AND l.status = 'uploaded', false),
       l.status,
       CASE WHEN l.manifest_hash = v.manifest_hash AND l.status = 'uploaded' THEN l.uploaded_at END
FROM (SELECT DISTINCT session_id, manifest_hash FROM hashed) v
LEFT JOIN session_ledger l USING (session_id)"""

RECORD_FILES = """
WITH ok AS (SELECT session_id FROM transfer_outcomes GROUP BY 1 HAVING bool_and(ok)),
e AS (SELECT DISTINCT session_id, manifest_hash, f.relative_path, f.sha256, f.size
      FROM (SELECT session_id, manifest_hash, unnest(files) AS f FROM hashed
            WHERE session_id IN (SELECT session_id FROM ok)))
SELECT session_id, manifest_hash, relative_path, sha256, size, 'uploaded' FROM e
WHERE (session_id, manifest_hash, relative_path) NOT IN
      (SELECT (session_id, manifest_hash, relative_path) FROM uploaded_files)"""

CASES = [
    (PM.hash_manifests, HASH_MANIFESTS),
    (PM.manifest_version_diff, VERSION_DIFF),
    (PM.manifest_entry_consistency, ENTRY_CONSISTENCY),
    (PM.verify_published_checksums, VERIFY_CHECKSUMS),
    (PL.classify_duplicates, CLASSIFY),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hash_keyed_job_matches_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert spark_rows(job(spark, folder)) == rows_of(duck(folder), sql)


def test_record_files_appends_once(spark, tmp_path):
    folder = tables_dir("sf0.01")
    log = str(tmp_path / "log")
    first = spark_rows(PM.record_files(spark, folder, log_dir=log))
    assert first == rows_of(duck(folder), RECORD_FILES) and first
    assert PM.record_files(spark, folder, log_dir=log).count() == 0


def test_written_manifests_read_back(spark, tmp_path):
    folder = tables_dir("sf0.01")
    out = str(tmp_path / "manifests")
    written = PM.write_manifests(spark, folder, out_dir=out).collect()
    rows = {python_hash(r): r for r in pq.read_table(
        os.path.join(folder, "manifest_cache.parquet")).to_pylist()}
    assert {w.manifest_hash for w in written} == set(rows)
    for w in written:
        if w.file_name is None:
            continue
        text = open(os.path.join(out, w.file_name), encoding="utf-8").read()
        doc = json.loads(text)
        expected = {k: rows[w.manifest_hash][k] for k in KEYS}
        assert doc == expected
        assert text == json.dumps(expected, sort_keys=True, indent=2)


FOLDER_TOTALS = """
WITH d AS (SELECT DISTINCT session_path FROM fs_entries
           WHERE relative_path = '' AND is_dir AND error IS NULL AND session_path IS NOT NULL),
f AS (SELECT session_path, relative_path, max(size) AS size FROM fs_entries
      WHERE is_dir = false AND relative_path <> '' AND error IS NULL GROUP BY ALL)
SELECT d.session_path, split_part(d.session_path, '/', -1), count(f.relative_path),
       coalesce(sum(f.size), 0)
FROM d LEFT JOIN f USING (session_path) GROUP BY ALL"""


def test_printed_manifests_use_folder_names_and_every_file(spark):
    folder = tables_dir("sf0.01")
    got = PM.print_folder_manifest(spark, folder).select(
        "session_path", "session_id", "file_count", "total_bytes")
    expected = duckdb.connect()
    expected.execute(f"CREATE VIEW fs_entries AS SELECT * FROM "
                     f"read_parquet('{os.path.join(folder, 'fs_entries.parquet')}')")
    assert spark_rows(got) == rows_of(expected, FOLDER_TOTALS)
