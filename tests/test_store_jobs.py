"""Catalog, recovered ledger, archive space and manifest names on rows written by hand."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from folderflow.operators import store
from folderflow.operators.inventory import readable_files
from folderflow.operators.manifests import hash_stored_manifests
from folderflow.plans.manifests import manifest_hash_from_listing
from folderflow.plans.store import REBUILT_SESSIONS_SQL, rebuild_ledger_from_store
from folderflow.schemas import (FS_ENTRIES, INGEST_PROFILES, MANIFEST_CACHE, SESSION_LEDGER, STORE_OBJECTS, TABLES,
                                UPLOADED_FILES)
from folderflow.sinks.manifest_files import file_name
from helpers import duckdb_rows, spark_rows, tables_dir

T = dt.datetime(2024, 4, 1, 12, 0, 0, 250_000, tzinfo=dt.timezone.utc)


def objects(spark, **sizes):
    return spark.createDataFrame([(f"lab/{k}", n, T) for k, n in sizes["of"].items()], STORE_OBJECTS)


def test_catalog_lists_committed_files_with_their_only_checksum(spark):
    stored = objects(spark, of={"a/_COMPLETE": 0, "a/manifest.json": 9, "a/x.csv": 1, "a/sub/manifest.json": 2, "a/y.csv": 3,
                                "b/x.csv": 1, "b/sub/_COMPLETE": 0})
    log = spark.createDataFrame([("a", "h", "x.csv", "s1", 1, "uploaded")] * 2 + [
        ("a", "h", "x.csv", "old", 7, "uploaded"), ("a", "h", "y.csv", "s2", 3, "uploaded"), ("a", "g", "y.csv", "s3", 3, "uploaded")],
        UPLOADED_FILES)
    rows = store.published_file_catalog(stored, log, "lab").collect()
    assert {(r.key, r.session_id, r.relative_path, r.size, r.sha256) for r in rows} == {
        ("lab/a/x.csv", "a", "x.csv", 1, "s1"), ("lab/a/sub/manifest.json", "a", "sub/manifest.json", 2, None),
        ("lab/a/y.csv", "a", "y.csv", 3, None)}


def test_lost_ledger_takes_the_version_whose_files_the_store_holds(spark):
    stored = objects(spark, of={"a/_COMPLETE": 0, "a/x": 1, "a/y": 2, "empty/_COMPLETE": 0, "c/_COMPLETE": 0, "c/x": 5, "d/x": 1})

    def manifest(sid, path, *files):
        return (sid, "m", "l", path, [(p, n, "s", "t") for p, n in files], len(files), 0, "1.0")

    saved = spark.createDataFrame([
        manifest("a", "/r/old", ("x", 1)), manifest("a", "/r/a", ("y", 2), ("x", 1)), manifest("a", "/r/swapped", ("x", 2), ("y", 1)),
        manifest("empty", "/r/empty"), manifest("c", "/r/c", ("x", 4)), manifest("d", "/r/d", ("x", 1))], MANIFEST_CACHE)
    rows = {r.session_id: r for r in store.rebuild_ledger(stored, hash_stored_manifests(saved), "lab").collect()}
    assert {k: (r.session_path, r.file_count, r.total_bytes) for k, r in rows.items()} == {
        "a": ("/r/a", 2, 3), "empty": ("/r/empty", 0, 0), "c": (None, 1, 5)}
    assert rows["c"].manifest_hash is None and len(rows["a"].manifest_hash) == 64


def test_recovered_ledger_agrees_with_sql_and_lists_what_is_unmatched(spark, tmp_path):
    for scale in ("sf0.01", "odd"):
        folder, out = tables_dir(scale), str(tmp_path / scale)
        rows = rebuild_ledger_from_store(spark, folder, ledger_dir=out)
        assert spark_rows(rows.select("session_id", "file_count", "total_bytes", "uploaded_at", F.col(
            "manifest_hash").isNotNull())) == duckdb_rows(REBUILT_SESSIONS_SQL, folder)
        assert spark.read.parquet(f"{out}/unmatched").count() == rows.filter("manifest_hash is null").count()


def test_archived_folders_can_go_only_when_the_store_has_every_file(spark):
    def entry(path, is_dir, size=1, error=None):
        return ("/r", "processed", "/r/processed", path, path.rsplit("/", 1)[-1], is_dir, size, T, error)

    listing = spark.createDataFrame([
        entry("", True), entry("a", True), entry("a/x", False), entry("a/cache/y.tmp", False), entry("b", True), entry("b/x", False, 2),
        entry("c", True), entry("c/x", False, None, "unreadable"), entry("new", True), entry("new/x", False), entry("stray.txt", False)],
        FS_ENTRIES)

    def ledger(sid, path, status="uploaded"):
        return (sid, path, "p", "h", status, 1, 1, 0, None, T, T, T)

    known = spark.createDataFrame([ledger("A", "/r/a"), ledger("A2", "/r/processed/a", "failed"), ledger("B", "/r/b"),
                                   ledger("C", "/r/c")], SESSION_LEDGER)
    profiles = spark.createDataFrame([("p", [], ["*.tmp"], [])], INGEST_PROFILES)
    stored = objects(spark, of={f"{s}/{n}": k for s in ("A", "A2", "B", "C") for n, k in (("_COMPLETE", 0), ("x", 1))})
    rows = store.reclaim_archive_space(listing, known, profiles, stored, "lab").collect()
    assert {(r.archived_path.rsplit("/", 1)[-1], r.session_id, r.n_files, r.n_missing, r.deletable) for r in rows} == {
        ("a", "A", 1, 0, True), ("a", "A2", 1, 0, False), ("b", "B", 1, 1, False), ("c", "C", 1, 1, False), ("new", None, 1, 1, False)}


def test_listing_hash_is_that_of_the_written_out_manifest(spark, tmp_path):
    def entry(path, is_dir, size, mtime=T, session_path="/r/s"):
        return ("/r", "s", session_path, path, path.rsplit("/", 1)[-1], is_dir, size, mtime, None)

    later = T.replace(second=9, microsecond=0)
    tables = {
        "watch_roots": [("/r", "p")], "ingest_profiles": [("p", [], ["*.tmp"], ["meta.json"])],
        "fs_entries": [entry("", True, 0), entry("é.csv", False, 1), entry("b.csv", False, 9), entry("b.csv", False, 5, later),
                       entry("meta.json", False, 22), entry("sub/q.tmp", False, 1)],
        "file_blobs": [("/r/s", "meta.json", bytearray(b'{"session_id": "S-1"}'))],
        "file_checksums": [("/r/s/b.csv", "bb")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    (row,) = manifest_hash_from_listing(spark, str(tmp_path), "m-1", "l-1").collect()
    text = "2024-04-01T12:00:00.250000+00:00"
    files = [{"relative_path": "b.csv", "size": 5, "sha256": "bb", "modified_time": "2024-04-01T12:00:09+00:00"},
             {"relative_path": "meta.json", "size": 22, "modified_time": text,
              "sha256": hashlib.sha256(b'{"session_id": "S-1"}').hexdigest()},
             {"relative_path": "é.csv", "size": 1, "sha256": None, "modified_time": text}]
    whole = {"session_id": "S-1", "machine_id": "m-1", "lab_id": "l-1", "session_path": "/r/s", "files": files, "file_count": 3,
             "total_bytes": 28, "schema_version": "1.0"}
    assert (row.session_id, row.file_count, row.total_bytes) == ("S-1", 3, 28)
    assert row.manifest_hash == hashlib.sha256(json.dumps(whole, sort_keys=True, separators=(",", ":")).encode()).hexdigest()


def test_manifest_names_stay_in_their_folder():
    assert file_name("../a/b\0c", "h") == ".._a_b_c_h.json"
    assert file_name("é" * 130, "h" * 64) == "h" * 64 + ".json"


def test_a_busy_folder_is_dealt_by_path_before_anything_joins_it(spark):
    """Without broadcasts, no join of the listing is keyed by the session path alone."""
    entries = spark.createDataFrame([], FS_ENTRIES)
    sessions = spark.createDataFrame([], "session_path string, profile string, ignore_patterns array<string>, "
                                         "ignore_regex string, ignore_regexes array<string>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation,"
                   "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation,"
                   "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation")
    try:
        plan = readable_files(entries, sessions)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.optimizer.excludedRules")
    physical = plan[plan.index("== Physical Plan =="):]
    dealt = [line for line in physical.splitlines() if "hashpartitioning(" in line]
    assert any("hashpartitioning(session_path" in line and "relative_path" in line for line in dealt)
    joins = [line for line in dealt if "_slice" in line]
    assert joins and all("relative_path" in line or "_slice" in line or "profile" in line for line in dealt)
