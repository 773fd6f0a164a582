"""Plans and sinks that keep their memory bounded when listings and manifests grow."""

import datetime as dt
import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folderflow import schemas
from folderflow.operators import discovery, inventory, manifests, publish, store
from folderflow.operators.ledger import route_candidates
from folderflow.operators.spread import join_spread
from folderflow.plans import cycle, publish as publish_jobs
from folderflow.session import materialize
from folderflow.sinks.manifest_files import FIELDS, write_manifest_files


def plan_of(df) -> str:
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))


def listing(spark):
    """Ten sessions of 30 files, each file listed twice, and the folders themselves."""
    path = F.concat(F.lit("/r/s"), (F.col("id") % 10).cast("string"))
    name = F.concat(F.lit("f"), F.floor(F.col("id") / 10).cast("string"), F.lit(".csv"))
    common = {"root": F.lit("/r"), "folder": F.substring_index(path, "/", -1), "session_path": path,
              "mtime": F.timestamp_seconds("id"), "error": F.lit(None).cast("string")}
    files = spark.range(300).select(*[c.alias(n) for n, c in common.items()], name.alias("relative_path"),
                                    name.alias("name"), F.lit(False).alias("is_dir"), F.lit(7).cast("long").alias("size"))
    folders = spark.range(10).select(*[c.alias(n) for n, c in common.items()], F.lit("").alias("relative_path"),
                                     common["folder"].alias("name"), F.lit(True).alias("is_dir"),
                                     F.lit(0).cast("long").alias("size"))
    return files.unionByName(files).unionByName(folders)


def sessions(spark):
    return spark.range(10).select(
        F.concat(F.lit("/r/s"), F.col("id").cast("string")).alias("session_path"), F.lit("p").alias("profile"),
        F.array(F.lit("f1.*")).alias("ignore_patterns"), F.lit(r"\Af1\..*\z").alias("ignore_regex"),
        F.array(F.lit(r"\Af1\..*\z")).alias("ignore_regexes"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_repeated_keys_are_not_collected_for_a_broadcast(spark, how):
    rows = spark.range(1000).select((F.col("id") % 10).alias("k"), "id")
    joined = join_spread(rows, spark.range(10).select(F.col("id").alias("k")), ["k"], ["id"], how)
    assert "BroadcastExchange" not in plan_of(joined)
    assert joined.count() == 1000


def test_listings_keep_all_shuffle_partitions(spark):
    entries, found = listing(spark), sessions(spark)
    files = inventory.readable_files(entries, found)
    ledger = found.select(F.col("session_path").alias("session_id"), "session_path", F.lit("uploaded").alias("status"),
                          F.current_timestamp().alias("uploaded_at"))
    summary = inventory.session_inventory_summary(entries, found)
    backlog = publish.archive_backlog(ledger, entries)
    for df in (files, summary, backlog):
        assert "REPARTITION_BY_NUM" in plan_of(df)
    assert files.count() == 300
    assert {tuple(r)[2:] for r in summary.collect()} == {(30, 0, 1, 0, 210)}
    assert {r.n_entries for r in backlog.collect()} == {31}


def test_manifests_are_written_from_exact_values(spark, tmp_path):
    kind = ("session_id string, machine_id string, lab_id string, session_path string, "
            "files array<struct<relative_path:string,size:long>>, file_count long, total_bytes long, "
            "schema_version string, manifest_hash string")
    rows = [("a", "m", "l", "/a", [("x", 2 ** 60 + 1), ("y", None)], 2, 2 ** 60 + 1, "1.0", "h1"),
            ("b", "m", "l", "/b", [], None, None, "1.0", "h2")]
    written = write_manifest_files(spark.createDataFrame(rows, kind).coalesce(1), str(tmp_path)).collect()
    docs = {r.session_id: json.loads((tmp_path / r.file_name).read_text()) for r in written}
    assert docs["a"] == dict(zip(FIELDS, [*rows[0][:4], [{"relative_path": "x", "size": 2 ** 60 + 1},
                                                        {"relative_path": "y", "size": None}], *rows[0][5:8]]))
    assert docs["b"] == dict(zip(FIELDS, rows[1][:8]))


def test_manifests_are_unpacked_one_at_a_time():
    from folderflow.sinks.manifest_files import manifest_rows
    batch = pa.RecordBatch.from_pylist([{"session_id": "a", "files": [{"size": 1}]}, {"session_id": "b", "files": []}])
    rows = manifest_rows(batch)
    assert next(rows) == {"session_id": "a", "files": [{"size": 1}]}
    assert list(rows) == [{"session_id": "b", "files": []}]


@pytest.mark.parametrize("many", [1, 10_000])
def test_checksums_of_many_sessions_join_like_others(spark, monkeypatch, many):
    monkeypatch.setattr(store, "MANY_HOLDERS", many)
    content = spark.createDataFrame([("a", "x"), ("b", "x"), ("a", "y")], "session_id string, sha256 string")
    joined = store.join_holders(content, content.groupBy("sha256").agg(F.count("*").alias("holders")))
    assert sorted((r.session_id, r.sha256, r.holders) for r in joined.collect()) == [
        ("a", "x", 2), ("a", "y", 1), ("b", "x", 2)]


def broadcast_joins(df) -> list[str]:
    """Joins of ``df`` that broadcast a side, with their keys."""
    return [line for line in plan_of(df).splitlines() if "BroadcastHashJoin" in line]


def one_session(spark, folder, **more):
    """Tables of one root with one session folder of two files, one of them with stored bytes."""
    root, path, at = "/r", "/r/s1", dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = {
        "watch_roots": [{"root": root, "profile": "p"}],
        "ingest_profiles": [{"profile": "p", "required_markers": ["a.csv"], "ignore_patterns": [],
                             "metadata_files": ["info.json"]}],
        "fs_entries": [{"root": root, "folder": "s1", "session_path": path, "relative_path": name, "name": name or "s1",
                        "is_dir": name == "", "size": 3, "mtime": at} for name in ("", "a.csv", "info.json")],
        "file_blobs": [{"session_path": path, "relative_path": "info.json",
                        "content": bytearray(b'{"session_id": "one"}')}],
    } | more
    for name, table in rows.items():
        kind = schemas.TABLES[name]
        values = [tuple(row.get(c) for c in kind.fieldNames()) for row in table]
        spark.createDataFrame(values, kind).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_session_ids_are_found_without_collecting_folders(spark):
    folders = sessions(spark).withColumn("folder", F.substring_index("session_path", "/", -1)).withColumn(
        "metadata_files", F.array(F.lit("info.json")))
    blobs = spark.createDataFrame([("/r/s3", "info.json", bytearray(b'{"session_id": "three"}'))],
                                  schemas.TABLES["file_blobs"])
    ids = discovery.resolve_session_ids(folders, blobs, folders.limit(1))
    assert not [join for join in broadcast_joins(ids) if "session_path" in join]
    assert {r.session_id for r in ids.collect()} == {"three", *(f"s{i}" for i in range(10) if i != 3)}


def test_missing_markers_are_found_without_collecting_folders(spark):
    folders = sessions(spark).withColumn("required_markers", F.array(F.lit("f1.csv"), F.lit("done")))
    marks = inventory.check_markers(listing(spark), folders, folders.limit(1))
    assert not [join for join in broadcast_joins(marks) if "coalesce(session_path" in join]
    assert {(tuple(r.missing), r.markers_ok) for r in marks.collect()} == {(("done",), False)}


def test_a_cycle_judges_folders_without_collecting_them(spark):
    now = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    observed = inventory.snapshot_sessions(inventory.readable_files(listing(spark), sessions(spark)), sessions(spark), now)
    observed = observed.withColumn("markers_ok", F.lit(True)).localCheckpoint()
    history = observed.drop("profile").withColumn("snapshot_at", F.col("snapshot_at") - F.expr("INTERVAL 1 HOUR"))
    judged = cycle.judge_folders(history, observed, now, 300)
    assert not [join for join in broadcast_joins(judged) if "watched" in join or "bucket" not in join]
    assert {r.reason for r in judged.collect()} == {"markers_present"}
    ids = sessions(spark).withColumn("session_id", F.col("session_path"))
    routed = route_candidates(ids, ids.withColumn("status", F.lit("uploaded")))
    assert not broadcast_joins(routed)
    assert {r.route for r in routed.collect()} == {"archive"}


def test_failed_sessions_meet_the_plan_without_collecting_it(spark, tmp_path, monkeypatch):
    plan = materialize(spark.createDataFrame(
        [("one", "/r/s1", "publish", "h", 2, 6)], "session_id string, session_path string, action string, "
                                                  "manifest_hash string, file_count long, total_bytes long"))
    monkeypatch.setattr(cycle, "ingest_cycle", lambda *args: plan)
    failed = [{"session_id": sid, "session_path": f"/r/{sid}", "status": "failed", "retry_count": 1}
              for sid in ("one", "gone")]
    outcomes = cycle.retry_failed(spark, one_session(spark, tmp_path / "tables", session_ledger=failed))
    assert not broadcast_joins(outcomes)
    assert {(r.session_id, r.outcome) for r in outcomes.collect()} == {("one", "republish"), ("gone", "folder_missing")}


def test_stored_bytes_are_copied_without_collecting_them(spark, tmp_path, monkeypatch):
    plans = []
    copy = cycle.copy_blobs
    monkeypatch.setattr(cycle, "copy_blobs", lambda plan, dest: plans.append(plan) or copy(plan, dest))
    copied = cycle.copy_files(spark, one_session(spark, tmp_path / "tables"), str(tmp_path / "store")).collect()
    assert not [join for join in broadcast_joins(plans[0]) if "[session_path" in join and "relative_path" in join]
    assert {(r.relative_path, r.ok) for r in copied} == {("info.json", True), ("a.csv", False)}
    assert (tmp_path / "store" / "one" / "info.json").read_bytes() == b'{"session_id": "one"}'


def test_checksums_meet_listed_files_without_being_collected(spark):
    files = listing(spark).filter("relative_path != ''").select("session_path", "relative_path", "size").distinct()
    sums = files.limit(5).withColumn("sha256", F.lit("d"))
    named = files.select(F.concat_ws("/", "session_path", "relative_path").alias("path"), F.lit("n").alias("sha256"))
    found = manifests.listed_checksums(sums, files, named)
    assert not broadcast_joins(found)
    assert sorted(r.sha256 for r in found.collect()) == ["d"] * 5 + ["n"] * 295


def saved_manifest(session_id, size, **more):
    return {"session_id": session_id, "machine_id": "m", "lab_id": "l", "session_path": "/r/s", "file_count": 1,
            "files": [("a.csv", size, "x", None)], "total_bytes": size, "schema_version": "1.0"} | more


def test_saved_manifests_of_a_session_are_moved_once(spark):
    kind = schemas.TABLES["manifest_cache"]
    rows = [saved_manifest("s", 1), saved_manifest("s", 1), saved_manifest("s", 2), saved_manifest("t", 1),
            saved_manifest(None, 1), saved_manifest(None, 1)]
    saved = spark.createDataFrame([tuple(row[c] for c in kind.fieldNames()) for row in rows], kind)
    placed = manifests.hash_stored_manifests(saved, by_session=True)
    versions = placed.groupBy("session_id").agg(F.min_by("files", "manifest_hash").alias("files"))
    assert plan_of(versions).count("Exchange") == 1
    assert sorted(map(str, placed.collect())) == sorted(map(str, manifests.hash_stored_manifests(saved).collect()))
    assert placed.count() == 4


def test_commits_read_the_copy_outcomes_before_they_write(spark, tmp_path):
    outcomes = [{"session_id": s, "relative_path": path, "size": 3, "ok": ok} for s, path, ok in [
        ("saved", "a.csv", True), ("saved", "a.csv", True), ("unsaved", "b.csv", True), ("partly", "a.csv", True),
        ("partly", "b.csv", False), ("failed", "a.csv", False)]]
    versions = [saved_manifest("saved", size) for size in (1, 2, 3, 3)] + [saved_manifest(None, 9)]
    hashes = {r.total_bytes: r.manifest_hash for r in manifests.hash_stored_manifests(spark.createDataFrame(
        [tuple(v[c] for c in schemas.TABLES["manifest_cache"].fieldNames()) for v in versions],
        schemas.TABLES["manifest_cache"])).collect()}
    ledger = [{"session_id": "saved", "manifest_hash": hashes[2]}]
    tables = one_session(spark, tmp_path / "tables", transfer_outcomes=outcomes, manifest_cache=versions, session_ledger=ledger)
    written = publish_jobs.commit_sessions(spark, tables, str(tmp_path / "store"))
    assert "transfer_outcomes" not in plan_of(written)
    assert {tuple(r) for r in written.collect()} == {
        ("saved", True, True), ("unsaved", True, True), ("partly", True, False), ("failed", False, False)}
    docs = {p.parent.name: json.loads(p.read_text()) for p in (tmp_path / "store").rglob("manifest.json")}
    assert {s: [(f["relative_path"], f["size"]) for f in doc["files"]] for s, doc in docs.items()} == {
        "saved": [("a.csv", 2)], "unsaved": [("b.csv", 3)], "partly": [("a.csv", 3)]}
