"""End-to-end cycles on a real folder tree, and the share walker."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from folderflow.plans.cycle import CycleSettings
from folderflow.plans.live import ServiceStore, run_cycle
from folderflow.schemas import INGEST_PROFILES, WATCH_ROOTS
from folderflow.sources.filesystem import list_entries

T1 = dt.datetime(2024, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(autouse=True)
def small_plans(spark):
    """A cycle over a handful of files needs neither many partitions nor plans that adapt."""
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def make_session(root, name="session_001", sid="SES-001", extra=None):
    folder = os.path.join(root, name)
    os.makedirs(folder)
    files = {"data.csv": b"x,y\n1,2\n", "log.txt": b"started\n",
             "metadata.json": json.dumps({"session_id": sid}).encode(),
             "session_summary.json": b"{}"}
    files.update(extra or {})
    for rel, data in files.items():
        with open(os.path.join(folder, rel), "wb") as f:
            f.write(data)
    return folder


def config(spark, root):
    roots = spark.createDataFrame([(root, "test_profile")], WATCH_ROOTS)
    profiles = spark.createDataFrame(
        [("test_profile", ["session_summary.json"], ["*.tmp"], ["metadata.json"])], INGEST_PROFILES)
    return roots, profiles


def objects_under(dest):
    out = []
    for base, _, names in os.walk(dest):
        out += [os.path.relpath(os.path.join(base, n), dest) for n in names if not n.startswith(".")]
    return sorted(out)


def ledger_of(spark, store):
    return {r.session_id: r for r in store.ledger(spark).collect()}


def test_two_cycles_publish_then_nothing_more(spark, tmp_path):
    root = str(tmp_path / "share")
    make_session(root, extra={"scratch.tmp": b"ignored"})
    dest, store = str(tmp_path / "bucket"), ServiceStore(str(tmp_path / "state"))
    roots, profiles = config(spark, root)
    settings = CycleSettings(window_seconds=0, prefix="lab", max_retries=3)

    first = run_cycle(spark, roots, profiles, store, dest, T1, settings)
    assert "session_waiting" in {r.event for r in first.collect()}
    assert objects_under(dest) == []

    run_cycle(spark, roots, profiles, store, dest, T1 + dt.timedelta(minutes=1), settings)
    assert objects_under(dest) == ["lab/SES-001/_COMPLETE", "lab/SES-001/data.csv",
                                   "lab/SES-001/log.txt", "lab/SES-001/manifest.json",
                                   "lab/SES-001/metadata.json", "lab/SES-001/session_summary.json"]
    row = ledger_of(spark, store)["SES-001"]
    assert (row.status, row.file_count) == ("uploaded", 4)
    manifest = json.load(open(os.path.join(dest, "lab/SES-001/manifest.json")))
    assert [f["relative_path"] for f in manifest["files"]] == [
        "data.csv", "log.txt", "metadata.json", "session_summary.json"]
    assert os.path.isdir(os.path.join(root, "processed", "session_001"))
    assert not os.path.exists(os.path.join(root, "session_001"))
    logged = spark.read.parquet(store.file_log).count()
    assert logged == 4

    before = {p: os.stat(os.path.join(dest, p)).st_mtime_ns for p in objects_under(dest)}
    run_cycle(spark, roots, profiles, store, dest, T1 + dt.timedelta(minutes=2), settings)
    after = {p: os.stat(os.path.join(dest, p)).st_mtime_ns for p in objects_under(dest)}
    assert before == after


def test_rerun_of_a_cycle_keeps_what_was_published(spark, tmp_path):
    root = str(tmp_path / "share")
    make_session(root)
    store, roots_profiles = ServiceStore(str(tmp_path / "state")), config(spark, root)

    def cycle(now):
        run_cycle(spark, *roots_profiles, store, str(tmp_path / "bucket"), now, CycleSettings(window_seconds=0))
        return (ledger_of(spark, store), sorted(spark.read.parquet(store.file_log).collect()),
                sorted(r.name for r in spark.read.parquet(store.outbox).collect())) if now > T1 else None

    cycle(T1)
    make_session(root, "session_002", "SES-002")
    once = cycle(T1 + dt.timedelta(minutes=1))
    assert {k: r.status for k, r in once[0].items()} == {
        "SES-001": "uploaded", "SES-002": "waiting_for_stable"}
    assert cycle(T1 + dt.timedelta(minutes=1)) == once


def test_failed_store_is_retried_next_cycle(spark, tmp_path):
    root = str(tmp_path / "share")
    make_session(root)
    dest, store = str(tmp_path / "bucket"), ServiceStore(str(tmp_path / "state"))
    with open(dest, "w") as f:  # a file where the bucket should be: every write fails
        f.write("not a folder")
    roots, profiles = config(spark, root)
    settings = CycleSettings(window_seconds=0, prefix="lab", max_retries=3, backoff_seconds=0)
    run_cycle(spark, roots, profiles, store, dest, T1, settings)
    run_cycle(spark, roots, profiles, store, dest, T1 + dt.timedelta(minutes=1), settings)
    row = ledger_of(spark, store)["SES-001"]
    assert (row.status, row.retry_count) == ("failed", 1)
    assert os.path.isdir(os.path.join(root, "session_001"))

    os.remove(dest)
    run_cycle(spark, roots, profiles, store, dest, T1 + dt.timedelta(minutes=2), settings)
    row = ledger_of(spark, store)["SES-001"]
    assert (row.status, row.retry_count) == ("uploaded", 1)
    assert "lab/SES-001/_COMPLETE" in objects_under(dest)


def test_empty_root_runs_cleanly(spark, tmp_path):
    root = str(tmp_path / "share")
    os.makedirs(root)
    roots, profiles = config(spark, root)
    audit = run_cycle(spark, roots, profiles, ServiceStore(str(tmp_path / "state")),
                      str(tmp_path / "bucket"), T1, CycleSettings(window_seconds=0))
    assert [(r.event, r.fields["sessions_found"]) for r in audit.collect()] == [
        ("scan_complete", "0")]


def test_walker_keeps_empty_hidden_and_underscore_files(spark, tmp_path):
    root = tmp_path / "share"
    sess = root / "s1"
    (sess / "sub").mkdir(parents=True)
    for name in ["_COMPLETE", ".hidden", "empty.flag", "sub/~lock", "é n.txt"]:
        (sess / name).write_bytes(b"" if "flag" in name or "COMPLETE" in name else b"abc")
    (root / "stray.txt").write_bytes(b"x")
    roots = spark.createDataFrame([(str(root), "p"), (str(tmp_path / "missing"), "p")], WATCH_ROOTS)
    rows = list_entries(roots).collect()
    got = sorted((r.relative_path, r.is_dir, r.size if not r.is_dir else None)
                 for r in rows if r.folder == "s1")
    assert got == [("", True, None), (".hidden", False, 3), ("_COMPLETE", False, 0),
                   ("empty.flag", False, 0), ("sub", True, None), ("sub/~lock", False, 3),
                   ("é n.txt", False, 3)]
    stray = [r for r in rows if r.folder == "stray.txt"]
    assert [(r.relative_path, r.is_dir) for r in stray] == [("", False)]
    missing = [r for r in rows if r.root == str(tmp_path / "missing")]
    assert len(missing) == 1 and missing[0].error.startswith("FileNotFoundError")
    assert all(r.mtime is not None for r in rows if r.error is None)
    assert list_entries(roots).filter(F.col("error").isNull()).count() == len(rows) - 1


def test_walk_in_small_rounds_lists_the_same(spark, tmp_path):
    root = tmp_path / "share"
    for s in range(3):
        for d in range(4):
            sub = root / f"s{s}" / f"d{d}" / "deeper"
            sub.mkdir(parents=True)
            (sub / "f.bin").write_bytes(b"x" * d)
            (root / f"s{s}" / f"d{d}" / "g.txt").write_bytes(b"")
    roots = spark.createDataFrame([(str(root), "p")], WATCH_ROOTS)

    def rows(df):
        return sorted((r.session_path, r.relative_path, r.is_dir, r.size, r.mtime)
                      for r in df.collect())

    whole = rows(list_entries(roots))
    assert len(whole) == 3 * (1 + 4 * 4)
    assert rows(list_entries(roots, budget=2)) == whole


def test_empty_folder_gets_marker_only_and_existing_archive_is_kept(spark, tmp_path):
    root = tmp_path / "share"
    (root / "empty_001").mkdir(parents=True)
    (root / "run_7").mkdir()
    (root / "run_7" / "a.csv").write_bytes(b"1,2\n")
    (root / "processed" / "run_7").mkdir(parents=True)  # archive target already taken
    roots = spark.createDataFrame([(str(root), "bare")], WATCH_ROOTS)
    profiles = spark.createDataFrame([("bare", [], [], [])], INGEST_PROFILES)
    dest, store = str(tmp_path / "bucket"), ServiceStore(str(tmp_path / "state"))
    settings = CycleSettings(window_seconds=0, prefix="")
    run_cycle(spark, roots, profiles, store, dest, T1, settings)
    audit = run_cycle(spark, roots, profiles, store, dest, T1 + dt.timedelta(minutes=1), settings)
    assert objects_under(dest) == ["empty_001/_COMPLETE", "run_7/_COMPLETE", "run_7/a.csv",
                                   "run_7/manifest.json"]
    ledger = ledger_of(spark, store)
    assert ledger["empty_001"].status == "uploaded" and ledger["run_7"].status == "uploaded"
    assert (root / "run_7" / "a.csv").exists() and (root / "processed" / "run_7").is_dir()
    assert (root / "processed" / "empty_001").is_dir()
    events = {(r.session_id, r.event) for r in audit.collect()}
    assert ("run_7", "session_move_failed") in events


def test_failed_marker_write_fails_the_session(spark, tmp_path):
    root = str(tmp_path / "share")
    make_session(root)
    dest, store = tmp_path / "bucket", ServiceStore(str(tmp_path / "state"))
    (dest / "lab" / "SES-001" / "_COMPLETE").mkdir(parents=True)  # the marker cannot be written
    roots, profiles = config(spark, root)
    settings = CycleSettings(window_seconds=0, prefix="lab", backoff_seconds=0)
    run_cycle(spark, roots, profiles, store, str(dest), T1, settings)
    audit = run_cycle(spark, roots, profiles, store, str(dest), T1 + dt.timedelta(minutes=1),
                      settings)
    row = ledger_of(spark, store)["SES-001"]
    assert (row.status, row.retry_count) == ("failed", 1)
    assert (dest / "lab" / "SES-001" / "manifest.json").is_file()
    assert (dest / "lab" / "SES-001" / "data.csv").is_file()
    assert os.path.isdir(os.path.join(root, "session_001"))  # not archived
    assert ("SES-001", "session_failed") in {(r.session_id, r.event) for r in audit.collect()}


STEPS = ["observations", "manifests", "claims", "copies", "commits", "results", "file_log", "outbox", "moves", "audit"]


class Stopped(Exception):
    pass


def test_cycles_stopped_after_every_step_lose_and_repeat_nothing(spark, tmp_path):
    """Each cycle goes on from where the one before was stopped, one step further than that."""
    root = str(tmp_path / "share")
    make_session(root)
    make_session(root, "second_folder", "SES-002", extra={"notes.txt": b"made up for the test"})
    dest, store = str(tmp_path / "bucket"), ServiceStore(str(tmp_path / "state"))
    configured, settings = config(spark, root), CycleSettings(window_seconds=0, prefix="lab")
    run_cycle(spark, *configured, store, dest, T1, settings)
    now = T1
    for number, last in enumerate(STEPS):
        def stop(step):
            if step == last:
                raise Stopped

        # Every other time, the stopped cycle itself is run again.
        now += dt.timedelta(minutes=number % 2 == 0)
        with pytest.raises(Stopped):
            run_cycle(spark, *configured, store, dest, now, settings, after_step=stop)
        statuses = {r.status for r in ledger_of(spark, store).values()}
        assert statuses == ({"waiting_for_stable"} if number < 2 else {"uploading"} if number < 5 else {"uploaded"})

    assert {(k, r.retry_count) for k, r in ledger_of(spark, store).items()} == {("SES-001", 0), ("SES-002", 0)}
    assert sorted(os.listdir(os.path.join(root, "processed"))) == ["second_folder", "session_001"]
    assert os.listdir(root) == ["processed"]
    assert len([o for o in objects_under(dest) if o.endswith("_COMPLETE")]) == 2
    logged = [(r.session_id, r.relative_path) for r in spark.read.parquet(store.file_log).collect()]
    assert len(logged) == len(set(logged)) == 9
    assert sorted(r.session_id for r in spark.read.parquet(store.outbox).collect()) == ["SES-001", "SES-002"]


def test_a_root_with_two_profiles_publishes_each_folder_once(spark, tmp_path):
    root = str(tmp_path / "share")
    make_session(root, extra={"scratch.tmp": b"x"})
    roots = spark.createDataFrame([(root, "a"), (root + "/", "b"), (root, "b")], WATCH_ROOTS)
    profiles = spark.createDataFrame([("a", [], ["*.tmp"], ["metadata.json"]), ("b", [], [], ["metadata.json"])], INGEST_PROFILES)
    dest, store = str(tmp_path / "bucket"), ServiceStore(str(tmp_path / "state"))
    for minute in range(2):
        audit = run_cycle(spark, roots, profiles, store, dest, T1 + dt.timedelta(minutes=minute), CycleSettings(window_seconds=0))
    assert [r.event for r in audit.collect()].count("upload_completed") == 1
    row = ledger_of(spark, store)["SES-001"]
    assert (row.status, row.profile, row.file_count) == ("uploaded", "a", 4)
    assert spark.read.parquet(store.file_log).count() == 4
