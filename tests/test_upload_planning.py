"""Hand-written cases of resumed uploads, overlapping sessions and stability windows."""

from __future__ import annotations

import datetime as dt

from folderflow.operators import store
from folderflow.operators.store import resume_uploads, session_content_overlap

T0 = dt.datetime(2024, 3, 1, 12)


def test_copied_and_partial_sessions_are_covered(spark):
    held = {"a": "xyz", "b": "xyz", "c": "xy", "d": "yq", "e": "x"}
    rows = [(s, digest, 10, "uploaded") for s, digests in held.items() for digest in digests]
    rows += [("empty", "0", 0, "uploaded"), ("e", "x", 12, "uploaded"), ("gone", "x", 10, "failed")]
    table = spark.createDataFrame(rows, "session_id string, sha256 string, size long, upload_status string")
    found = {r[0]: tuple(r[1:]) for r in session_content_overlap(table).collect()}
    assert found == {"a": (32, 0, None), "b": (32, 0, "a"), "c": (22, 0, "a"), "d": (20, 10, None),
                     "e": (12, 0, "a"), "empty": (0, 0, None)}


def test_only_shared_checksums_are_followed(spark, monkeypatch):
    looked_up, join_holders = [], store.join_holders
    monkeypatch.setattr(store, "join_holders", lambda content, digests: (
        looked_up.append({r.sha256 for r in digests.collect()}), join_holders(content, digests))[1])
    rows = [("a", "x", 10), ("a", "own", 5), ("a", "own", 7), ("b", "x", 12), ("b", "n", 3), ("c", "x", 10),
            (None, "n", 3), (None, "lone", 4), (None, "x", 1), ("d", None, 8), ("d", "0", 0), ("e", None, 8), ("e", "x", 1),
            ("f", "x", None), ("b", "x", 12)]
    table = spark.createDataFrame([(*row, "uploaded") for row in rows],
                                  "session_id string, sha256 string, size long, upload_status string")
    found = {r[0]: tuple(r[1:]) for r in session_content_overlap(table).collect()}
    assert found == {"a": (19, 7, None), "b": (15, 0, None), "c": (12, 0, "a"), "e": (12, 0, "a"), "d": (0, 0, None),
                     "f": (0, 0, None), None: (0, 0, None)}
    assert looked_up[0] == {"x", "n"}


def test_only_files_missing_or_changed_in_the_store_are_copied(spark):
    later = T0 + dt.timedelta(hours=1)
    ledger = spark.createDataFrame(
        [("s1", "/r/s1", "p", "uploading", 0), ("s2", "/r/s2", "p", "failed", 10), ("..", "/r/s3", "p", "failed", 1)],
        "session_id string, session_path string, profile string, status string, retry_count int")
    profiles = spark.createDataFrame([("p", ["*.tmp"])], "profile string, ignore_patterns array<string>")
    names = ["held.csv", "grown.csv", "newer.csv", "new.csv", "sub/x.tmp"]
    entries = spark.createDataFrame(
        [(p, n, n.split("/")[-1], False, 5, later if n == "newer.csv" else T0, None)
         for p in ("/r/s1", "/r/s2", "/r/s3") for n in names],
        "session_path string, relative_path string, name string, is_dir boolean, size long, mtime timestamp, error string")
    objects = spark.createDataFrame(
        [("lab/s1/held.csv", 5, T0), ("lab/s1/grown.csv", 4, later), ("lab/s1/newer.csv", 5, T0)],
        "key string, size long, last_modified timestamp")
    found = {(r["session_id"], r["relative_path"]): r["copy"]
             for r in resume_uploads(ledger, profiles, entries, objects, "lab", 10).collect()}
    assert found == {("s1", "held.csv"): False, ("s1", "grown.csv"): True, ("s1", "newer.csv"): True, ("s1", "new.csv"): True}
