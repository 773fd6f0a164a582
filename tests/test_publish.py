"""Object keys, transfer summaries, commit decisions and store checks on small inputs."""

from __future__ import annotations

import datetime as dt

from folderflow.operators import publish as P
from folderflow.schemas import SESSION_LEDGER, STORE_OBJECTS, TRANSFER_OUTCOMES

T0 = dt.datetime(2024, 3, 1)


def test_keys_with_and_without_prefix(spark):
    cands = spark.createDataFrame([("/s/a", "p", "ses-001")],
                                  "session_path string, profile string, session_id string")
    files = spark.createDataFrame([("/s/a", "p", "data/file.csv")],
                                  "session_path string, profile string, relative_path string")
    for prefix, key in [("/lab/", "lab/ses-001/data/file.csv"), ("", "ses-001/data/file.csv"),
                        ("//", "ses-001/data/file.csv")]:
        row = P.plan_object_keys(cands, files, prefix).first()
        assert (row.key, row.source) == (key, "/s/a/data/file.csv")


def outcomes(spark, rows):
    return spark.createDataFrame(rows, TRANSFER_OUTCOMES)


def test_partial_failure_summary_and_commit(spark):
    o = outcomes(spark, [("s", "b.txt", 3, False, "boom"), ("s", "a.txt", 3, True, None),
                         ("s", "a.txt", 3, True, None), ("t", "x", 20, True, None),
                         ("u", "y", 1, False, "e")])
    summary = {r.session_id: r for r in P.summarize_transfers(o).collect()}
    s = summary["s"]
    assert (s.success, s.uploaded_files, s.failed_files, s.total_bytes_uploaded, s.error) == (
        False, ["a.txt"], ["b.txt"], 3, "1 file(s) failed to upload")
    assert (summary["t"].success, summary["t"].total_bytes_uploaded, summary["t"].error) == (
        True, 20, None)
    commit = {r.session_id: (r.manifest_written, r.marker_written)
              for r in P.commit_plan(o).collect()}
    assert commit == {"s": (True, False), "t": (True, True), "u": (False, False)}


def test_event_name_and_totals(spark):
    ledger = spark.createDataFrame(
        [("ses-001", "/s", "p", "abcd1234efgh5678", "uploaded", 1, 500, 0, None, T0, T0, T0)],
        SESSION_LEDGER)
    o = outcomes(spark, [("ses-001", "a.csv", 500, True, None)])
    e = P.completion_events(ledger, o).first()
    assert (e.name, e.uploaded_files, e.total_files, e.total_bytes) == (
        "ses-001-abcd1234", ["a.csv"], 1, 500)


def objects(spark, keys):
    return spark.createDataFrame([(k, 0, T0) for k in keys], STORE_OBJECTS)


def test_only_top_level_markers_commit(spark):
    o = objects(spark, ["lab/A/_COMPLETE", "lab/B/x/_COMPLETE", "lab//_COMPLETE", "other/C/_COMPLETE",
                        "lab/D/manifest.json"])
    got = sorted(r.session_id for r in P.committed_sessions(o, "/lab/").collect())
    assert got == ["", "A"]


def test_reconcile_matches_ids_containing_slashes(spark):
    ledger = spark.createDataFrame(
        [("a/b", "/s", "p", "h", "uploaded", 2, 1, 0, None, T0, T0, T0),
         ("c", "/s", "p", "h", "uploaded", 1, 1, 0, None, T0, T0, T0)], SESSION_LEDGER)
    o = objects(spark, ["lab/a/b/x.csv", "lab/a/b/y/z.csv", "lab/a/b/manifest.json",
                        "lab/a/b/_COMPLETE", "lab/c/x.csv"])
    got = sorted((r.session_id, r.problem, r.n_data)
                 for r in P.reconcile_published_objects(ledger, o, "lab").collect())
    assert got == [("c", "missing_manifest", 1), ("c", "missing_marker", 1)]
