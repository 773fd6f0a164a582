"""Rows and files at the edge of what a listing can hold, with results written by hand."""

from __future__ import annotations

import os

from folderflow.functions.metadata import session_id_text
from folderflow.operators.inventory import check_markers, empty_sessions
from folderflow.sources.filesystem import _stat_row

ENTRIES = "session_path string, relative_path string, is_dir boolean, error string"
SESSIONS = "session_path string, profile string, required_markers array<string>"


def test_metadata_that_cannot_give_an_id_falls_through():
    # Made-up damaged metadata: nested too deep, and half of a surrogate pair.
    assert session_id_text(b"[" * 200_000) is None
    assert session_id_text(b'{"session_id": "run-\\ud83d"}') is None
    assert session_id_text(b'{"session_id": "run-7"}') == "run-7"


def test_a_session_without_path_lacks_its_markers(spark):
    sessions = spark.createDataFrame([(None, "p", ["done"]), ("/r/a", "p", ["done"])], SESSIONS)
    entries = spark.createDataFrame([("/r/a", "done", False, None)], ENTRIES)
    found = check_markers(entries, sessions, sessions.select("required_markers"))
    assert {(r["session_path"], tuple(r["missing"]), r["markers_ok"]) for r in found.collect()} == {
        (None, ("done",), False), ("/r/a", (), True)}


def test_a_folder_listed_twice_is_one_empty_session(spark):
    sessions = spark.createDataFrame([("/r/a", "p", [])] * 2, SESSIONS)
    assert empty_sessions(spark.createDataFrame([], ENTRIES), sessions).count() == 1


def test_linked_folders_are_not_entered(tmp_path):
    (tmp_path / "run").mkdir()
    (tmp_path / "run" / "data.csv").write_text("1")
    os.symlink(tmp_path / "run", tmp_path / "run" / "again")
    os.symlink(tmp_path / "run" / "data.csv", tmp_path / "run" / "same.csv")
    assert _stat_row(str(tmp_path / "run" / "again"))[0] is False
    assert _stat_row(str(tmp_path / "run"))[0] is True
    assert _stat_row(str(tmp_path / "run" / "same.csv"))[:2] == (False, 1)
