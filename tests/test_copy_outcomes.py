"""Copies of stored bytes: one outcome for each planned file."""

from __future__ import annotations

import hashlib

from folderflow.sinks.blob_copy import copy_blobs


def test_every_planned_file_has_an_outcome(spark, tmp_path):
    plan = spark.createDataFrame(
        [("s", "a.csv", "s/a.csv", bytearray(b"1,2")), ("s", "lost.csv", "s/lost.csv", None),
         ("..", "b.csv", "../b.csv", bytearray(b"x"))],
        "session_id string, relative_path string, key string, content binary")
    found = {r["relative_path"]: r for r in copy_blobs(plan, str(tmp_path / "store")).collect()}
    assert found["a.csv"]["ok"] and found["a.csv"]["sha256"] == hashlib.sha256(b"1,2").hexdigest()
    assert (tmp_path / "store" / "s" / "a.csv").read_bytes() == b"1,2"
    assert found["lost.csv"]["ok"] is False and found["lost.csv"]["size"] is None
    assert found["b.csv"]["ok"] is False and not (tmp_path / "b.csv").exists()
