"""Manifest hashes agree with Python's json + hashlib, and the three ways of hashing agree."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import random

from pyspark.sql import functions as F

from folderflow.functions.manifest_json import iso_utc
from folderflow.operators import manifests as M
from folderflow.schemas import MANIFEST_CACHE

PINNED = "f4f193d30a4df4a5b7d4d4d09f1a526d4fcac160c09e4227ad42aab95e2d6f08"


def python_hash(manifest: dict) -> str:
    text = json.dumps(manifest, sort_keys=True, separators=(",", ":"))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def sample_manifest() -> dict:
    contents = [("README.txt", b"experiment notes"),
                ("data/results.csv", b"x,y\n1,2\n3,4\n"),
                ("image.png", b"\x89PNG\r\n\x1a\n" + bytes(100))]
    files = [{"relative_path": p, "size": len(c), "sha256": hashlib.sha256(c).hexdigest(),
              "modified_time": "2024-01-01T00:00:00+00:00"} for p, c in contents]
    return {"session_id": "sess-001", "machine_id": "pc-01", "lab_id": "lab1",
            "session_path": "/data/sess-001", "files": files, "file_count": 3,
            "total_bytes": 136, "schema_version": "1.0"}


def as_row(m: dict) -> tuple:
    return (m["session_id"], m["machine_id"], m["lab_id"], m["session_path"],
            [(f["relative_path"], f["size"], f["sha256"], f["modified_time"]) for f in m["files"]],
            m["file_count"], m["total_bytes"], m["schema_version"])


def stored_hashes(spark, manifests: list[dict]) -> dict[str, str]:
    df = spark.createDataFrame([as_row(m) for m in manifests], MANIFEST_CACHE)
    return {r.session_id: r.manifest_hash
            for r in M.hash_stored_manifests(df).select("session_id", "manifest_hash").collect()}


def streamed_hashes(spark, manifests: list[dict]) -> dict[str, str]:
    sessions = spark.createDataFrame(
        [(m["session_path"], "p", m["session_id"]) for m in manifests],
        "session_path string, profile string, session_id string")
    entries = spark.createDataFrame(
        [(m["session_path"], "p", f["relative_path"], f["size"], f["sha256"], f["modified_time"])
         for m in manifests for f in m["files"]],
        "session_path string, profile string, relative_path string, size long, sha256 string, "
        "modified_time string")
    out = M.stream_manifest_hashes(sessions, entries, "pc-01", "lab1")
    return {r.session_id: r.manifest_hash for r in out.collect()}


def test_pinned_hash(spark):
    m = sample_manifest()
    assert python_hash(m) == PINNED
    assert stored_hashes(spark, [m]) == {"sess-001": PINNED}
    assert streamed_hashes(spark, [m]) == {"sess-001": PINNED}


# Made-up text for the test: quotes, escapes, control characters, DEL,
# non-ASCII letters and characters outside the Basic Multilingual Plane.
ODD_CHARS = ['"', "\\", "/", "\n", "\t", "\r", "\b", "\f", "\x00", "\x1f", "\x7f", "é", "ß",
             "中", " ", "😀", "\\u00e9", " ", "a", "Z", "0", "_", ".", "~"]


def random_text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(ODD_CHARS) for _ in range(n))


def random_manifests(count: int) -> list[dict]:
    rng = random.Random(7)
    out = []
    for i in range(count):
        paths = sorted({random_text(rng, rng.randint(1, 6)) + f"{k}" for k in range(rng.randint(0, 5))})
        files = [{"relative_path": p, "size": rng.randint(0, 1 << 40),
                  "sha256": rng.choice([None, hashlib.sha256(p.encode()).hexdigest()]),
                  "modified_time": rng.choice(["2024-03-01T10:00:00+00:00",
                                               "2024-03-01T10:00:00.000123+00:00", None])}
                 for p in paths]
        out.append({"session_id": f"s{i}" + random_text(rng, 3), "machine_id": "pc-01",
                    "lab_id": "lab1", "session_path": "/share/" + random_text(rng, 8),
                    "files": files, "file_count": len(files),
                    "total_bytes": sum(f["size"] for f in files), "schema_version": "1.0"})
    return out


def test_hash_matches_python_on_odd_text(spark):
    manifests = random_manifests(120)
    expected = {m["session_id"]: python_hash(m) for m in manifests}
    assert stored_hashes(spark, manifests) == expected
    assert streamed_hashes(spark, manifests) == expected


def test_stream_hash_of_empty_session(spark):
    m = dict(sample_manifest(), files=[], file_count=0, total_bytes=0, session_id="empty")
    sessions = spark.createDataFrame([(m["session_path"], "p", "empty")],
                                     "session_path string, profile string, session_id string")
    entries = spark.createDataFrame(
        [], "session_path string, profile string, relative_path string, size long, "
            "sha256 string, modified_time string")
    got = M.stream_manifest_hashes(sessions, entries, "pc-01", "lab1").collect()
    assert [(r.manifest_hash, r.file_count, r.total_bytes) for r in got] == [
        (python_hash(m), 0, 0)]


def test_iso_text_has_fraction_only_when_nonzero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 10, 0, 0),),
                                (dt.datetime(2024, 3, 1, 10, 0, 0, 123),)], "t timestamp")
    got = [r[0] for r in df.select(iso_utc(F.col("t"))).collect()]
    assert got == ["2024-03-01T10:00:00+00:00", "2024-03-01T10:00:00.000123+00:00"]


def test_build_manifests_sorts_by_path_and_counts(spark):
    sessions = spark.createDataFrame([("/s/a", "p", "A"), ("/s/b", "p", "B")],
                                     "session_path string, profile string, session_id string")
    entries = spark.createDataFrame(
        [("/s/a", "p", "z.txt", 3, "h1", "t"), ("/s/a", "p", "b/c.txt", 4, "h2", "t"),
         ("/s/a", "p", "B.txt", 5, "h3", "t")],
        "session_path string, profile string, relative_path string, size long, sha256 string, "
        "modified_time string")
    rows = {r.session_id: r for r in M.build_manifests(sessions, entries, "m", "l").collect()}
    assert [f.relative_path for f in rows["A"].files] == ["B.txt", "b/c.txt", "z.txt"]
    assert (rows["A"].file_count, rows["A"].total_bytes) == (3, 12)
    assert (rows["B"].files, rows["B"].file_count, rows["B"].total_bytes) == ([], 0, 0)
