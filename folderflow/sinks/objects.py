"""Object-store writes: file copies and the per-session commit objects.

The destination is any filesystem ``pyarrow.fs`` can open from a URI (a
local or mounted path, HDFS, an object store). Every object is written under
a temporary name and moved into place, and each write stage is one Spark
action whose result is checkpointed, so a lost executor reruns only its own
writes and later actions never repeat them.

Commit order per session: data objects, then ``manifest.json``, then the
empty ``_COMPLETE`` marker in a separate, later action. A marker therefore
never exists without all data and the manifest.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folderflow.schemas import COMPLETE_MARKER, MANIFEST_OBJECT
from folderflow.session import materialize
from folderflow.sinks.manifest_files import manifest_document, manifest_rows

# Error kinds worth another attempt: time-outs, dropped connections, I/O.
RETRYABLE = (TimeoutError, ConnectionError, OSError)
DEFAULT_ATTEMPTS = 3
BACKOFF_SECONDS = 1.0
CHUNK_BYTES = 1 << 20


def open_target(uri: str) -> tuple[pafs.FileSystem, str]:
    """(filesystem, base path) for a destination URI or plain local path."""
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri.rstrip("/") or "/"


def put_bytes(filesystem: pafs.FileSystem, path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` atomically (temporary name, then move)."""
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    staging = f"{parent}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(staging) as out:
        out.write(data)
    filesystem.move(staging, path)


def copy_one(filesystem: pafs.FileSystem, source: str, target: str,
             expected_sha256: str | None) -> tuple[int, str]:
    """Stream ``source`` to ``target`` while hashing; returns (bytes, sha256).

    Raises ``ValueError`` when the copied bytes do not match the checksum the
    manifest recorded (the file changed after it was hashed).
    """
    parent = target.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    staging = f"{parent}/.{uuid.uuid4().hex}.tmp"
    h = hashlib.sha256()
    n = 0
    with open(source, "rb") as src, filesystem.open_output_stream(staging) as out:
        while chunk := src.read(CHUNK_BYTES):
            h.update(chunk)
            out.write(chunk)
            n += len(chunk)
    digest = h.hexdigest()
    if expected_sha256 is not None and digest != expected_sha256:
        filesystem.delete_file(staging)
        raise ValueError("checksum changed since the manifest was built")
    filesystem.move(staging, target)
    return n, digest


_COPY_OUT = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("relative_path", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.LongType()),
])


def _copier(dest: str, attempts: int, backoff: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_target(dest)
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                expected = rec.sha256 if isinstance(rec.sha256, str) else None
                error, size, tries = None, None, 0
                for tries in range(1, attempts + 1):
                    try:
                        size, _ = copy_one(filesystem, rec.source, f"{base}/{rec.key}", expected)
                        error = None
                        break
                    except RETRYABLE as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if tries < attempts:
                            time.sleep(backoff * (2 ** (tries - 1)))
                    except Exception as exc:  # any other failure fails the file at once
                        error = f"{type(exc).__name__}: {exc}"
                        break
                rows.append((rec.session_id, rec.relative_path, rec.key,
                             size if size is not None else rec.size, error is None, error, tries))
            yield pd.DataFrame(rows, columns=_COPY_OUT.fieldNames())
    return run


def copy_files(plan: DataFrame, dest: str, attempts: int = DEFAULT_ATTEMPTS,
               backoff_seconds: float = BACKOFF_SECONDS, partitions: int | None = None) -> DataFrame:
    """Copy every planned file to ``dest`` and return one outcome per file.

    ``plan`` holds session_id, relative_path, source, key, size and
    (optionally null) sha256. Files are spread over tasks by key; each gets
    up to ``attempts`` tries on I/O errors, waiting 1 s, 2 s, ... between
    them; other errors fail the file at once. One file's failure never stops
    the others. The outcomes are checkpointed, so the copies run once.
    """
    n = partitions or plan.sparkSession.sparkContext.defaultParallelism
    cols = ["session_id", "relative_path", "source", "key", "size"]
    sha = F.col("sha256") if "sha256" in plan.columns else F.lit(None).cast("string")
    prepared = plan.select(*cols, sha.alias("sha256")).repartition(n, "key")
    return materialize(prepared.mapInPandas(_copier(dest, attempts, backoff_seconds), _COPY_OUT))


_STEP_OUT = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def _manifest_writer(dest: str, prefix: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_target(dest)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = []
            for row in manifest_rows(batch):
                if row.get("manifest_hash") is None:
                    rows.append((row["session_id"], False, "manifest unavailable"))
                    continue
                key = "/".join(p for p in [prefix, row["session_id"], MANIFEST_OBJECT] if p != "")
                try:
                    put_bytes(filesystem, f"{base}/{key}", manifest_document(row).encode("utf-8"))
                    rows.append((row["session_id"], True, None))
                except Exception as exc:  # reported as a failed session, never raised
                    rows.append((row["session_id"], False, f"{type(exc).__name__}: {exc}"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.string(), pa.bool_(), pa.string()))],
                names=_STEP_OUT.fieldNames())
    return run


def _marker_writer(dest: str, prefix: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_target(dest)
        for pdf in batches:
            rows = []
            for sid in pdf["session_id"]:
                key = "/".join(p for p in [prefix, sid, COMPLETE_MARKER] if p != "")
                try:
                    put_bytes(filesystem, f"{base}/{key}", b"")
                    rows.append((sid, True, None))
                except Exception as exc:  # reported as a failed session, never raised
                    rows.append((sid, False, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=_STEP_OUT.fieldNames())
    return run


def commit_objects(plan: DataFrame, manifests: DataFrame, dest: str, prefix: str = "") -> DataFrame:
    """Write ``manifest.json`` and then ``_COMPLETE`` for each planned session.

    ``plan`` holds session_id, manifest_written and marker_written (what the
    copy outcomes allow); ``manifests`` the hashed nested manifests. The
    marker is written, in a second action, only where the plan allows it and
    the manifest step did not fail. Returns session_id, manifest_written,
    marker_written and error as actually done.
    """
    p = (prefix or "").strip("/")
    wanted = plan.filter("manifest_written").select("session_id")
    docs = wanted.join(manifests, "session_id", "left")
    manifest_done = materialize(docs.mapInArrow(_manifest_writer(dest, p), _STEP_OUT))
    state = (plan.join(manifest_done.select("session_id", F.col("ok").alias("m_ok"),
                                            F.col("error").alias("m_error")), "session_id", "left"))
    may_mark = F.col("marker_written") & (~F.col("manifest_written") | F.coalesce("m_ok", F.lit(False)))
    marks = materialize(state.filter(may_mark).select("session_id")
                        .mapInPandas(_marker_writer(dest, p), _STEP_OUT))
    done = state.join(marks.select("session_id", F.col("ok").alias("k_ok"),
                                   F.col("error").alias("k_error")), "session_id", "left")
    return done.select(
        "session_id",
        (F.col("manifest_written") & F.coalesce("m_ok", F.lit(False))).alias("manifest_written"),
        F.coalesce("k_ok", F.lit(False)).alias("marker_written"),
        F.coalesce("m_error", "k_error").alias("error"))
