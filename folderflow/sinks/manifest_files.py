"""Manifest files: one indented JSON document per manifest version.

Files are written by the executors that hold the manifests, through
``pyarrow.fs`` so the target can be any filesystem Arrow supports (local or
mounted shares, HDFS, object stores). Each file is first written under a
temporary name and then moved into place, so a retried task leaves either
the old complete file or the new one, never a torn one; the content is a
function of the manifest alone, so reruns write the same bytes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from folderflow.session import materialize

FIELDS = ["session_id", "machine_id", "lab_id", "session_path", "files", "file_count",
          "total_bytes", "schema_version"]

_OUT = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("manifest_hash", T.StringType()),
    T.StructField("file_name", T.StringType()),
])


def manifest_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of ``batch`` as Python values, one at a time.

    Nested entries take many times more memory as Python objects than in Arrow,
    so no more than one manifest is unpacked at once.
    """
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def manifest_document(row: dict) -> str:
    """The stored form of a manifest: sorted keys, two-space indent, no hash."""
    return json.dumps({k: row[k] for k in FIELDS}, sort_keys=True, indent=2)


# Longest file name, in bytes, that common file systems accept.
LONGEST_NAME = 255


def file_name(session_id: str, manifest_hash: str) -> str:
    """A name that lies directly in the target folder, whatever the id holds."""
    name = f"{session_id}_{manifest_hash}.json".replace("/", "_").replace("\0", "_")
    return name if len(name.encode("utf-8", "surrogatepass")) <= LONGEST_NAME else f"{manifest_hash}.json"


def _writer(target: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = pafs.FileSystem.from_uri(target) if "://" in target else (
            pafs.LocalFileSystem(), target)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            names = []
            for row in manifest_rows(batch):
                name = file_name(row["session_id"], row["manifest_hash"])
                staging = f"{base}/.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(staging) as out:
                    out.write(manifest_document(row).encode("utf-8"))
                filesystem.move(staging, f"{base}/{name}")
                names.append(name)
            yield pa.RecordBatch.from_arrays(
                [batch["session_id"], batch["manifest_hash"], pa.array(names, pa.string())],
                names=_OUT.fieldNames())
    return write


def write_manifest_files(hashed: DataFrame, target: str) -> DataFrame:
    """Write each hashed manifest to ``target`` and return the names written.

    The write happens once, in this call; the returned frame is read from a
    checkpoint of the result, so later actions do not write again.
    """
    written = hashed.select(*FIELDS, "manifest_hash").mapInArrow(_writer(target), _OUT)
    return materialize(written)
