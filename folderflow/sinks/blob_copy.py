"""Copying stored file bytes (a binary column) to object keys.

Used when the bytes to publish are already in a table rather than on a
mounted share. Rows are spread over tasks by key; each object is written
under a temporary name and moved into place, and the outcomes are
checkpointed so the writes happen once.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from folderflow.session import materialize
from folderflow.sinks.objects import BACKOFF_SECONDS, DEFAULT_ATTEMPTS, RETRYABLE, open_target, put_bytes

_OUT = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("relative_path", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def put_with_retries(filesystem, path: str, data: bytes, attempts: int, backoff: float) -> str | None:
    """Write one object; the error text if it failed, after several attempts if it may be passing."""
    for attempt in range(1, attempts + 1):
        try:
            put_bytes(filesystem, path, data)
            return None
        except Exception as exc:  # one object's failure never stops the others
            error = f"{type(exc).__name__}: {exc}"
            if not isinstance(exc, RETRYABLE):
                break
            if attempt < attempts:
                time.sleep(backoff * 2 ** (attempt - 1))
    return error


def _writer(dest: str, attempts: int, backoff: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_target(dest)
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                if rec.content is None:
                    rows.append((rec.session_id, rec.relative_path, rec.key, None, None,
                                 False, "FileNotFoundError: no bytes are stored for this file"))
                    continue
                data = bytes(rec.content)
                if ".." in rec.key.split("/") or rec.key.startswith("/"):
                    rows.append((rec.session_id, rec.relative_path, rec.key, len(data), None,
                                 False, "ValueError: the key leaves the target folder"))
                    continue
                error = put_with_retries(filesystem, f"{base}/{rec.key}", data, attempts, backoff)
                digest = hashlib.sha256(data).hexdigest() if error is None else None
                rows.append((rec.session_id, rec.relative_path, rec.key, len(data), digest, error is None, error))
            outcomes = pd.DataFrame(rows, columns=_OUT.fieldNames())
            yield outcomes.astype({"size": "Int64"})
    return run


def copy_blobs(plan: DataFrame, dest: str, partitions: int | None = None, attempts: int = DEFAULT_ATTEMPTS,
               backoff_seconds: float = BACKOFF_SECONDS) -> DataFrame:
    """Write ``content`` of each (session_id, relative_path, key) row to ``dest/key``.

    Every row has an outcome. Rows without content, and keys that would leave the
    target folder, fail and write nothing.
    """
    n = partitions or plan.sparkSession.sparkContext.defaultParallelism
    return materialize(plan.select("session_id", "relative_path", "key", "content")
                       .repartition(n, "key")
                       .mapInPandas(_writer(dest, attempts, backoff_seconds), _OUT))
