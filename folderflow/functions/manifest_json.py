"""Canonical manifest JSON and its SHA-256, computed on the JVM.

A manifest's version id is the SHA-256 of compact JSON with sorted keys in
which every character outside printable ASCII is escaped as ``\\uxxxx``
(lowercase hex, surrogate pairs above U+FFFF). ``to_json`` over a struct
whose fields are already in key order produces exactly that text for plain
ASCII manifests. Rows containing other characters or escapes are re-encoded
in an Arrow-batched Python function; every other row passes null to it.
"""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys of a manifest and of one file entry, in sorted order.
MANIFEST_KEYS = ["file_count", "files", "lab_id", "machine_id", "schema_version",
                 "session_id", "session_path", "total_bytes"]
ENTRY_KEYS = ["modified_time", "relative_path", "sha256", "size"]

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def sorted_entries(files: Column) -> Column:
    """File entries with their fields reordered into key order, array order kept."""
    return F.transform(files, lambda e: F.struct(*[e[k].alias(k) for k in ENTRY_KEYS]))


def canonical_struct(cols: dict[str, Column]) -> Column:
    """Manifest struct in key order; ``cols`` maps each manifest key to a column."""
    return F.struct(*[
        (sorted_entries(cols[k]) if k == "files" else cols[k]).alias(k)
        for k in MANIFEST_KEYS
    ])


def canonical_json(manifest: Column) -> Column:
    """Compact JSON of a struct already in key order, nulls kept."""
    return F.to_json(manifest, _JSON_OPTIONS)


def python_canonical(text: str) -> str:
    """Re-encode JSON text with ASCII escaping, sorted keys, compact separators."""
    return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"))


@F.pandas_udf(T.StringType())
def _escaped_sha256(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else
                     hashlib.sha256(python_canonical(t).encode("utf-8")).hexdigest())


def json_sha256(text: Column) -> Column:
    """SHA-256 of canonical JSON given ``to_json`` output of a key-ordered struct."""
    needs_escaping = F.regexp_like(text, F.lit(r"[^\x20-\x7e]|\\u"))
    return F.coalesce(
        _escaped_sha256(F.when(needs_escaping, text)),
        F.sha2(text, 256),
    )


def manifest_hash(manifest: Column) -> Column:
    """Manifest version id of a key-ordered manifest struct."""
    return json_sha256(canonical_json(manifest))


def iso_utc(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``; the fraction only when not zero.

    Requires the session time zone to be UTC.
    """
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
                    F.coalesce(fraction, F.lit("")), F.lit("+00:00"))
