"""Declared schemas of every table the jobs read or write.

Schemas are fixed and never inferred; readers pass them explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, TS = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WATCH_ROOTS = _struct(("root", S), ("profile", S))

INGEST_PROFILES = _struct(
    ("profile", S),
    ("required_markers", T.ArrayType(S)),
    ("ignore_patterns", T.ArrayType(S)),
    ("metadata_files", T.ArrayType(S)),
)

FS_ENTRIES = _struct(
    ("root", S), ("folder", S), ("session_path", S), ("relative_path", S),
    ("name", S), ("is_dir", B), ("size", L), ("mtime", TS), ("error", S),
)

FILE_BLOBS = _struct(("session_path", S), ("relative_path", S), ("content", T.BinaryType()))

FOLDER_SNAPSHOTS = _struct(
    ("session_path", S), ("file_count", L), ("total_size", L),
    ("max_mtime", TS), ("snapshot_at", TS), ("markers_ok", B),
)

SESSION_LEDGER = _struct(
    ("session_id", S), ("session_path", S), ("profile", S), ("manifest_hash", S),
    ("status", S), ("file_count", L), ("total_bytes", L), ("retry_count", L),
    ("last_error", S), ("created_at", TS), ("updated_at", TS), ("uploaded_at", TS),
)

LEDGER_CHANGES = _struct(
    ("session_id", S), ("seq", L), ("changed_at", TS), ("op", S),
    ("session_path", S), ("profile", S), ("manifest_hash", S), ("status", S),
    ("file_count", L), ("total_bytes", L), ("error", S),
)

TRANSFER_OUTCOMES = _struct(
    ("session_id", S), ("relative_path", S), ("size", L), ("ok", B), ("error", S),
)

UPLOADED_FILES = _struct(
    ("session_id", S), ("manifest_hash", S), ("relative_path", S),
    ("sha256", S), ("size", L), ("upload_status", S),
)

STORE_OBJECTS = _struct(("key", S), ("size", L), ("last_modified", TS))

FILE_ENTRY = _struct(
    ("relative_path", S), ("size", L), ("sha256", S), ("modified_time", S),
)

MANIFEST_CACHE = _struct(
    ("session_id", S), ("machine_id", S), ("lab_id", S), ("session_path", S),
    ("files", T.ArrayType(FILE_ENTRY)), ("file_count", L), ("total_bytes", L),
    ("schema_version", S),
)

FILE_CHECKSUMS = _struct(("path", S), ("sha256", S))

SHARE_FILES = _struct(("path", S), ("content", T.BinaryType()), ("mtime", TS), ("cycle", L))

TABLES: dict[str, T.StructType] = {
    "watch_roots": WATCH_ROOTS,
    "ingest_profiles": INGEST_PROFILES,
    "fs_entries": FS_ENTRIES,
    "file_blobs": FILE_BLOBS,
    "folder_snapshots": FOLDER_SNAPSHOTS,
    "session_ledger": SESSION_LEDGER,
    "ledger_changes": LEDGER_CHANGES,
    "transfer_outcomes": TRANSFER_OUTCOMES,
    "uploaded_files": UPLOADED_FILES,
    "store_objects": STORE_OBJECTS,
    "manifest_cache": MANIFEST_CACHE,
    "file_checksums": FILE_CHECKSUMS,
    "share_files": SHARE_FILES,
}

# Version written into every manifest.
MANIFEST_SCHEMA_VERSION = "1.0"

# Ledger statuses written by the ingestion cycle.
STATUS_DISCOVERED = "discovered"
STATUS_WAITING = "waiting_for_stable"
STATUS_READY_TO_REGISTER = "ready_to_register"
STATUS_READY = "ready_to_upload"
STATUS_UPLOADING = "uploading"
STATUS_UPLOADED = "uploaded"
STATUS_FAILED = "failed"

# Completion reasons.
NOT_STABLE = "not_stable"
MISSING_MARKERS = "missing_markers"
MARKERS_PRESENT = "markers_present"

# Reserved object names inside a published session.
MANIFEST_OBJECT = "manifest.json"
COMPLETE_MARKER = "_COMPLETE"

# Folder name of the archive inside every watched root.
ARCHIVE_FOLDER = "processed"
