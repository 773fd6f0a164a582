"""Listing and checksumming of mounted shares, run on the executors.

Spark's ``binaryFile`` source skips empty files and names starting with
``_`` or ``.``, truncates mtimes to milliseconds and lists no directories;
marker files are often exactly such files. The listing is therefore done
here, in distributed stages: each root's children are named first, then
folders are walked in rounds spread over tasks, each task listing a bounded
number of entries and handing the directories it did not reach to the next
round, so neither a root nor one very large folder is listed by one task. Failures become rows with ``error`` set, never task failures.

Executors must see the shares at the same paths as the driver names them.
"""

from __future__ import annotations

import hashlib
import os
import stat
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folderflow.schemas import FS_ENTRIES
from folderflow.session import materialize

_CHILD = T.StructType([
    T.StructField("root", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("error", T.StringType()),
])

_ENTRY_COLUMNS = [f.name for f in FS_ENTRIES.fields]

# Entries one task lists before handing the rest of its folder to the next round.
WALK_BUDGET = 50_000


def os_error_text(exc: OSError) -> str:
    """``Kind: [Errno n] message``, without the path, as listings record errors."""
    if exc.errno is None:
        return f"{type(exc).__name__}: {exc}"
    return f"{type(exc).__name__}: [Errno {exc.errno}] {exc.strerror}"


def _stat_row(path: str, enter_links: bool = False) -> tuple[bool | None, int | None, int | None, str | None]:
    """Kind, size and time of an entry; a linked file counts as the file, a linked folder as a folder only with ``enter_links``."""
    try:
        st = os.stat(path)
        if stat.S_ISDIR(st.st_mode) and not enter_links:
            st = os.lstat(path)
    except OSError as exc:
        return None, None, None, os_error_text(exc)
    return stat.S_ISDIR(st.st_mode), st.st_size, st.st_mtime_ns // 1000, None


def _list_children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Names of each root's children; the children are examined by later tasks."""
    for pdf in batches:
        rows = []
        for root in pdf["root"]:
            base = root.rstrip("/") or "/"
            try:
                names = sorted(os.listdir(base))
            except OSError as exc:
                rows.append((root, None, os_error_text(exc)))
                continue
            rows.extend((root, name, None) for name in names)
        yield pd.DataFrame(rows, columns=_CHILD.fieldNames())


_WALK = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("root", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("session_path", T.StringType()),
    T.StructField("relative_path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("size", T.LongType()),
    T.StructField("mtime_us", T.LongType()),
    T.StructField("error", T.StringType()),
])


def _walker(budget: int):
    """Walk folders up to ``budget`` entries per input row; hand on what is left.

    An input row is a folder to start (``relative_path`` null: stat the
    folder itself first) or a directory below it still to be listed. Output
    rows are ``entry`` rows and ``pending`` directories for the next round.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows: list[tuple] = []
            for rec in pdf.itertuples(index=False):
                session_path = rec.session_path
                if rec.relative_path is None:
                    is_dir, size, mtime, error = _stat_row(session_path, enter_links=True)
                    rows.append(("entry", rec.root, rec.folder, session_path, "", rec.folder,
                                 is_dir, size, mtime, error))
                    if not is_dir:
                        continue
                    stack = [""]
                else:
                    stack = [rec.relative_path]
                emitted = 0
                while stack:
                    if emitted >= budget:
                        rows.extend(("pending", rec.root, rec.folder, session_path, rel, None,
                                     True, None, None, None) for rel in stack)
                        break
                    rel_dir = stack.pop()
                    full_dir = os.path.join(session_path, rel_dir) if rel_dir else session_path
                    try:
                        names = sorted(os.listdir(full_dir))
                    except OSError as exc:
                        rows.append(("entry", rec.root, rec.folder, session_path, rel_dir,
                                     os.path.basename(rel_dir), True, None, None,
                                     os_error_text(exc)))
                        continue
                    for name in names:
                        rel = f"{rel_dir}/{name}" if rel_dir else name
                        is_dir, size, mtime, error = _stat_row(os.path.join(full_dir, name))
                        rows.append(("entry", rec.root, rec.folder, session_path, rel, name,
                                     is_dir, size, mtime, error))
                        emitted += 1
                        if is_dir:
                            stack.append(rel)
                if len(rows) >= 10_000:
                    yield pd.DataFrame(rows, columns=_WALK.fieldNames())
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=_WALK.fieldNames())
    return run


def list_entries(roots: DataFrame, partitions: int | None = None,
                 budget: int = WALK_BUDGET) -> DataFrame:
    """Recursive listing of every root in the ``root`` column of ``roots``.

    One row per child of a root (``relative_path = ''``) and per file or
    directory below it, with POSIX relative path, base name, size (as ``stat``
    reports it, also for directories), mtime in microseconds and an error
    text for entries that could not be read. Empty files, hidden and ``_``
    names are kept. A root that cannot be listed gives one row with only
    ``root`` and ``error``. Repeated roots are listed once.

    The walk runs in rounds: a task lists at most ``budget`` entries of a
    folder and hands the directories it did not reach to the next round,
    where they are spread over tasks again, so a folder holding a large share
    of all files is listed by many tasks. Each round is checkpointed; the
    driver only checks whether another round is needed.
    """
    spark = roots.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    children = materialize(roots.select("root").distinct().repartition(n, "root")
                           .mapInPandas(_list_children, _CHILD))
    unreadable = (children.filter(F.col("folder").isNull())
                  .select("root", *[F.lit(None).cast(f.dataType).alias(f.name)
                                    for f in FS_ENTRIES.fields if f.name not in ("root", "error")],
                          "error"))
    base = F.regexp_replace(F.col("root"), "/+$", "")
    folders = children.filter(F.col("folder").isNotNull()).select(
        "root", "folder", F.concat(base, F.lit("/"), F.col("folder")).alias("session_path"))
    return walk_folders(folders, n, budget).unionByName(unreadable.select(*_ENTRY_COLUMNS))


def walk_folders(folders: DataFrame, partitions: int | None = None, budget: int = WALK_BUDGET) -> DataFrame:
    """Recursive listing of given folders (root, folder, session_path), as in :func:`list_entries`."""
    n = partitions or folders.sparkSession.sparkContext.defaultParallelism
    todo = folders.select("root", "folder", "session_path", F.lit(None).cast("string").alias("relative_path"))
    found = []
    while True:
        walked = materialize(todo.repartition(n, "session_path", "relative_path")
                             .mapInPandas(_walker(budget), _WALK))
        found.append(walked.filter(F.col("kind") == "entry"))
        todo = (walked.filter(F.col("kind") == "pending")
                .select("root", "folder", "session_path", "relative_path"))
        if todo.isEmpty():
            break
    listed = found[0]
    for more in found[1:]:
        listed = listed.unionByName(more)
    return listed.select(*[F.timestamp_micros("mtime_us").alias("mtime") if c == "mtime"
                           else F.col(c) for c in _ENTRY_COLUMNS])


_SUMS = T.StructType([
    T.StructField("session_path", T.StringType()),
    T.StructField("relative_path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("error", T.StringType()),
])

CHUNK_BYTES = 1 << 20


def file_sha256(path: str) -> tuple[int, str]:
    """(bytes read, lowercase hex SHA-256) of one file, read in 1 MiB chunks."""
    h = hashlib.sha256()
    n = 0
    with open(path, "rb") as f:
        while chunk := f.read(CHUNK_BYTES):
            h.update(chunk)
            n += len(chunk)
    return n, h.hexdigest()


def _checksum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for rec in pdf.itertuples(index=False):
            try:
                size, digest = file_sha256(os.path.join(rec.session_path, rec.relative_path))
                rows.append((rec.session_path, rec.relative_path, size, digest, None))
            except OSError as exc:
                rows.append((rec.session_path, rec.relative_path, None, None,
                             os_error_text(exc)))
        yield pd.DataFrame(rows, columns=_SUMS.fieldNames())


def checksum_paths(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Size and SHA-256 of listed files read from the share.

    Files are spread over tasks by path, so a large folder is hashed by many
    tasks at once; each file is streamed in 1 MiB chunks.
    """
    n = partitions or files.sparkSession.sparkContext.defaultParallelism
    return (files.select("session_path", "relative_path")
            .repartition(n, "session_path", "relative_path")
            .mapInPandas(_checksum, _SUMS))


_BLOBS = T.StructType([
    T.StructField("session_path", T.StringType()),
    T.StructField("relative_path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for rec in pdf.itertuples(index=False):
            try:
                with open(os.path.join(rec.session_path, rec.relative_path), "rb") as f:
                    rows.append((rec.session_path, rec.relative_path, f.read()))
            except OSError:
                continue
        yield pd.DataFrame(rows, columns=_BLOBS.fieldNames())


def read_blobs(files: DataFrame) -> DataFrame:
    """Whole bytes of the listed files (session_path, relative_path), as a blob table.

    Meant for small files such as metadata; unreadable files are left out,
    so the session falls back to its folder name.
    """
    return files.select("session_path", "relative_path").distinct().mapInPandas(_read_files, _BLOBS)
