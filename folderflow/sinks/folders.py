"""Archiving published folders into the root's ``processed`` folder.

Moves run on the executors, which see the share mounted at the same paths.
A move never overwrites: when the target already exists both folders stay
where they are and the outcome is ``failed``, to be looked at by an
operator; a vanished source is ``source_not_found``. The ledger is not
touched here; a failed move is simply planned again next cycle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from folderflow.session import materialize

_OUT = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("src", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("error", T.StringType()),
])


def move_folder(src: str, dest: str) -> tuple[str, str | None]:
    """Move one folder; returns (outcome, error)."""
    if not os.path.isdir(src):
        return "source_not_found", None
    if os.path.lexists(dest):
        return "failed", "target exists"
    try:
        os.makedirs(os.path.dirname(dest), exist_ok=True)
        os.rename(src, dest)
    except OSError as exc:
        return "failed", f"{type(exc).__name__}: {exc.strerror or exc}"
    return "moved", None


def _mover(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [(r.session_id, r.src, r.dest, *move_folder(r.src, r.dest))
                for r in pdf.itertuples(index=False)]
        yield pd.DataFrame(rows, columns=_OUT.fieldNames())


def move_folders(plan: DataFrame) -> DataFrame:
    """Perform the moves of an archive plan (session_id, src, dest), once.

    The outcomes are checkpointed so that later actions do not move again.
    """
    return materialize(plan.select("session_id", "src", "dest").mapInPandas(_mover, _OUT))
