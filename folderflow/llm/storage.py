"""How the corpus operators run Arrow functions and keep intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from folderflow.session import discard, materialize, ship_package

__all__ = ["discard", "map_batches", "materialize", "numbered"]

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MOST_BATCH_BYTES = 8 << 20


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable on every Python worker.

    Texts are long, so the session's Arrow batches are bounded in bytes, not only in
    rows: a batch is held by Spark and by the worker, often with a copy of each.
    Workers stay alive between tasks and give back what a finished task has freed.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set(BATCH_BYTES, str(MOST_BATCH_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with its columns named ``c0``, ``c1`` and so on.

    Operators work on such tables and give the names back with ``toDF`` at the
    end, so that no column of a corpus can clash with one of their own.
    """
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])
