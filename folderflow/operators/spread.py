"""Joins and groupings of rows that grow with the shares, also when one key holds many of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 16
SLICE = "_slice"


def shuffled(rows: DataFrame) -> DataFrame:
    """``rows`` as one side of a join, where they are never collected for a broadcast.

    Spark judges a written table by its compressed size. Paths and hashes of many
    folders shrink to a few megabytes there, but fill the driver's memory once collected.
    """
    return rows.hint("merge")


def place(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` placed by ``columns`` over all of the session's shuffle partitions.

    Paths compress so well that partitions merged by their compressed size would
    need gigabytes to sort.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def deal(rows: DataFrame, on: list[str], by: list[str]) -> DataFrame:
    """``rows`` placed by ``on`` and by a slice (column ``_slice``) of the columns ``by``.

    Groupings by ``on``, ``_slice`` and ``by``, and a :func:`join_spread` on ``on``,
    then find their rows in place, so these are shuffled only once.
    """
    return place(rows.withColumn(SLICE, F.pmod(F.xxhash64(*by), F.lit(SLICES))), *on, SLICE)


def join_spread(rows: DataFrame, few: DataFrame, on: list[str], by: list[str],
                how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``few``, which has a handful of rows for each key.

    The rows of one key are dealt over ``SLICES`` tasks by a hash of the columns
    ``by``, and ``few`` is repeated for each of them, so a key that holds a third
    of all rows never meets in one task. ``how`` may be inner, left or left_semi.

    Size estimates don't see the repeated rows either, so these are shuffled too.
    """
    dealt = rows if SLICE in rows.columns else deal(rows, on, by)
    slices = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLICES - 1).cast("long")))
    return dealt.join(shuffled(few.withColumn(SLICE, slices)), [*on, SLICE], how).drop(SLICE)
