"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become 64-bit codes: the signs of their coordinates after a rotation that is
learned so that coordinates lie far from zero. Codes are cut into eight substrings,
and each substring has an index of its own. If two codes differ in at most ``r``
bits, at least one substring differs in at most ``r / 8``. Probing every index for
the values within that distance therefore retrieves every code within the radius
``r``. The retrieved vectors are then ranked by their true distance.

The rotation and the radius are fitted on at most about ``sample_rows`` vectors,
the radius so that it covers ``coverage`` of the true neighbours of
``RADIUS_QUERIES`` of them, spread over the whole sample. All vectors are indexed. Every task indexes its own share of them; queries are sent to all shares
in batches of at most ``QUERY_BATCH_BYTES``, and only the nearest few of each share
come back. Queries that find too few vectors within the radius search once more
without one.

Defined results: vectors that are null or all zero, hold null or non-finite
components, or differ in length from most others take no part; a query is never its
own neighbour; rows with equal ids are one vector at its smallest distance; ties go
to the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folderflow.llm.storage import map_batches, materialize

BITS = 64
SUBSTRINGS = 8
SHARE_VALUES = 1 << 22
QUERY_BATCH_BYTES = 32 << 20
RADIUS_QUERIES = 500

_VALUES = np.arange(256, dtype=np.uint8)
_DISTANCE = np.bitwise_count(_VALUES[:, None] ^ _VALUES)


@dataclass(frozen=True)
class BinaryCode:
    """``vector @ projection > threshold`` gives the bits of a code."""

    projection: np.ndarray
    threshold: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of eight bytes for each vector."""
        return np.packbits(vectors @ self.projection > self.threshold, axis=1)


def _learned_rotation(values: np.ndarray, random: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """A rotation that brings the rows of ``values`` close to corners of a cube."""
    size = values.shape[1]
    rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(values.T @ np.sign(values @ rotation))
        rotation = left @ right
    return rotation


def fit_code(sample: np.ndarray, *, neighbours: int = 10, coverage: float = 0.98) -> BinaryCode:
    """Learn the projection, and the radius that holds ``coverage`` of true neighbours.

    The radius is measured on ``RADIUS_QUERIES`` vectors drawn from the whole sample.
    """
    random = np.random.default_rng(5)
    mean = sample.mean(axis=0)
    axes = np.linalg.svd(sample - mean, full_matrices=False)[2][:BITS].T
    values = (sample - mean) @ axes
    # Short vectors have fewer axes than a code has bits; they get several rotations.
    turns = [_learned_rotation(values, random) for _ in range(-(-BITS // axes.shape[1]))]
    projection = (axes @ np.concatenate(turns, axis=1))[:, :BITS]
    code = BinaryCode(projection, mean @ projection, BITS)
    if len(sample) <= neighbours + 1:
        return code
    drawn = random.permutation(len(sample))[:RADIUS_QUERIES]
    asked = sample[drawn]
    apart = (asked**2).sum(axis=1)[:, None] + (sample**2).sum(axis=1) - 2 * asked @ sample.T
    apart[np.arange(len(drawn)), drawn] = np.inf
    nearest = np.argpartition(apart, neighbours, axis=1)[:, :neighbours]
    codes = code.codes(sample)
    bits = np.bitwise_count(codes[drawn, None] ^ codes[nearest]).sum(axis=2)
    return BinaryCode(projection, code.threshold, int(np.quantile(bits, coverage, method="higher")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class _Share:
    """The indexes of one share of the vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, code: BinaryCode):
        self.ids, self.vectors, self.codes = ids, vectors, code.codes(vectors)
        self.repeated = len(np.unique(ids)) < len(ids)
        self.order = np.argsort(self.codes, axis=0, kind="stable")
        self.bounds = [np.concatenate(([0], np.cumsum(np.bincount(c, minlength=256)))) for c in self.codes.T]

    def retrieve(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        if radius >= BITS:
            return np.arange(len(self.ids))
        hit = np.zeros(len(self.ids), bool)
        for part, value in enumerate(code):
            order, bounds = self.order[:, part], self.bounds[part]
            for other in np.flatnonzero(_DISTANCE[value] <= radius // SUBSTRINGS):
                hit[order[bounds[other]:bounds[other + 1]]] = True
        rows = np.flatnonzero(hit)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, radius: int, k: int):
        """Ids and distances of the ``k`` nearest retrieved vectors; ties go to the smaller id."""
        rows = self.retrieve(code, radius)
        rows = rows[self.ids[rows] != query_id]
        distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
        if len(rows) > k and not self.repeated:
            near = distance <= np.partition(distance, k - 1)[k - 1]
            rows, distance = rows[near], distance[near]
        order = np.lexsort((self.ids[rows], distance))
        ids, distance = self.ids[rows][order], distance[order]
        if self.repeated:
            first = np.sort(np.unique(ids, return_index=True)[1])
            ids, distance = ids[first], distance[first]
        return ids[:k], distance[:k]


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, *, key: str = "vec_id", vector: str = "embedding",
                       k: int = 10, sample_rows: int = 10_000, coverage: float = 0.98) -> DataFrame:
    """``query_id, rank, <key>, score`` for the ``k`` nearest vectors of each query.

    ``is_query`` selects the queries among the rows; ``score`` is the Euclidean
    distance in double precision.
    """
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        "id is not null").where(_usable("vector"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = f"query_id long, rank int, `{key}` long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("vector") == lengths["n"])
    share = min(1.0, sample_rows / lengths["count"])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).orderBy("id").select(
        "vector").toArrow()
    code = fit_code(_matrix(sample.column(0).combine_chunks()) if len(sample) else np.eye(lengths["n"]),
                    neighbours=k, coverage=coverage)
    spark = vectors.sparkSession

    def search(queries: DataFrame, radius: int) -> DataFrame | None:
        """The nearest vectors of each share for all queries, one bounded batch after the other."""
        batches = -(-queries.count() * lengths["n"] * 8 // QUERY_BATCH_BYTES)
        found = None
        for batch in range(batches):
            asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch).toArrow()
            if not len(asked):
                continue
            ids, wanted = asked.column("id").to_numpy(), _matrix(asked.column("vector").combine_chunks())
            shared = spark.sparkContext.broadcast((ids, wanted, code.codes(wanted)))

            def look_up(parts: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                held = []

                def answer() -> Iterator[pa.RecordBatch]:
                    part = _Share(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]), code)
                    for query_id, query, bits in zip(*shared.value):
                        near, distance = part.nearest(query_id, query, bits, radius, k)
                        yield pa.RecordBatch.from_pydict({
                            "query_id": pa.array(np.full(len(near), query_id)), "id": pa.array(near),
                            "score": pa.array(distance)})

                for part in parts:
                    if part.num_rows:
                        held.append((part.column("id").to_numpy(), _matrix(part.column("vector"))))
                    if sum(v.size for _, v in held) >= SHARE_VALUES:
                        yield from answer()
                        held = []
                if held:
                    yield from answer()

            near = map_batches(rows.select("id", "vector"), look_up, "query_id long, id long, score double")
            found = near if found is None else found.unionByName(near)
        return found

    queries = rows.where("asks").select("id", "vector")
    found = search(queries, code.radius)
    if found is None:
        return spark.createDataFrame([], empty)

    def ranked(found: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
        return materialize(found.groupBy("query_id", "id").agg(F.min("score").alias("score")).withColumn(
            "rank", place).where(F.col("rank") <= k))

    best = ranked(found)
    full = best.groupBy("query_id").count().where(F.col("count") >= k)
    again = search(materialize(queries.join(full, queries["id"] == full["query_id"], "left_anti")), BITS)
    if again is not None:
        again = ranked(again)
        best = best.join(again.select("query_id").distinct(), "query_id", "left_anti").unionByName(again)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")
