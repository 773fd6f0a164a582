"""Document fingerprints by SimHash, and a search for all fingerprints within a distance.

The terms of a text are its words and its runs of two and three words. Each term's
hash votes on every bit of the fingerprint, up or down, with a weight that grows
with the length of the run and slowly with its count. Texts that share most of
their terms therefore agree in most bits; unrelated ones agree in half of them.

:func:`similar_fingerprints` cuts fingerprints into two blocks more than bits
may differ. Two fingerprints within the distance then agree in at least two blocks,
so one of the tables permuted to start with a pair of blocks brings them together.
No pair is missed.

Defined results: words differ unless equal after lower-casing A-Z; null, empty and
blank texts have the fingerprint of no terms, all zero bits; equal texts have equal
fingerprints; repeated rows are kept one by one; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folderflow.llm.components import connected_components
from folderflow.llm.storage import map_batches, materialize
from folderflow.llm.words import mix, shingle_hashes, text_bytes, text_slices, word_hashes, word_spans

BITS = 128
TERM_WEIGHTS = {1: 0.3, 2: 1.0, 3: 1.0}
VOTES_AT_ONCE = 1 << 16
_LANES = np.arange(1, BITS // 64 + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)


def _votes(terms: np.ndarray, weight: float) -> np.ndarray:
    """The weighted sum of signed bits over the terms of one text."""
    found, counts = np.unique(terms, return_counts=True)
    weights = (weight * (1 + np.log(counts))).astype(np.float32)
    total = np.zeros(BITS, np.float32)
    for at in range(0, len(found), VOTES_AT_ONCE):
        bits = np.unpackbits(mix(found[at:at + VOTES_AT_ONCE, None] ^ _LANES).view(np.uint8), axis=1)
        part = weights[at:at + VOTES_AT_ONCE]
        total += 2 * (part @ bits) - part.sum()
    return total


def fingerprint_texts(texts: pa.Array) -> list[bytes]:
    """The fingerprint of each text, ``BITS / 8`` bytes."""
    data, offsets = text_bytes(texts)
    starts, ends, first_word = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, lower=True)
    votes = np.zeros((len(texts), BITS), np.float32)
    for size, weight in TERM_WEIGHTS.items():
        terms, first = shingle_hashes(words, first_word, size)
        for row in range(len(texts)):
            if first[row] < first[row + 1]:
                votes[row] += _votes(terms[first[row]:first[row + 1]], weight)
    return [row.tobytes() for row in np.packbits(votes > 0, axis=1)]


def likeness(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Estimated cosine of the term weights of two texts, from 0 (unrelated) to 1 (equal)."""
    if not a:
        return np.zeros(0)
    x, y = (np.frombuffer(b"".join(f), np.uint8).reshape(len(f), -1) for f in (a, b))
    differing = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
    return np.where(differing == 0, 1.0, np.clip(np.cos(np.pi * differing / BITS), 0, 1))


def add_fingerprints(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """Replace the text column with ``fingerprint`` (lowercase hexadecimal)."""
    kept = [c for c in documents.columns if c not in (text, "fingerprint")]
    ddl = ", ".join([f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept] + ["fingerprint string"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.rename_columns([*(f"c{i}" for i in range(len(kept))), "text"])
            for part in text_slices(named):
                prints = [p.hex() for p in fingerprint_texts(part.column("text"))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(prints, pa.string())],
                                                 names=[*kept, "fingerprint"])

    return map_batches(documents.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`")), sign, ddl)


def _linked(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links that connect all close fingerprints of each key, from rows sorted by key.

    A fingerprint is compared with all earlier ones of its key, but linked with
    only one of each group that it joins, so links never outnumber rows.
    """
    key, held, group = None, np.zeros((0, BITS // 64), np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        prints = np.frombuffer(b"".join(batch.column("print").to_pylist()), np.uint64).reshape(-1, BITS // 64)
        cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        links = []
        for start, end in zip(cuts, [*cuts[1:], len(keys)]):
            before = len(held) if keys[start] == key else 0
            key = keys[start]
            held = np.concatenate((held[:before], prints[start:end]))
            group = np.concatenate((group[:before], np.arange(before, len(held))))
            for row in range(max(before, 1), len(held)):
                near = np.bitwise_count(held[:row] ^ held[row]).sum(axis=1, dtype=np.int64) <= distance
                joined = np.unique(group[:row][near])
                if len(joined):
                    links += [(held[row].tobytes(), held[g].tobytes()) for g in joined]
                    group[:row][np.isin(group[:row], joined)] = joined[0]
                    group[row] = joined[0]
        yield pa.RecordBatch.from_pydict({"a": pa.array([a.hex() for a, _ in links], pa.string()),
                                          "b": pa.array([b.hex() for _, b in links], pa.string())})


def similar_fingerprints(prints: DataFrame, *, distance: int = 6, fingerprint: str = "fingerprint") -> DataFrame:
    """Groups of fingerprints linked by at most ``distance`` differing bits.

    Returns ``fingerprint, group`` for each distinct fingerprint; ``group`` is the
    smallest one reachable through links. Copies count once, so a large group of
    equal texts costs nothing.
    """
    edges = [round(i * BITS / (distance + 2)) for i in range(distance + 3)]
    tables = list(combinations(range(distance + 2), 2))
    distinct = materialize(prints.select(F.lower(F.col(f"`{fingerprint}`")).alias("print")).where(
        "print is not null").distinct())

    def permuted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = [bytes.fromhex(p) for p in batch.column(0).to_pylist()]
            bits = np.unpackbits(np.frombuffer(b"".join(raw), np.uint8).reshape(-1, BITS // 8), axis=1)
            blocks = [mix(np.packbits(np.pad(bits[:, a:b], ((0, 0), (0, 64 - b + a))), axis=1).view(np.uint64)[:, 0]
                          + np.uint64(i + 1)) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            for a, b in tables:
                yield pa.RecordBatch.from_arrays([pa.array(mix(blocks[a] + mix(blocks[b])).view(np.int64)), pa.array(
                    raw, pa.binary())], names=["key", "print"])

    sorted_tables = map_batches(distinct, permuted, "key long, print binary").repartition(
        "key").sortWithinPartitions("key")
    groups = connected_components(map_batches(
        sorted_tables, lambda batches: _linked(batches, distance), "a string, b string"))
    return distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        F.col("print").alias("fingerprint"), F.coalesce("component", "print").alias("group"))


def _half_replaced(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_COLUMNS = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _compared(texts: list[str], following: list[str]) -> list[pa.Array]:
    """The columns of ``_COLUMNS`` for texts and those that follow them."""
    edited = [_half_replaced(a, b) for a, b in zip(texts, following)]
    own = fingerprint_texts(pa.array([*texts, *following[-1:]], pa.large_string()))
    changed = fingerprint_texts(pa.array(edited, pa.large_string()))
    return [pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array([p.hex() for p in own[:-1]], pa.string()), pa.array([p.hex() for p in changed], pa.string()),
            pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:]))]


def compare_with_edits(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How a fingerprint follows an edit: each text against a half-replaced copy of itself.

    The copy has the second half of a text replaced by the start of the next text
    in order of the key (the first text follows the last). Also compares each text
    with the next one. Texts move once, into ranges of the key. Only the texts at
    the edges of ranges are written, to be matched across ranges afterwards.
    """
    ordered = documents.select(F.col(f"`{key}`").alias("key"), F.coalesce(
        F.col(f"`{text}`").cast("string"), F.lit("")).alias("text")).repartitionByRange("key").sortWithinPartitions(
        "key", F.xxhash64("text"))
    kind = ordered.schema["key"].dataType.simpleString()
    names = ["key", *(c.split(" ")[0] for c in _COLUMNS.split(", ")), "part", "head", "tail"]

    def edges(keys: pa.Array, part: int, head: str | None, tail: str | None) -> pa.RecordBatch:
        """A row for the last text of a range, or (without a tail) for the first."""
        nothing = [pa.nulls(1, t) for t in (pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)]
        return pa.RecordBatch.from_arrays([keys, *nothing, pa.array([part], pa.int32()), pa.array(
            [head], pa.string()), pa.array([tail], pa.string())], names=names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, last_key = TaskContext.get().partitionId(), None, None
        for batch in batches:
            for rows in text_slices(batch, slice_bytes=1 << 20):
                texts = rows.column("text").to_pylist()
                keys = rows.column("key")
                if last is None:
                    yield edges(keys.slice(0, 1), part, texts[0], None)
                else:
                    texts = [last, *texts]
                    keys = pa.concat_arrays([last_key, keys])
                n = len(texts) - 1
                if n:
                    yield pa.RecordBatch.from_arrays(
                        [keys.slice(0, n), *_compared(texts[:-1], texts[1:]), *[pa.nulls(n, t) for t in (
                            pa.int32(), pa.string(), pa.string())]], names=names)
                last, last_key = texts[-1], keys.slice(n, 1)
        if last is not None:
            yield edges(last_key, part, None, last)

    found = materialize(map_batches(
        ordered, compare, f"key {kind}, {_COLUMNS}, part int, head string, tail string"))
    # One row per range: its last text beside the first text of the next range.
    ends = found.where("tail is not null").select("part", "key", "tail")
    heads = found.where("head is not null").select("part", "head")
    order = Window.orderBy("part")
    following = heads.select("part", F.lead("part").over(order).alias("next"), F.min("part").over(
        Window.partitionBy()).alias("first")).select("part", F.coalesce("next", "first").alias("next"))
    borders = ends.join(following, "part").join(
        heads.select(F.col("part").alias("next"), "head"), "next").select("key", "tail", "head")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                yield pa.RecordBatch.from_arrays(
                    [one.column("key"), *_compared(one.column("tail").to_pylist(), one.column("head").to_pylist())],
                    names=names[:7])

    done = found.where("head is null and tail is null").drop("part", "head", "tail")
    return done.unionByName(map_batches(borders, finish, f"key {kind}, {_COLUMNS}")).withColumnRenamed("key", key)
