"""Exact removal of long passages that occur more than once, with a run-length index.

Every byte covered by a string of 200 bytes that also starts anywhere else is
removed. Such strings are found in three steps:

1. Each 200-byte window is named by the smallest hash among its 64-byte substrings,
   its *anchor*. Equal windows have equal anchors, wherever they start. Successive
   windows with one anchor form a *segment*; only segments whose anchor occurs again,
   in them or in others, can hold a repeat. All others leave here.
2. Segments that occur twice as a whole consist of repeats. Copies, however many,
   are settled by counting.
3. What is left are segments that share an anchor but differ somewhere. Their texts
   are indexed together by a run-compressed Burrows-Wheeler transform. In it, the
   longest match of a position is stored only at the ends of runs; between these,
   it shrinks by one with each byte. Streaming along the text from sample to sample
   therefore gives the match length everywhere, and windows of 200 are marked.
   Anchors with more different segments than ``MAX_VARIANTS`` are settled by counting
   window hashes instead, so that no group has to fit into one task.

Windows are judged on the input, never on what is left of it; strings never cross
texts.

Defined results: null texts are empty; texts shorter than a window keep every byte;
two rows with equal text and key are copies of each other; a null key is a key like
any other; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folderflow.llm.storage import map_batches, materialize
from folderflow.llm.words import mix, text_bytes, text_slices

WINDOW = 200
ANCHOR = 64
MAX_RUN = 1024
MAX_VARIANTS = 4096
INDEX_BYTES = 1 << 20

_CODES = np.random.default_rng(77).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_REF = "k1 long, k2 long, start int, n int"


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes at each position, combined from those of half the length."""
    hashes, size, result, done = _CODES[data], 1, None, 0
    while True:
        if length & size:
            if result is None:
                result = hashes
            else:
                # The part that is done already stands before the next one.
                n = len(data) - done - size + 1
                result = mix(result[:n] * _ODD + hashes[done:done + n])
            done += size
        if 2 * size > length:
            return result
        hashes = (hashes[:-size] ^ (hashes[:-size] >> np.uint64(29))) * _ODD + hashes[size:]
        size *= 2


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of a run of texts: text, first byte, number of windows, anchor and its places.

    Places are counted up to two; only a segment with two can repeat itself.
    """
    windows = len(data) - WINDOW + 1
    nothing = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    if windows <= 0:
        return nothing
    least = hashes = mix(substring_hashes(data, ANCHOR))
    size, wanted = 1, WINDOW - ANCHOR + 1
    while 2 * size <= wanted:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:windows], least[wanted - size:wanted - size + windows])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    inside = np.flatnonzero(np.arange(windows) + WINDOW <= offsets[1:][text])
    if not len(inside):
        return nothing
    least, text = least[inside], text[inside]
    edges = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]))))
    length = np.diff(np.append(edges, len(inside)))
    pieces = -(-length // MAX_RUN)
    nth = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(edges, pieces) + nth * MAX_RUN
    count = np.minimum(np.repeat(length, pieces) - nth * MAX_RUN, MAX_RUN)
    text, start, anchor = text[first], inside[first], least[first]
    spans = count + wanted - 1
    before = np.cumsum(spans) - spans
    at = np.arange(int(spans.sum())) + np.repeat(start - before, spans)
    places = np.add.reduceat(hashes[at] == np.repeat(anchor, spans), before, dtype=np.int64)
    return text, start, count, anchor, np.minimum(places, 2)


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, where a window starts that also starts elsewhere in any of the texts."""
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 1
    ends = np.cumsum(lengths + 1) - 1
    data[ends] = 0
    size = len(data)
    end = np.repeat(ends, lengths + 1)
    left = end - np.arange(size)

    # Sort all suffixes by their first 6 bytes, then 12, 24 and so on. Each text has an end of its own.
    key, step = np.zeros(size, np.int64), 6
    padded = np.concatenate((data, np.zeros(step, np.int64)))
    for k in range(step):
        key = key * 257 + np.where(left >= k, padded[k:k + size], 0)
    ranks = []
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.zeros(size, np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        ranks.append((step, rank))
        if step > lengths.max(initial=0):
            break
        after = np.zeros(size, np.int64)
        after[:size - step] = np.where(left[:size - step] >= step, rank[step:], 0)
        key = rank * (size + 1) + after
        step *= 2

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of two suffixes each."""
        total = np.zeros(len(a), np.int64)
        limit = np.minimum(left[a], left[b])
        for step, rank in reversed(ranks):
            x, y = a + total, b + total
            fits = total + step <= limit
            same = fits & (rank[np.where(fits, x, 0)] == rank[np.where(fits, y, 0)])
            total += np.where(same, step, 0)
        for _ in range(ranks[0][0] - 1):
            more = total < limit
            total += more & (data[np.where(more, a + total, 0)] == data[np.where(more, b + total, 0)])
        return total

    before = np.where(order > 0, data[order - 1], 0)
    edge = np.concatenate(([True], (before[1:] != before[:-1]) | (before[1:] == 0)))
    longest = np.zeros(size, np.int64)
    # Each run has a sample at its first row, matched upwards, and one at its last, matched downwards.
    for rows, towards in ((np.flatnonzero(edge), -1), (np.flatnonzero(np.append(edge[1:], True)), 1)):
        other = rows + towards
        matched = np.zeros(len(rows), np.int64)
        known = (other >= 0) & (other < size)
        matched[known] = common(order[rows[known]], order[other[known]])
        sample = np.full(size, -1)
        sample[order[rows]] = matched
        last = np.maximum.accumulate(np.where(sample >= 0, np.arange(size), 0))
        longest = np.maximum(longest, sample[last] - (np.arange(size) - last))
    marked = longest >= WINDOW
    return [np.flatnonzero(marked[e - n:e]) for e, n in zip(ends, lengths)]


def _spans(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and number of windows of each run of successive window starts."""
    first = np.flatnonzero(np.concatenate(([True], starts[1:] != starts[:-1] + 1))) if len(starts) else starts
    return starts[first], np.diff(np.append(first, len(starts)))


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            data, offsets = text_bytes(part.column("text"))
            text, start, count, anchor, places = segments(data, offsets)
            view = memoryview(np.ascontiguousarray(data))
            content = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(
                start.tolist(), (start + count + WINDOW - 1).tolist())]
            rows = pa.array(text)
            yield pa.RecordBatch.from_pydict({
                "k1": part.column("k1").take(rows), "k2": part.column("k2").take(rows),
                "start": pa.array((start - offsets[text]).astype(np.int32)), "n": pa.array(count.astype(np.int32)),
                "places": pa.array(places.astype(np.int32)), "anchor": pa.array(anchor.view(np.int64)),
                "content": pa.array(np.array(content, np.uint64).view(np.int64))})


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for batch in batches:
        for row in range(batch.num_rows):
            text = memoryview(batch.column("text")[row].cast(pa.large_binary()).as_buffer())
            wanted = batch.column("wanted")[row].values.flatten()
            start, n = (wanted[i].to_numpy() for i in (0, 1))
            yield pa.RecordBatch.from_pydict({
                "anchor": wanted[2], "single": wanted[3], "many": wanted[4],
                "k1": pa.array([batch.column("k1")[row].as_py()] * len(n), pa.int64()),
                "k2": pa.array([batch.column("k2")[row].as_py()] * len(n), pa.int64()), "start": wanted[0],
                "bytes": pa.array([bytes(text[a:a + b + WINDOW - 1]) for a, b in zip(
                    start.tolist(), n.tolist())], pa.binary())})


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of segments sorted by anchor, indexed about ``INDEX_BYTES`` at a time."""
    held, size, last = [], 0, None

    def answer() -> pa.RecordBatch:
        rows = []
        for (k1, k2, start, single, _), found in zip(held, repeated_windows([h[4] for h in held])):
            if single:
                rows += [(k1, k2, start + a, n) for a, n in zip(*map(np.ndarray.tolist, _spans(found)))]
        k1, k2, start, n = zip(*rows) if rows else ((),) * 4
        return pa.RecordBatch.from_pydict({"k1": pa.array(k1, pa.int64()), "k2": pa.array(k2, pa.int64()),
                                           "start": pa.array(start, pa.int32()), "n": pa.array(n, pa.int32())})

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("k1", "k2", "start", "single", "bytes")]
        for anchor, row in zip(batch.column("anchor").to_pylist(), zip(*columns)):
            if anchor != last and size >= INDEX_BYTES:
                yield answer()
                held, size = [], 0
            last = anchor
            held.append(row)
            size += len(row[4])
    if held:
        yield answer()


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            data = np.frombuffer(batch.column("bytes")[row].as_buffer(), np.uint8)
            hashes = mix(substring_hashes(data, WINDOW))
            n = len(hashes)
            yield pa.RecordBatch.from_pydict({
                "window": pa.array(hashes.view(np.int64)), "k1": pa.array([batch.column("k1")[row].as_py()] * n, pa.int64()),
                "k2": pa.array([batch.column("k2")[row].as_py()] * n, pa.int64()),
                "start": pa.array((np.arange(n) + batch.column("start")[row].as_py()).astype(np.int32))})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``k1, k2, start, n``: runs of ``n`` repeated windows of each text, which ``k1, k2, text`` names."""
    found = materialize(map_batches(texts, _segment_rows, _REF + ", places int, anchor long, content long"))
    again = found.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1").select("anchor")
    shared = materialize(found.join(again, "anchor", "left_semi"))
    contents = materialize(shared.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.max("places").alias("places"), F.min(F.struct("k1", "k2", "start", "n")).alias("holder")))
    copied = shared.join(contents.where("copies > 1"), ["anchor", "content"], "left_semi").select(
        "k1", "k2", "start", "n")

    variants = contents.groupBy("anchor").agg(F.count("*").alias("variants"), F.min("copies").alias("least"),
                                              F.max("places").alias("places")).where(
        "least = 1 and (variants > 1 or places > 1)").drop("places")
    wanted = contents.join(variants, "anchor").select("holder.k1", "holder.k2", F.struct(
        "holder.start", "holder.n", "anchor", (F.col("copies") == 1).alias("single"),
        (F.col("variants") > MAX_VARIANTS).alias("many")).alias("segment")).groupBy("k1", "k2").agg(
        F.collect_list("segment").alias("wanted"))
    cut = materialize(map_batches(
        texts.join(wanted, ["k1", "k2"]).dropDuplicates(["k1", "k2"]), _cut_texts,
        "anchor long, single boolean, many boolean, k1 long, k2 long, start int, bytes binary"))
    indexed = map_batches(cut.where("not many").repartition("anchor").sortWithinPartitions("anchor"),
                          _index_segments, _REF)
    windows = map_batches(cut.where("many"), _window_rows, "window long, k1 long, k2 long, start int")
    counted = windows.join(windows.groupBy("window").count().where("count > 1"), "window", "left_semi").select(
        "k1", "k2", "start", F.lit(1).alias("n"))
    return copied.unionByName(indexed).unionByName(counted)


def _remove(keep_text: bool, names: list[str]):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(text.cast(pa.large_binary()).as_buffer(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    start, n = (x.to_numpy().astype(np.int64) for x in spans.values.flatten())
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n + WINDOW - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = data[~gone].tobytes()
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                rows.append((len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) if rows else [()] * 5
            result = [batch.column("key"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())]
            yield pa.RecordBatch.from_arrays(
                [*result, pa.array(columns[4], pa.binary())] if keep_text else result, names=names)
    return remove


def remove_repeats(documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                   keep_text: bool = True) -> DataFrame:
    """Every document without its repeated passages.

    Returns the key, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and, unless ``keep_text`` is false, ``kept``: the remaining bytes,
    which may start or end inside a character.
    """
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    named = documents.select(
        F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{key}`"), value).alias("k1"),
        F.xxhash64(F.lit(1), value, F.col(f"`{key}`")).alias("k2"), value.alias("text"))
    spans = repeated_spans(named.where(F.octet_length("text") >= WINDOW).select("k1", "k2", "text")).groupBy(
        "k1", "k2").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    kind = named.schema["key"].dataType.simpleString()
    names = [key, "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * keep_text]
    return map_batches(
        named.join(spans, ["k1", "k2"], "left").select("key", "text", "spans"), _remove(keep_text, names),
        f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text)
