"""Periodic runs: stretches of text that repeat the same few words over and over.

A run is a stretch of at least six words in which every word equals the one
``period`` words before it, four periods long or longer, and which no neighbouring
word continues. The period is the smallest one that fits.

Words are followed along diagonals: a word whose earlier occurrence lies ``lag``
words back lengthens the match of that lag, and a match that ends is a run if it
was long enough. Most lags never grow into a run, so occurrences are told apart by
the words before them. A run of period ``q`` holds ``3 q`` matching words in a row,
so for lags from ``b`` to ``2 b - 1`` two places count as the same only if their last
``3 b`` words agree. Then just the latest earlier occurrence can matter: an earlier
one that near would mean that the stretch also has a smaller period. Each word thus
lengthens at most one match for each doubling of the lag, also where a text repeats
one word a million times, and only words with a repeated context reach the next
doubling.

Defined results: null texts and texts without words have no runs and collapse to an
empty text; repeated rows are treated alike; an empty table gives an empty result;
input columns named like a result column are replaced by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folderflow.llm.storage import map_batches
from folderflow.llm.words import mix, text_bytes, text_slices, word_hashes, word_spans

LEAST_WORDS = 6
LEAST_PERIODS = 4

_ORDER = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _joined(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The hash of two neighbouring stretches of words, from their hashes."""
    return mix(before * _ORDER + after)


def periodic_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs as rows of text, start, length and period, sorted in this order.

    ``words`` holds a hash of every word; text ``t`` has those from ``first[t]`` to
    ``first[t + 1]``.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(words)) - first[text]
    # Equal words of different texts get different hashes.
    context = mix(words ^ mix(text.astype(np.uint64)))
    context[2:] = _joined(_joined(context[:-2], context[1:-1]), context[2:])
    width, nearest, at, found = 3, 1, np.flatnonzero(place >= 2), []
    while len(at):
        order = np.argsort(context[at], kind="stable")
        later = np.flatnonzero(context[at[order[1:]]] == context[at[order[:-1]]]) + 1
        lag = np.zeros(len(at), np.int64)
        lag[order[later]] = at[order[later]] - at[order[later - 1]]
        active = np.flatnonzero((lag >= nearest) & (lag < 2 * nearest))
        if len(active):
            here, lags = at[active], lag[active]
            begins = np.concatenate(([True], (np.diff(here) != 1) | (np.diff(lags) != 0)))
            period, start = lags[begins], here[begins] - lags[begins] - width + 1
            length = here[np.append(begins[1:], True)] + 1 - start
            long_enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.stack((text[start], place[start], length, period), axis=1)[long_enough])
        repeated = np.zeros(len(words), bool)
        repeated[at[order[later]]] = repeated[at[order[later - 1]]] = True
        at = at[repeated[at] & (place[at] >= 2 * width - 1)]
        at = at[repeated[at - width]]
        context[at] = _joined(context[at - width], context[at])
        width, nearest = 2 * width, 2 * nearest
    runs = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that remain when each run keeps only its first period."""
    if len(runs):
        dropped = np.zeros(len(words), bool)
        for _, start, length, period in runs.tolist():
            dropped[start + period:start + length] = True
        words = [words[i] for i in np.flatnonzero(~dropped).tolist()]
    return b" ".join(words)


def collapse_runs(texts: DataFrame, *, text: str = "text") -> DataFrame:
    """Add the periodic runs of each text, and the text without their repetitions.

    ``runs`` holds ``start`` (number of the first word, from 0), ``length`` and
    ``period`` of each run, in words, by start and then period. ``collapsed`` holds the words that
    are left when every run keeps its first period only, joined by single spaces.
    Whole texts are searched. All other columns are kept.
    """
    added = ["runs", "collapsed"]
    kept = [c for c in texts.columns if c not in (text, *added)]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.rename_columns([*(f"c{i}" for i in range(len(kept))), "text"])
            for part in text_slices(named):
                data, offsets = text_bytes(part.column("text"))
                starts, ends, first = word_spans(data, offsets)
                runs = periodic_runs(word_hashes(data, starts, ends), first)
                edges = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1))
                whole = data.tobytes()
                collapsed = [_collapsed(whole[a:b].split(), runs[i:j]) for a, b, i, j in zip(
                    offsets[:-1].tolist(), offsets[1:].tolist(), edges[:-1].tolist(), edges[1:].tolist())]
                listed = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(_RUN)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], listed, pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=[*kept, *added])

    schema = StructType([*[texts.schema[c] for c in kept], *StructType.fromDDL(
        "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")])
    return map_batches(texts.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string")), collapse, schema)
