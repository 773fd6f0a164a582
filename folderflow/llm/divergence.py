"""How the sources of each language differ in the words they use.

Every source of a language gets a probability for each term of that language, with one
added to all counts. Two sources differ by the sum over all terms of ``(p - q)**2 / q``.
A second list names the terms that a source uses more often than its language does.

1. Each task reads its texts once and counts terms in memory, by language and source.
   When the counts fill a block, they leave as a *run*: postings sorted by term, cut
   into chunks by a hash of the term.
2. All chunks of one hash shard meet in one task, ordered by their first term. A heap
   holds the next posting of every open chunk, so that terms come out in order and the
   counts of all runs add up, while only chunks that overlap are in memory.
3. Most terms occur in few of the sources. The sum for two sources therefore starts
   from the value that all terms would have if neither source had them. One stream over
   the counts then adds a correction for each term that at least one of the two has.

Probabilities are whole billionths, and all arithmetic is on integers, so results are
exact and do not depend on the order of the work.

The names and sizes of all sources are sent to every task. The result has a row for
each pair of sources of a language, so this list is no longer than the square root
of the result.

Defined results: null texts, languages and sources count as empty ones; sources without
terms take part with a count of 0 for every term; a language without kept terms has
only differences of 0; repeated rows count one by one; ties rank by name in UTF-8 order;
an empty table gives an empty result; columns other than the three named are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heapreplace
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folderflow.llm.storage import map_batches, materialize
from folderflow.llm.words import text_bytes, text_slices, word_hashes, word_spans

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
BLOCK_BYTES = 64 << 20
SHARDS = 4096
CHUNK_POSTINGS = 1024
TABLE_NUMBERS = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Terms consist of the letters A-Z and a-z and of all characters beyond ASCII.
_BETWEEN = np.array([not (65 <= b <= 90 or 97 <= b <= 122 or b > 127) for b in range(256)])
_GROUP = ["lang", "source", "term"]


def count_terms(part: pa.RecordBatch) -> pa.Table:
    """``lang, source, term, n, docs``: occurrences, and documents that hold the term."""
    data, offsets = text_bytes(part.column("text"))
    starts, ends, first = word_spans(data, offsets, _BETWEEN)
    letters = _LOWER[data[~_BETWEEN[data]]]
    edges = np.concatenate(([0], np.cumsum(ends - starts)))
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(letters)).dictionary_encode()
    distinct = max(1, len(terms.dictionary))
    document = np.repeat(np.arange(part.num_rows), np.diff(first))
    pairs, n = np.unique(document * distinct + terms.indices.to_numpy(), return_counts=True)
    document, term = pairs // distinct, pairs % distinct
    names = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
    numbers: dict[tuple, int] = {}
    group = np.array([numbers.setdefault((g["lang"], g["source"]), len(numbers)) for g in names.to_pylist()], np.int64)
    keys, at = np.unique(group[document] * distinct + term, return_inverse=True)
    langs, sources = (pa.array([g[i] for g in numbers], pa.string()) for i in (0, 1))
    return pa.table({
        "lang": langs.take(pa.array(keys // distinct)), "source": sources.take(pa.array(keys // distinct)),
        "term": terms.dictionary.take(pa.array(keys % distinct)),
        "n": pa.array(np.bincount(at, n, len(keys)).astype(np.int64)),
        "docs": pa.array(np.bincount(at, minlength=len(keys)).astype(np.int64))})


def _block(tables: list[pa.Table]) -> pa.Table:
    """One row per language, source and term."""
    return pa.concat_tables(tables).group_by(_GROUP).aggregate([("n", "sum"), ("docs", "sum")]).rename_columns(
        [*_GROUP, "n", "docs"])


def _run(block: pa.Table) -> pa.RecordBatch:
    """The postings of a block sorted by shard, language and term, as chunks of one shard and language."""
    data, offsets = text_bytes(block.column("term").combine_chunks())
    shard = (word_hashes(data, offsets[:-1], offsets[1:]) % np.uint64(SHARDS)).astype(np.int32)
    run = block.append_column("shard", pa.array(shard)).sort_by(
        [(c, "ascending") for c in ("shard", "lang", "term", "source")]).combine_chunks()
    shard, lang = run.column("shard").to_numpy(), run.column("lang").combine_chunks().dictionary_encode()
    lang = lang.indices.to_numpy()
    begins = np.flatnonzero(np.concatenate(([True], (np.diff(shard) != 0) | (np.diff(lang) != 0))))
    sizes = np.diff(np.append(begins, len(shard)))
    cuts = np.concatenate([np.arange(b, b + n, CHUNK_POSTINGS) for b, n in zip(begins, sizes)])
    edges = pa.array(np.append(cuts, len(shard)), pa.int32())
    heads = run.take(pa.array(cuts)).combine_chunks()
    lists = {c: pa.ListArray.from_arrays(edges, run.column(c).cast(t).combine_chunks())
             for c, t in (("term", pa.string()), ("source", pa.string()), ("n", pa.int64()), ("docs", pa.int64()))}
    return pa.RecordBatch.from_pydict({
        "shard": heads.column("shard").combine_chunks(), "lang": heads.column("lang").combine_chunks(),
        "first": heads.column("term").cast(pa.string()).combine_chunks(),
        "terms": lists["term"], "sources": lists["source"], "n": lists["n"], "docs": lists["docs"]})


def _write_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms until the block is full, then start a new one."""
    held, size = [], 0
    for batch in batches:
        for part in text_slices(batch):
            held.append(count_terms(part))
            size += held[-1].nbytes
            if size > BLOCK_BYTES:
                held = [_block(held)]
                size = held[0].nbytes
            if size > BLOCK_BYTES // 2 and len(held) == 1:
                yield _run(held[0])
                held, size = [], 0
    if size:
        yield _run(_block(held))


def merge_runs(chunks: Iterable[tuple]) -> Iterator[tuple]:
    """All postings ``((shard, lang, term), source, n, docs)`` in order, from chunks in order of their first one.

    A chunk is ``(shard, lang, terms, sources, n, docs)``, the last four being lists.
    """
    heap: list[tuple] = []

    def merged(end: tuple | None) -> Iterator[tuple]:
        """The postings before ``end``, or all that are left."""
        while heap and (end is None or heap[0][0][0] < end):
            posting, number, chunk = heap[0]
            yield posting
            following = next(chunk, None)
            if following is None:
                heappop(heap)
            else:
                heapreplace(heap, (following, number, chunk))

    for number, (shard, lang, terms, *counts) in enumerate(chunks):
        chunk = zip(zip(repeat(shard), repeat(lang), terms), *counts)
        first = next(chunk)
        yield from merged(first[0])
        heappush(heap, (first, number, chunk))
    yield from merged(None)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by source of every term that enough documents of its language hold."""
    def chunks() -> Iterator[tuple]:
        for batch in batches:
            lists = [batch.column(c) for c in ("terms", "sources", "n", "docs")]
            values = [c.flatten().to_numpy(zero_copy_only=False).tolist() for c in lists]
            ends = np.cumsum(lists[0].value_lengths().to_numpy()).tolist()
            for shard, lang, start, end in zip(batch.column("shard").to_pylist(), batch.column("lang").to_pylist(),
                                               [0, *ends], ends):
                yield shard, lang, *[v[start:end] for v in values]

    def rows() -> Iterator[tuple]:
        for (_, lang, term), postings in groupby(merge_runs(chunks()), key=itemgetter(0)):
            counts, documents = {}, 0
            for _, source, n, docs in postings:
                counts[source] = counts.get(source, 0) + n
                documents += docs
            if documents >= LEAST_DOCUMENTS:
                yield lang, term, list(counts), list(counts.values())

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                                          names=["lang", "term", "sources", "counts"])

    found = []
    for row in rows():
        found.append(row)
        if len(found) == 10_000:
            yield batch_of(found)
            found = []
    if found:
        yield batch_of(found)


def term_frequencies(texts: DataFrame) -> DataFrame:
    """``lang, term, sources, counts`` of all kept terms, from ``lang, source, text``."""
    runs = map_batches(texts, _write_runs, "shard int, lang string, first string, terms array<string>, "
                                           "sources array<string>, n array<bigint>, docs array<bigint>")
    merged = runs.repartition("shard").sortWithinPartitions("shard", "lang", "first")
    return map_batches(merged, _frequencies, "lang string, term string, sources array<string>, counts array<bigint>")


def billionths(counts: np.ndarray, total) -> np.ndarray:
    """``1 + floor(SCALE * (counts + 1) / total)`` by long division, exact for totals below 9 * 10**15."""
    value, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        rest = rest * 1000
        value, rest = value * 1000 + rest // total, rest % total
    return value + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _corrections(groups):
    """Per pair of sources, what the terms of either add to the value for terms of neither.

    ``groups`` holds, for each language, its sources and, for each of them, the sum of its
    counts plus the number of terms.
    """
    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}

        def spilled() -> Iterator[pa.RecordBatch]:
            for (lang, source), values in sums.items():
                names = groups.value[lang][0]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(names)), "source": pa.array([names[source]] * len(names)),
                    "item": pa.array(names), "correction": pa.array(values)})
            sums.clear()

        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lang in dict.fromkeys(langs):
                names, totals = groups.value[lang]
                rows = batch.filter(pa.array([x == lang for x in langs]))
                absent = billionths(np.zeros(len(names), np.int64), totals)
                step = max(1, TABLE_NUMBERS // len(names))
                for part in (rows.slice(i, step) for i in range(0, rows.num_rows, step)):
                    lists = part.column("sources")
                    term = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                    number = {s: i for i, s in enumerate(names)}
                    source = np.array([number[s] for s in lists.flatten().to_pylist()], np.int64)
                    own = billionths(part.column("counts").flatten().to_numpy(), totals[source])
                    p = np.tile(absent, (part.num_rows, 1))
                    p[term, source] = own
                    for a in range(len(names)):
                        neither = difference(absent[a], absent)
                        has = np.zeros(part.num_rows, bool)
                        has[term[source == a]] = True
                        total = (difference(p[has, a][:, None], p[has]) - neither).sum(axis=0)
                        alone = ~has[term]
                        other = source[alone]
                        np.add.at(total, other, difference(absent[a], own[alone]) - neither[other])
                        sums[lang, a] = sums.get((lang, a), 0) + total
                if len(sums) * len(names) > TABLE_NUMBERS:
                    yield from spilled()
        yield from spilled()
    return correct


def _probability(count: str, total: str) -> F.Column:
    return F.expr(f"1 + {SCALE} * cast({count} + 1 as decimal(19, 0)) div {total}")


def _difference(p: str, q: str) -> F.Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def audit_sources(documents: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair``: how much the source differs from each other source of its language.
    Part ``term``: the ``TOP_TERMS`` terms that it uses most above their share in the
    language, with their contribution. Ranks count from 1, largest value first.
    """
    texts = documents.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
                               for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    frequencies = materialize(term_frequencies(texts))
    counts = frequencies.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("c")).select(
        "lang", "term", F.col("c.sources").alias("source"), F.col("c.counts").alias("n"))
    kept = frequencies.groupBy("lang").agg(F.count("*").alias("terms"))
    sized = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = materialize(texts.select("lang", "source").distinct().join(sized, ["lang", "source"], "left").join(
        kept, "lang", "left").select(
        "lang", "source", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("terms", F.lit(0)).alias("terms"),
        F.expr("coalesce(size, 0) + coalesce(terms, 0)").alias("total")))

    listed: dict[str, tuple[list, list]] = {}
    for row in groups.orderBy("lang", "source").collect():
        names, totals = listed.setdefault(row["lang"], ([], []))
        names.append(row["source"])
        totals.append(row["total"])
    shared = documents.sparkSession.sparkContext.broadcast(
        {name: (names, np.array(totals, np.int64)) for name, (names, totals) in listed.items()})
    corrections = map_batches(frequencies, _corrections(shared), "lang string, source string, item string, correction long").groupBy(
        "lang", "source", "item").agg(F.sum(F.col("correction").cast("decimal(38,0)")).alias("correction"))
    # A source without any of the terms; a language without terms has no such probability.
    absent = groups.withColumn("p", F.when(F.col("terms") > 0, _probability("0", "total")))
    pairs = absent.join(absent.select("lang", F.col("source").alias("item"), F.col("p").alias("q")), "lang").where(
        "source <> item").join(corrections, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce(
            (F.col("terms") * _difference("p", "q") + F.col("correction")).cast("long"), F.lit(0)).alias("value"))

    whole = groups.groupBy("lang").agg((F.sum("size") + F.max("terms")).alias("lang_total"))
    used = frequencies.join(F.broadcast(whole), "lang").select(
        "lang", "term", _probability("aggregate(counts, 0L, (a, b) -> a + b)", "lang_total").alias("q"),
        F.explode(F.arrays_zip("sources", "counts")).alias("c")).select(
        "lang", "term", "q", F.col("c.sources").alias("source"), F.col("c.counts").alias("n"))
    terms = used.join(F.broadcast(groups.select("lang", "source", "total")), ["lang", "source"]).withColumn(
        "p", _probability("n", "total")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").alias("value"))

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(
            Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= TOP_TERMS))
