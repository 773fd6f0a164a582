"""Exact Jaccard join of documents on their sets of word shingles.

Two documents link when their sets of distinct five-word shingles have a Jaccard
similarity of at least 0.75. The join finds every such link between different
sets, or proves that both ends are already connected.

1. Documents with equal sets collapse into one *node*, named by a hash of the set.
2. If all sets are sorted alike, sets that similar must share several shingles
   among the first third of each (see :func:`least_support`). Shingles that many
   documents share sort last, so that this part is rarely shared by chance. Nodes
   with too few shared shingles there cannot link and leave the join. Shingles found in
   the same nodes, such as those of one passage, are counted and then treated as one.
3. Each node is compared with one leader per shared shingle, then, where groups
   remain apart, with another leader, until a round connects nothing more. This
   connects most copies without comparing all pairs of a large group.
4. Nodes that share a shingle but are still unconnected meet in tiles, sorted by
   size, where only sizes within the limit are compared. Each set has a bitmap of
   1,024 parity bits; the number of differing bits bounds the overlap of two sets
   from above. Only pairs that pass are compared exactly, as sorted arrays. Close
   copies meet at hundreds of shingles; each node's smallest ones, which all of its
   rows carry, tell that a pair has met before, so that it is reported only once.

Shingles are 64-bit hashes, so two different ones agree by chance about once in
10**19 pairs.

Defined results: null texts and texts without words have no shingles and link
with nothing; texts of one to four words have one shingle, the whole sequence;
words differ unless equal after lower-casing A-Z; repeated rows are linked with
each other; a null key is never the name of a group; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from pyspark.sql.window import Window

from folderflow.llm.components import connected_components
from folderflow.llm.storage import discard, map_batches, materialize, numbered
from folderflow.llm.words import mix, shingle_hashes, text_bytes, text_slices, word_hashes, word_spans
from folderflow.session import broadcast_if_small

SHINGLE_WORDS = 5
PERCENT = 75
BITMAP_BITS = 1024
FREQUENT_SHARE = 10_000
FREQUENT_MAX = 1_000_000
SEEN_NODES = 500_000
COUNTED_SHINGLES = 2_000_000
TILE_ROWS = 1024
SHORT_RUN = 64
FIRST_SHINGLES = 6
REPORTED_PAIRS = 1 << 16
LEADER_ROUNDS = 8
WORTHWHILE = 50


def shingle_sets(part: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(part.column("text"))
    starts, ends, first_word = word_spans(data, offsets)
    hashes, first = shingle_hashes(word_hashes(data, starts, ends, lower=True), first_word, SHINGLE_WORDS)
    for start, end in zip(first[:-1], first[1:]):
        yield np.unique(hashes[start:end])


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set, as a signed integer."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D))) + np.uint64(len(shingles))
    return int(mix(np.array([total])).view(np.int64)[0])


def parity_bitmap(shingles: np.ndarray) -> bytes:
    counts = np.bincount((shingles & np.uint64(BITMAP_BITS - 1)).astype(np.int64), minlength=BITMAP_BITS)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def least_overlap(total: np.ndarray) -> np.ndarray:
    """Smallest intersection of two linked sets whose sizes add up to ``total``."""
    return -(-PERCENT * total // (100 + PERCENT))


def least_support(size):
    """Shingles that linked sets share at least among their first ones.

    At most a quarter of a set is missing from a set it links with. So the first
    ``size / 4 + s`` shingles of a set hold at least ``s`` common ones, and these
    are the first common ones in the shared order. For sets of different size,
    the smaller ``s`` counts.
    """
    return size // 16 + 1


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles in at least two, and one of ``FREQUENT_SHARE``, documents of a run, with that count."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        common = n >= max(2, len(held) / FREQUENT_SHARE)
        return pa.RecordBatch.from_pydict({
            "shingle": pa.array(found[common].view(np.int64)), "n": pa.array(n[common].astype(np.int64))})

    for batch in batches:
        for part in text_slices(batch):
            for shingles in shingle_sets(part):
                held.append(shingles)
                size += len(shingles)
            if size > COUNTED_SHINGLES:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles in more than about one of ``FREQUENT_SHARE`` documents, sorted.

    At most ``FREQUENT_MAX`` are returned, the most frequent ones. They only
    decide in which order shingles are sorted, never which pairs are found.
    """
    rows = texts.count()
    found = map_batches(texts, _frequent, "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n")).where(F.col("n") >= max(8, rows // FREQUENT_SHARE)).orderBy(
        F.desc("n"), "shingle").limit(FREQUENT_MAX).select("shingle").toArrow()
    return np.sort(found.column("shingle").to_numpy().view(np.uint64))


def _sign(keys: int, names: list[str], frequent):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = frequent.value, set()
        for batch in batches:
            for part in text_slices(batch):
                sizes, nodes, prefixes, bitmaps = [], [], [], []
                for shingles in shingle_sets(part):
                    n = len(shingles)
                    node = set_name(shingles) if n else None
                    sizes.append(n)
                    nodes.append(node)
                    if not n or node in seen:
                        # Copies within a task are described once.
                        prefixes.append(None)
                        bitmaps.append(None)
                        continue
                    seen.add(node)
                    if len(common):
                        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                        late = common[at] == shingles
                        ordered = np.concatenate((shingles[~late], shingles[late]))
                    else:
                        ordered = shingles
                    prefixes.append(ordered[:n + -PERCENT * n // 100 + least_support(n)].view(np.int64))
                    bitmaps.append(parity_bitmap(shingles))
                if len(seen) > SEEN_NODES:
                    seen.clear()
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:keys], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array(prefixes, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())], names=names)
    return sign


def _similar_enough(size_a, size_b, bits_a, bits_b) -> np.ndarray:
    """Whether sizes and differing bits allow a link; bitmaps are rows of 64-bit integers."""
    differing = np.zeros(np.broadcast_shapes(size_a.shape, size_b.shape), np.int64)
    for word in range(BITMAP_BITS // 64):
        differing += np.bitwise_count(bits_a[..., word] ^ bits_b[..., word])
    total = size_a + size_b
    close = PERCENT * np.maximum(size_a, size_b) <= 100 * np.minimum(size_a, size_b)
    return close & ((total - differing) // 2 >= least_overlap(total))


def _bitmap_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITMAP_BITS // 64)


def _first_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, FIRST_SHINGLES)


def _filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keep = _similar_enough(batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy(),
                                   _bitmap_rows(batch.column("bits_a")), _bitmap_rows(batch.column("bits_b")))
            yield batch.select(["a", "b", "label_a", "label_b"]).filter(pa.array(keep))


def _early_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each early shingle (``key``) of each node, from the sorted shingles and their weights.

    ``rest`` is the weight of this and all later shingles, ``first`` holds the node's
    smallest ones. Shingles with too small a ``rest`` can't be the first that linked nodes share.
    """
    for batch in batches:
        shingles, size = batch.column("shingles"), batch.column("size").to_numpy()
        counts = shingles.value_lengths().to_numpy()
        ends = np.cumsum(counts)
        keys, weights = shingles.flatten().to_numpy(), batch.column("weights").flatten().to_numpy()
        row, total = np.repeat(np.arange(len(counts)), counts), np.cumsum(weights)
        rest = total[ends - 1][row] - total + weights
        # Nodes with few shingles repeat their last one.
        first = keys[np.minimum((ends - counts)[:, None] + np.arange(FIRST_SHINGLES), ends[:, None] - 1)]
        first = pa.array([x.tobytes() for x in first], pa.binary())
        kept = np.flatnonzero(rest >= least_support(-(-PERCENT * size // 100))[row])
        for at in range(0, len(kept), REPORTED_PAIRS):
            some = kept[at:at + REPORTED_PAIRS]
            of = pa.array(row[some])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[some]), *[batch.column(c).take(of) for c in ("node", "label", "size")],
                 pa.array(rest[some]), first.take(of), batch.column("bits").take(of)],
                names=["key", "node", "label", "size", "rest", "first", "bits"])


def _first_meetings(key, a: tuple, b: tuple, i: np.ndarray, j: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pairs of the rows ``i`` of ``a`` and ``j`` of ``b`` that are not seen to share a shingle before ``key``.

    ``a`` and ``b`` hold size, node, rest and first shingles; ``key`` has one value or one for each row of ``a``.
    Linked nodes also share enough of the shingles from ``key`` on.
    """
    key = np.broadcast_to(key, len(a[0]))
    for at in range(0, len(i), REPORTED_PAIRS):
        one, two = i[at:at + REPORTED_PAIRS], j[at:at + REPORTED_PAIRS]
        new = np.minimum(a[2][one], b[2][two]) >= least_support(np.minimum(a[0][one], b[0][two]))
        one, two = one[new], two[new]
        first, others, here = a[3][one], b[3][two], key[one]
        met = np.zeros(len(one), bool)
        for n in range(FIRST_SHINGLES):
            met |= (first[:, n] < here) & (first[:, n, None] == others).any(axis=1)
        x, y = a[1][one[~met]], b[1][two[~met]]
        if len(x):
            yield pa.RecordBatch.from_pydict({"a": pa.array(np.minimum(x, y)), "b": pa.array(np.maximum(x, y))})


def _short_runs(batch: pa.RecordBatch, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The same pairs for many keys with few rows each, one distance between rows at a time."""
    size, node, rest, label = (batch.column(c).to_numpy() for c in ("size", "node", "rest", "label"))
    bits, rows = _bitmap_rows(batch.column("bits")), (size, node, rest, _first_rows(batch.column("first")))
    for distance in range(1, SHORT_RUN):
        i = np.flatnonzero(keys[:-distance] == keys[distance:])
        if not len(i):
            break
        i = i[label[i] != label[i + distance]]
        i = i[_similar_enough(size[i], size[i + distance], bits[i], bits[i + distance])]
        yield from _first_meetings(keys, rows, rows, i, i + distance)


def _tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of unconnected nodes that may link, from rows sorted by group of shingles and size.

    Rows of one group are compared tile by tile. Earlier rows are held only as
    long as their size is within the limit of the rows that still come.
    """
    key, held = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        ends = np.append(cuts[1:], len(keys))
        # Runs at the edges of a batch may go on in its neighbours.
        short = (ends - cuts <= SHORT_RUN) & (cuts > 0) & (ends < len(keys))
        if short.any():
            rows = np.repeat(short, ends - cuts)
            yield from _short_runs(batch.filter(pa.array(rows)), keys[rows])
        for start, end in zip(cuts[~short], ends[~short]):
            if keys[start] != key:
                key, held = keys[start], None
            for at in range(start, end, TILE_ROWS):
                tile = batch.slice(at, min(TILE_ROWS, end - at))
                rows = (tile.column("size").to_numpy(), tile.column("node").to_numpy(),
                        tile.column("rest").to_numpy(), _first_rows(tile.column("first")),
                        tile.column("label").to_numpy(), _bitmap_rows(tile.column("bits")))
                if held is not None:
                    near = 100 * held[0] >= PERCENT * rows[0][0]
                    rows_before = tuple(x[near] for x in held)
                else:
                    rows_before = tuple(x[:0] for x in rows)
                held = tuple(np.concatenate(x) for x in zip(rows_before, rows))
                for block in range(0, len(held[0]), TILE_ROWS):
                    before = tuple(x[block:block + TILE_ROWS] for x in held)
                    size, label, bits = before[0], before[4], before[5]
                    # The tile itself is part of ``held``: of each pair inside it, one order is enough.
                    order = (np.arange(len(size)) + block)[:, None] < np.arange(len(rows[0])) + len(rows_before[0])
                    fits = order & (label[:, None] != rows[4]) & _similar_enough(
                        size[:, None], rows[0], bits[:, None], rows[5])
                    yield from _first_meetings(key, before, rows, *np.nonzero(fits))


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set of each node, once for all copies of a row in the task."""
    seen = set()
    for batch in batches:
        for part in text_slices(batch):
            found = []
            for node, shingles in zip(part.column("node").to_pylist(), shingle_sets(part)):
                if node not in seen:
                    seen.add(node)
                    found.append((node, shingles.tobytes()))
            yield pa.RecordBatch.from_pydict({
                "node": pa.array([n for n, _ in found], pa.int64()),
                "shingles": pa.array([s for _, s in found], pa.binary())})


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.concatenate((a, b))
            both.sort(kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * common >= PERCENT * (len(both) - common))
        yield batch.drop_columns(["shingles_a", "shingles_b"]).filter(pa.array(keep, pa.bool_()))


def _labelled_documents(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``key, digest, size, label`` for every document: a hash of its text, its shingles and its group.

    Documents without shingles have no label.
    """
    texts = documents.select(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`")).alias("digest"),
                             F.col(f"`{text}`").alias("text"))
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(texts.select("text")))
    signed = materialize(map_batches(
        texts, _sign(2, ["key", "digest", "size", "node", "prefix", "bits"], frequent),
        StructType([texts.schema["key"], texts.schema["digest"], StructField("size", LongType()), StructField("node", LongType()),
                    StructField("prefix", ArrayType(LongType())), StructField("bits", BinaryType())])))

    # Nodes that share early shingles with others.
    by_shingle = Window.partitionBy("shingle")

    def shared(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn("least", F.min(name).over(by_shingle)).withColumn(
            "most", F.max(name).over(by_shingle)).where("least < most").drop("most")

    prefixes = signed.where("prefix is not null").select("node", F.explode("prefix").alias("shingle")).withColumn(
        "copy", F.lag("node").over(by_shingle.orderBy("node")).eqNullSafe(F.col("node"))).where("not copy")
    # Shingles of the same nodes lead to the same pairs. They go on as one, with their number as its weight. Should
    # two different sets of nodes ever get the same name, they only add pairs to compare.
    early = materialize(shared(prefixes.withColumn("nodes", F.bit_xor(F.xxhash64("node")).over(by_shingle)), "node").groupBy(
        F.col("nodes").alias("shingle"), "node").agg(F.count("*").alias("weight")))
    support = early.groupBy("node").agg(F.sum("weight").alias("support"))
    smallest_partner = F.ceil(PERCENT * F.col("size") / 100).cast("long")
    described = materialize(signed.where("bits is not null").select("node", "size", "bits").join(
        support, "node").where(F.col("support") >= F.floor(smallest_partner / 16) + 1).drop(
        "support").dropDuplicates(["node"]))
    # Everything below needs the documents' nodes, but no longer their shingles and bitmaps.
    members = materialize(signed.select("key", "digest", "size", "node"))
    discard(signed)
    sharing = materialize(shared(early.join(described.select("node", "size"), "node"), "node").select(
        "shingle", "node", "size", "weight"))
    discard(early)
    nodes = sharing.select("node").distinct()
    holders = materialize(members.join(nodes, "node", "left_semi").groupBy("node").agg(
        F.min(F.struct("key", "digest")).alias("row")).select("node", "row.*"))
    few_holders = broadcast_if_small(holders)
    sets = materialize(map_batches(
        texts.join(few_holders, texts["key"].eqNullSafe(few_holders["key"]) & (
            texts["digest"] == few_holders["digest"])).select("node", "text"),
        _sets_of, "node long, shingles binary"))

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.toDF(*[name if c == "node" else f"{c}_{name}" for c in table.columns])

    def linked(candidates: DataFrame) -> DataFrame:
        """The candidates whose sets really are similar enough."""
        pairs = materialize(candidates)
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
        compared = materialize(sets.join(ends, "node", "left_semi"))
        names = ", ".join(f"{c} long" for c in pairs.columns)
        found = materialize(map_batches(
            pairs.join(side(compared, "b"), "b").join(side(compared, "a"), "a").select(
                *pairs.columns, "shingles_a", "shingles_b"), _exact, names))
        discard(pairs, compared)
        return found

    # ``labelled`` keeps only shingles whose nodes are not all connected yet, so it shrinks every round.
    rounds, labelled, n_nodes = [], sharing.withColumn("label", F.col("node")), holders.count()
    for attempt in range(LEADER_ROUNDS):
        # A different order of nodes makes another node of each shingle the leader.
        leader = F.min(F.struct(
            F.xxhash64("node", F.lit(attempt)).alias("order"), "node", "label", "size")).over(by_shingle)
        smaller, larger = F.least("size", "leader.size"), F.greatest("size", "leader.size")
        # Nodes that only have a passage in common share too few early shingles to be compared.
        pairs = labelled.withColumn("leader", leader).where(
            (F.col("label") != F.col("leader.label")) & (PERCENT * larger <= 100 * smaller)).groupBy(
            F.col("node").alias("a"), F.col("leader.node").alias("b"), F.col("label").alias("label_a"),
            F.col("leader.label").alias("label_b"), (F.floor(smaller / 16) + 1).alias("support")).agg(
            F.sum("weight").alias("shared")).where("shared >= support").drop("support", "shared")
        found = linked(map_batches(
            pairs.join(side(described, "b"), "b").join(side(described, "a"), "a").select(
                *pairs.columns, "size_a", "size_b", "bits_a", "bits_b"), _filter_pairs,
            "a long, b long, label_a long, label_b long"))
        rounds.append(found)
        n_found = found.count()
        if n_found:
            merged = connected_components(found.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
            previous, labelled = labelled, materialize(shared(
                labelled.join(merged, labelled["label"] == merged["node"], "left").select(
                    "shingle", labelled["node"], "size", "weight", F.coalesce("component", "label").alias("label")), "label").select(
                "shingle", "node", "size", "weight", "label"))
            discard(previous)
        if n_found * WORTHWHILE <= n_nodes:
            # The tiles find the few links that are left with less work than another round.
            break
    early_of = labelled.groupBy("node", "label", "size").agg(
        F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias("early"))
    apart = map_batches(early_of.join(described.select("node", "bits"), "node").select(
        "node", "label", "size", "bits", F.col("early.shingle").alias("shingles"), F.col("early.weight").alias("weights")),
        _early_rows, "key long, node long, label long, size long, rest long, first binary, bits binary")
    tiles = apart.repartition("key").sortWithinPartitions("key", "size", "node")
    rounds.append(linked(map_batches(tiles, _tile_pairs, "a long, b long").distinct()))
    discard(sets, described, sharing, labelled, holders)

    groups = connected_components(reduce(DataFrame.unionByName, [r.select("a", "b") for r in rounds]))
    return members.join(groups, "node", "left").select(
        "key", "digest", "size", F.coalesce("component", "node").alias("label"))


def near_duplicate_groups(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest key reachable through links, the document
    itself included.
    """
    labels = _labelled_documents(documents, key, text)
    names = labels.where("label is not null").groupBy("label").agg(F.min("key").alias("component_id"))
    return labels.join(names, "label", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "key").alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest key of each group of near duplicates.

    Documents that link with nothing stay, also if they share a key; so do rows
    with a null key.
    """
    labels = _labelled_documents(documents, key, text).where("key is not null")
    first = F.min(F.struct("key", "digest")).alias("first")
    kept = materialize(labels.where("label is not null").groupBy("label").agg(first).select(
        "first.*", F.lit(True).alias("linked")).unionByName(
        labels.where("label is null").select("key", "digest", F.lit(False).alias("linked")).distinct()))
    rows, at = numbered(documents), f"c{documents.columns.index(key)}"
    named = rows.withColumn("digest", F.xxhash64(f"c{documents.columns.index(text)}")).join(
        kept.toDF("key", "kept", "linked"), (F.col(at) == F.col("key")) & (F.col("digest") == F.col("kept")))
    # Rows equal in key and text are one group, unless they have no shingles to link them.
    copy = F.when(F.col("linked"), F.lit(0)).otherwise(F.monotonically_increasing_id())
    return named.withColumn("copy", copy).dropDuplicates(["key", "kept", "copy"]).select(
        rows.columns).union(rows.where(F.col(at).isNull())).toDF(*documents.columns)
