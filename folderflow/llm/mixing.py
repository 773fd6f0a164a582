"""Mix overlapping sources to target weights with a minimum-cost flow.

A document may belong to several sources. Documents with the same membership
pattern are interchangeable, so the flow network has one node per pattern, not
per document: each pattern supplies its words once for free, a second time at
cost 1, a third time at cost 2 and so on, and every source draws its quota from
the patterns it belongs to. The cheapest flow repeats as little as possible.
Within a pattern, documents are then picked in the order of a seeded hash.

Only pattern totals and quotas reach the driver: one row for each combination of
sources that occurs, however many documents share it.

Defined results: a null source is a source of its own; a document without any
source, or without words, is never taken; sources without a weight get no quota;
repeated rows are separate documents; an empty table gives an empty result.
Columns named like those the mix adds are replaced; all others stay.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folderflow.llm.storage import materialize

BROADCAST_PATTERNS = 10_000
BUCKETS = 1024


def word_count(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_by_weight(sizes: dict, weights: dict, max_repeats: int = 3) -> dict:
    """Split the total of ``sizes`` by weight, no target above ``max_repeats`` times its size.

    What a full source cannot take goes to the others by weight, again and
    again until no target is above its limit.
    """
    targets = dict.fromkeys(sizes, 0.0)
    open_sources = {s for s in sizes if weights.get(s, 0) > 0 and sizes[s] > 0}
    left = float(sum(sizes.values()))
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total > max_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(max_repeats * sizes[s]) if full else left * weights[s] / total
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def route_words(patterns: dict[tuple, int], quotas: dict, max_repeats: int = 3) -> dict:
    """The cheapest flow of words from patterns to sources: {(pattern, source): words}.

    Costs depend only on how often a pattern is repeated. Augmenting all paths
    of the first repetition, then those of the second, and so on, is therefore
    the successive-shortest-path algorithm with its path costs in order.
    """
    flow = defaultdict(int)
    users = defaultdict(set)
    spare = dict.fromkeys(patterns, 0)
    wanted = {s: round(q) for s, q in quotas.items()}
    for _ in range(max_repeats):
        for pattern, words in patterns.items():
            spare[pattern] += words
            # Most words go straight to a source that wants some; paths through other patterns only settle the rest.
            for source in pattern:
                amount = min(spare[pattern], wanted.get(source, 0))
                if amount > 0:
                    flow[pattern, source] += amount
                    users[source].add(pattern)
                    spare[pattern] -= amount
                    wanted[source] -= amount
        while any(left > 0 for left in wanted.values()):
            # Breadth first from every pattern with spare words to a source that wants some.
            came_from: dict = {("p", p): None for p, left in spare.items() if left > 0}
            queue, end = deque(came_from), None
            while queue and end is None:
                node = queue.popleft()
                if node[0] == "p":
                    reached = [("s", s) for s in node[1]]
                else:
                    reached = [("p", p) for p in users[node[1]] if flow[p, node[1]] > 0]
                for other in reached:
                    if other not in came_from:
                        came_from[other] = node
                        queue.append(other)
                        if other[0] == "s" and wanted.get(other[1], 0) > 0:
                            end = other
                            break
            if end is None:
                break
            path = [end]
            while came_from[path[-1]] is not None:
                path.append(came_from[path[-1]])
            path.reverse()
            amount = min(spare[path[0][1]], wanted[end[1]], *[
                flow[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "s"])
            for a, b in zip(path, path[1:]):
                if a[0] == "p":
                    flow[a[1], b[1]] += amount
                    users[b[1]].add(a[1])
                else:
                    flow[b[1], a[1]] -= amount
            spare[path[0][1]] -= amount
            wanted[end[1]] -= amount
    return {arc: words for arc, words in flow.items() if words}


def mix_sources(documents: DataFrame, weights, *, key: str = "doc_id", sources: str = "sources",
                size: str = "size", max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """Decide how often each document enters the mix.

    ``sources`` is an array of the sources a document belongs to and ``size``
    its number of words. ``weights`` maps each source to its weight, or is a
    function from the list of sources to such a map. All words of the corpus
    are shared out by :func:`share_by_weight`.

    Adds ``repeats`` (times the document is taken), ``taken`` (words taken) and
    ``credited`` (the source whose quota it fills; null if it is not taken).
    """
    spark = documents.sparkSession
    names = [c for c in documents.columns if c not in ("repeats", "taken", "credited")]
    members = F.array_sort(F.array_distinct(F.coalesce(F.col(f"`{sources}`"), F.array().cast("array<string>"))))
    # Columns of the corpus are numbered, so that none can clash with those used here.
    rows = materialize(documents.select(
        *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)], members.alias("_members"),
        F.coalesce(F.to_json(members), F.lit("[]")).alias("_route"), F.col(f"`{key}`").alias("_key"),
        F.coalesce(F.col(f"`{size}`"), F.lit(0)).cast("long").alias("_words"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{key}`").cast("string")), F.lit(1 << 40)).alias("_order")))

    patterns = {tuple(r["members"]): r["words"] for r in rows.groupBy("_route").agg(
        F.first("_members").alias("members"), F.sum("_words").alias("words")).orderBy("_route").collect()}
    sizes = defaultdict(int)
    for r in rows.select(F.explode("_members").alias("s"), F.col("_words").alias("w")).groupBy("s").agg(
            F.sum("w").alias("w")).collect():
        sizes[r["s"]] = r["w"]
    corpus = sum(patterns.values())
    if callable(weights):
        weights = weights(list(sizes))
    quotas = share_by_weight(sizes, weights, max_repeats)
    # Words of documents in several sources count once in the corpus, but once per source above.
    scale = corpus / max(1, sum(sizes.values()))
    flow = route_words(patterns, {s: q * scale for s, q in quotas.items()}, max_repeats)

    routes = defaultdict(dict)
    for (pattern, source), amount in flow.items():
        routes[pattern][source] = amount
    plan = []
    for pattern, total in patterns.items():
        taken = sum(routes[pattern].values())
        bounds, before = [], 0
        for source, amount in sorted(routes[pattern].items(), key=lambda x: (x[0] is None, x[0] or "")):
            before += amount
            bounds.append((source, before / taken))
        plan.append((list(pattern), taken // total if total else 0, taken % total if total else 0, bounds))
    plan_table = spark.createDataFrame(
        plan, "members array<string>, whole long, rest long, bounds array<struct<source:string,upto:double>>"
    ).select(F.to_json("members").alias("_route"), "whole", "rest", "bounds")

    def small(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if len(plan) <= BROADCAST_PATTERNS else table

    rows = rows.withColumn("_bucket", F.pmod("_order", F.lit(BUCKETS)))

    # Which documents get one repetition more: whole hash buckets first, then part of one bucket.
    in_order = Window.partitionBy("_route").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cuts = rows.groupBy("_route", "_bucket").agg(F.sum("_words").alias("words")).withColumn(
        "upto", F.sum("words").over(in_order)).join(small(plan_table), "_route").where(
        (F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest"))).groupBy(
        "_route").agg(F.min(F.struct("_bucket", (F.col("upto") - F.col("words")).alias("before"))).alias("cut"))
    planned = rows.join(small(plan_table.join(cuts, "_route", "left")), "_route", "left")
    within = Window.partitionBy("_route").orderBy("_order", "_key").rowsBetween(
        Window.unboundedPreceding, 0)
    split = planned.where(F.col("_bucket") == F.col("cut._bucket")).withColumn(
        "_more", (F.col("cut.before") + F.sum("_words").over(within) - F.col("_words") / 2
                  <= F.col("rest")).cast("long"))
    others = planned.where(~F.coalesce(F.col("_bucket") == F.col("cut._bucket"), F.lit(False))).withColumn(
        "_more", F.coalesce(F.col("_bucket") < F.col("cut._bucket"), F.lit(False)).cast("long"))
    repeats = F.when(F.col("_words") > 0, F.coalesce("whole", F.lit(0)) + F.col("_more")).otherwise(0)
    share = F.pmod(F.xxhash64(F.lit(seed + 1), "_order"), F.lit(1 << 30)) / float(1 << 30)
    return split.unionByName(others).withColumn("repeats", repeats.cast("long")).select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], "repeats", (F.col("repeats") * F.col("_words")).alias("taken"),
        F.when(F.col("repeats") > 0, F.element_at(
            F.filter("bounds", lambda b: share < b["upto"]), 1)["source"]).alias("credited"))
