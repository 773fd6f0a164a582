"""Corpora whose own columns are named like those the operators work with, and mixes of overlapping sources."""

from __future__ import annotations

import itertools
import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from corpus_helpers import ODD_TEXTS, documents, made_up_words

import corpus_pipeline
from folderflow.llm import mixing, secret_scan

CLASHES = ("rest", "whole", "bounds", "cut", "secrets", "_spans", "_row", "score", "rejected", "repeats", "taken", "c0", "a.b")


def corpus(spark):
    # Made-up texts; the last one holds a made-up credential.
    texts = [*ODD_TEXTS, *(" ".join(made_up_words(i, 40)) for i in range(30)), "password = abcdefghijkl99 is set"]
    return documents(spark, texts, lang="aa", source="s", **dict.fromkeys(CLASHES, "own")).selectExpr(
        "*", "CAST(length(text) AS INT) AS n_chars")


def test_stages_keep_every_column_of_the_corpus(spark):
    docs = corpus(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert len(rows) >= 31 - (name == "language_id"), name
        assert {r[c] for r in rows for c in CLASHES} == {"own"}, name


def test_live_secrets_are_masked_beside_clashing_columns(spark):
    masked = {r["text"] for r in secret_scan.mask_live_secrets(corpus(spark)).collect()}
    assert "[secret] is set" in masked and "a" in masked and None in masked


def best_flow(patterns: dict, quotas: dict, repeats: int) -> tuple[int, int]:
    """Most words delivered and their lowest cost, by trying every flow."""
    arcs = [(p, s) for p in patterns for s in p]
    best = (0, 0)
    for flow in itertools.product(*[range(min(repeats * patterns[p], quotas[s]) + 1) for p, s in arcs]):
        sent, got = dict.fromkeys(patterns, 0), dict.fromkeys(quotas, 0)
        for (p, s), words in zip(arcs, flow):
            sent[p] += words
            got[s] += words
        if all(sent[p] <= repeats * n for p, n in patterns.items()) and all(got[s] <= q for s, q in quotas.items()):
            best = max(best, (sum(flow), -cost(sent, patterns)))
    return best


def cost(sent: dict, patterns: dict) -> int:
    """Words sent for the first time are free, for the second time cost 1 each, and so on."""
    return sum(max(0, sent[p] - level * n) for p, n in patterns.items() for level in (1, 2))


def test_overlapping_sources_are_routed_at_the_lowest_cost():
    pick = random.Random(5)
    for _ in range(40):
        patterns = {p: pick.randint(0, 2) for p in (("a",), ("a", "b"), ("b", "c"))}
        quotas = {s: pick.randint(0, 4) for s in "abc"}
        flow = mixing.route_words(patterns, quotas)
        sent = {p: sum(n for (q, _), n in flow.items() if q == p) for p in patterns}
        for source, quota in quotas.items():
            assert sum(n for (_, s), n in flow.items() if s == source) <= quota
        assert (sum(flow.values()), -cost(sent, patterns)) == best_flow(patterns, quotas, 3)


def test_every_combination_of_sources_keeps_its_memberships(spark):
    # 5,000 combinations of 13 sources, each a document of its own.
    names = [f"s{i:02}" for i in range(13)]
    rows = [(i, [s for b, s in enumerate(names) if i >> b & 1], 10) for i in range(1, 5001)]
    table = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    mixed = mixing.mix_sources(table, dict.fromkeys(names, 1)).collect()
    assert len(mixed) == 5000 and all(r["credited"] in r["sources"] for r in mixed if r["repeats"])
    assert sum(r["repeats"] == 1 for r in mixed) > 4900
