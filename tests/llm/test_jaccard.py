"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import os
import re
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from corpus_helpers import ODD_TEXTS, documents, made_up_words

from folderflow.llm.jaccard import keep_one_of_each_group, near_duplicate_groups


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def expected_groups(texts: list) -> list[tuple[int, int]]:
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def near_copies() -> list[str]:
    """Copies that drift apart word by word, so that some are linked only through others."""
    texts = []
    for family in range(6):
        words = made_up_words(family, 60 + 20 * family)
        for copy in range(12):
            words = list(words)
            words[(copy * 17) % len(words)] = f"new{copy}"
            texts.append(" ".join(words))
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = [*ODD_TEXTS, *near_copies(), *near_copies()[:5], "x " * 500]
    found = near_duplicate_groups(documents(spark, texts, key="clash", size="clash")).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == expected_groups(texts)


def test_one_document_of_each_group_stays(spark):
    texts = near_copies()
    kept = {r["doc_id"] for r in keep_one_of_each_group(documents(spark, texts)).collect()}
    assert kept == {g for _, g in expected_groups(texts)}


def test_different_texts_with_one_id_stay(spark):
    # Made-up texts: two unlike ones, a copy of the first, and two without words, all with one id.
    one, two = (" ".join(made_up_words(seed, 40)) for seed in (50, 51))
    table = documents(spark, [one, two, one, None, None]).withColumn("doc_id", F.lit(7))
    kept = [r["text"] for r in keep_one_of_each_group(table).collect()]
    assert sorted(kept, key=str) == sorted([one, two, None, None], key=str)


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sets_are_read_once_when_all_texts_share_an_id(spark, monkeypatch):
    from folderflow.llm import jaccard
    texts = near_copies()
    table = documents(spark, texts * 2).withColumn("doc_id", F.lit(None).cast("long"))
    read = []

    def keep(rows, function, schema, run=jaccard.map_batches):
        if function is jaccard._sets_of:
            read.append(rows.count())
        return run(rows, function, schema)

    monkeypatch.setattr(jaccard, "map_batches", keep)
    assert near_duplicate_groups(table).count() == 2 * len(texts)
    assert read and read[0] <= 2 * len(texts)


def test_close_copies_are_paired_at_one_of_their_shared_shingles(spark, monkeypatch):
    from folderflow.llm import jaccard
    # Made-up copies that all share most of their 300 words and stay apart until they are compared in tiles.
    words, texts = made_up_words(60, 300), []
    for copy in range(70):
        own = list(words)
        for place in range(3):
            own[(copy * 4 + place * 97) % 300] = f"own{copy}x{place}"
        texts.append(" ".join(own))
    monkeypatch.setattr(jaccard, "LEADER_ROUNDS", 0)
    pairs = []

    def keep(rows, function, schema, run=jaccard.map_batches):
        found = run(rows, function, schema)
        if function is jaccard._tile_pairs:
            pairs.extend((r["a"], r["b"]) for r in found.collect())
        return found

    monkeypatch.setattr(jaccard, "map_batches", keep)
    groups = {r["component_id"] for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert groups == {0}
    assert len(set(pairs)) == 70 * 69 // 2
    assert len(pairs) <= 1.1 * len(set(pairs))
