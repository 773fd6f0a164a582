"""Source differences, periodic runs and licence notices against plain restatements of each."""

from __future__ import annotations

import os
import random
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from corpus_helpers import ODD_TEXTS, documents, made_up_words

from folderflow.llm import divergence, licenses, periodic, queries
from folderflow.llm.words import text_bytes, word_hashes, word_spans


def differences_one_by_one(rows):
    """The audit of ``(lang, source, text)`` rows with dictionaries and whole numbers."""
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]

        def shares(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (found[t] + 1) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o) for o in sources - {s}]
            terms = [((own[s][t] - whole[t]) ** 2 // whole[t], t) for t in kept
                     if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 200)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])}
    return out


@pytest.mark.parametrize("block_bytes", [64 << 20, 2000])
def test_differences_equal_those_of_a_plain_count(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", block_bytes)
    pick, words = random.Random(5), made_up_words(5, 400) + ["Éa", "ß", "日本", "Zz"]
    rows = [(pick.choice(["en", "de", None, "xx"]), pick.choice(["a", "b", "c", "ü", None]),
             " ".join(pick.choice(words[:pick.choice([20, 400])]) for _ in range(pick.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "a", t) for t in ODD_TEXTS] + [("zz", "only", None), ("zz", "other", "one two"), ("en", "empty", None)]
    table = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit(1)).repartition(5)
    got = [tuple(r) for r in divergence.audit_sources(table).collect()]
    assert len(got) == len(set(got)) and set(got) == differences_one_by_one(rows)


def test_differences_of_an_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_merge_of_runs_that_overlap():
    chunks = sorted([(0, "en", ["a", "c", "e"], ["s"] * 3, [1, 2, 3], [1] * 3), (0, "en", ["b", "c"], ["s"] * 2, [4, 5], [1] * 2),
                     (0, "fr", ["a"], ["s"], [6], [1]), (1, "en", ["a", "z"], ["t"] * 2, [7, 8], [1] * 2),
                     (0, "en", ["f"], ["s"], [9], [1])], key=lambda c: (c[0], c[1], c[2][0]))
    merged = [(p[0], p[2]) for p in divergence.merge_runs(iter(chunks))]
    assert merged == sorted(merged) and [n for _, n in merged] == [1, 4, 2, 5, 3, 9, 6, 7, 8]


def test_shares_are_exact_for_very_large_counts():
    counts, total = np.array([0, 5, 10**15 - 1, 10**15]), 3 * 10**15 + 7
    assert divergence.billionths(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def runs_one_by_one(words):
    """All runs of a list of words, by trying every period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive_texts(seed, count):
    pick = random.Random(seed)
    texts = []
    for _ in range(count):
        words = []
        while len(words) < pick.choice([5, 30, 120]):
            unit = [pick.choice("abc") for _ in range(pick.randint(1, 9))]
            words += unit * pick.choice([1, 2, 4, 5, 9]) + unit[:pick.randint(0, len(unit))]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_those_found_by_trying_every_period(spark):
    texts = [*ODD_TEXTS, *repetitive_texts(3, 400), "x " * 3000, "x y " * 2000 + "z", " ".join(made_up_words(1, 500))]
    rows = periodic.collapse_runs(documents(spark, texts, collapsed="old", c0="kept").repartition(3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        runs = runs_one_by_one(words)
        assert [tuple(r) for r in row.runs] == runs and row.c0 == "kept"
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_many_texts_in_one_batch_do_not_mix():
    texts = ["a b " * 4] * 3 + ["", "a", "a b a b", "a b a b"]
    starts = np.cumsum([0] + [len(t) for t in texts])
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    begins, ends, first = word_spans(data, starts)
    assert periodic.periodic_runs(word_hashes(data, begins, ends), first).tolist() == [[i, 0, 8, 2] for i in range(3)]


def test_most_repetitive_run_is_compared_exactly(spark):
    texts = ["a a a a a a x b c b c b c b c b c b c b y", "p q " * 4 + "r s " * 4, "none here"]
    rows = {r.doc_id: r for r in queries.periodic_runs_of(documents(spark, texts)).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (2, 7, 13, 2, 6500)
    assert (rows[1].n_runs, rows[1].start, rows[1].exponent_milli) == (2, 0, 4000)
    assert rows[2].n_runs == 0 and rows[2].start is None and rows[2].exponent_milli is None


def test_notices_equal_those_of_a_word_by_word_search(spark):
    pick = random.Random(9)
    parts = [w for p in licenses.NOTICES for w in p.split()] + ["é", "1", "x"]
    whole = list(licenses.NOTICES)
    texts = [*ODD_TEXTS]
    for _ in range(300):
        words = " ".join(pick.choice(pick.choice([parts, whole])) for _ in range(pick.randint(1, 40))).split()
        texts.append("".join((w.upper() if pick.random() < 0.3 else w) + pick.choice([" ", "\n", "-", ", ", "[ "]) for w in words))
    for row in licenses.scan_licenses(documents(spark, texts, notices="old", n_words="old", c0="kept")).collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        expected = sorted((i, p) for p in licenses.NOTICES for i in range(len(words)) if words[i:i + p.count(" ") + 1] == p.split())
        assert row.n_words == len(words) and row.c0 == "kept"
        assert [(n.word, n.phrase) for n in row.notices] == expected


@pytest.mark.parametrize("text, labels, strictness", [
    ("MIT", ["mit"], 0.25),
    ("Apache-2.0 WITH LLVM-exception", ["apache-2"], 0.0),
    ("MIT OR GPL-3.0-or-later", ["gpl", "mit"], 0.25),
    ("MIT AND GPL-2.0+", ["gpl", "mit"], 0.75),
    ("MIT OR BSD-3-Clause AND CC-BY-NC-4.0", ["bsd", "cc-by-nc", "mit"], 0.25),
    ("(MIT OR BSD-3-Clause) AND CC-BY-NC-4.0 */", ["bsd", "cc-by-nc", "mit"], 1.0),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", ["gpl", "mit"], 0.5),
    ("LicenseRef-Own", ["licenseref-own"], 1.0),
    ("((MIT", ["mit"], 0.25), ("MIT AND (", ["mit"], 0.25), ("MIT OR (GPL-2.0 AND", ["gpl", "mit"], 0.25),
    (")", [], 0.0), ("AND MIT", [], 0.0), ("", [], 0.0), ("MIT) OR GPL-2.0", ["mit"], 0.25),
])
def test_licence_expressions(text, labels, strictness):
    assert licenses.read_expression(text) == (labels, strictness)


def test_expressions_behind_tags_count(spark):
    texts = ["é # SPDX-License-Identifier: (MIT OR GPL-2.0)\nunder the MIT license", "SPDX-License-Identifier:\nMIT", "no notice"]
    rows = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[(n.word, n.labels) for n in r.notices] for r in rows] == [
        [(1, ["gpl", "mit"]), (9, ["mit"])], [(0, [])], []]
