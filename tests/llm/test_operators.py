"""Corpus operators against brute force, exact round trips and held-out texts."""

from __future__ import annotations

import hashlib
import os
import random
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from corpus_helpers import ODD_TEXTS, documents, made_up_words

from folderflow.llm import bpe, huffman, language, mixing, neighbours, queries, repeats, secret_scan, simhash, toxicity
from folderflow.llm.storage import map_batches
from folderflow.session import fresh_dir

SPACES = ["  a  b \n c", "it's 'll. x'... ", "\n\n  x \t y", "a  b", "<|endoftext|>. hi<|endoftext|> you"]


def test_token_files_give_back_the_ids_of_the_tokenizer(spark):
    texts = [*ODD_TEXTS, *SPACES, *(" ".join(made_up_words(i, 300)) for i in range(5))]
    path = fresh_dir(spark, "tokens")
    huffman.write_token_files(documents(spark, texts, key="clash"), path)
    found = huffman.read_token_files(spark, path).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for row, text in zip(found, texts, strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert bytes(row["ids"]) == ids.tobytes()
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_code_lengths_stay_within_the_limit_and_fill_the_code():
    counts = np.array([0, *(2**k for k in range(30))])
    lengths = huffman.code_lengths(counts, longest=8)
    assert lengths[0] == 0 and lengths.max() == 8
    assert sum(2.0**-int(n) for n in lengths[1:]) == 1


def test_words_round_trip_through_the_word_vocabulary(spark):
    texts = [*ODD_TEXTS, "Hello, World! it's 2024"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rows = bpe.decode_texts(bpe.encode_texts(documents(spark, texts))).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_new_words_of_one_length_are_merged_side_by_side(monkeypatch):
    tokenizer = bpe.WordTokenizer(bpe.read_definition())
    # Made-up words, each written four times with another last letter.
    words = [w + end for w in made_up_words(11, 400) for end in "abcd"]
    expected = [tokenizer.merge(w) for w in words]
    monkeypatch.setattr(tokenizer, "merge", None)
    assert [tokenizer.encode(" ".join(words))] == [[i for ids in expected for i in ids]]


def test_batches_of_long_texts_are_bounded_in_bytes(spark):
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    sizes = map_batches(texts, lambda batches: (
        pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long").collect()
    assert sum(r["size"] for r in sizes) >= 40_000_000
    assert max(r["size"] for r in sizes) < 10_000_000


def test_neighbours_find_almost_all_of_a_full_comparison(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16))
    vectors[7] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query in range(0, 600, 20):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(found[query]) & set(np.lexsort((np.arange(600), distance))[:10].tolist()))
    assert set(found) == set(range(0, 600, 20)) and all(len(f) == 10 for f in found.values())
    assert hits >= 0.9 * 300


def test_search_radius_fits_vectors_at_the_end_of_the_sample():
    # The first vectors lie close together, the later ones far apart.
    random = np.random.default_rng(8)
    tight = random.normal(size=(20, 32)).repeat(30, axis=0) + 0.01 * random.normal(size=(600, 32))
    sample = np.concatenate((tight, random.normal(size=(2400, 32))))
    code = neighbours.fit_code(sample)
    late = sample[-300:]
    apart = ((late[:, None] - sample) ** 2).sum(axis=2)
    near = np.argsort(apart, axis=1)[:, 1:11]
    codes = code.codes(sample)
    bits = np.bitwise_count(codes[-300:, None] ^ codes[near]).sum(axis=2)
    assert (bits <= code.radius).mean() >= 0.95


def test_toxicity_finds_unseen_misspellings():
    # "grumblewort" is a made-up insult of this test; held-out texts spell it differently.
    clean = [" ".join(made_up_words(i, 30)) for i in range(200)]
    toxic = [t + " grumblewort " + t[:20] for t in clean[:100]]
    model = toxicity.train(pa.array(clean[100:] + toxic), np.repeat([0.0, 1.0], 100))
    windows = toxicity._Windows(*toxicity.text_bytes(pa.array(["badi grumblewart duko", "badi duko fela"])))
    score = np.maximum.reduceat(windows.scores(model.weights, model.bias), windows.edges)
    assert score[0] > 0 > score[1]


def test_toxicity_without_labels_scores_zero(spark):
    scored = toxicity.score_toxicity(documents(spark, ODD_TEXTS, score="clash"), None)
    assert [r["score"] for r in scored.collect()] == [0.0] * len(ODD_TEXTS)


def test_fingerprints_follow_edits(spark):
    texts = [*ODD_TEXTS, *(" ".join(made_up_words(i, 200)) for i in range(8))]
    rows = simhash.compare_with_edits(documents(spark, texts)).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    for i, (row, text) in enumerate(zip(rows, plain, strict=True)):
        half = len(text) // 2
        edited = text[:len(text) - half] + plain[(i + 1) % len(plain)][:half]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        if i >= len(ODD_TEXTS):
            assert row["near_edited"] > 0.3 > row["near_next"]
    assert rows[-len(texts) + 7]["fingerprint"] == rows[8]["fingerprint"]


def test_fingerprint_search_misses_no_pair_within_the_distance(spark):
    pick = random.Random(4)
    prints = [pick.getrandbits(128) for _ in range(20)]
    close = [p ^ sum(1 << b for b in pick.sample(range(128), 6)) for p in prints]
    table = spark.createDataFrame([(f"{p:032x}",) for p in prints + close], "fingerprint string")
    group = {r["fingerprint"]: r["group"] for r in simhash.similar_fingerprints(table).collect()}
    assert all(group[f"{a:032x}"] == group[f"{b:032x}"] for a, b in zip(prints, close))
    assert len(set(group.values())) == 20


def test_fingerprint_groups_cover_all_documents(spark, tmp_path):
    # Made-up texts, each with a copy that differs in its last word.
    texts = [" ".join(made_up_words(i, 300)) for i in range(20)]
    documents(spark, [*ODD_TEXTS, *texts, *(t + " end" for t in texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.document_fingerprints(spark, str(tmp_path)).orderBy("doc_id").collect()
    prints = [int(r["fingerprint"], 16) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 6:
                group = [group[j] if g == group[i] else g for g in group]
    found = [r["similar_group"] for r in rows]
    assert len(rows) == len(ODD_TEXTS) + 40 and len(set(group)) < len(set(prints))
    assert len(set(zip(group, found))) == len(set(group)) == len(set(found))


def test_removed_passages_are_exactly_the_repeated_ones(spark):
    base = " ".join(made_up_words(1, 250))
    texts = [*ODD_TEXTS, base, base[:500], base[300:800] + "!", base[:400] + "Q" + base[400:], "a" * 1000, "ab" * 150,
             "é" * 99, base[100:350] + base[200:450]]
    data = [(t or "").encode() for t in texts]
    starts = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    for limit in (repeats.MAX_VARIANTS, 1):
        before, repeats.MAX_VARIANTS = repeats.MAX_VARIANTS, limit
        rows = repeats.remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
        repeats.MAX_VARIANTS = before
        for row, text in zip(rows, data, strict=True):
            gone = bytearray(len(text))
            for i in range(len(text) - 199):
                if starts[text[i:i + 200]] > 1:
                    gone[i:i + 200] = b"\1" * 200
            assert bytes(row["kept"]) == bytes(b for b, g in zip(text, gone) if not g)
            assert row["n_spans"] == len(bytes(gone).replace(b"\0", b" ").split())


def test_languages_of_held_out_texts(spark):
    # Two made-up languages with different letters.
    one = [" ".join(made_up_words(i, 40)) for i in range(60)]
    two = [t.translate(str.maketrans("bdfgaeiou", "vxzjyyuöä")) for t in one]
    known = documents(spark, one[:40]).withColumn("lang", F.lit("aa")).unionByName(
        documents(spark, two[:40]).withColumn("lang", F.lit("bb")))
    found = language.identify_languages(documents(spark, [*one[40:], *two[40:], None, "123"]),
                                        language.fit_languages(known)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["aa"] * 20 + ["bb"] * 20 + ["und"] * 2


def test_texts_of_an_unlearned_language_are_rejected(spark):
    # Three made-up languages, the last with the syllables of the first turned round,
    # and a made-up text that repeats one word.
    one = [" ".join(made_up_words(i, 60)) for i in range(120)]
    two = [t.translate(str.maketrans("bdfgaeiou", "vxzjyyuöä")) for t in one]
    unlearned = [t[::-1] for t in one]
    known = documents(spark, [*one[:80], "gato " * 400]).withColumn("lang", F.lit("aa")).unionByName(
        documents(spark, two[:80]).withColumn("lang", F.lit("bb")))
    model = language.fit_languages(known)
    found = language.identify_languages(documents(spark, [*one, *two, *unlearned]), model).orderBy("doc_id").collect()
    assert [r["rejected"] for r in found] == [False] * 240 + [True] * 120


def test_language_sample_is_bounded_and_fair_when_ids_repeat(spark, monkeypatch):
    # Made-up texts; a third of the rows are copies of one, and no row has an id.
    texts = [" ".join(made_up_words(i, 30)) for i in range(400)] + [" ".join(made_up_words(400, 30))] * 200
    table = documents(spark, texts, lang="aa").withColumn("doc_id", F.lit(None).cast("long"))
    sampled = []

    def keep(vectors, labels, rows, k, found=language._centroids):
        sampled.append(vectors)
        return found(vectors, labels, rows, k)

    monkeypatch.setattr(language, "_centroids", keep)
    language.fit_languages(table, sample_rows=60)
    copies = np.unique(sampled[0], axis=0, return_counts=True)[1]
    assert 40 <= len(sampled[0]) <= 80 and 20 <= copies.max() <= 21


def test_secrets_known_to_many_owners_are_not_live(spark):
    # Made-up credentials.
    rows = [(i, f"password = abcdefghij{'XY' if i < 5 else i}99", f"s{i}") for i in range(8)] + [(8, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["secrets"] for r in secret_scan.scan_secrets(table).collect()}
    assert [found[i][0]["live"] for i in range(8)] == [False] * 5 + [True] * 3
    assert found[8] == []


def test_mix_reaches_its_targets(spark):
    rows = [(i, ["a"] if i % 4 else ["b"], 10) for i in range(2000)] + [(2000, [], 5), (2001, ["a"], None)]
    table = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    mixed = mixing.mix_sources(table, {"a": 1, "b": 1}).groupBy("sources").agg(F.sum("taken").alias("n")).collect()
    taken = {tuple(r["sources"]): r["n"] for r in mixed}
    assert abs(taken["a",] - 10_000) <= 20 and abs(taken["b",] - 10_000) <= 20


def test_plain_words_are_encoded_without_a_search_for_pieces(monkeypatch):
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = huffman.TextEncoder(definition)
    monkeypatch.setattr(huffman.TextEncoder, "PIECES", None)
    # Made-up words; the second text has only known ones.
    for text in (" ".join(made_up_words(70, 50)), " ".join(made_up_words(70, 50)[::-1]), "a  b \n c"):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, encoder.kind).tobytes()
