"""Corpus jobs over the ``documents``, ``labels`` and ``embeddings`` tables.

Each takes a session and the folder that holds the tables, applies one operator
of this package to the whole table and returns one row per document or match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folderflow.llm import (bpe, divergence, huffman, jaccard, language, licenses, mixing, neighbours, periodic, repeats,
                            secret_scan, simhash, toxicity)
from folderflow.session import fresh_dir


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(key: str, folds: int) -> F.Column:
    """A fixed split of rows into folds by the checksum of their id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def cycled_weights(sources: list) -> dict:
    """Weights 5, 2, 1, repeating, over the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words each document gives to a corpus mixed by source weights."""
    sized = read_table(spark, tables, "documents").select(
        "doc_id", F.array("source").alias("sources"), mixing.word_count().alias("size"))
    mixed = mixing.materialize(mixing.mix_sources(sized, cycled_weights))
    source = F.element_at("sources", 1)
    sizes = {r["s"]: r["n"] for r in mixed.groupBy(source.alias("s")).agg(F.sum("size").alias("n")).collect()}
    targets = mixing.share_by_weight(sizes, cycled_weights(list(sizes)))
    by_source = F.broadcast(spark.createDataFrame(
        [(s, n, targets[s]) for s, n in sizes.items()], "source string, source_size long, target double"))
    return mixed.join(by_source, source.eqNullSafe(by_source["source"]), "left").select(
        "doc_id", "size", "source_size", "target", "taken", "repeats")


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    decoded = bpe.decode_texts(bpe.encode_texts(documents))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = read_table(spark, tables, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit_languages(documents.where(~held_out))
    return language.identify_languages(
        documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, with those that look live counted apart."""
    documents = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["kind"] < len(secret_scan.BASE_KINDS))
    return secret_scan.scan_secrets(documents).select(
        "doc_id", *[secret_scan.count_kind(spans, k).alias(f"n_{k}") for k in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.describe_spans(base), 256).alias("base_sha256"),
        secret_scan.describe_spans(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard.near_duplicate_groups(read_table(spark, tables, "documents"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from written token files."""
    path = fresh_dir(spark, "tokens")
    huffman.write_token_files(read_table(spark, tables, "documents"), path)
    return huffman.read_token_files(spark, path, keep_ids=False)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    documents = read_table(spark, tables, "documents")
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, tables, "labels").where(~held_out).join(documents.select("doc_id"), "doc_id", "left_semi")
    # At most 2,000 ids and labels; the texts themselves are not shuffled.
    picked = F.broadcast(toxicity.pick_labelled(labels))
    model = toxicity.fit_toxicity(documents.select("doc_id", "text").join(picked, "doc_id"))
    scored = toxicity.score_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, beside those of a half-replaced copy and of the next document.

    ``similar_group`` is shared by all documents whose fingerprints are linked by small distances.
    """
    compared = simhash.materialize(simhash.compare_with_edits(read_table(spark, tables, "documents")))
    groups = simhash.similar_fingerprints(compared).withColumnRenamed("group", "similar_group")
    return compared.join(groups, "fingerprint", "left").select(*compared.columns, "similar_group")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without the passages that occur more than once."""
    return repeats.remove_repeats(read_table(spark, tables, "documents"), keep_text=False)


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How much the sources of each language differ, and the terms that set each one apart."""
    return divergence.audit_sources(read_table(spark, tables, "documents"))


def periodic_runs_of(documents: DataFrame) -> DataFrame:
    """Number and digest of each document's periodic runs, its most repetitive one, and what it collapses to."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    # Periods are compared as fractions, without rounding.
    order = """CASE WHEN a.length * b.period > b.length * a.period THEN -1
                    WHEN a.length * b.period < b.length * a.period THEN 1
                    WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1)
                    ELSE CAST(SIGN(a.period - b.period) AS INT) END"""
    top = F.get(F.expr(f"array_sort(runs, (a, b) -> {order})"), F.lit(0))
    return periodic.collapse_runs(documents).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in every document; the counts and places are those of three common notices."""
    common = ("under the mit license", "apache license version 2", "cc by nc")
    base = F.filter("notices", lambda n: n["phrase"].isin(*common))
    places = F.transform(base, lambda n: n["word"])

    def names(notices) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.flatten(F.transform(notices, lambda n: n["labels"])))), ",")

    return licenses.scan_licenses(read_table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), names(base).alias("base_labels"), names("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["strictness"])), F.lit(0.0)).alias("score"))
