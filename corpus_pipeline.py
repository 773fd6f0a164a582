"""Prepare a training corpus: from raw documents to token ids, one stage at a time.

Each stage takes the documents that the previous one kept, decides, and returns
what remains. ``run`` applies them in order and keeps every result as a table in
the shared folder, so a lost executor never costs more than the current stage.

1. Texts too far from every known language are dropped.
2. Of each group of near duplicates, one document stays.
3. Secrets that look live are masked.
4. Sources are mixed to target weights; documents may leave or repeat.
5. Texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folderflow.llm import bpe, jaccard, language, mixing, secret_scan
from folderflow.llm.queries import cycled_weights, read_table
from folderflow.llm.storage import materialize, numbered


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text resembles one of the languages labelled in the corpus."""
    model = language.fit_languages(docs)
    found = language.identify_languages(numbered(docs), model, text=f"c{docs.columns.index('text')}")
    return found.where(~F.col("rejected")).drop("lang_pred", "score", "rejected").toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all others."""
    return jaccard.keep_one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking secrets masked and ``n_chars`` brought up to date."""
    return secret_scan.mask_live_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights; some leave, some repeat."""
    own = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    sized = numbered(docs).withColumn("sources", F.array(own["source"])).withColumn("size", mixing.word_count(own["text"]))
    mixed = mixing.mix_sources(sized, cycled_weights, key=own["doc_id"])
    return mixed.where("repeats > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select(*own.values()).toDF(*docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the text, with their number."""
    return bpe.encode_texts(docs).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("mix_sources", mix),
    ("bpe_encode", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
