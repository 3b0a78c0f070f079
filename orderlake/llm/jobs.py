"""Corpus jobs over a folder of tables, one function per job.

``data_dir`` holds ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels``
(doc_id, toxic) and ``embeddings`` (vec_id, embedding, label) as ``<name>.parquet``. Tokenizer files are taken from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    bpe,
    language,
    licenses,
    passages,
    personal,
    repeats,
    sharding,
    simhash,
    toxicity,
    vectors,
)

SHARDS = 16
TOXIC = 0.7
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of equal row counts and equal source mixture."""
    dealt = sharding.interleave(table(spark, data_dir, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents and return digests of ids and decoded text."""
    return bpe.digests(table(spark, data_dir, "documents"), word_tokenizer())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint (in hex) and the group it belongs to."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take every passage of 35 words or more that occurs twice out of all documents."""
    return repeats.remove_repeats(table(spark, data_dir, "documents"))


def is_held_out(shares: int = 5, share: int = 0) -> Column:
    """One of so many shares of the documents, by a checksum of their id, never trains a model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % shares == share, F.lit(False))


def language_model(documents: DataFrame, bounded: bool = True) -> language.Model:
    """The language model learned from the documents that are not held out."""
    pieces = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY))
    return language.train(documents.where(~is_held_out()), pieces, bounded)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text."""
    documents = table(spark, data_dir, "documents")
    found = language.identify(documents, language_model(documents, bounded=False))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of it found."""
    return passages.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every standard license notice that a document carries."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by form and by context."""
    found = personal.find(table(spark, data_dir, "documents"))
    return found.drop("text_key").withColumn("spans", personal.spelled("spans"))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a 16-byte code, with the error per vector and per label."""
    books, coded = vectors.compress(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return vectors.with_label_error(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vectors.digest(books)).alias("codebooks_sha256"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a third of the documents never trains the model."""
    documents, held_out = table(spark, data_dir, "documents"), is_held_out(3, 1)
    model = toxicity.train(documents, table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
