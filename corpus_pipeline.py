"""From raw documents to token ids: the corpus pipeline.

Each stage takes what the one before kept, written as Parquet and read again:

1. ``language`` drops documents in no language;
2. ``near_duplicates`` keeps one document of each group of near copies;
3. ``decontaminate`` drops documents that contain a benchmark item;
4. ``personal_data`` hides personal data in the texts;
5. ``tokens`` encodes the texts and decodes the ids again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import session as sess
from orderlake.llm import bpe, jobs, language, passages, personal, simhash


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.keep_identified(docs, jobs.language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle_words=4, most=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return passages.keep_clean(docs, jobs.table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return personal.redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return bpe.encode(docs, jobs.word_tokenizer())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("personal_data", hide_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = sess.new_table_path(spark, f"corpus_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
