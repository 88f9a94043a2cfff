"""A raw document table made ready for training: five stages, each written before the next one starts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.decontamination import benchmark_matches
from millstream.llm.encoding import tokenizer_file
from millstream.llm.language_id import identify_language
from millstream.llm.packing import pack_texts
from millstream.llm.queries import surrogate_key
from millstream.llm.shared import read_table, stored
from millstream.llm.simhash import near_duplicates
from millstream.llm.surrogates import replace_private


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number of each row's own, so that null and repeated doc_ids do no harm."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter (null and empty ones too), and those as likely in another language.

    If no document has a language label, there is nothing to compare with, and all with a letter stay. Repeated rows stay.
    """
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text", "lang")
    if rows.where("lang is not null and text is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(rows, rows, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return found.where("lang_pred != 'und' and score >= 0.5").select("_row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, verbatim or edited."""
    rows = numbered(docs)
    leaks = benchmark_matches(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def with_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets; ``n_chars`` follows the new text."""
    replaced = replace_private(docs, surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training sequences of at most 2048."""
    return pack_texts(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, max_words=300_000)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", in_a_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("private data", with_surrogates),
    ("sequences", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is kept in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
