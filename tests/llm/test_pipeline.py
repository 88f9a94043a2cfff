"""The corpus pipeline, and its operators on rare input that once lost text or never ended."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millstream.llm.html_text import text_blocks
from millstream.llm.language_id import words_of
from millstream.llm.surrogates import assign_surrogates, find_private

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


@needs_tokenizers
def test_pipeline_keeps_most_documents(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = found.select("doc_id").distinct()
    assert kept.count() > 0.5 * docs.count() and kept.join(docs, "doc_id", "left_anti").isEmpty()
    assert found.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048


@needs_tokenizers
def test_documents_without_labels_stay(spark):
    rows = [(1, "Some words", None, "a", 10, 0.1), (1, "Some words", None, "a", 10, 0.1), (2, None, None, "a", 0, 0.2), (3, "1 ½", None, "a", 3, 0.3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score double")
    assert [r["score"] for r in corpus_pipeline.in_a_language(spark, docs, "").collect()] == [0.1, 0.1]
    labelled = docs.union(docs.limit(1).withColumns({"doc_id": F.lit(9).cast("bigint"), "lang": F.lit("en")}))
    assert sorted((r["doc_id"], r["score"]) for r in corpus_pipeline.in_a_language(spark, labelled, "").collect()) == [(1, 0.1), (1, 0.1), (9, 0.1)]


def test_numbers_are_no_letters():
    assert words_of("½ ② x² Ünit 12 日本") == ["x²", "ünit", "日本"]


def test_every_private_address_gets_another_one(spark):
    # all made-up addresses of a private network
    ips = spark.range(65_536).select(F.lit("ip").alias("kind"), F.concat(
        F.lit("192.168."), F.floor(F.col("id") / 256).cast("string"), F.lit("."), (F.col("id") % 256).cast("string")).alias("value"))
    made = assign_surrogates(ips, b"key")
    assert made.select("surrogate").distinct().count() == made.count() == 65_536
    assert made.where("surrogate = value or surrogate not like '192.168.%'").isEmpty()


def test_long_runs_of_letters_are_searched_quickly():
    assert find_private("z" * 1_000_000 + " me@example.org")[0][:2] == ("email", "me@example.org")


@pytest.mark.parametrize("html, blocks", [
    ('<div class="content has-sidebar"><p>Text</p></div><div class="sidebar"><p>More</p></div>', ["Text"]),
    ('<article><div class="entry-header"><h1>Title</h1></div><p>a</p></article>', ["Title", "a"]),
    ("<p title=it's>one</p><p>two's</p>", ["one", "two's"]),
    ('<p title="a > b">one</p>', ["one"])])
def test_page_shapes(html, blocks):
    assert [text for text, _ in text_blocks(html)] == blocks
