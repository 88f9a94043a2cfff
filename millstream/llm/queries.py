"""The corpus operators applied to whole tables; each takes (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.alignment import align_tokens, link_statistics
from millstream.llm.backoff import backoff_scores
from millstream.llm.decontamination import benchmark_matches
from millstream.llm.embedding_links import similar_vectors
from millstream.llm.encoding import tokenizer_file
from millstream.llm.html_text import main_text
from millstream.llm.language_id import identify_language
from millstream.llm.mixing import mix_sources
from millstream.llm.packing import pack_texts
from millstream.llm.shared import read_table, run_folder, stored
from millstream.llm.sharding import assign_shards
from millstream.llm.simhash import near_duplicates
from millstream.llm.surrogates import replace_private
from millstream.llm.token_files import read_documents, write_token_files
from millstream.llm.whitening import whiten


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Every document's ids, written as Arrow sequence files and read back: place, count and checksum."""
    docs = read_table(spark, base, "documents")
    files = write_token_files(docs, run_folder(spark, "token-files"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_documents(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens, with a checksum of their ids."""
    pieces = pack_texts(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard of 40, its slot there, and its shard if there were 41."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id", F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.octet_length(text).alias("bytes"))
    placed = assign_shards(docs, "doc_id", 40, F.col("bytes") + 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, base, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    found = identify_language(docs.select("doc_id", "held_out", "text"), docs.where("not held_out"),
                              tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and the lowest doc_id among its near duplicates."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def surrogate_key(spark: SparkSession) -> bytes:
    """The key of surrogates from the session; without one, a new key that nobody keeps."""
    key = spark.conf.get("spark.millstream.surrogateKey", None)
    return key.encode() if key else os.urandom(32)


def private_data_replaced(spark: SparkSession, base: str) -> DataFrame:
    """Every document with surrogates in place of personal data and secrets."""
    return replace_private(read_table(spark, base, "documents").select("doc_id", "text"), surrogate_key(spark))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Each document that holds a benchmark passage, verbatim or edited, with the item and the score."""
    return benchmark_matches(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every vector's number of near duplicates under its label and the lowest vec_id of its group."""
    found = similar_vectors(read_table(spark, base, "embeddings"), least=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's stupid-backoff score under the n-gram counts of all other documents."""
    return backoff_scores(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens under two tokenizers, grouped where both end, and how usual their links are."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links", "block"),
                  "aligned-tokens")
    return link_statistics(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                        "groups_sha256")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every vector's first 16 whitened components, a row each; vectors with missing or endless entries are left out."""
    vectors = read_table(spark, base, "embeddings").where(
        F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    found = whiten(vectors.select("vec_id", steps.alias("x")), "x", components=16)
    return found.select("vec_id", "n", F.col("deviation").cast("bigint").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 3, 1, 2 in turn, and the shards they go to."""
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("rank") % 3 + 1).cast("int"))
    docs = read_table(spark, base, "documents").select(
        "doc_id", "source", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    mix = mix_sources(docs, "source", F.col("words"), "doc_id", weight, share=1.5, most=2.0)
    taken = F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, part: n + part["words"])
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                      F.array_distinct("parts.shard").alias("shards"))
