"""Encoding, token files, packing and shards on small rows, compared with plain versions."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millstream.llm.encoding import TextEncoder, tokenizer_file
from millstream.llm.packing import pack_texts
from millstream.llm.sharding import assign_shards
from millstream.llm.token_files import TokenReader, read_documents, write_token_files

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

# made-up texts with odd white space, scripts, special tokens and lengths
TEXTS = [None, "", " ", "a", "a  b", " a b", "a \n b", "one\ntwo three\n\nfour", "x\ty z\r\nq", "it's <|endoftext|> fine",
         "naïve Ärger, STRASSE!! ça|", "ΑΣ ΟΔΟΣ 日本語 テスト", "b\x85 c \x00 d", "word " * 5000, "same text", "same text"]
SCHEMA = "doc_id bigint, text string, ids string"


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "other column") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_memo_equals_the_library(name):
    enc = TextEncoder(tokenizer_file(name), max_words=50)
    texts = [t or "" for t in TEXTS] + [f"q {t} r" for t in TEXTS]
    for text, ids in zip(texts, enc.encode(texts)):
        assert np.frombuffer(ids, enc.dtype).tolist() == enc.words.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    files = write_token_files(_docs(spark), f"file://{tmp_path}/tokens", path, end_id=2, length=64)
    enc, start = TextEncoder(path), 0
    for row, text in zip(read_documents(files).orderBy("doc_id").collect(), TEXTS):
        want = np.append(np.frombuffer(enc.encode([text or ""])[0], enc.dtype), 2)
        assert (row["start"], row["n_tokens"]) == (start, len(want))
        assert np.frombuffer(row["ids"], "<u4").tolist() == want.tolist()
        start += len(want)
    first = files.orderBy("shard").first()
    ids, mask = TokenReader(first["path"]).sequence((first["n_tokens"] - 1) // 64)
    assert len(ids) == 64 and mask.sum() == (first["n_tokens"] - 1) % 64 + 1
    assert read_documents(write_token_files(_docs(spark).limit(0), f"file://{tmp_path}/none", path, 2)).count() == 0


def test_packing_keeps_every_token_once(spark):
    path = tokenizer_file("word_bpe_49k.json")
    rows = pack_texts(_docs(spark), path, end_id=0, capacity=100).collect()
    enc, sequences, pieces = TextEncoder(path), defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], bytes(r["ids"])))
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) <= 100
    for doc, text in enumerate(TEXTS):
        own = sorted(pieces[doc])
        got = np.frombuffer(b"".join(x for *_, x in own), "<u4").tolist()
        assert got == [*np.frombuffer(enc.encode([text or ""])[0], enc.dtype).tolist(), 0]
        assert [s for _, s, _ in own] == [100 * k for k in range(len(own))]
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 100) + 1


def test_shards_move_only_to_the_new_one(spark):
    df = spark.range(3000).select(F.when(F.col("id") > 0, F.col("id") % 2900).alias("doc_id"), F.lit("x").alias("shard"))
    rows = assign_shards(df, "doc_id", 7, F.lit(1), runs=5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(7))
    moved = [r for r in rows if r["shard"] != r["grown_shard"]]
    assert {r["grown_shard"] for r in moved} == {7} and 250 < len(moved) < 500
    assert {(r["doc_id"], r["grown_shard"]) for r in rows} == {
        (r["doc_id"], r["shard"]) for r in assign_shards(df, "doc_id", 8, F.lit(1)).collect()}
    assert zlib.crc32(b"") == spark.range(1).select(F.crc32(F.lit(b""))).first()[0]
