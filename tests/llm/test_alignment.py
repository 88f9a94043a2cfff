"""Token alignment compared with a plain version that works on the bytes of whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from millstream.llm.alignment import PairAligner, align_tokens, link_statistics
from millstream.llm.encoding import tokenizer_file
from millstream.llm.queries import aligned_tokens
from millstream.llm.shared import stored

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

# made-up texts: scripts, characters of several tokens, byte pieces, odd white space, special tokens as text
TEXTS = [None, "", " ", "a", "a  b", " a b ", "a \n b", "one\ntwo three\n\nfour", "x\ty z\r\nq", "naïve Ärger, ça|",
         "日本語 🙂x 𒀀b 𒀁", "\n𒀀\n𒀀 𒀀", "<s> </s> <|endoftext|>", "<0x41> ok", "keeps ▁ no piece mark", "\x00a\x1c b\x85 c",
         "é ﬁ x​ y\xa0z", "word " * 3000, "längereswort" * 2000, "same text", "same text"]


def _plain(text, aligner):
    """Ids and byte ends of both tokenizers over a whole text, or None."""
    if not text:
        return None
    a = aligner.a.encode(" " + text, add_special_tokens=False)
    ids_b = aligner.b.encode(text)
    bytes_a = [aligner.bytes_a[i] for i in a.ids]
    bytes_b = [aligner.bytes_b[i] for i in ids_b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None

    def spans(ids, tokens):
        at, found = 0, []
        for i, t in zip(ids, tokens):
            at += len(t)
            found.append((at, i))
        return found
    return spans(a.ids, bytes_a), spans(ids_b, bytes_b)


def expected(texts):
    """What the aligned texts should give: counts, digest and statistics of links, by text."""
    aligner = PairAligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    plain = [_plain(t, aligner) for t in texts]
    links = []
    for p in plain:
        by_end = dict(p[1]) if p else {}
        links.append([(i, by_end[end]) for end, i in p[0] if end in by_end] if p else [])
    counts, most = Counter(x for own in links for x in own), defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    rows = []
    for p, own in zip(plain, links):
        groups = []
        if p:
            shared = sorted({e for e, _ in p[0]} & {e for e, _ in p[1]})
            sides = []
            for side in p:
                cut, k = [], 0
                for border in shared:
                    ids = []
                    while k < len(side) and side[k][0] <= border:
                        ids.append(str(side[k][1]))
                        k += 1
                    cut.append(",".join(ids))
                sides.append(cut)
            groups = [f"{x}|{y}" for x, y in zip(*sides)]
        rows.append((len(p[0]) if p else 0, len(p[1]) if p else 0, len(groups), len(own),
                     sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own),
                     hashlib.sha256(";".join(groups).encode()).hexdigest() if p else ""))
    return rows


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _aligned(spark, texts):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id bigint, text string, block string")
    return align_tokens(docs.repartition(3), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def test_alignment_equals_whole_texts(spark):
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    kept = stored(_aligned(spark, TEXTS).select("*", digest), "aligned")
    rows = link_statistics(kept).orderBy("doc_id").select(COLUMNS).collect()
    assert [tuple(r) for r in rows] == expected(TEXTS)
    assert rows[TEXTS.index("keeps ▁ no piece mark")]["n_a"] == 0 < rows[TEXTS.index("<0x41> ok")]["n_a"]


def test_forgotten_words_are_learned_again():
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    small, large = PairAligner(*files, max_words=3), PairAligner(*files)
    assert [small.align([t])[0] for t in TEXTS] == large.align(TEXTS)


def test_tables_without_tokens(spark):
    rows = link_statistics(stored(_aligned(spark, [None, ""]), "no-tokens")).collect()
    assert [(r["n_a"], r["n_links"], r["count_sum"]) for r in rows] == [(0, 0, 0)] * 2
    assert link_statistics(stored(_aligned(spark, ["x"]).limit(0), "none")).count() == 0


def test_documents(spark, small_dir):
    docs = [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()]
    rows = aligned_tokens(spark, small_dir).orderBy("doc_id").select(COLUMNS).collect()
    assert [tuple(r) for r in rows] == expected(docs)
