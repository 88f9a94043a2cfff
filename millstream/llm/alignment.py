"""Which tokens of one tokenizer stand for which tokens of another, for moving logits or embeddings between models."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.shared import extended, slices

#: A link is ``id_a << 32 | id_b``.
ID_BITS = 32
#: Links of the texts that are counted together; eight bytes each.
BLOCK_LINKS = 500_000

ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>, block bigint"
STATISTICS = "n_links bigint, n_best bigint, count_sum bigint"


def token_ends(spans: Sequence[tuple[int, int]], tokens: Sequence[bytes], borders: Sequence[int]) -> list[int]:
    """The byte at which each token ends.

    ``spans`` are the tokenizer's own, in units that start at the bytes ``borders``. A span is right where
    it isn't empty and the next one starts behind it. Several tokens within one character have empty or
    overlapping spans; there the tokens' own bytes are counted on.
    """
    ends, at = [], 0
    for k, (begin, end) in enumerate(spans):
        whole = begin < end and (k + 1 == len(spans) or spans[k + 1][0] >= end)
        at = borders[end] if whole else at + len(tokens[k])
        ends.append(at)
    return ends


#: A word's or text's tokens of A and of B, its groups, the groups as text, and the links as packed numbers.
#: Plain tuples, as Python's garbage collector leaves those alone.
Aligned = tuple[int, int, int, str, bytes]


class PairAligner:
    """Aligns the tokens of a byte-level ``tokenizers`` file (A) with those of a ``sentencepiece`` model (B).

    Both see the text behind a space; B adds it by itself. Neither joins characters across a space or a
    line break that stands between two visible characters, so the words there are aligned once and kept.
    """

    #: Before a single space or line break between visible characters.
    WORDS = re.compile(r"(?<=\S)(?=[ \n]\S)")

    def __init__(self, tokenizer_path: str, model_path: str, max_words: int = 600_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.a, self.b = Tokenizer.from_file(tokenizer_path), SentencePieceProcessor(model_file=model_path)
        self.a.encode_special_tokens = True
        # letters below 256 stand for the byte of their number, the others in order for the remaining bytes
        letters = sorted(ByteLevel.alphabet())
        own = {c: ord(c) for c in letters if ord(c) < 256}
        own |= dict(zip(letters[len(own):], sorted(set(range(256)) - set(own.values()))))
        self.bytes_a = {i: bytes(map(own.get, t)) for t, i in self.a.get_vocab().items() if own.keys() >= set(t)}
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        # words in use move on from the older half, the others go with it
        self.max_words, self.words, self.older = max_words // 2, {}, {}

    def _learn(self, words: list[str]) -> None:
        """Align words; None for those whose bytes a tokenizer changes."""
        found_a = self.a.encode_batch(words, add_special_tokens=False)
        # a word behind a line break goes without the space that B adds
        found_b = self.b.encode([w.removeprefix(" ") for w in words], return_type="proto", num_threads=1)
        for word, a, b in zip(words, found_a, found_b):
            pieces, added = list(b.pieces), word[0] != " "
            ids_a, ids_b = a.ids, [p.id for p in pieces]
            if word.isascii():
                ends_a, ends_b = [end for _, end in a.offsets], [p.end + 1 for p in pieces]
            else:
                borders = [0, *accumulate(len(c.encode()) for c in word)]
                ends_a = token_ends(a.offsets, [self.bytes_a[i] for i in ids_a], borders)
                ends_b = token_ends([(p.begin, p.end) for p in pieces], [self.bytes_b[i] for i in ids_b],
                                    range(1, borders[-1] + 2))
            if added:
                ids_b, ends_b = ids_b[1:], [end - 1 for end in ends_b[1:]]
            same = b"".join(map(self.bytes_a.get, ids_a)) == b"".join(map(self.bytes_b.__getitem__, ids_b)) == word.encode()
            self.words[word] = self._grouped(ids_a, ends_a, ids_b, ends_b) if same else None

    @staticmethod
    def _grouped(ids_a: list[int], ends_a: list[int], ids_b: list[int], ends_b: list[int]) -> Aligned:
        groups, links, a, b = [], [], 0, 0
        place = {end: k for k, end in enumerate(ends_b, 1)}
        for to_a, end in enumerate(ends_a, 1):
            if to_b := place.get(end):
                groups.append(f"{','.join(map(str, ids_a[a:to_a]))}|{','.join(map(str, ids_b[b:to_b]))}")
                links.append(ids_a[to_a - 1] << ID_BITS | ids_b[to_b - 1])
                a, b = to_a, to_b
        return len(ids_a), len(ids_b), len(groups), ";".join(groups), array("q", links).tobytes()

    def align(self, texts: list[str | None]) -> list[Aligned]:
        """Each text's alignment; nothing for an empty text or one that a tokenizer doesn't keep."""
        if len(self.words) > self.max_words:
            self.older, self.words = self.words, {}
        split = [self.WORDS.split(" " + text) if text else [] for text in texts]
        new = {w for words in split for w in words if w not in self.words}
        known = new & self.older.keys()
        self.words.update((w, self.older[w]) for w in known)
        if new := list(new - known):
            self._learn(new)
        found = []
        for words in split:
            parts = list(map(self.words.__getitem__, words))
            if not parts or None in parts:
                found.append((0, 0, 0, "", b""))
            else:
                n_a, n_b, n_groups, groups, links = zip(*parts)
                found.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)))
        return found


@lru_cache(maxsize=1)
def aligner(tokenizer_path: str, model_path: str) -> PairAligner:
    """The worker process's aligner; its words take about 250 MB at most."""
    return PairAligner(tokenizer_path, model_path)


def align_tokens(df: DataFrame, tokenizer_path: str, model_path: str, text: str = "text") -> DataFrame:
    """``df`` with its texts' tokens under both tokenizers, cut into groups at the bytes where tokens of both end.

    ``groups`` names each group's ids as ``a1,a2|b1``, joined by ``;``. ``links`` holds one number
    for each pair of tokens that end together, ``id_a << 32 | id_b``. ``block`` numbers runs of rows for
    ``link_statistics``. A text that is null or empty, or whose characters a tokenizer changes, has no tokens.
    Columns of ``df`` with the names of the new ones are replaced.
    """
    new = [part.split()[0] for part in ALIGNED.split(", ")]
    df = df.select(*[c for c in df.columns if c not in new or c == text])
    schema = extended(df.drop(*new), ALIGNED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block, held = aligner(tokenizer_path, model_path), TaskContext.get().partitionId() << 32, 0
        for batch in slices(batches, 200):
            found, blocks = pair.align(batch.column(text).to_pylist()), []
            for one in found:
                blocks.append(block)
                held += one[2]
                if held > BLOCK_LINKS:
                    block, held = block + 1, 0
            borders = pa.array([0, *accumulate(one[2] for one in found)], pa.int32())
            links = pa.ListArray.from_arrays(borders, np.frombuffer(b"".join(one[4] for one in found), np.int64))
            counts = [pa.array([one[k] for one in found], pa.int64()) for k in range(3)]
            made = *counts, pa.array([one[3] for one in found], pa.string()), links, pa.array(blocks, pa.int64())
            own = {n: batch.column(n) for n in batch.schema.names if n not in new}
            yield pa.RecordBatch.from_pydict(own | dict(zip(new, made)))

    return df.mapInArrow(run, schema)


def _look_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """The rows of a block with sums over their links, found in the counts of the block's pairs."""
    counts = counts.sort_by("pair")
    links = rows.column("links").combine_chunks()
    at = np.searchsorted(counts.column("pair").to_numpy(), links.flatten().to_numpy())
    borders = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
    sums = [np.concatenate([[0], np.cumsum(counts.column(c).to_numpy()[at])]) for c in ("best", "count")]
    rows = rows.drop_columns(["links", "block"])
    for name, values in zip(("n_links", "n_best", "count_sum"), [np.diff(borders), *(np.diff(s[borders]) for s in sums)]):
        rows = rows.append_column(name, pa.array(values, pa.int64()))
    return rows


def link_statistics(aligned: DataFrame) -> DataFrame:
    """How usual each row's links are among those of all rows.

    ``n_links`` is their number, ``n_best`` how many tie B's token to the A token it is most often linked
    with (ties included), ``count_sum`` the sum of their pairs' counts over all rows. ``aligned`` comes from
    ``align_tokens`` and has been stored, as it is read twice. Rows meet the counts in blocks: each block asks
    for a pair once, so a frequent pair has a row for each block, not for each text.
    """
    asked = (aligned.select(F.col("block").alias("asked_by"), F.explode("links").alias("pair"))
             .groupBy("asked_by", "pair").agg(F.count("*").alias("n")))
    totals = asked.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("id_b", F.col("pair") % (1 << ID_BITS))
    most = totals.groupBy("id_b").agg(F.max("count").alias("most"))
    totals = totals.join(most, "id_b").select("pair", "count", (F.col("count") == F.col("most")).cast("bigint").alias("best"))
    counts = asked.join(totals, "pair").select("asked_by", "pair", "count", "best")
    schema = extended(aligned.drop("links", "block", "n_links", "n_best", "count_sum"), STATISTICS)
    rows = aligned.drop("n_links", "n_best", "count_sum")
    return rows.groupBy("block").cogroup(counts.groupBy("asked_by")).applyInArrow(_look_up, schema)
