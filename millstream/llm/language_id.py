"""Language identification by unigrams of vocabulary pieces, summed over every way to segment a word."""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.shared import extended, slices

WORD = re.compile(r"[^\W\d_]+")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> dict[bytes, int]:
    """Pieces of a rank file (base64 bytes and rank in each line); all single bytes are pieces."""
    with open(path, "rb") as lines:
        return {base64.b64decode(x.split()[0]): int(x.split()[1]) for x in lines if x.strip()}


class PieceModel:
    """Piece probabilities per language, and the forward sums of words under them.

    ``probs[piece, language]``. A word is a space and its lower-case letters as UTF-8. The
    probability of a word is the sum over all its segmentations into pieces of the
    product of their probabilities.
    """

    def __init__(self, pieces: dict[bytes, int], probs: np.ndarray, longest: int = 12):
        self.pieces, self.probs, self.longest = pieces, probs, longest

    def lattice(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, int, dict[tuple[int, int], np.ndarray]]]:
        """Words of one length at a time: their numbers, the length, and the piece of each span (-1: none)."""
        sizes, find = np.array([len(w) for w in words]), self.pieces.get
        for n in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == n)
            for at in range(0, len(rows), 4000):
                part = rows[at:at + 4000]
                own = [words[i] for i in part.tolist()]
                yield part, n, {(s, t): np.array([find(w[s:t], -1) for w in own])
                                for t in range(1, n + 1) for s in range(max(0, t - self.longest), t)}

    def forward(self, n: int, spans: dict, rows: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Scaled forward sums at each position, and the logarithm of the scale taken out."""
        probs = np.vstack([self.probs, np.zeros(self.probs.shape[1])])
        alpha, log = [np.ones((rows, self.probs.shape[1]))], np.zeros((rows, self.probs.shape[1]))
        for t in range(1, n + 1):
            total = sum(alpha[s] * probs[spans[s, t]] for s in range(max(0, t - self.longest), t))
            alpha.append(total)
            if t % 16 == 0:  # long words would underflow
                scale = total.copy()
                for s in range(max(0, t - self.longest), t + 1):
                    alpha[s] = alpha[s] / scale
                log += np.log(scale)
        return alpha, log

    def log_probs(self, words: list[bytes]) -> np.ndarray:
        """log P(word) for each word and language."""
        out = np.empty((len(words), self.probs.shape[1]))
        for part, n, spans in self.lattice(words):
            alpha, log = self.forward(n, spans, len(part))
            out[part] = np.log(alpha[n]) + log
        return out


def fit_pieces(words: list[bytes], counts: np.ndarray, pieces: dict[bytes, int], steps: int = 3) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation over all segmentations.

    Every piece keeps a small probability, so that unseen words stay possible.
    """
    size = max(pieces.values()) + 1
    probs = np.full((size, 1), 1.0 / size)
    short = [(w, c) for w, c in zip(words, counts) if len(w) <= 40]
    words, counts = [w for w, _ in short], np.array([c for _, c in short], float)
    for _ in range(steps):
        model, seen = PieceModel(pieces, probs), np.zeros(size)
        for part, n, spans in model.lattice(words):
            p = np.append(probs[:, 0], 0.0)
            alpha, beta = [np.ones(len(part))], {n: np.ones(len(part))}
            for t in range(1, n + 1):
                alpha.append(sum(alpha[s] * p[spans[s, t]] for s in range(max(0, t - model.longest), t)))
            for s in range(n - 1, -1, -1):
                beta[s] = sum(p[spans[s, t]] * beta[t] for t in range(s + 1, min(n, s + model.longest) + 1))
            for (s, t), found in spans.items():
                share = counts[part] * alpha[s] * p[found] * beta[t] / alpha[n]
                seen += np.bincount(found + 1, share, size + 1)[1:]
        probs = ((seen + 0.01) / (seen.sum() + 0.01 * size))[:, None]
    return probs[:, 0]


def words_of(text: str) -> list[str]:
    """Runs of letters, lower case; signs such as ½ and ② aren't letters on their own."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def learn_languages(labelled: DataFrame, vocabulary_path: str, per_language: int = 400) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled(doc_id, text, lang)`` and their piece probabilities.

    Fits on about ``per_language`` rows of each language, drawn by a hash of doc_id and
    text (all rows where there are fewer). Rows without text or language don't count.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, 0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("sample")), 11) / F.lit(float(1 << 53))
    sample = known.where(draw < share[F.col("lang")])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = Counter(w for text in rows["text"] for w in words_of(text))
        probs = fit_pieces([f" {w}".encode() for w in counts], np.array(list(counts.values())), vocabulary(vocabulary_path))
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "probs": [probs.astype("<f8").tobytes()]})

    found = sorted(sample.groupBy("lang").applyInPandas(fit, "lang string, probs binary").collect())
    return [r["lang"] for r in found], np.array([np.frombuffer(r["probs"]) for r in found]).T


class Identifier:
    """Languages of texts; the log probabilities of words seen are kept, up to ``max_words``."""

    def __init__(self, languages: list[str], probs: np.ndarray, pieces: dict[bytes, int], max_words: int = 300_000):
        self.languages, self.model, self.max_words = languages, PieceModel(pieces, probs), max_words
        self.index: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def identify(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its share of the probability of all."""
        if len(self.index) > self.max_words:
            self.index, self.scores = {}, self.scores[:0]
        split = [words_of(t) for t in texts]
        new = list(set().union(*split).difference(self.index))
        if new and self.languages:
            self.index.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.vstack([self.scores, self.model.log_probs([f" {w}".encode() for w in new])])
        names, shares = [], []
        for words in split:
            if not words or not self.languages:
                names.append("und")
                shares.append(0.0)
                continue
            total = self.scores[list(map(self.index.__getitem__, words))].sum(axis=0)
            best = int(total.argmax())
            names.append(self.languages[best])
            shares.append(float(1 / np.exp(total - total[best]).sum()))
        return names, shares


def identify_language(docs: DataFrame, labelled: DataFrame, vocabulary_path: str, per_language: int = 400) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), learned from ``labelled``.

    Only the text decides. A null text, or one without a letter, is 'und' with score 0, as
    are all if nothing is labelled. Ties go to the first language by name. Equal rows get
    equal results; columns of ``docs`` with the names of the new ones are replaced.
    """
    languages, probs = learn_languages(labelled, vocabulary_path, per_language)
    model = docs.sparkSession.sparkContext.broadcast((languages, probs))  # vocabulary x languages
    kept = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(*model.value, vocabulary(vocabulary_path))
        for batch in slices(batches):
            names, shares = identifier.identify([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, extended(kept, "lang_pred string, score double"))
