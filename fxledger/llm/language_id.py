"""Language identification of texts that may mix languages.

Each word has a likelihood under every known language, from the character
n-grams in it. A document is a mixture: expectation-maximisation estimates what
share of its words each language explains, and a penalised likelihood decides
how many languages the document really has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
SMOOTHING = 0.5
ROUNDS = 12
# Odd multipliers that mix one, two or three neighbouring characters into a bucket.
MIXERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams in ``text``, and where each word starts among them.

    Words are runs of letters in lower case. There is a column for each letter
    and one for the start of each word, with the buckets of the one, two and
    three characters from there; none of them reaches past the word's end mark.
    What would is in bucket ``BUCKETS``.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    marked = np.zeros(np.count_nonzero(kept) + 3, np.uint32)
    marked[1:-2] = (codes * letter)[kept]
    # A text that ends in a letter needs a closing mark; any other has it already.
    size = len(marked) - (2 if len(letter) and letter[-1] else 3)
    one, two, three = marked[:size], marked[1:size + 1], marked[2:size + 2]
    mixed = np.empty((3, size), np.uint32)
    mixed[0] = one
    mixed[1] = one + two * MIXERS[1] + MIXERS[2]
    mixed[2] = mixed[1] + three * MIXERS[2] + MIXERS[1]
    mixed ^= mixed >> np.uint32(15)
    mixed *= MIXERS[0]
    mixed >>= np.uint32(32 - BUCKET_BITS)
    mixed[2, two == 0] = BUCKETS
    return mixed, np.flatnonzero(one == 0)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram buckets: a row for each language, a column for each bucket.

    A last column of zeros stands for n-grams that do not count.
    """

    languages: list[str]
    log_p: np.ndarray

    def word_scores(self, text: str | None) -> np.ndarray:
        """Log-likelihood of each word of ``text`` (columns) under each language (rows)."""
        grams, starts = ngrams(text)
        if not len(starts):
            return np.empty((len(self.languages), 0))
        return np.array([np.add.reduceat(p.take(grams).sum(axis=0), starts) for p in self.log_p])


def count_ngrams(docs: DataFrame) -> DataFrame:
    """N-gram counts of every document that has a language: ``lang``, ``bucket``, ``n``.

    Each task adds up its own documents, so what is shuffled has at most one
    row for each language, bucket and task.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = grams.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                total += np.bincount(ngrams(text)[0].ravel(), minlength=BUCKETS + 1)
        for lang, total in grams.items():
            used = np.flatnonzero(total[:BUCKETS])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                ["lang", "bucket", "n"],
            )

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted = known.select("lang", "text").mapInArrow(tally, "lang string, bucket long, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all of ``docs``; rows without either teach nothing.

    The model holds ``BUCKETS`` numbers for each language, however many
    documents there are.
    """
    counts = count_ngrams(docs).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    at = {lang: i for i, lang in enumerate(languages)}
    table[counts["bucket"].to_numpy(np.int64), counts["lang"].map(at).to_numpy(np.int64)] += (
        counts["n"].to_numpy()
    )
    log_p = np.append(np.log(table / table.sum(axis=0)), np.zeros((1, len(languages))), axis=0)
    return LanguageModel(languages, np.ascontiguousarray(log_p.T, np.float32))


def mixture(log_p: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages in one document, and the log-likelihood they reach.

    ``log_p`` has a row for each language and a column for each word.
    """
    top = log_p.max(axis=0)
    p = np.exp(log_p - top)
    share = np.full(len(p), 1 / len(p), p.dtype)
    if len(p) > 1:
        for _ in range(ROUNDS):
            share = share * (p @ (1 / (share @ p))) / p.shape[1]
    return share, float((np.log(share @ p) + top).sum(dtype=np.float64))


def choose(log_p: np.ndarray) -> tuple[int, float]:
    """The main language of a document (a row of ``log_p``) and its share of the words.

    Languages are taken in order of their share in the full mixture. One more
    is accepted while it raises the log-likelihood by more than half the log of
    the word count, which is the Bayesian information criterion's penalty.
    """
    share, best = mixture(log_p)
    order = np.argsort(-share, kind="stable")
    penalty = 0.5 * np.log(log_p.shape[1]) + 1e-6
    size, reached = 1, float(log_p[order[0]].sum(dtype=np.float64))
    shares = np.ones(1)
    while size < len(order) and best - reached > penalty:
        wider, likelihood = mixture(log_p[order[:size + 1]])
        if likelihood - reached <= penalty:
            break
        size, reached, shares = size + 1, likelihood, wider
    main = int(shares.argmax())
    return int(order[main]), float(shares[main])


def predict(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score>`` of each whole text.

    ``lang`` is the language with the largest share of the words, ``score``
    that share (0 to 1). A null text or one without a letter is ``und`` with
    score 0, and so is every text if the model knows no language.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def best(texts: pa.Array) -> pa.Array:
        langs, values = [], []
        for text in texts.to_pylist():
            words = model.word_scores(text) if model.languages else np.empty((0, 0))
            lang, share = choose(words) if words.size else (None, 0.0)
            langs.append(UNDETERMINED if lang is None else model.languages[lang])
            values.append(min(1.0, share))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(values, pa.float64())], ["lang", "score"]
        )

    return best(text)
