"""Toxicity of texts: a weighted lexicon, found by Aho-Corasick in folded text.

Folding undoes common disguises: letters of other scripts and digits that stand
for Latin letters. The lexicon holds the words that labelled toxic documents have
far more often than the others do. Phrases in which such a word is harmless are
exceptions. The weights that a text collects are set against its length.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.llm.common import stored

# At most so many labelled documents are learned from, chosen by a hash of the id.
LABELLED_ROWS = 100_000
# Strongest words and phrases that a lexicon holds at most.
LEXICON_WORDS = 20_000
# Words that chance alone would be expected to bring into the lexicon.
CHANCE_WORDS = 1.0
# Toxic documents must hold a lexicon word at least so many times as often as the others.
LEAST_LEAD = 5
# Documents that must hold a phrase before it can be an exception.
EXCEPTION_DOCS = 5

# Cyrillic and Greek letters that look like Latin ones, then digits in place of letters.
HOMOGLYPHS = str.maketrans(
    "авеикмнорстухіѕјԁԛԝαβεικνορτυχ" + "013457",
    "abeukmhopctyxisjdqwabeikvoptux" + "oleast")
WORD = re.compile(r"\w+")


def fold(text: str | None) -> str:
    """The words of ``text`` in lower case without disguises, with a space before and after each."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return f" {' '.join(WORD.findall(text.lower().translate(HOMOGLYPHS)))} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of folded words, harmless phrases, and how hits and length become a score."""

    words: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float]


@lru_cache(maxsize=2)
def matcher(model: ToxicityModel) -> ahocorasick.Automaton:
    """The automaton for a model's words and exceptions, kept for the life of the process."""
    found = ahocorasick.Automaton()
    for word, weight in model.words:
        found.add_word(f" {word} ", (weight, len(word)))
    for phrase in model.exceptions:
        found.add_word(f" {phrase} ", (0.0, len(phrase)))
    found.make_automaton()
    return found


def hits(model: ToxicityModel, folded: str) -> list[tuple[int, int, float]]:
    """Start, end and weight of each lexicon word in folded text, exceptions left out."""
    if not model.words:
        return []
    found = [(end - size, end, weight) for end, (weight, size) in matcher(model).iter(folded)]
    harmless = [(a, b) for a, b, weight in found if not weight]
    toxic = [f for f in found if f[2]]
    if harmless:
        inside = np.zeros(len(folded) + 1, np.int32)
        for a, b in harmless:
            inside[a] += 1
            inside[b] -= 1
        inside = np.cumsum(inside)
        toxic = [f for f in toxic if not inside[f[0]]]
    return toxic


def evidence(model: ToxicityModel, text: str | None) -> tuple[float, float]:
    """What a text's hits weigh in all, and for each hundred words, both as logarithms."""
    folded = fold(text)
    weight = sum(w for _, _, w in hits(model, folded))
    return float(np.log1p(weight)), float(np.log1p(100 * weight / max(1, folded.count(" ") - 1)))


def _count(batches: Iterator[pa.RecordBatch], terms) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents of each batch hold each of their ``terms``."""
    for batch in batches:
        toxic, other = Counter(), Counter()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            (toxic if label else other).update(set(terms(fold(text))))
        both = list(toxic | other)
        yield pa.RecordBatch.from_arrays(
            [pa.array(both, pa.string()), pa.array([toxic[t] for t in both], pa.int64()),
             pa.array([other[t] for t in both], pa.int64())], ["term", "toxic", "other"])


def term_counts(labelled: DataFrame, terms) -> DataFrame:
    """How many toxic and other documents of ``labelled`` (``text``, ``toxic``) hold each term."""
    found = labelled.select("text", "toxic").mapInArrow(
        lambda batches: _count(batches, terms), "term string, toxic long, other long")
    return found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def log_odds(toxic_docs: int, other_docs: int) -> Column:
    """How much more often toxic documents hold a term, as a logarithm; counts are smoothed by one half."""
    return F.log((F.col("toxic") + 0.5) / (toxic_docs + 1)) - F.log((F.col("other") + 0.5) / (other_docs + 1))


def surprise(toxic_docs: int, other_docs: int) -> Column:
    """Log-likelihood ratio of a term's split between the two kinds of documents against chance."""
    n = F.col("toxic") + F.col("other")
    share = toxic_docs / max(1, toxic_docs + other_docs)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return 2 * (part(F.col("toxic"), n * share) + part(F.col("other"), n * (1 - share)))


def sample_labelled(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` different texts of ``docs`` with their label (``text``, ``toxic``), always the same ones.

    Of equal texts one counts, so that the words of a text copied many times do
    not look typical of its label. The chosen ids are few enough to broadcast.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic"))
    few = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.xxhash64("text").alias("same")).join(F.broadcast(few), "doc_id")
    chosen = texts.groupBy("same").agg(F.min(F.struct("doc_id", "toxic")).alias("first")).select("first.*")
    return docs.select("doc_id", "text").join(F.broadcast(stored(chosen)), "doc_id").select("text", "toxic")


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from the documents of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks 1 or 0.

    At most ``rows`` labels are used. Without documents of both kinds nothing is
    learned: the lexicon is empty, and every text scores one half or less.
    """
    labelled = sample_labelled(docs, labels, rows)
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_other:
        return ToxicityModel((), (), (0.0, 0.0, 0.0))
    odds, rare = log_odds(n_toxic, n_other), surprise(n_toxic, n_other)
    counts = term_counts(labelled, str.split).persist()
    limit = 2 * np.log(max(1, counts.count()) / CHANCE_WORDS)
    strongest = counts.where((odds > float(np.log(LEAST_LEAD))) & (rare > float(limit))).select("term", odds.alias("weight"), rare.alias("rare"))
    words = strongest.orderBy(F.desc("rare"), "term").limit(LEXICON_WORDS).collect()
    counts.unpersist()
    lexicon = ToxicityModel(tuple((r.term, r.weight) for r in words), (), (0.0, 0.0, 0.0))
    phrases = term_counts(labelled, lambda folded: around_hits(lexicon, folded)).where(
        (odds < 0) & (F.col("other") >= EXCEPTION_DOCS))
    harmless = phrases.orderBy(F.desc("other"), "term").limit(LEXICON_WORDS).collect()
    lexicon = ToxicityModel(lexicon.words, tuple(r.term for r in harmless), lexicon.curve)
    found = labelled.select("toxic", evidence_column(F.col("text"), lexicon).alias("x")).toPandas()
    x = np.array(found["x"].tolist(), np.float64).reshape(-1, 2)
    return ToxicityModel(lexicon.words, lexicon.exceptions, fit_curve(x, found["toxic"].to_numpy(np.float64)))


def around_hits(lexicon: ToxicityModel, folded: str) -> Iterator[str]:
    """Each lexicon word of a folded text together with the word before it, and with the one after it."""
    for start, end, _ in hits(lexicon, folded):
        before, after = folded.rfind(" ", 0, start - 1), folded.find(" ", end + 1)
        if before >= 0:
            yield folded[before + 1:end]
        if after >= 0:
            yield folded[start:after]


def fit_curve(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of ``toxic`` on the two columns of ``x``, by Newton's method."""
    z = np.c_[np.ones(len(x)), x]
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (toxic - p) - 1e-2 * w
        w += np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + 1e-2 * np.eye(3), slope)
    return tuple(map(float, w))


def evidence_column(text: Column, model: ToxicityModel) -> Column:
    """:func:`evidence` of each whole text, as an array."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([evidence(model, t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return of(text)


def score(text: Column, model: ToxicityModel) -> Column:
    """How likely each whole text is toxic, from 0 to 1. Null and empty texts count as texts without hits."""
    x = evidence_column(text, model)
    a, b, c = map(F.lit, model.curve)
    return 1 / (1 + F.exp(-(a + b * x[0] + c * x[1])))
