"""Quality scores learned from trusted good documents and unlabelled web text.

Bad documents need no labels. A small network is trained with the non-negative
unbiased risk of positive-unlabelled learning: the unlabelled text stands for
the bad documents once the share of good ones among it, the class prior, is
taken out. The prior is estimated from the same two samples.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most about so many rows of each sample are fitted; scoring covers every row.
SAMPLE_ROWS = 20_000

MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
HIDDEN = 24
EPOCHS = 60
BATCH = 512
RATE = 0.01
DECAY = 1e-4


def features(text: str | None) -> np.ndarray:
    """Numbers that describe a whole text, independent of its language and topic.

    They cover the mix of characters, the lengths of words and lines, and how
    much words, word pairs and lines repeat. Null counts as empty.
    """
    data = (text or "").encode("utf-8", "replace")
    size = max(1, len(data))
    byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower, digits = byte[65:91].sum(), byte[97:123].sum(), byte[48:58].sum()
    words = data.split()
    n = max(1, len(words))
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    lines = [x for x in data.split(b"\n") if x.strip()]
    pairs = set(zip(words, words[1:], strict=False))
    kinds = len(set(words))
    same = sum(map(bytes.__eq__, words, words[1:]))
    tidy = [w for w in lines if w.rstrip()[-1:] in b".!?"]
    shares = [
        upper / max(1, upper + lower), digits / size, byte[128:].sum() / size, byte[10] / size,
        byte[[9, 32]].sum() / size, byte[:9].sum() / size, same / n, 1 - len(pairs) / max(1, n - 1),
        1 - len(set(lines)) / max(1, len(lines)), len(tidy) / max(1, len(lines)), kinds / n,
    ]
    marks = np.log1p(1000 * byte[list(MARKS)] / size)
    sizes = [np.log1p(len(words)), np.log1p(len(lines)), np.log1p(n / max(1, len(lines))),
             lengths.mean() / 10, lengths.std() / 10, np.log1p(lengths.max()),
             np.log(kinds + 1) / np.log(n + 2)]
    return np.concatenate([shares, marks, sizes]).astype(np.float32)


FEATURES = len(features(None))


def feature_column(text: Column) -> Column:
    """:func:`features` of each text as an array of floats."""

    @F.arrow_udf("array<float>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([features(t) for t in texts.to_pylist()], pa.list_(pa.float32()))

    return of(text)


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row of features is a good document."""
        return 1 / (1 + np.exp(-_forward(self.weights, self._standard(x))[0]))

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.tanh(x @ w1 + b1)
    return np.clip(hidden @ w2 + b2, -30, 30), hidden


def _gradient(
    weights: tuple[np.ndarray, ...], x: np.ndarray, slope: np.ndarray, hidden: np.ndarray
) -> list[np.ndarray]:
    """Gradient of a loss whose slope by the network's output is ``slope``."""
    back = np.outer(slope, weights[2]) * (1 - hidden**2)
    return [x.T @ back, back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)[0]]


def train(
    good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 1
) -> tuple[np.ndarray, ...]:
    """Minimise the non-negative unbiased risk with the logistic loss.

    The risk is ``prior * R(good as 1) + max(0, R(unlabelled as 0) - prior *
    R(good as 0))``. Where the second part falls below zero in a batch, the
    step goes the other way, so the network cannot profit from that part.
    """
    rng = np.random.default_rng(seed)
    d = good.shape[1]
    weights = [rng.normal(0, d**-0.5, (d, HIDDEN)), np.zeros(HIDDEN),
               rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    steps = max(1, -(-len(unlabelled) // BATCH))
    for t in range(1, max(EPOCHS * steps, 600) + 1):
        p, u = good[rng.integers(0, len(good), BATCH)], unlabelled[rng.integers(0, len(unlabelled), BATCH)]
        (zp, hp), (zu, hu) = _forward(weights, p), _forward(weights, u)
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        bad_part = [a - b for a, b in zip(
            _gradient(weights, u, su / len(u), hu),
            _gradient(weights, p, prior * sp / len(p), hp), strict=True)]
        if negative >= 0:
            good_part = _gradient(weights, p, prior * (sp - 1) / len(p), hp)
            step = [a + b for a, b in zip(good_part, bad_part, strict=True)]
        else:
            step = [-g for g in bad_part]
        rate = RATE * (1 - t / (max(EPOCHS * steps, 600) + 1)) + 1e-5
        for i, g in enumerate(step):
            g = g + DECAY * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**t)) / (
                np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)
    return tuple(weights)


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good documents among the unlabelled, from scores of rows not trained on.

    Above a high enough score only good documents are left, so the share of the
    unlabelled above it, over the share of the good above it, comes down to the
    prior. The smallest such ratio is taken, with a margin for chance in small
    tails.
    """
    good, unlabelled = np.sort(good), np.sort(unlabelled)
    cuts = np.quantile(good, np.linspace(0, 0.95, 96))
    above_good = 1 - np.searchsorted(good, cuts) / len(good)
    above_all = 1 - np.searchsorted(unlabelled, cuts) / len(unlabelled)
    margin = np.sqrt(np.log(20) / 2) * (len(good) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((above_all + margin) / above_good)
    return float(np.clip(above_all[best] / above_good[best], 0.01, 0.99))


def fit_arrays(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit on rows of features: trusted good documents, and unlabelled ones.

    With no good or no unlabelled rows nothing can be learned, and every
    document scores one half.
    """
    if not len(good) or not len(unlabelled):
        zero = (np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.zeros(()))
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), zero, 0.5)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    blank = QualityModel(mean, scale, (), 0.5)
    p, u = blank._standard(good), blank._standard(unlabelled)
    half = train(p[::2], u[::2], 0.5)
    tests = (p[1::2], u[1::2]) if len(p) > 1 and len(u) > 1 else (p, u)
    prior = estimate_prior(*(_forward(half, x)[0] for x in tests))
    return QualityModel(mean, scale, train(p, u, prior), prior)


def sample(docs: DataFrame, rows: int, seed: int) -> DataFrame:
    """About ``rows`` rows of ``docs``, the same ones each time, chosen by a hash of the id."""
    share = min(1.0, rows / max(1, docs.count()))
    return docs.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < share * (1 << 20))


def fit(docs: DataFrame, good_ids: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``docs``, of which those in ``good_ids`` (``doc_id``) are trusted to be good.

    The unlabelled text is a sample of all of ``docs``. About ``rows`` rows of
    either kind are fitted, on the driver.
    """
    good = sample(good_ids.where("doc_id is not null").distinct(), rows, 1)
    texts = docs.select("doc_id", "text")
    picked = [
        texts.join(good, "doc_id", "left_semi").withColumn("good", F.lit(True)),
        sample(texts, rows, 2).withColumn("good", F.lit(False)),
    ]
    found = (
        picked[0].unionByName(picked[1])
        .select("doc_id", "good", feature_column(F.col("text")).alias("x"))
        .toPandas().sort_values(["good", "doc_id"], kind="stable")
    )
    x = np.array(found["x"].tolist(), np.float64).reshape(-1, FEATURES)
    is_good = found["good"].to_numpy(bool)
    return fit_arrays(x[is_good], x[~is_good])


def score(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that each whole text is good. Null and empty texts get a score too."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(model.score(np.array([features(t) for t in texts.to_pylist()], np.float64)))

    return of(text)
