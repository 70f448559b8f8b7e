"""Text quality from a regularised quadratic discriminant over document statistics.

A text is described by a few shape statistics: its length, and how often it has capitals,
symbols, bars, digits, repeated and distinct words.  Counts become smoothed log odds, so a
five-word text is not judged by chance.  Each class gets a mean and a covariance matrix that
is shrunk towards the pooled covariance and then towards its own diagonal; the score is the
difference of the two Gaussian log densities (Mahalanobis distances through Cholesky factors
that are computed once), calibrated to a probability.

The model is fitted on a bounded sample of labelled rows (``max_rows``); every document is
scored.

Defined results for odd input: NULL and empty texts have zero counts and get the score of a
text without words; repeated rows get equal scores; texts of any length are measured whole.
Without labels of both classes ``fit`` raises ``ValueError``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.sampling import labelled_sample

CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = b"#*$%&<>=^~\\{}[]"
MARKS = b"!?"
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))


def odds(count: float, of: float, prior: float, weight: float = 20.0) -> float:
    """Log odds of a share, drawn towards ``prior`` when there is little text."""
    p = (count + prior * weight) / (of + weight)
    p = min(max(p, 1e-6), 1 - 1e-6)
    return float(np.log(p / (1 - p)))


def statistics(text: str | None) -> list[float]:
    raw = (text or "").encode("utf-8", "replace")
    size = len(raw)
    words = raw.split()
    n = len(words)
    count = lambda chars: size - len(raw.translate(None, chars))
    distinct = len(set(words))
    stutter = sum(a == b for a, b in zip(words, words[1:]))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return [
        float(np.log1p(n)),
        odds(count(CAPITALS), size, 0.03, 100),
        odds(count(SYMBOLS), size, 0.002, 100),
        odds(count(b"|"), n, 0.002),
        odds(count(MARKS), n, 0.01),
        odds(count(DIGITS), size, 0.005, 200),
        odds(count(LETTERS), size, 0.8, 100),
        odds(stutter, n, 0.01),
        float(np.log((distinct + 10) / (n + 10)) + 0.15 * np.log((n + 10) / 100)),
        odds(len(lines) - len(set(lines)), len(lines), 0.02, 5),
        float(np.log((size + 60) / (n + 10))),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Class means and inverse Cholesky factors, and the calibration of their difference."""

    means: np.ndarray  # (2, d)
    factors: np.ndarray  # (2, d, d): inverse of the lower Cholesky factor
    offsets: np.ndarray  # (2,): log determinants and priors
    slope: float = 1.0
    shift: float = 0.0

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 minus that of class 0, for each row of ``x``."""
        logs = [self.offsets[c] - 0.5 * np.square((x - self.means[c]) @ self.factors[c].T).sum(1) for c in (0, 1)]
        return logs[1] - logs[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(x) + self.shift, -30, 30)))


def fit_discriminant(x: np.ndarray, y: np.ndarray, to_pooled: float = 0.1, to_diagonal: float = 0.1) -> Discriminant:
    """Fit on rows ``x`` with classes ``y`` in {0, 1}.

    ``to_pooled`` and ``to_diagonal`` are the shares of the pooled covariance and of the
    diagonal in each class covariance; both grow for a class with few rows.
    """
    counts = np.array([(y == c).sum() for c in (0, 1)])
    if not counts.all():
        raise ValueError("labels of both classes are needed")
    d = x.shape[1]
    means = np.stack([x[y == c].mean(0) for c in (0, 1)])
    scatter = [(x[y == c] - means[c]).T @ (x[y == c] - means[c]) for c in (0, 1)]
    pooled = sum(scatter) / len(x)
    factors, offsets = [], []
    for c in (0, 1):
        few = d / (counts[c] + d)
        own = scatter[c] / counts[c]
        own = (1 - max(to_pooled, few)) * own + max(to_pooled, few) * pooled
        own = (1 - max(to_diagonal, few)) * own + max(to_diagonal, few) * np.diag(np.diag(own)) + 1e-4 * np.eye(d)
        lower = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(counts[c] / len(x)) - np.log(np.diag(lower)).sum())
    model = Discriminant(means, np.stack(factors), np.array(offsets))
    slope, shift = calibrate(model.difference(x), y)
    return Discriminant(model.means, model.factors, model.offsets, slope, shift)


def calibrate(z: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[float, float]:
    """Slope and shift of a logistic curve through ``(z, y)``, by Newton steps; slope > 0."""
    scale = max(float(np.abs(z).mean()), 1e-9)
    a = np.column_stack([np.clip(z / scale, -10, 10), np.ones(len(z))])
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        grad = a.T @ (p - y) + ridge * (w - [1.0, 0.0])
        hess = (a * (p * (1 - p))[:, None]).T @ a + ridge * np.eye(2)
        step = np.linalg.solve(hess, grad)
        w = w - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(w[0]), 1e-3) / scale, float(w[1])


def _vectors(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return measured(text)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Discriminant:
    """Fit on at most about ``max_rows`` rows of ``labels(doc_id, label)`` and their texts.

    Without any labelled document, every text scores one half.
    """
    sample = labelled_sample(docs, labels, max_rows)
    rows = sample.select("label", _vectors(F.col("text")).alias("x")).toArrow()
    if not len(rows):
        size = len(statistics(None))
        return Discriminant(np.zeros((2, size)), np.zeros((2, size, size)), np.zeros(2))
    x = np.array(rows["x"].to_pylist(), float)
    return fit_discriminant(x, np.array(rows["label"].to_pylist(), int))


def quality(text: Column, model: Discriminant) -> Column:
    """Probability that a text is of good quality."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        rows = [statistics(t.as_py()) for t in texts]
        return pa.array(model.score(np.array(rows, float)) if rows else [], pa.float64())

    return scored(text)
