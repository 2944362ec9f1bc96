"""Document quality by regularised quadratic discriminant analysis.

Each class (0 poor, 1 good) is a Gaussian over transformed document statistics: ratios take
a square root, counts a logarithm. Class moments are sums over all labelled rows. A class
covariance is shrunk towards the pooled one and towards its own diagonal, which keeps it
invertible when a statistic is constant in a class. The score is the posterior of class 1:
the difference of the two log densities, from Mahalanobis distances by Cholesky factors that
are computed once, plus the log prior ratio.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .docstats import shares


def features() -> dict[str, Column]:
    """The transformed statistics, from the columns that ``docstats.text_statistics`` returns."""
    out = {"log_words": F.log1p(F.col("n_words").cast("double"))}
    out |= {name: (F.log1p(c) if name == "word_length" else F.sqrt(c)) for name, c in shares().items()}
    return out


@dataclass
class Discriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, log determinant, log prior."""

    means: list[np.ndarray]
    whiten: list[np.ndarray]
    log_det: list[float]
    log_prior: list[float]

    def score(self) -> Column:
        """Posterior of class 1 as one Spark expression over ``features``."""
        x = list(features().values())

        def log_density(c: int) -> Column:
            centred = [x[i] - F.lit(float(self.means[c][i])) for i in range(len(x))]
            squares = []
            for row in self.whiten[c]:
                z = reduce(add, [centred[i] * F.lit(float(w)) for i, w in enumerate(row) if w != 0.0])
                squares.append(z * z)
            return F.lit(self.log_prior[c] - 0.5 * self.log_det[c]) - F.lit(0.5) * reduce(add, squares)

        if len(self.means) < 2:
            return F.lit(float(np.exp(self.log_prior[0])) if self.means else 0.5)
        gap = F.greatest(F.lit(-500.0), F.least(F.lit(500.0), log_density(0) - log_density(1)))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(gap))


def train(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
          shrink_pooled: float = 0.3, shrink_diagonal: float = 0.05) -> Discriminant:
    """Fit on the rows of ``statistics`` that ``labels`` marks 0 or 1.

    Without labels every score is 0.5; with one class only, its prior.
    """
    names = list(features())
    rows = statistics.select(key, *[c.alias(n) for n, c in features().items()]) \
        .join(labels.select(key, F.col(label).alias("__class")).where(F.col("__class").isin(0, 1)), key)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = rows.groupBy("__class").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(n) for n in names]).alias("x"),
        F.array(*[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]).alias("xx")).collect()
    classes = {r["__class"]: r for r in sums}
    total = sum(r.n for r in sums)
    if len(classes) < 2:
        return Discriminant([np.zeros(0)] * len(classes), [], [], [0.0 if 1 in classes else -50.0] * len(classes))
    means, covariances = [], []
    for c in (0, 1):
        mean = np.array(classes[c].x) / classes[c].n
        second = np.zeros((len(names), len(names)))
        for (i, j), v in zip(pairs, classes[c].xx, strict=True):
            second[i, j] = second[j, i] = v / classes[c].n
        means.append(mean)
        covariances.append(second - np.outer(mean, mean))
    pooled = sum(v * classes[c].n for c, v in enumerate(covariances)) / total
    floor = np.diag(np.maximum(np.diag(pooled), 1e-9)) * 1e-3
    whiten, log_det = [], []
    for v in covariances:
        v = (1 - shrink_pooled) * v + shrink_pooled * pooled
        v = (1 - shrink_diagonal) * v + shrink_diagonal * np.diag(np.diag(v)) + floor
        factor = np.linalg.cholesky(v)
        whiten.append(np.linalg.inv(factor))
        log_det.append(float(2 * np.log(np.diag(factor)).sum()))
    return Discriminant(means, whiten, log_det, [float(np.log(classes[c].n / total)) for c in (0, 1)])
