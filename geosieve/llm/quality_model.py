"""A quality classifier learned from trusted documents and unlabelled web text.

Nobody labels all the bad text of the web, so the classifier learns from positive examples and
unlabelled text only. It minimises the non-negative unbiased risk

    prior * R+(trusted) + max(0, R-(unlabelled) - prior * R-(trusted)),

where R+ and R- are the mean losses of calling texts good and bad. The share of good text among
the unlabelled (``prior``) is estimated first: no set of texts can be rarer among the unlabelled
than the prior times its share of the trusted, so the least ratio of the two bounds it.

Scores depend on the text alone, through statistics of its characters, words and lines. Null and
blank texts get the statistics of an empty text and so one common, low-information score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of each kind that the fit may gather; the sample is drawn by hash from all rows.
LEARN_ROWS = 20_000
#: Steps into which each statistic is divided at its quantiles, so that any trend can be learned.
STEPS = 12
DOUBT = 0.5
#: Weight of the quadratic penalty in the fit.
PENALTY = 1e-3
_GROUPS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c",
    "line": b"\n",
    "stop": b".,;:'\"-()",
    "stress": b"!?",
    "mark": b"#*$%&<>|=+~^_@/\\{}[]`",
    "other": bytes([*range(9), *range(14, 32), 127]),
    "beyond": bytes(range(128, 256)),  # letters with accents and other scripts
}
_CLASS = np.array([next(k for k, group in enumerate(_GROUPS.values()) if b in group) for b in range(256)])
STATISTICS = len(_GROUPS) + 10


def statistics(text: str | None) -> list[float]:
    """Shares of character classes, and how much words and lines repeat, shout or lack letters."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, "u1"), minlength=256)
    shares = np.bincount(_CLASS, counts, len(_GROUPS)) / max(1, len(data))
    words = data.split()
    if not words:
        return [*shares.tolist(), *[0.0] * (STATISTICS - len(_GROUPS))]
    n, seen = len(words), Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    pairs = len(set(zip(words, words[1:])))
    stuck = sum(map(eq, words, words[1:]))
    often = seen.most_common(1)[0][1]
    shouted = sum(k for word, k in seen.items() if len(word) > 1 and word.isupper())
    bare = sum(k for word, k in seen.items() if word.isascii() and not any(c > 64 for c in word))
    marked = sum(k for word, k in seen.items() if word[-1] in b"#*$%&<>|=+~^_@/\\{}[]`!")
    return [
        *shares.tolist(),
        len(data) / n,
        np.log1p(n),
        len(seen) / n**0.9,
        pairs / n,
        stuck / n,
        often / n,
        shouted / n,
        bare / n,
        marked / n,
        len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the steps that each statistic reaches."""

    cuts: np.ndarray  # STATISTICS x (STEPS - 1), ascending
    weights: np.ndarray  # STATISTICS x STEPS
    bias: float
    prior: float

    def steps(self, values: np.ndarray) -> np.ndarray:
        """The step of each statistic, as a place in the flattened weights."""
        step = (values[:, :, None] > self.cuts).sum(axis=2)
        return step + STEPS * np.arange(values.shape[1])

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of being good text."""
        return _sigmoid(self.bias + self.weights.ravel()[self.steps(values)].sum(axis=1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(trusted: np.ndarray, unlabelled: np.ndarray, size: int, prior: float | None, rounds: int = 400) -> np.ndarray:
    """Weights (and bias, last) that minimise the non-negative risk, or tell the two apart if ``prior`` is None.

    Rows are places in the weights. Adam with full batches; a small quadratic penalty keeps
    weights of rare steps near zero.
    """
    weights, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)

    def pull(rows: np.ndarray, toward: float) -> tuple[float, np.ndarray]:
        """Mean logistic loss of calling ``rows`` good (1) or bad (0), and its gradient."""
        score = _sigmoid(weights[-1] + weights[rows].sum(axis=1))
        loss = -np.log(np.maximum(score if toward else 1 - score, 1e-12)).mean()
        error = (score - toward) / len(rows)
        return loss, np.append(np.bincount(rows.ravel(), np.repeat(error, rows.shape[1]), size), error.sum())

    for k in range(1, rounds + 1):
        _, good = pull(trusted, 1)
        unlabelled_loss, bad = pull(unlabelled, 0)
        if prior is None:
            gradient = good + bad
        else:
            trusted_loss, trusted_bad = pull(trusted, 0)
            # Below zero the unlabelled risk is overfitted; then only that is undone.
            overfitted = unlabelled_loss < prior * trusted_loss
            gradient = prior * trusted_bad - bad if overfitted else prior * good + bad - prior * trusted_bad
        gradient += PENALTY * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights = weights - 0.05 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.999**k)) + 1e-8)
    return weights


def estimated_prior(trusted: np.ndarray, unlabelled: np.ndarray, least_share: float = 0.5) -> float:
    """The share of good texts among the unlabelled, from scores that tell both samples apart.

    Among the texts that score above any threshold, the unlabelled hold at least the prior times
    the share of the trusted. Ratios are lowered by ``DOUBT`` standard errors, so that small samples
    don't take bad texts for good; thresholds that fewer than ``least_share`` pass don't count.
    """
    cuts = np.quantile(trusted, np.linspace(0, 1 - least_share, 50))
    ratios = []
    for cut in cuts:
        good, web = (trusted >= cut).sum(), (unlabelled >= cut).sum()
        ratio = (web / len(unlabelled)) / (good / len(trusted))
        ratios.append(ratio * (1 - DOUBT * np.sqrt(1 / good + 1 / max(1, web))))
    return float(np.clip(min(ratios), 0.05, 0.99))


def fit(trusted: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """A model from the statistics of trusted and unlabelled texts. Without either, all score 0.5."""
    size = STATISTICS * STEPS
    if not len(trusted) or not len(unlabelled):
        return QualityModel(np.zeros((STATISTICS, STEPS - 1)), np.zeros((STATISTICS, STEPS)), 0.0, 0.5)
    # Half the cuts follow the ordinary texts, half the extremes, where bad texts are.
    at = np.r_[0.002, 0.01, 0.03, 0.08, 0.2, 0.5, 0.8, 0.92, 0.97, 0.99, 0.998]
    cuts = np.quantile(np.concatenate([trusted, unlabelled]), at, axis=0).T
    blank = QualityModel(cuts, np.zeros((STATISTICS, STEPS)), 0.0, 0.5)
    good, web = blank.steps(trusted), blank.steps(unlabelled)
    rough = _fit(good[::2], web[::2], size, None)  # judged on the other half, as fitted rows look too different
    prior = estimated_prior(rough[good[1::2]].sum(axis=1), rough[web[1::2]].sum(axis=1)) if min(len(good), len(web)) > 1 else 0.5
    weights = _fit(good, web, size, prior)
    return QualityModel(cuts, weights[:-1].reshape(STATISTICS, STEPS), float(weights[-1]), prior)


def _statistics(texts: pa.Array) -> np.ndarray:
    return np.array([statistics(text) for text in texts.to_pylist()], float).reshape(len(texts), STATISTICS)


def learn(docs: DataFrame, id: str, text: str, trusted: DataFrame, excluded: DataFrame, rows: int = LEARN_ROWS) -> QualityModel:
    """Fit a model on at most about ``rows`` trusted and as many unlabelled documents.

    ``trusted`` and ``excluded`` hold ids in a column of the same name: those of good documents,
    and those that are neither to be learned from nor taken for unlabelled. The sample is drawn
    by a hash of the id from the whole table; null texts and ids take part like any other.
    """
    marks = trusted.select(id, F.lit(True).alias("good")).unionByName(excluded.select(id, F.lit(False).alias("good")))
    marks = marks.groupBy(id).agg(F.min("good").alias("good"))
    draw = (F.pmod(F.xxhash64(id), F.lit(1 << 30)) / (1 << 30)).alias("draw")
    known = docs.select(id, F.col(text).alias("text"), draw).join(marks, id, "left")
    trusted_rows, web_rows = known.agg(F.count_if("good"), F.count_if(F.col("good").isNull())).first()
    rate, web_rate = rows / max(rows, trusted_rows), rows / max(rows, web_rows)
    drawn = known.where(F.col("draw") <= max(rate, web_rate)).where(
        (F.col("good") & (F.col("draw") <= rate)) | (F.col("good").isNull() & (F.col("draw") <= web_rate))
    )
    described = F.arrow_udf(lambda texts: pa.array(_statistics(texts).tolist(), pa.list_(pa.float64())), "array<double>")
    found = drawn.select(F.coalesce("good", F.lit(False)).alias("good"), described("text").alias("values")).toPandas()
    values = np.array(found["values"].tolist(), float).reshape(len(found), STATISTICS)
    good = found["good"].to_numpy(bool)
    return fit(values[good], values[~good])


def score(text: Column, model: QualityModel) -> Column:
    """The probability, 0 to 1, that each whole text is good."""
    return F.arrow_udf(lambda texts: pa.array(model.score(_statistics(texts))), "double")(text)
