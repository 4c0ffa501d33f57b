"""A toxicity classifier that knows words by their parts.

A word is the mean of the vectors of its character n-grams, so a misspelling that was never seen
is still close to the word it hides. The mean over a passage's different words goes into a linear
softmax; vectors and softmax are trained together. A text is as toxic as its worst passage, so a few insults
in a long text count as much as in a short one.

Scores depend on the text alone. Null, empty and blank texts get the score of a text whose words
say nothing; repeated rows get equal scores, and an empty table gives an empty one.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosieve.llm.memo import Memo

#: Labelled texts that the fit gathers at most, and passages it takes of each, spread over the text.
LEARN_ROWS, LEARN_PASSAGES = 8_000, 40
PASSAGE = 16  # words
GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 16
#: Words of fewer texts aren't learned from: they would only tell the sample's texts apart.
LEAST_TEXTS = 3
DIMENSIONS = 8
#: Words that this share of texts hold count half, more common ones less: they say little.
COMMON = 0.05
#: Texts a step of the fit looks at, and the size of its steps.
BATCH, RATE = 256, 0.05
#: Share of labels that may be wrong. Texts that nothing but their label calls toxic then stop pulling.
MISLABELLED = 0.01
BIAS_RATE = 0.5  # faster, so that ordinary words need not share the work of the bias
#: Weight of the quadratic penalty in the fit.
PENALTY = 2e-5
#: Distinct words a worker remembers with their scores.
WORDS_KEPT = 500_000


def grams(word: str) -> list[int]:
    """The buckets of the character n-grams of the whole ``word``, with marks for its start and end."""
    marked = f"<{word}>"
    return [zlib.crc32(marked[k : k + n].encode("utf-8", "replace")) % BUCKETS for n in GRAMS for k in range(max(1, len(marked) - n + 1))]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram adds to the toxic class against the other, and the difference at rest."""

    weights: np.ndarray
    bias: float
    common: dict[str, float]  # how much words that many texts hold count; others count fully

    def word(self, word: str) -> float:
        return float(self.weights[grams(word)].mean()) * self.common.get(word, 1.0)

    def score(self, text: str | None, known: dict[str, float]) -> float:
        """The probability that the worst passage is toxic; ``known`` keeps the words' scores."""
        words = (text or "").lower().split()
        mine = {word: known.get(word) for word in dict.fromkeys(words)}
        for word, value in mine.items():
            if value is None:
                mine[word] = known[word] = self.word(word)
        sums = [sum(map(mine.__getitem__, dict.fromkeys(words[k : k + PASSAGE]))) for k in range(0, len(words), PASSAGE)]
        return float(_sigmoid(np.float64(max(sums, default=0.0) / PASSAGE + self.bias)))


def _passages(text: str | None) -> list[str]:
    """At most ``LEARN_PASSAGES`` passages of a text, spread evenly; one at least."""
    words = (text or "").lower().split()
    starts = range(0, max(1, len(words)), PASSAGE)
    chosen = np.unique(np.linspace(0, len(starts) - 1, min(len(starts), LEARN_PASSAGES)).astype(int))
    return [" ".join(words[starts[k] : starts[k] + PASSAGE]) for k in chosen]


def fit(texts: list[list[str]], toxic: np.ndarray, least_steps: int = 200, seed: int = 1) -> ToxicityModel:
    """Train n-gram vectors and softmax jointly on texts given as passages, in random order.

    Of two classes only the difference of their softmax rows matters, so one row is kept. All
    passages of a text count in the first half of the passes, then only the one that looks worst.
    """
    if not len(texts) or toxic.all() or not toxic.any():
        share = (toxic.sum() + 0.5) / (len(texts) + 1)
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))), {})
    held = Counter(chain.from_iterable(set(chain.from_iterable(map(str.split, text))) for text in texts))
    numbers = {word: k for k, word in enumerate(sorted(word for word, n in held.items() if n >= LEAST_TEXTS))}
    parts = list(map(grams, numbers))
    part_word = np.repeat(np.arange(len(parts)), list(map(len, parts)))
    part = np.fromiter(chain.from_iterable(parts), np.int64, len(part_word))
    counts = {word: COMMON / (COMMON + held[word] / len(texts)) for word in numbers}
    share = np.array(list(counts.values()))[part_word] / np.bincount(part_word, minlength=len(parts))[part_word]

    rng = np.random.default_rng(seed)
    batches = []
    for chosen in np.array_split(rng.permutation(len(texts)), -(-len(texts) // BATCH)):
        passages = [[numbers[word] for word in dict.fromkeys(passage.split()) if word in numbers] for k in chosen for passage in texts[k]]
        sizes = np.array([len(texts[k]) for k in chosen])
        place = np.repeat(np.arange(len(passages)), list(map(len, passages)))
        batches.append((toxic[chosen], sizes, place, np.fromiter(chain.from_iterable(passages), np.int64, len(place))))

    tensors = [rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), rng.normal(0, 1, DIMENSIONS), np.full(1, np.log(toxic.mean() / (1 - toxic.mean())))]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in tensors]
    steps, passes = 0, max(16, -(-least_steps // len(batches)))
    for k in range(passes):
        for known, sizes, place, word in batches:
            vectors, row, bias = tensors
            owner, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
            of_word = np.bincount(part_word, (vectors @ row)[part] * share, len(parts))
            of_passage = np.bincount(place, of_word[word], len(owner)) / PASSAGE
            weight = np.ones(len(owner)) if k < passes // 2 else (of_passage == np.maximum.reduceat(of_passage, first)[owner]).astype(float)
            weight /= np.bincount(owner, weight)[owner]
            likely = _sigmoid(np.bincount(owner, of_passage * weight) + bias)
            seen = MISLABELLED + (1 - 2 * MISLABELLED) * likely  # as texts with this chance get their labels
            error = (seen - known) / (seen * (1 - seen)) * (1 - 2 * MISLABELLED) * likely * (1 - likely) / len(sizes)
            on_word = np.bincount(word, (error[owner] * weight / PASSAGE)[place], len(parts))
            on_part = np.bincount(part, on_word[part_word] * share, BUCKETS)
            steps += 1
            gradients = np.outer(on_part, row) + PENALTY * vectors, vectors.T @ on_part, error.sum()
            for tensor, moment, gradient, rate in zip(tensors, moments, gradients, (RATE, RATE, BIAS_RATE)):
                moment[0] += 0.1 * (gradient - moment[0])
                moment[1] += 0.01 * (gradient**2 - moment[1])
                tensor -= rate * (moment[0] / (1 - 0.9**steps)) / (np.sqrt(moment[1] / (1 - 0.99**steps)) + 1e-8)
    return ToxicityModel(tensors[0] @ tensors[1], float(tensors[2][0]), counts)


def learn(docs: DataFrame, id: str, text: str, labels: DataFrame, toxic: str, rows: int = LEARN_ROWS) -> ToxicityModel:
    """Fit a model on at most ``rows`` of ``labels`` (``id``, ``toxic`` 0 or 1; others are passed over).

    The labels are drawn by a hash of the id from the whole table, so the texts needed are few
    enough to be picked out of ``docs`` without moving the rest.
    """
    chosen = labels.where(F.col(toxic).isin(0, 1)).select(F.col(id).alias("id"), F.col(toxic).cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "toxic").limit(rows)
    cut = F.arrow_udf(lambda texts: pa.array(map(_passages, texts.to_pylist()), pa.list_(pa.string())), "array<string>")
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    found = texts.select("id", "toxic", cut("text").alias("passages")).toPandas().sort_values(["id", "toxic"])
    return fit([list(passages) for passages in found["passages"]], found["toxic"].to_numpy(float))


def score(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that each whole text is toxic."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Memo(WORDS_KEPT)
        for texts in batches:
            yield pa.array([model.score(text, known) for text in texts.to_pylist()], pa.float64())

    return F.arrow_udf(scores, "double")(text)
