"""Language identification in two steps: the family first, then the language within it.

Texts are described by how often letter trigrams occur, hashed into a fixed number of places.
A linear support vector machine for every pair of families, and for every pair of languages of one
family, votes; closely related languages are thus only told apart by what differs between them.

A text that is null or has no letter is ``und`` with score 0. Languages are whatever labels the
training rows carry; codes that ``FAMILIES`` doesn't list form families of their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that the fit may gather over all languages, in equal shares; drawn by hash.
LEARN_ROWS = 6000
#: Places for hashed trigrams.
PLACES = 1024
#: Two-letter codes of common languages by family.
FAMILIES = {
    "romance": "ca es fr gl it oc pt ro",
    "germanic": "af da de en is nb nl nn no sv",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr uz",
    "uralic": "et fi hu",
}
UNKNOWN = "und"


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


#: Bytes of letters stay, all others become a space.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], "u4")


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language.split("-")[0] in codes.split()), language)


def profile(text: str) -> np.ndarray:
    """Square roots of the shares of letter trigrams, a vector of length 1."""
    letters = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), "u1")]
    places = (letters[:-2] * 0x9E3779B1 + letters[1:-1] * 0x85EBCA6B + letters[2:] * 0xC2B2AE35) >> 22
    counts = np.bincount(places[letters[1:-1] != 32], minlength=PLACES)
    return np.sqrt(counts / max(1, counts.sum())).astype("f4")


def separator(rows: np.ndarray, side: np.ndarray, penalty: float = 1e-4, steps: int = 100) -> np.ndarray:
    """A linear support vector machine: weights and bias (last) that separate sides +1 and -1.

    Minimises the squared hinge loss, each side weighing the same, by accelerated gradient steps.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    side = side.astype("f4")
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype("f4")
    weights = ahead = np.zeros(rows.shape[1], "f4")
    for k in range(1, steps + 1):
        gap = np.maximum(0, 1 - side * (rows @ ahead))
        gradient = penalty * ahead - 2 * (share * side * gap) @ rows
        new = ahead - gradient / (4 + penalty)  # rows have a squared length of 2
        ahead = new + np.float32((k - 1) / (k + 2)) * (new - weights)
        weights = new
    return weights


@dataclass(frozen=True)
class Vote:
    """One-versus-one machines between some classes."""

    classes: list[str]
    weights: np.ndarray  # one column for each pair of classes

    @staticmethod
    def fit(rows: np.ndarray, labels: np.ndarray, classes: list[str]) -> Vote:
        columns = []
        for a, b in combinations(classes, 2):
            mine = (labels == a) | (labels == b)
            columns.append(separator(rows[mine], np.where(labels[mine] == a, 1.0, -1.0)))
        return Vote(classes, np.array(columns).T.reshape(rows.shape[1] + 1, -1))

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most votes for each row, and a confidence from its narrowest win."""
        margins = rows @ self.weights[:-1] + self.weights[-1]
        votes = np.zeros((len(rows), len(self.classes)))
        least = np.full(votes.shape, np.inf)
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            for mine, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                votes[:, mine] += (margin > 0) + 1e-3 * np.tanh(margin)  # margins break ties
                least[:, mine] = np.minimum(least[:, mine], margin)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-4 * np.clip(least[np.arange(len(rows)), best], -9, 9)))


@dataclass(frozen=True)
class LanguageModel:
    families: Vote
    members: dict[str, Vote]

    @staticmethod
    def fit(rows: np.ndarray, languages: np.ndarray) -> LanguageModel:
        known = sorted(set(languages.tolist()))
        family = np.array([family_of(language) for language in languages.tolist()], object)
        names = sorted(set(family.tolist()))
        members = {name: Vote.fit(rows, languages, [x for x in known if family_of(x) == name]) for name in names}
        return LanguageModel(Vote.fit(rows, family, names), members)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a confidence from 0 to 1."""
        found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        lettered = np.array([k for k, text in enumerate(texts) if text and _has_letter(text)], int)
        if not len(lettered) or not self.members:
            return found, scores
        rows = np.array([profile(texts[k]) for k in lettered])
        family, sure = self.families.decide(rows)
        for k, name in enumerate(self.families.classes):
            mine = family == k
            if mine.any():
                language, certain = self.members[name].decide(rows[mine])
                scores[lettered[mine]] = sure[mine] * certain
                for at, which in zip(lettered[mine].tolist(), language.tolist()):
                    found[at] = self.members[name].classes[which]
        return found, scores


def learn(docs: DataFrame, id: str, text: str, language: str, rows: int = LEARN_ROWS) -> LanguageModel:
    """Fit on at most about ``rows`` documents, as many of each language as there are or fit in.

    Rows without a language or a text are left out. The sample is drawn by a hash of the id.
    """
    known = docs.select(F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(id).alias("hash"))
    known = known.where("language is not null and text is not null")
    counts = {language: count for language, count in known.groupBy("language").count().limit(rows).collect()}
    if not counts:
        return LanguageModel(Vote([], np.zeros((PLACES + 1, 0))), {})
    share = max(1, rows // len(counts))
    rates = F.create_map(*[F.lit(x) for language, count in counts.items() for x in (language, min(1.0, share / count))])
    draw = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    drawn = known.where(draw <= F.element_at(rates, F.col("language")))
    described = F.arrow_udf(lambda texts: pa.array([profile(t).tobytes() for t in texts.to_pylist()], pa.binary()), "binary")
    found = drawn.select("language", described("text").alias("profile")).toPandas()
    return LanguageModel.fit(np.frombuffer(b"".join(found["profile"]), "f4").reshape(-1, PLACES), found["language"].to_numpy(object))


def identify(text: Column, model: LanguageModel) -> Column:
    """``struct<language, score>`` of each whole text."""

    def each(texts: pa.Array) -> pa.Array:
        languages, scores = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["language", "score"])

    return F.arrow_udf(each, "struct<language:string,score:double>")(text)
