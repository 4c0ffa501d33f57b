"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with smallest period q (words q apart are equal) that covers q several
times and that no neighbouring word extends. Runs come from a dictionary of basic factors: for each
power of two k, equal stretches of k words get the same name. Within a window of 2k words the
occurrences of one stretch form an arithmetic progression, whose step is the period proposed.

Only steps of more than k/2 are taken at length k, so that each period is proposed at one length.
There a stretch holds its period at least once, which makes the step the smallest period.
Neighbouring proposals of one period are merged, which extends them as far as the period holds.
Stretches that occur once are dropped before the next length, so ordinary text ends early.

Texts are taken whole. Null, empty and blank texts have no words and no runs; repeated
rows get equal results, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run must have this many words, and hold its period this many times.
LEAST_WORDS, LEAST_COPIES = 24, 3
#: Words of short texts that are searched at once. A longer text is searched alone.
TOGETHER = 1 << 16

_FOUND = pa.struct([("runs", pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))), ("collapsed", pa.string())])


def find(words: np.ndarray, least_words: int = LEAST_WORDS, least_copies: int = LEAST_COPIES) -> np.ndarray:
    """Rows of (start, length, period) for all runs of ``words``, given as numbers, by start and period."""
    at, names, k = np.arange(len(words)), np.asarray(words, np.int64), 1
    found = [np.zeros((0, 3), np.int64)]
    while len(at):
        order = np.argsort(names, kind="stable")
        at, same = at[order], np.diff(names[order]) == 0
        step = np.diff(at)
        near = same & (step <= k) & (2 * step > k)
        found.append(_merged(at[:-1][near], step[near], k))
        again = np.append(False, same) | np.append(same, False)
        at, names = _doubled(at[again], np.cumsum(np.append(True, ~same))[again], k, len(words))
        k *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least_words, least_copies * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _merged(place: np.ndarray, period: np.ndarray, k: int) -> np.ndarray:
    """Runs from stretches of k words, at ``place``, that come again ``period`` words later."""
    if not len(place):
        return np.zeros((0, 3), np.int64)
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    begin = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(period) != 0)))
    end = np.append(begin[1:], len(place)) - 1
    return np.stack([place[begin], place[end] - place[begin] + period[begin] + k, period[begin]], axis=1)


def _doubled(at: np.ndarray, names: np.ndarray, k: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of stretches of 2k words from the names of both halves, where both halves recur."""
    name = np.full(length + k, -1, np.int64)
    name[at] = names
    at = np.flatnonzero((name[:length] >= 0) & (name[k:] >= 0))
    return at, name[at] * (names.max(initial=0) + 1) + name[at + k]


def first_copies(runs: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` words stay when each run is cut down to its first period."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def described(texts: Iterable[str | None]) -> Iterator[dict]:
    """Runs and collapsed words of each text. Short texts are searched together, up to ``TOGETHER`` words.

    Words of different texts get different numbers, so no run or name reaches across texts.
    """
    group: list[list[bytes]] = []
    numbers: list[int] = []
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()  # bytes split at ASCII white space only
        if group and len(numbers) + len(words) > TOGETHER:
            yield from _split(group, find(np.array(numbers, np.int64)))
            group, numbers = [], []
        known: defaultdict[bytes, int] = defaultdict(count(len(numbers)).__next__)
        numbers.extend(map(known.__getitem__, words))
        group.append(words)
    yield from _split(group, find(np.array(numbers, np.int64)))


def _split(group: list[list[bytes]], runs: np.ndarray) -> Iterator[dict]:
    """What was found in texts searched together, text by text."""
    starts = np.append(0, np.cumsum(list(map(len, group)))).astype(np.int64)
    cuts = np.searchsorted(runs[:, 0], starts)
    for k, words in enumerate(group):
        own = runs[cuts[k] : cuts[k + 1]] - [starts[k], 0, 0]
        if len(own):
            words = [words[at] for at in np.flatnonzero(first_copies(own, len(words)))]
        yield {"runs": [dict(zip(("start", "length", "period"), run)) for run in own.tolist()], "collapsed": b" ".join(words).decode()}


def periodic_runs(text: Column) -> Column:
    """The runs of each whole text, and the text with each run cut down to its first period.

    A struct of ``runs``, an array of (start, length, period) in words counted from 0, and
    ``collapsed``, the words that stay, joined by single spaces.
    """
    found = lambda texts: pa.array(described(texts.to_pylist()), _FOUND)
    return F.arrow_udf(found, "struct<runs array<struct<start bigint, length bigint, period bigint>>, collapsed string>")(text)


def strongest(runs: Column) -> Column:
    """The run that holds its period most often; of equals the first."""
    more = lambda run, best: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.reduce(runs, F.lit(None).cast("struct<start bigint, length bigint, period bigint>"), lambda best, run: F.when(more(run, best), run).otherwise(best))
