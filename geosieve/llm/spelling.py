"""Words grouped with the spelling they are most likely a variant of.

Two words are near if one code point was inserted, deleted or replaced. Then their letter counts
differ by at most one letter too many and one too few. So words are arranged in a trie by how often
they hold each letter group, one group per level, and a search goes down with a budget of one
surplus and one deficit. Words in the leaves it reaches are compared letter by letter.

The top levels of the trie are Spark's partitioning: the words of one branch are searched in one
task, and every word visits each branch that its budget reaches. The branches get deeper with the
vocabulary until each holds few enough words.

Null and empty texts hold no words; repeated rows count as often as they occur, and an empty table
gives an empty one. Only words are returned, so other columns of the texts can have any names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosieve.session import checkpoint_root

#: A word must have this many letters and occur this often, and its form this many times as often as it.
LEAST_LETTERS, LEAST_COUNT, LEAST_RATIO = 5, 3, 2
#: Letter groups, the most telling first. Other letters join the group of their code point's remainder.
GROUPS = "enaitorshlducmgfpbvwyzxjkq"
#: Words of a branch at most, unless they agree in every letter group.
BRANCH_WORDS = 50_000
#: Pairs of words that are compared at once; larger blocks go down the trie first.
BLOCK = 1 << 15

_FOUND = "word string, n_near bigint, best struct<rank bigint, form string>"


def vocabulary(docs: DataFrame, text: str, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts: runs of Latin letters with A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def group_of(letters: np.ndarray) -> np.ndarray:
    """The letter group of each code point."""
    table = np.arange(256) % len(GROUPS)
    table[[ord(letter) for letter in GROUPS]] = np.arange(len(GROUPS))
    return table[letters]


def letter_counts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How often each word holds each letter group, and checksums of its first and last half.

    There are two checksums of each half: of half the word's length, and of half of one letter less.
    """
    lengths = np.array(list(map(len, words)))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "u4").astype(np.int64)
    rows = np.repeat(np.arange(len(words)), lengths)
    counts = np.bincount(rows * len(GROUPS) + group_of(letters), minlength=len(words) * len(GROUPS))
    end = np.cumsum(lengths)
    start, place = end - lengths, np.arange(len(letters)) - (end - lengths)[rows]
    mix = np.random.default_rng(0).integers(1, 1 << 62, lengths.max())
    first, last = [np.append(0, np.cumsum(letters * mix[at])) for at in (place, lengths[rows] - 1 - place)]  # these may wrap around
    halves = [part for half in (lengths // 2, (lengths - 1) // 2) for part in (first[start + half] - first[start], last[end] - last[end - half])]
    return np.minimum(counts, np.iinfo(np.int16).max).astype(np.int16).reshape(len(words), len(GROUPS)), np.stack(halves)


def near(a: str, b: str) -> bool:
    """Whether the words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def near_pairs(words: list[str], leaves: np.ndarray, top: int = 0) -> Iterator[tuple[int, int]]:
    """Pairs of a word and a near one among ``leaves``, both as places in ``words``.

    The leaves agree in the first ``top`` letter groups. The trie is their sorted counts: a node is
    a stretch of rows that agree up to its level. All words go down together, each with what is left
    of its surplus and deficit.
    """
    counts, (head, tail, short_head, short_tail) = letter_counts(words)
    alike = lambda half, short, a, b: (half[a] == half[b]) | (half[a] == short[b]) | (short[a] == half[b])
    leaves = leaves[np.lexsort(counts[leaves].T[::-1])]
    sorted_counts = counts[leaves]
    change = counts[:, :top].astype(np.int64) - sorted_counts[0, :top]
    surplus, deficit = np.maximum(change, 0).sum(axis=1), np.maximum(-change, 0).sum(axis=1)
    start = np.flatnonzero((surplus <= 1) & (deficit <= 1))
    stack = [(top, 0, len(leaves), start, surplus[start], deficit[start])]
    while stack:
        level, low, high, visitors, surplus, deficit = stack.pop()
        if level == len(GROUPS) or (high - low) * len(visitors) <= BLOCK:
            # One change leaves the first or the last half of the shorter word as it is.
            rows = max(1, BLOCK // (high - low))
            for k in range(0, len(visitors), rows):
                some, those = visitors[k : k + rows, None], leaves[None, low:high]
                at, leaf = np.nonzero(alike(head, short_head, some, those) | alike(tail, short_tail, some, those))
                at, leaf = some[at, 0], those[0, leaf]
                more = counts[at] - counts[leaf]  # the levels that were left out
                fits = (np.maximum(more, 0).sum(axis=1) <= 1) & (np.maximum(-more, 0).sum(axis=1) <= 1)
                for a, b in zip(at[fits].tolist(), leaf[fits].tolist()):
                    if near(words[a], words[b]):
                        yield a, b
            continue
        column = sorted_counts[low:high, level]
        cuts = np.append(np.flatnonzero(np.diff(column, prepend=-1)), high - low)
        for first, last in zip(cuts, cuts[1:]):
            more = counts[visitors, level].astype(np.int64) - column[first]
            above, below = surplus + np.maximum(more, 0), deficit + np.maximum(-more, 0)
            goes = (above <= 1) & (below <= 1)
            if goes.any():
                stack.append((level + 1, low + first, low + last, visitors[goes], above[goes], below[goes]))


def _branch_depth(words: DataFrame, most: int) -> int:
    """The fewest levels whose branches hold at most ``most`` words each."""
    depth = 2
    while depth < len(GROUPS):
        largest = words.groupBy(_branch(F.col("groups"), depth)).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= most:
            break
        depth += 1
    return depth


def _groups(word: Column) -> Column:
    """How often each word holds each letter group, as an array; equal to ``letter_counts``."""
    members = [[] for _ in GROUPS]
    for code, group in enumerate(group_of(np.arange(256))):
        if chr(code).islower() or code >= 0xC0:
            members[group].append(chr(code))
    return F.array(*[F.length(word) - F.length(F.translate(word, "".join(letters), "")) for letters in members])


def _branch(groups: Column, depth: int) -> Column:
    return F.slice(groups, 1, depth)


def _reachable(groups: Column, depth: int) -> Column:
    """All branches within one surplus and one deficit of a word's own."""
    own = _branch(groups, depth)
    moved = lambda up, down: F.transform(own, lambda n, k: n + F.when(k == up, 1).otherwise(0) - F.when(k == down, 1).otherwise(0))
    places = [*range(depth), -1]  # -1: the change is further down
    return F.array(*[moved(up, down) for up in places for down in places if up != down or up == -1])


def variants(words: DataFrame, least_ratio: int = LEAST_RATIO, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """Each of ``words`` (``word``, ``n``) with its near words and the form it is a variant of.

    ``form`` is the near word of largest n (of equals the first in code-point order) if it occurs at
    least ``least_ratio`` times as often, else null; ``root`` follows forms to the last. ``n_near``
    counts near words and ``form_n`` is the form's n.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n", _groups(F.col("word")).alias("groups")).checkpoint()
    depth = _branch_depth(words, branch_words)
    visits = words.select("word", "n", F.explode(_reachable(F.col("groups"), depth)).alias("branch"), _branch(F.col("groups"), depth).alias("own"))
    visits = visits.where(~F.exists("branch", lambda n: n < 0)).select("branch", "word", "n", (F.col("branch") == F.col("own")).alias("home"))

    def search(branch: pa.Table) -> pa.Table:
        texts, n, home = branch["word"].to_pylist(), branch["n"].to_numpy(), branch["home"].to_numpy()
        found: dict[int, tuple[int, int, str]] = {}
        for a, b in near_pairs(texts, np.flatnonzero(home), depth) if home.any() else ():
            count, *best = found.get(a, (0, 0, ""))
            found[a] = (count + 1, *min((-int(n[b]), texts[b]), tuple(best) if count else (1, "")))
        rows = [{"word": texts[a], "n_near": count, "best": {"rank": rank, "form": form}} for a, (count, rank, form) in found.items()]
        return pa.Table.from_pylist(rows, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best", pa.struct([("rank", pa.int64()), ("form", pa.string())]))]))

    found = visits.groupBy("branch").applyInArrow(search, _FOUND).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    often = -F.col("best.rank") >= least_ratio * F.col("n")
    known = words.select("word", "n").join(found, "word", "left").select(
        "word",
        F.when(often, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.rank")).alias("form_n"),
    )
    known = known.checkpoint()
    return known.join(_roots(known.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of its chain of forms. Each round doubles the steps taken.

    A form occurs more often than its word, so chains end, after steps that grow with the logarithm
    of the largest count at most.
    """
    roots = forms.withColumnRenamed("form", "root")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
