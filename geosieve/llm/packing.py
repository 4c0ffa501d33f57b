"""Packing of tokenised documents into as few training sequences as possible.

A grouping genetic algorithm searches for the packing. A solution is a set of bins (sequences).
Crossover injects whole well-filled bins of one parent into the other, removes the bins that
would hold a piece twice, and puts the displaced pieces where they fit best. Pieces are dealt
at random to shards of bounded size; each shard is worked on by several islands, separate Spark
tasks that evolve their own populations and pass their best solution to a neighbour between
epochs. Every piece is packed; a shard leaves at most about one sequence partly empty.

Null texts count as empty, repeated rows are packed one by one, an empty table gives no rows.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosieve.llm.bpe import byte_alphabet
from geosieve.llm.memo import Memo
from geosieve.llm.rows import unwrapped, wrapped
from geosieve.session import checkpoint_root

#: How byte-level vocabularies of this kind split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space so long that the split pattern could run out of stack on it.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
WORDS_KEPT = 250_000  # of each Python process; more would take memory for words that hardly recur
LONGEST_WORD_KEPT = 64
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"


@dataclass(frozen=True)
class Search:
    """Settings of the genetic search."""

    shard_rows: int = 4096  # pieces packed together
    islands: int = 2  # populations per shard
    epochs: int = 2  # between them the best solutions migrate
    generations: int = 12  # per epoch
    population: int = 4


class ByteBpe:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = {c: b for b, c in byte_alphabet().items()}
        ranks = {bytes(map(byte.__getitem__, s)): i for s, i in spec["model"]["vocab"].items() if s not in special}
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only plain byte-level vocabularies are supported")
        self.library = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.special = list(special)
        self.words = Memo(WORDS_KEPT)

    def whole(self, text: str) -> bytes:
        """The ids of ``text``. Long white space is split by hand, as the pattern would split it:
        all but its last character, which may belong to what follows, is merged as one match."""
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            last = space.end() == len(text) or text.startswith(tuple(self.special), space.end())
            ids += self.library.encode(text[at : space.start()], allowed_special="all")
            at = space.end() - (not last)
            ids += self.unsplit.encode(text[space.start() : at])
        ids += self.library.encode(text[at:], allowed_special="all")
        return np.asarray(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """A space after a visible character always starts a new match of the split pattern,
        so the words between such spaces are encoded apart and looked up when seen before."""
        if not text or any(s in text for s in self.special):
            return self.whole(text or "")
        first, *words = text.split(" ")
        if not first or first[-1].isspace():
            return self.whole(text)
        out, known = [self.whole(first)], self.words.get
        for word in words:
            found = known(word)
            if found is None:
                if not word or word[-1].isspace():  # the next space doesn't follow a visible character
                    return self.whole(text)
                if len(word) <= LONGEST_WORD_KEPT:
                    found = self.words[word] = array("I", self.library.encode_ordinary(" " + word)).tobytes()
                else:
                    found = self.whole(" " + word)
            out.append(found)
        return b"".join(out)


@lru_cache(maxsize=2)
def _codec(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def load_vocabulary(df: DataFrame, path: str) -> Broadcast:
    """The vocabulary file (a few MB) at ``path``, sent once to every executor."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def token_pieces(text: Column, vocabulary: Broadcast, capacity: int, end_id: int = 0) -> Column:
    """The tokens of each text and ``end_id``, in one piece if they fit into a sequence.

    Longer ones are cut into pieces of ``capacity`` tokens; only the first may be shorter.
    """

    def cut(texts: pa.Array) -> pa.Array:
        codec, end = _codec(vocabulary.value), np.array([end_id], "<u4").tobytes()
        # The ids of a batch are gathered in one buffer, which the returned pieces share: as Python
        # objects they would take several times the memory of the texts.
        ids, rows, pieces, starts, ends = bytearray(), [0], [], [], [0]
        for text in texts:
            begin = len(ids) // 4
            ids += codec.encode(text.as_py())
            ids += end
            length = len(ids) // 4 - begin
            cuts = [0, *range(length % capacity or capacity, length + 1, capacity)] if length > capacity else [0, length]
            pieces += range(len(cuts) - 1)
            starts += cuts[:-1]
            ends += [begin + b for b in cuts[1:]]
            rows.append(len(pieces))
        bounds = np.asarray(ends, np.int64)
        binary = pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)])
        columns = [pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(np.diff(bounds)), binary]
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"]))

    return F.arrow_udf(cut, PIECES)(text)


class Packing:
    """Bins of piece numbers, with an index of bins by free space for best-fit placing."""

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.filled = 0  # bit f is set if some bin has f tokens free

    def add(self, members: list[int], free: int) -> None:
        self.by_free[free].append(len(self.bins))
        self.filled |= 1 << free
        self.bins.append(members)
        self.free.append(free)

    def place(self, item: int) -> None:
        """Put a piece into the fullest bin that has room, or into a new one."""
        length = self.lengths[item]
        room = self.filled >> length
        if not room:
            self.add([item], self.capacity - length)
            return
        free = length + (room & -room).bit_length() - 1
        k = self.by_free[free].pop()
        if not self.by_free[free]:
            self.filled ^= 1 << free
        self.bins[k].append(item)
        self.free[k] = free - length
        self.by_free[free - length].append(k)
        self.filled |= 1 << (free - length)

    def score(self) -> tuple[int, int]:
        """Fewer bins first; then those whose free space is gathered in few bins."""
        return len(self.bins), -sum(f * f for f in self.free)


def crossed(giver: Packing, taker: Packing, rng: np.random.Generator) -> Packing:
    """A child that has well-filled bins of ``giver`` and what they leave intact of ``taker``."""
    child = Packing(taker.lengths, taker.capacity)
    order = np.argsort(np.asarray(giver.free) + rng.integers(0, 1 + taker.capacity // 64, len(giver.free)))
    injected = set()
    for k in order[: rng.integers(1, 1 + max(1, len(order) // 2))].tolist():
        child.add(giver.bins[k][:], giver.free[k])
        injected.update(giver.bins[k])
    displaced = []
    loose = taker.capacity // int(rng.integers(2, 64))  # emptier bins are broken up too, to fill other gaps
    for members, free in zip(taker.bins, taker.free):
        if free <= loose and injected.isdisjoint(members):
            child.add(members[:], free)
        else:
            displaced += [item for item in members if item not in injected]
    displaced.sort(key=taker.lengths.__getitem__, reverse=True)
    for item in displaced:
        child.place(item)
    return child


def evolved(lengths: list[int], capacity: int, seeds: list[list[int]], search: Search, seed: int) -> list[int]:
    """The bin of each piece in the best solution after one epoch. ``seeds`` are earlier solutions."""
    rng = np.random.default_rng(seed)
    people = []
    for bins in seeds:
        members: list[list[int]] = [[] for _ in range(max(bins) + 1)]
        for item, k in enumerate(bins):
            members[k].append(item)
        one = Packing(lengths, capacity)
        for group in members:
            one.add(group, capacity - sum(lengths[item] for item in group))
        people.append(one)
    sizes = np.asarray(lengths, float)
    while len(people) < search.population:  # best fit decreasing, then with growing disorder
        one = Packing(lengths, capacity)
        for item in np.argsort(-sizes * (1 + 0.1 * len(people) * rng.random(len(sizes))), kind="stable").tolist():
            one.place(item)
        people.append(one)
    people.sort(key=Packing.score)
    least = -(-sum(lengths) // capacity)
    for _ in range(search.generations):
        if len(people[0].bins) == least:
            break
        a, b = rng.choice(len(people), 2, replace=False).tolist()
        people.append(crossed(people[a], people[b], rng))
        people = sorted(people, key=Packing.score)[: search.population]
    out = [0] * len(lengths)
    for k, members in enumerate(people[0].bins):
        for item in members:
            out[item] = k
    return out


def pack(pieces: DataFrame, capacity: int, search: Search = Search()) -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset``, its place in that sequence.

    ``pieces`` has a column ``length`` of 1 to ``capacity``; other columns are kept, unless they
    have the name of an added one. Pieces as
    long as a sequence need no search.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    stored = wrapped(pieces, key=F.monotonically_increasing_id()).checkpoint()
    length = F.col("row.length")
    full = stored.where(length >= capacity).select("row", F.col("key").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    parts = stored.where(length < capacity)
    shards = max(1, math.ceil(parts.count() / search.shard_rows))
    tasks = max(1, shards * search.islands // 2)

    @F.arrow_udf("array<int>")
    def epoch(lengths: pa.Array, seeds: pa.Array, seed: pa.Array) -> pa.Array:
        rows = zip(lengths.to_pylist(), seeds.to_pylist(), seed.to_pylist())
        return pa.array([evolved(sizes, capacity, known, search, n % (1 << 32)) for sizes, known, n in rows], pa.list_(pa.int32()))

    item = F.struct(length.cast("int").alias("length"), "key")
    islands = (
        parts.groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
        .agg(F.sort_array(F.collect_list(item), asc=False).alias("items"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(search.islands))).alias("island"))
        .withColumn("seeds", F.array().cast("array<array<int>>"))
    )
    ring = Window.partitionBy("shard").orderBy("island")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for number in range(search.epochs):
        if number:  # each island gets the best solution of the next one beside its own
            neighbour = F.coalesce(F.lead("best").over(ring), F.first("best").over(whole))
            islands = islands.withColumn("seeds", F.array("best", neighbour)).drop("best")
        seed = F.xxhash64("shard", "island", F.lit(number))
        islands = islands.repartition(tasks, "shard", "island").withColumn("best", epoch(F.col("items.length"), "seeds", seed))
    best = islands.groupBy("shard").agg(F.min_by(F.struct("items", "best"), F.struct(F.array_max("best"), "island")).alias("won"))
    placed = best.select("shard", F.explode(F.arrays_zip("won.items", "won.best")).alias("at")).select(
        F.col("at.items.key").alias("key"), F.col("at.items.length").cast("bigint").alias("size"), "shard", F.col("at.best").alias("bin")
    )
    before = Window.partitionBy("shard", "bin").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    # Full pieces use their non-negative keys as sequence ids; packed ones get negative ids.
    placed = placed.select(
        "key",
        (-1 - F.col("shard") * search.shard_rows * 4 - F.col("bin")).alias("sequence_id"),
        F.coalesce(F.sum("size").over(before), F.lit(0)).cast("bigint").alias("offset"),
    )
    return unwrapped(full.unionByName(parts.join(placed, "key").select("row", "sequence_id", "offset")), ["sequence_id", "offset"])
