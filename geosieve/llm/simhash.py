"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Only distinct fingerprints are compared. Cut into two more blocks than bits may differ, two close
fingerprints agree in at least two blocks, so every pair of blocks is a join key that misses no
link. Within a key, fingerprints are stored as vertical bit planes, eight to a byte: one
operation updates eight distances, kept in carry-save bit counters, and a block of comparisons is
abandoned as soon as all its distances exceed the radius. Keys with very many fingerprints are
cut into tiles that meet pairwise in tasks of their own. Tasks return a spanning forest of the
links, never all pairs.

A null or blank text has the fingerprint zero, linked like any other. Repeated rows and ids
stay as they are; a null id never names a component unless all of its ids are null. Added columns
replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosieve.llm.components import components
from geosieve.llm.rows import unwrapped
from geosieve.session import checkpoint_root

SHINGLE_WORDS, RADIUS, SEED = 4, 4, 42
BITS = 64
#: Fingerprints of a tile; two tiles are compared in one task.
TILE = 4096
#: Byte columns of comparisons that run at once, and planes between looks at whether to go on.
BLOCK, PLANES = 1 << 16, 8


def fingerprint_of(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned number."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: ASCII letters and spaces only
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, SEED)
    after = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1).tolist()
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip([0, *after], after[shingle - 1 :])]
    bits = np.zeros(BITS, "i8")
    for start in range(0, len(hashes), BLOCK):
        block = np.array(hashes[start : start + BLOCK], "<u8").view("u1").reshape(-1, 8)
        bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of each whole text, as a ``bigint``."""

    def each(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(text, shingle) for text in texts.to_pylist()], "u8")
        return pa.array(found.view("i8"))

    return F.arrow_udf(each, "bigint")(text)


def close(groups: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint, the first place of its linked set among those of the same group.

    ``groups`` is sorted. Links are pairs within a group that differ in at most ``radius`` bits.
    """
    count = len(prints)
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]][:count])
    sizes = np.diff(np.r_[starts, count])
    columns = -(-sizes // 8)  # bytes that hold a group's members, one bit each
    first_column = np.cumsum(columns) - columns
    group_of = np.repeat(np.arange(len(starts)), sizes)
    lane = np.arange(count) - starts[group_of]
    column, bit = first_column[group_of] + lane // 8, lane % 8
    bits = np.unpackbits(prints.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
    planes = np.zeros((BITS, int(columns.sum())), "u1")
    for k in range(8):
        mine = bit == k
        planes[:, column[mine]] |= bits[mine].T << k
    used = np.zeros(planes.shape[1], "u1")
    np.bitwise_or.at(used, column, np.left_shift(1, bit).astype("u1"))
    member = np.full((planes.shape[1], 8), -1)
    member[column, bit] = np.arange(count)
    # One comparison: a fingerprint against one byte column of its group.
    width = columns[group_of]
    ends = np.cumsum(width)
    label = np.arange(count)
    for start in range(0, int(ends[-1]) if count else 0, BLOCK):
        place = np.arange(start, min(start + BLOCK, int(ends[-1])))
        asking = np.searchsorted(ends, place, side="right")
        asked = first_column[group_of[asking]] + place - (ends[asking] - width[asking])
        counters = [np.zeros(len(place), "u1") for _ in range(radius.bit_length())]
        over = ~used[asked]
        for plane in range(BITS):
            carry = planes[plane, asked] ^ (-bits[asking, plane]).astype("u1")
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            over |= carry
            if plane % PLANES == PLANES - 1:
                if (exceeding(counters, radius) | over == 255).all():
                    break
        else:
            hit, at = np.nonzero(np.unpackbits(~(exceeding(counters, radius) | over)[:, None], axis=1, bitorder="little"))
            label = joined(label, asking[hit], member[asked[hit], at])
    return label


def exceeding(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits of the counts (lowest binary digit first) that are greater than ``radius``."""
    greater, equal = np.zeros_like(counters[0]), np.full_like(counters[0], 255)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            greater, equal = greater | equal & counters[k], equal & ~counters[k]
    return greater


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label``, the least member of each one's set, after the sets of a[i] and b[i] are united."""
    while True:
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (label[label] != label).any():
            label = label[label]


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of column ``print`` within ``radius`` bits."""
    blocks = radius + 2
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    part = [F.shiftrightunsigned("print", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:])]
    pairs = list(combinations(range(blocks), 2))
    keys = F.array(*[(part[i] * (1 << BITS // 2 - 4) + part[j]) * len(pairs) + k for k, (i, j) in enumerate(pairs)])
    dealt = prints.select("print", F.explode(keys).alias("key"))
    shared = dealt.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / TILE).alias("tiles"))
    tile, other = F.pmod(F.xxhash64("print"), "tiles"), F.col("other")
    tiled = (
        dealt.join(shared, "key")
        .select("key", "print", "tiles", tile.alias("tile"), F.explode(F.expr("sequence(0, tiles - 1)")).alias("other"))
        .where("tiles = 1 or other <> tile")
        .groupBy("key", F.least("tile", other).alias("tile"), F.greatest("tile", other).alias("other"))
        .agg(F.collect_list("print").alias("prints"))
    )

    def compare(lists: pa.Array) -> pa.Array:
        prints, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        sizes = np.diff(offsets)
        prints = prints[offsets[0] : offsets[-1]]
        label = close(np.repeat(np.arange(len(sizes)), sizes), prints.view("u8"), radius)
        return pa.ListArray.from_arrays((offsets - offsets[0]).astype("i4"), pa.array(prints[label]))

    found = F.arrow_udf(compare, "array<bigint>")("prints")
    return tiled.select(F.inline(F.arrays_zip("prints", found.alias("first")))).toDF("a", "b").where("a <> b")


def near_duplicates(docs: DataFrame, id: str, text: str, keep: Sequence[str] = ("*",), shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The columns ``keep`` of ``docs`` with what near copies have in common.

    Adds ``fingerprint`` (bigint), ``component``, the least id reachable by links, and ``first``,
    true for exactly one row of each component, one that has this id.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.struct(*keep).alias("row"), F.col(id).alias("id"), fingerprint(F.col(text), shingle).alias("print"))
    marked = marked.withColumn("key", F.monotonically_increasing_id()).checkpoint()
    order = F.struct(F.col("id").isNull().alias("nameless"), "id", "key")
    prints = marked.groupBy("print").agg(F.min(order).alias("least")).checkpoint()
    grouped = prints.join(components(links(prints, radius)).withColumnRenamed("node", "print"), "print", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "print"))
    names = grouped.groupBy("component").agg(F.min("least").alias("name"))
    named = grouped.join(names, "component").select("print", "name")
    found = marked.join(named, "print").select(
        "row", F.col("print").alias("fingerprint"), F.col("name.id").alias("component"), (F.col("key") == F.col("name.key")).alias("first")
    )
    return unwrapped(found, ["fingerprint", "component", "first"])
