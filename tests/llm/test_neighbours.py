"""Near copies, compared with every pair of small tables."""

import numpy as np
import pytest
import xxhash

from geosieve.llm import embeddings, simhash
from geosieve.llm.components import components


def sets(count, linked):
    """The least member of each one's component, by repeated relabelling."""
    label = list(range(count))
    for _ in range(count):
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_follow_long_chains_and_hubs(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = {row.node: row.component for row in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", "  ", "one", "One two", "É é Straße a b"]
    for _ in range(12):
        words = [f"w{k}" for k in rng.integers(0, 500, 80)]
        for _ in range(5):
            words[rng.integers(80)] = "other"
            texts.append(" ".join(words))
    rows = [(k, text, "mine") for k, text in enumerate(texts)] + [(0, None, "again")]
    docs = spark.createDataFrame(rows, "id long, text string, component string")
    found = simhash.near_duplicates(docs, "id", "text").collect()
    prints = [plain_fingerprint(text) for text in texts]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = sets(len(texts), pairs)
    assert len(pairs) > 10
    assert len(found) == len(rows)
    assert all(row.fingerprint & (1 << 64) - 1 == prints[row.id] and row.component == want[row.id] for row in found)
    assert sum(row.first for row in found) == len(set(want))


def test_bit_sliced_comparison_links_within_the_radius_only():
    prints = np.array([0, 0b1111, 0b11111, 1 << 63, (1 << 64) - 1], "u8")
    assert simhash.close(np.zeros(5, int), prints).tolist() == [0, 0, 0, 0, 4]  # 0b11111 by way of 0b1111
    assert simhash.close(np.array([0, 1, 2, 3, 4]), prints).tolist() == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("shard_vectors", [16384, 100])
def test_vector_links_equal_a_comparison_of_all_pairs(spark, shard_vectors):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = [centres[k % 60] + rng.normal(scale=0.03, size=16) for k in range(300)]
    vectors += [vectors[0], vectors[0] * 1e200, vectors[1] * 1e-200]
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    rows[302] = (302, rows[302][1], 1)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(400 + k, v, 0) for k, v in enumerate(odd)] + [(500, rows[0][1], None), (None, rows[0][1], None)]
    table = spark.createDataFrame(rows, "id long, vector array<double>, label int").repartition(3)
    found = embeddings.near_duplicates(table, "id", "vector", "label", search=embeddings.Search(shard_vectors=shard_vectors))
    got = {row.id: (row.n_links, row.component) for row in found.collect()}
    units = np.array([v / np.abs(v).max() for v in vectors])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([row[2] for row in rows[:303]])
    near = (units @ units.T >= 0.98) & (label[:, None] == label)
    want = sets(303, np.argwhere(near).tolist())
    assert near.sum() > 900
    links = sum(got[k][0] for k in range(303))
    assert 0.95 * (near.sum() - 303) <= links <= near.sum() - 303
    assert np.mean([got[k][1] == want[k] for k in range(303)]) > 0.95
    assert all(got[k] == (0, k) for k in [*range(400, 407), 500, None])


def test_rare_vector_links_are_found_in_every_shard():
    rng, search = np.random.default_rng(3), embeddings.Search()
    vectors = rng.normal(size=256) + rng.normal(size=(6000, 256))  # all lean one way, which makes them hard to tell apart
    vectors[:100] = vectors[3000:3100] + rng.normal(scale=0.05, size=(100, 256))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = set()
    for start in (0, 3000):
        shard, own = vectors[start : start + 3000], np.arange(6000) - start
        own[(own < 0) | (own >= 3000)] = -1
        for row, column in embeddings.matches(embeddings.Graph(shard, search), shard, vectors, own, search):
            found |= set(zip(row.tolist(), (start + column).tolist()))
    links = {(a, b) for k in range(100) for a, b in ((k, 3000 + k), (3000 + k, k))}
    assert len(found & links) >= 0.98 * len(links)
    assert all(a == b for a, b in found - links)


def test_empty_tables_have_no_groups(spark):
    docs = spark.createDataFrame([], "id long, text string, vector array<float>, label int")
    assert simhash.near_duplicates(docs, "id", "text").count() == 0
    assert embeddings.near_duplicates(docs, "id", "vector", "label").count() == 0
