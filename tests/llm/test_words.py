"""Periodic runs, spelling variants and toxicity, against plain searches and held-out labels."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geosieve.llm import periodic_runs, queries, spelling, toxicity

ODD = [None, "", " \n\t", "\U0001f600", "a" * 20000, "word " * 5000, "word " * 5000]


def texts(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("runs", F.lit("input"))


def plain_runs(words, least, copies):
    """Every maximal run by trying every period from every start."""
    found = []
    for q in range(1, len(words) // copies + 1):
        start = 0
        while start + q < len(words):
            stop = start
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            run = words[start : stop + q]
            smaller = any(all(run[k] == run[k + p] for k in range(len(run) - p)) for p in range(1, q))
            if len(run) >= max(least, copies * q) and not smaller:
                found.append((start, len(run), q))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_of_all_periods():
    rng = np.random.default_rng(5)
    for k in range(1500):
        words = rng.integers(0, rng.integers(1, 4), rng.integers(0, 70))
        if len(words) and k % 2:
            words = np.resize(words[: rng.integers(1, 9)], len(words))
            words[rng.integers(0, len(words))] = 9
        assert list(map(tuple, periodic_runs.find(words, 6, 3).tolist())) == plain_runs(words.tolist(), 6, 3)


def test_repeated_passages_of_documents(spark):
    cycle = " ".join(f"w{k}" for k in range(10))
    rows = [*ODD, f"start {cycle} " + f"{cycle}\x0b" * 3 + "end", "x " * 23, "x\xa0y " * 24 + "z " * 30, " ".join(map(str, range(80000)))]
    found = {row.doc_id: row for row in queries.repeated_passages(texts(spark, rows)).collect()}
    for doc_id, text in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 24, 3) if len(words) < 1000 else [(0, 5000, 1)] if words[0] == "word" else []
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        row, best = found[doc_id], max(runs, key=lambda run: (run[1] / run[2], -run[0]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(word for k, word in enumerate(words) if k not in dropped).encode()).hexdigest()
    assert queries.repeated_passages(texts(spark, ["a"]).where("false")).count() == 0


def plain_variants(documents):
    """Form and root of every frequent word, by comparing all pairs."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen = Counter(run.translate(lower) for text in documents for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    known = {word: n for word, n in seen.items() if len(word) >= 5 and n >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    found = {}
    for word, n in known.items():
        others = [other for other in known if near(word, other)]
        best = min(others, key=lambda other: (-known[other], other), default=None)
        found[word] = (best if best and known[best] >= 2 * n else None, len(others))
    root = lambda word: root(found[word][0]) if found[word][0] else word
    return {(word, form, root(word), known[word], n_near, known.get(form)) for word, (form, n_near) in found.items()}


@pytest.mark.parametrize("branch_words", [2, 50_000])
def test_spelling_variants_equal_a_comparison_of_all_pairs(spark, branch_words):
    rng = np.random.default_rng(6)
    # Made-up words, close to each other, of few letters so that many share their letter counts.
    words = ["".join(rng.choice(list("abcÉé\xd7"), rng.integers(4, 7))) for _ in range(300)]
    documents = [" ".join(rng.choice(words, 60) if k % 3 else rng.choice(words[:20], 90)) for k in range(60)]
    documents += [None, "", "Letter letter LETTER lettre " * 3 + "leter " * 3 + "l" * 3000 + " " + "l" * 2999 + " " + "l" * 2998, *["l" * 3000 + " " + "l" * 2999] * 6, "l" * 2999]
    found = spelling.variants(spelling.vocabulary(texts(spark, documents), "text"), branch_words=branch_words)
    assert set(map(tuple, found.collect())) == plain_variants(documents)
    assert found.count() == len(plain_variants(documents))


def test_spelling_variants_of_an_empty_table(spark):
    assert queries.spelling_variants(texts(spark, ["a"]).where("false")).count() == 0


def test_toxicity_of_documents_that_were_held_out(spark, data_root):
    labels = {row.doc_id: row.toxic for row in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    rows = [row for row in queries.toxicity_scores(spark, f"{data_root}/sf0.1").where("held_out").collect() if row.doc_id in labels]
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows)
    caught = {toxic: np.mean([row.predicted for row in rows if labels[row.doc_id] == toxic]) for toxic in (0, 1)}
    assert caught[1] > 0.65 and caught[0] < 0.03


def test_toxic_words_are_known_by_their_parts(spark):
    # Made-up insults among made-up neutral words.
    plain = [f"{a}{b}{c}" for a in "klmnprst" for b in "aeiou" for c in ("den", "ral", "ving")]
    rng = np.random.default_rng(7)
    rows = [" ".join([*rng.choice(plain, 40), *(["blockhead", "nitwit"] if k % 4 == 0 else [])]) for k in range(400)]
    docs = texts(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(1, None), (None, 1), (900, 1)], "doc_id long, toxic int")
    model = toxicity.learn(docs, "doc_id", "text", labels, "toxic")
    tries = ["you blokhead, you " + " ".join(plain[:20]), "what a nitwitt " + " ".join(plain[:10]), " ".join(plain), *ODD]
    scores = [row[0] for row in texts(spark, tries).orderBy("doc_id").select(toxicity.score(F.col("text"), model)).collect()]
    assert min(scores[:2]) > 0.3 > max(scores[2:])
    nothing = toxicity.learn(docs.where("false"), "doc_id", "text", labels, "toxic")
    assert texts(spark, ODD).select(toxicity.score(F.col("text"), nothing).alias("score")).where("score = 0.5").count() == len(ODD)


def test_toxicity_looks_at_all_parts_of_a_long_word():
    weights = np.zeros(toxicity.BUCKETS)
    weights[toxicity.grams("insult")] = 50
    model = toxicity.ToxicityModel(weights, -1.0, {})
    plain, hidden = "a" * 70, "a" * 30 + "insult" + "a" * 34  # made-up words
    assert model.score(hidden, {}) > model.score(plain, {})
