"""Verdicts on single documents and pages, for made-up rows that include odd ones."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from geosieve.llm import language, pii, quality_model, quality_rules, queries, url_filter

ODD = [None, "", " \n\t", "\U0001f600", "a" * 20000, "word " * 5000]


def texts(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def luhn(digits):
    total = [int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))]
    return sum(total) % 10 == 0


def plain_spans(text):
    """Strict personal data by plain regular expressions."""
    count = lambda s: len(re.sub("[^0-9]", "", s))
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda s: all(int(part) <= 255 for part in s.split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda s: 16 <= count(s) <= 19 and luhn(re.sub("[^0-9]", "", s))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= count(s) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, passes) in kinds.items() for m in re.finditer(pattern, text or "") if passes(m[0])]


# None of these people, numbers and addresses exist; they are made up for the tests.
PERSONAL = [
    "Write to jo.doe+x@example.co.uk or a@b, or @c.d!", "\U0001f600 é 10.0.0.1 and 300.1.1.1, 1.2.3.4.5, 01.02.03.255",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "4111-1111-1111-1111-4111", "call +49 (30) 1234567. or +1 2", "+1234567890123456 x",
    "a@b.c@d.e 1.1.1.1@x.y", "first 4111111111111111 last",
]


def test_strict_personal_data_equals_plain_patterns(spark, tmp_path):
    rows = ODD + PERSONAL
    texts(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: row for row in queries.personal_data(spark, str(tmp_path)).collect()}
    for doc_id, text in enumerate(rows):
        want, row = plain_spans(text), found[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (text or "")[:60]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s.startswith(kind) for s in want) for kind in ("email", "ip", "card", "phone"))
        assert set(want) <= set(row.spans.split(",") if row.spans else [])


def test_redaction_replaces_spans_and_keeps_the_rest(spark):
    docs = texts(spark, ["\U0001f600 mail jo@example.org now", None, "nothing"])
    redacted = docs.select(pii.redact(F.col("text"), pii.find(F.col("text"), pii.learn(docs, "text"))).alias("text")).collect()
    assert "jo@example.org" not in redacted[0].text
    assert redacted[0].text.startswith("\U0001f600 mail ") and redacted[0].text.endswith(" now")
    assert [row.text for row in redacted[1:]] == [None, "nothing"]


def test_overlapping_spans_are_redacted_whole(spark):
    rng = np.random.default_rng(8)
    rows = []
    for k in range(60):
        text = "".join(rng.choice(list("ab \U0001f600é\n"), rng.integers(0, 60 if k % 3 else 20000)))
        starts = rng.integers(0, len(text) + 1, rng.integers(0, 8))
        spans = [(str(rng.choice(["x", "y"])), int(at), int(min(len(text), at + rng.integers(1, 9)))) for at in starts if at < len(text)]
        rows.append((k, text, spans))
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans array<struct<kind:string,start:int,end:int>>")
    found = {row.doc_id: row.text for row in docs.select("doc_id", pii.redact(F.col("text"), F.col("spans")).alias("text")).collect()}
    for doc_id, text, spans in rows:
        want, end = [], 0
        for start, stop, kind in sorted(((start, stop, kind) for kind, start, stop in spans), key=lambda s: (s[0], -s[1], s[2])):
            if start >= end:
                want += [text[end:start], f"[{kind}]"]
            end = max(end, stop)
        assert found[doc_id] == "".join(want) + text[end:]


def test_texts_with_very_many_numbers(spark):
    text = " ".join(f"10.1.2.{k % 300} {k}" for k in range(60000))
    docs = texts(spark, [text])
    found = docs.select(pii.find(F.col("text"), {("", None): -9.0}).alias("found")).select("found", pii.redact(F.lit(text), F.col("found")).alias("clean")).first()
    assert [f"{span.kind}:{span.start}:{span.end}" for span in found.found] == plain_spans(text)
    assert found.clean == re.sub(r"10\.1\.2\.(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])(?= )", "[ip]", text)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    repeated = {w for w in windows if windows.count(w) > 1}
    covered = {j for k, w in enumerate(windows) if w in repeated for j in range(k, k + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_plain_ones(spark):
    passage = "one two three four five six seven eight nine"
    rows = [None, "", " \n ", "a b\n\na b\n a b\nc", f"{passage} and {passage} <b> $5 & | #", "x " * 40, "É\x0b\U0001f600\xa0y z", "w " * 7 + "w"]
    docs = texts(spark, rows).withColumn("kept", F.lit("input"))
    judged = quality_rules.judge(docs, "text", {}).collect()
    for row in judged:
        want = plain_counts(rows[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, rows[row.doc_id]
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert row.kept == (not row.base_failed)


def test_clean_texts_of_any_language_are_kept(spark):
    rng = np.random.default_rng(4)
    # Made-up Polish: its common words among invented ones.
    common, rare = "i w na z do nie jest to o po od za przez dla oraz jak".split(), [f"s{a}{b}owo" for a in "abcdefgh" for b in "klmnoprt"]
    text = lambda: " ".join(str(rng.choice(common if rng.random() < 0.4 else rare)) for _ in range(300))
    english = " ".join(f"the {word} of a {word}s and" for word in rare)
    rows = [(k, text(), "pl") for k in range(40)] + [(k, english, "en") for k in range(40, 60)] + [(60, text(), "xx"), (61, text(), None), (62, "zq" + " zq".join(map(str, range(300))), "pl"), (63, "zq" + " zq".join(map(str, range(300))), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = quality_rules.references(docs, "text", "lang")
    assert set(known) == {"en", "pl"}
    judged = quality_rules.judge(docs, "text", known, language="lang").collect()
    assert [row.doc_id for row in judged if not row.kept] == [62, 63]


def held_out_accuracy(found, column, want):
    rows = [row for row in found.where("held_out").collect() if want.get(row.doc_id) is not None]
    return np.mean([row[column] == want[row.doc_id] for row in rows])


def test_quality_and_language_of_documents_that_were_held_out(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()
    scored = queries.quality_scores(spark, folder)
    quality = {row.doc_id: row.quality for row in labels}
    # Most texts are good, so each label has its own bar: one answer for all texts fails.
    for label in (0, 1):
        assert held_out_accuracy(scored, "predicted", {k: v for k, v in quality.items() if v == label}) > 0.7, label
    assert held_out_accuracy(queries.document_languages(spark, folder), "lang_pred", {row.doc_id: row.lang for row in docs}) > 0.9


def test_odd_and_missing_texts_still_get_a_score_and_a_language(spark):
    docs = texts(spark, ODD).withColumn("lang", F.lit("en"))
    none = docs.where("false").select("doc_id")
    model = quality_model.learn(docs, "doc_id", "text", none, none)
    assert all(0 <= row[0] <= 1 for row in docs.select(quality_model.score(F.col("text"), model)).collect())
    for rows in (docs, docs.where("false")):
        found = docs.select(language.identify(F.col("text"), language.learn(rows, "doc_id", "text", "lang")).alias("found")).collect()
        assert [row.found.language for row in found[:4]] == ["und"] * 4
        assert [row.found.score for row in found[:4]] == [0] * 4
    signs = texts(spark, ["½ ² ① Ⅷ _ 7"]).select(language.identify(F.col("text"), language.learn(docs, "doc_id", "text", "lang")).alias("found"))
    assert signs.first().found.language == "und"


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    urls = [
        "http://Example.ORG/es/a?b", "https://a.example.org/en/12#x", "http://example.org/EN/1", "http://notexample.org/", "x://shop.com/de/1",
        "x://shop.com/fr/1", "x://shop.com", "no scheme", None, "", "://net?a/b", "http://x.org\n/a",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("input"))
    rules = [url_filter.Rule.parse(line) for line in queries.URL_RULES]
    found = sorted(url_filter.judge(pages, "url", rules).collect())
    assert [(row.rule, row.verdict) for row in found[:7]] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("org/", "allow"), ("com/de/", "block"), ("com/fr/", "allow"), (None, "allow"),
    ]
    assert [(row.host, row.path) for row in found[:2]] == [("example.org", "/es/a"), ("a.example.org", "/en/12")]
    assert [(row.host, row.path, row.rule) for row in found[7:11]] == [("", "", None)] * 3 + [("net", "", None)]


def test_templates_block_what_is_mostly_unwanted(spark):
    urls = [f"http://mixed.net/casino/{k}" for k in range(60)] + [f"http://mixed.net/news/{k}" for k in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {row.url: row.verdict for row in url_filter.judge(pages, "url", []).collect()}
    assert [verdicts[url] for url in urls] == ["block"] * 60 + ["allow"] * 60


def test_templates_reach_as_deep_as_paths(spark):
    urls = [f"http://dated.net/2024/05/{day}/{part}/{k:x}z" for part in ("casino", "recipes") for day in (16, 17) for k in range(30)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://dated.net/a/b/c/d/e/f/g"])), "page_id long, url string")
    verdicts = {row.url: row.verdict for row in url_filter.judge(pages, "url", []).collect()}
    assert [verdicts[url] for url in urls] == ["block"] * 60 + ["allow"] * 60
    assert len(verdicts) == 121


def test_a_few_listed_words_do_not_block_a_large_clean_template(spark):
    clean = [f"http://large.net/en/{'bet' if k % 50 == 0 else 'story'}-{k:x}-{'abcdefgh'[k % 8]}" for k in range(1000)]
    clean += [f"http://large.net/{part}/{word}" for part in ("fr", "de") for word in ["ads", *"abcdefghijklmnopqrs"]]
    unwanted = [f"http://cheap-pills.net/{word}" for word in "abcdef"]
    pages = spark.createDataFrame(list(enumerate(clean + unwanted)), "page_id long, url string")
    verdicts = {row.url: row.verdict for row in url_filter.judge(pages, "url", []).collect()}
    assert {verdicts[url] for url in clean} == {"allow"}
    assert {verdicts[url] for url in unwanted} == {"block"}


@pytest.mark.parametrize("judge", [lambda df: url_filter.judge(df, "text", []), lambda df: quality_rules.judge(df, "text", {})])
def test_empty_tables_give_empty_tables(spark, judge):
    assert judge(texts(spark, ["a"]).where("false")).count() == 0
