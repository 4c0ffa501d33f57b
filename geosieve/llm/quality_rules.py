"""Quality rules: counts that any text must pass, and its distance from ordinary language.

Ordinary language is described by two histograms per language, gathered from all documents that
carry its code: shares of character classes, and shares of the language's common words. A
document is rejected if either of its own histograms is further, by Jensen-Shannon distance, from
every language's than ``Limits`` allow. Texts too short for a stable histogram are not judged by it.
Common words of languages that ``COMMON_WORDS`` lacks are learned from their documents. Where a text's
own language has too few of them for that, or isn't given, only the counts decide.

All of it is computed row by row with built-in functions; nothing is shuffled but the sums behind
the references. A null text counts as having no words. Added columns replace columns of the same
name. An empty table, or one without known languages, yields no references; then only the counts
decide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosieve.llm.rows import unwrapped, wrapped

#: Frequent function words that tell ordinary text of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it on was with be as by are this at or from an have not you which",
    "fr": "de la le et les des en un une que est pour qui dans par sur au du pas plus avec ce il sont aux",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más es o pero",
}
#: Words learned for any other language, and the documents that it takes.
LEARNED_WORDS, LEARNED_FROM = 24, 20
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = r"#*$%&|<>"
WINDOW = 8
#: Columns that :func:`judge` adds.
ADDED = "n_words word_chars n_symbols n_dup_lines n_repeat_words character_distance word_distance base_failed kept".split()
#: Character classes that a histogram tells apart; all else but digits, which ordinary texts hold
#: in any number, counts as one more class.
CLASSES = {"lower": r"\p{Ll}", "upper": r"\p{Lu}", "stop": r"[.,;:'\"()\-]", "stress": "[!?]", "other_letter": r"\p{L}"}


@dataclass(frozen=True)
class Limits:
    min_words: int = 20
    max_repeated_percent: int = 30
    #: Jensen-Shannon distances, 0 to 1, beyond which a long text isn't ordinary language. Chance
    #: moves a histogram of n words by about 1 / sqrt(n), so that much more is allowed, times the slack.
    character_distance: float = 0.15
    character_slack: float = 0.4
    word_distance: float = 0.17
    word_slack: float = 1.1
    #: Words from which on the common words are judged.
    min_words_judged: int = 50


def _words(text: Column) -> Column:
    """The words of a text: whatever stands between ASCII white space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def common_words(docs: DataFrame, text: str, language: str) -> dict[str, list[str]]:
    """``COMMON_WORDS``, and for each other language the words that most of its documents hold."""
    other = docs.select(F.col(language).alias("language"), _words(F.col(text)).alias("words"))
    other = other.where(F.col("language").isNotNull() & ~F.col("language").isin(*COMMON_WORDS) & (F.size("words") > 0))
    plain = F.filter(F.array_distinct("words"), lambda word: word.rlike(r"^[\p{Ll}\p{Lo}\p{M}]+$"))
    # The empty word stands for the document itself, so it comes first.
    counts = other.select("language", F.explode(F.concat(F.array(F.lit("")), plain)).alias("word")).groupBy("language", "word").count()
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), "word"))
    found: dict[str, list[str]] = {}
    enough: set[str] = set()
    for code, word, count in counts.withColumn("rank", rank).where(F.col("rank") <= LEARNED_WORDS + 1).drop("rank").collect():
        if word:
            found.setdefault(code, []).append(word)
        elif count >= LEARNED_FROM:
            enough.add(code)
    return {code: words.split() for code, words in COMMON_WORDS.items()} | {code: words for code, words in found.items() if code in enough}


def with_histograms(docs: DataFrame, text: str, common: list[str]) -> DataFrame:
    """``docs`` with its words and the shares of character classes and common words among them."""
    staged = docs.withColumn("words", _words(F.col(text))).withColumn("joined", F.array_join("words", ""))
    staged = staged.withColumn("n_words", F.size("words").cast("bigint")).withColumn("word_chars", F.length("joined").cast("bigint"))
    # Each class is stripped from what the ones before have left, so only the first pass is long.
    staged = staged.withColumn("lettered", F.regexp_replace("joined", r"\p{Nd}+", ""))
    rest, shares = "lettered", []
    for name, pattern in CLASSES.items():
        staged = staged.withColumn(f"rest_{name}", F.regexp_replace(rest, f"{pattern}+", ""))
        shares.append(F.length(rest) - F.length(f"rest_{name}"))
        rest = f"rest_{name}"
    shares.append(F.length(rest))
    staged = staged.withColumn("characters", F.transform(F.array(*shares), lambda n: n / F.greatest(F.length("lettered"), F.lit(1))))
    staged = staged.withColumn("hits", F.sort_array(F.filter("words", lambda word: word.isin(common))))
    staged = staged.withColumn("kinds", F.array_distinct("hits"))
    staged = staged.withColumn("starts", F.transform("kinds", lambda kind: F.array_position("hits", kind)))
    after = F.concat(F.slice("starts", 2, len(common)), F.array(F.size("hits").cast("bigint") + 1))
    counts = F.when(F.size("kinds") > 0, F.zip_with("starts", after, lambda a, b: (b - a) / F.col("n_words"))).otherwise(F.array())
    staged = staged.withColumn("shares", counts.cast("array<double>"))
    return staged.drop("starts", "joined", "lettered", *[f"rest_{name}" for name in CLASSES])


@dataclass(frozen=True)
class Reference:
    """Mean histograms of one language."""

    characters: list[float]
    words: dict[str, float]


def references(docs: DataFrame, text: str, language: str) -> dict[str, Reference]:
    """What ordinary text of each language with common words looks like, over all documents."""
    listed = common_words(docs, text, language)
    common = sorted({word for words in listed.values() for word in words})
    plain = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).where(F.col("language").isin(*listed))
    described = with_histograms(plain, "text", common).select("language", "n_words", "characters", "kinds", "shares")
    # One row per language and histogram place, made of partial sums.
    characters = F.transform("characters", lambda share, k: F.struct(k.cast("string").alias("place"), share.alias("share")))
    words = F.zip_with("kinds", "shares", lambda kind, share: F.struct(F.concat(F.lit("="), kind).alias("place"), share.alias("share")))
    one = F.array(F.struct(F.lit("documents").alias("place"), F.when(F.col("n_words") > 0, 1.0).otherwise(0.0).alias("share")))
    sums = described.select("language", F.inline(F.concat(characters, words, one))).groupBy("language", "place").agg(F.sum("share").alias("share"))
    found: dict[str, dict[str, float]] = {}
    for code, place, share in sums.collect():  # languages x (classes + common words) rows
        found.setdefault(code, {})[place] = share
    found = {code: places for code, places in found.items() if places["documents"]}
    return {
        code: Reference(
            [places[str(k)] / places["documents"] for k in range(len(CLASSES) + 1)],
            {place[1:]: share / places["documents"] for place, share in places.items() if place[0] == "="},
        )
        for code, places in sorted(found.items())
    }


def _term(p: Column, q: Column) -> Column:
    """What one place with shares ``p`` and ``q`` adds to the Jensen-Shannon divergence, in bits."""
    side = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (side(p) + side(q)) / 2


def _total(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def character_distance(reference: Reference) -> Column:
    place = F.array(*map(F.lit, reference.characters))
    return F.sqrt(F.greatest(F.lit(0.0), _total(F.zip_with("characters", place, _term))))


def word_distance(reference: Reference) -> Column:
    """The distance of common-word shares; all other words are one more place of the histogram."""
    known = F.create_map(*[F.lit(x) for item in reference.words.items() for x in item]) if reference.words else F.lit(None).cast("map<string,double>")
    pairs = F.zip_with("kinds", "shares", lambda kind, share: F.struct(share.alias("p"), F.coalesce(F.element_at(known, kind), F.lit(0.0)).alias("q")))
    whole = sum(reference.words.values())
    # A common word that the text lacks adds half its share.
    sums = F.aggregate(
        pairs,
        F.struct(F.lit(0.0).alias("terms"), F.lit(0.0).alias("p"), F.lit(0.0).alias("q")),
        lambda s, x: F.struct((s.terms + _term(x.p, x.q)).alias("terms"), (s.p + x.p).alias("p"), (s.q + x.q).alias("q")),
        lambda s: s.terms + (whole - s.q) / 2 + _term(F.greatest(F.lit(0.0), 1 - s.p), F.lit(1 - whole)),
    )
    return F.sqrt(F.greatest(F.lit(0.0), sums))


def with_counts(described: DataFrame, text: str) -> DataFrame:
    """Symbols, repeated lines, and words within ``WINDOW``-word passages that the text repeats."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    symbols = F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), f"[^{SYMBOLS}]+", ""))
    windows = F.when(
        F.col("n_words") > WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda at: F.xxhash64(F.slice("words", at, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))
    staged = described.withColumn("lines", lines).withColumn("windows", windows).withColumn("n_symbols", symbols.cast("bigint"))
    staged = staged.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"))
    # Only texts that repeat a passage are sorted, to find where each repeated one begins.
    placed = F.array_sort(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    staged = staged.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    same = lambda one, k: F.coalesce(F.get("placed", k)["window"] == one.window, F.lit(False))
    repeated = F.filter("placed", lambda one, k: same(one, k - 1) | same(one, k + 1))
    staged = staged.withColumn("begins", F.sort_array(F.transform(repeated, lambda one: one["at"])))
    covered = F.zip_with("begins", F.slice("begins", 2, 1 << 30), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, n: total + n)
    return staged.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("bigint"))).drop("lines", "windows", "placed", "begins")


def judge(docs: DataFrame, text: str, known: dict[str, Reference], limits: Limits = Limits(), language: str | None = None) -> DataFrame:
    """``docs`` with its counts, both distances, ``base_failed`` and the verdict ``kept``.

    Texts are compared with the nearest reference. With a ``language`` column, distances don't decide
    on texts in a language that isn't ``known``; texts of null language are judged.
    """
    common = sorted({word for reference in known.values() for word in reference.words})
    needed = wrapped(docs, text=text, language=F.col(language) if language else F.lit(None).cast("string"))
    staged = with_counts(with_histograms(needed, "text", common), "text")
    least = lambda distances: F.least(*distances) if len(distances) > 1 else (distances or [F.lit(0.0)])[0]
    staged = staged.withColumn("character_distance", least([character_distance(r) for r in known.values()]))
    staged = staged.withColumn("word_distance", least([word_distance(r) for r in known.values()]))
    few, repeats = F.col("n_words") < limits.min_words, 100 * F.col("n_repeat_words") > limits.max_repeated_percent * F.col("n_words")
    chance = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))
    strange = F.col("character_distance") > limits.character_distance + limits.character_slack * chance
    wordless = F.col("word_distance") > limits.word_distance + limits.word_slack * chance
    wordless = (F.col("n_words") >= limits.min_words_judged) & wordless
    fits = F.coalesce(F.col("language").isin(*known), F.lit(True))
    staged = staged.withColumn("base_failed", few | repeats)
    return unwrapped(staged.withColumn("kept", ~(F.col("base_failed") | fits & (strange | wordless))), ADDED)
