"""Personal data in whole texts, found by labelers that vote and a classifier trained on the votes.

Every kind has a pattern for candidates. Three labelers vote on each candidate: a regular
expression or checksum, a gazetteer of known codes, and cue words before it. Nobody labels
examples: expectation-maximisation over the counts of vote patterns estimates how reliable
each labeler is, and with it how likely each pattern is real. A span classifier learns from these
probabilities and from the candidate's length. Candidates that pass the strict check of a base kind are
always kept; the classifier adds others.

Spans count code points, their end is exclusive. Null texts have none and stay null when
redacted. Only built-in functions run on the rows; the driver sees one count per vote pattern.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """What candidates of one kind look like, and its labelers.

    Patterns start where a run of their characters starts or the last match ended, and take
    runs possessively. They thus find the leftmost matches in linear time, however long a run is.
    """

    name: str
    hint: str  # a text without it has no candidates
    pattern: str
    strict: Callable[[Column], Column]
    known: Callable[[Column], Column]
    cues: str
    base: bool = True


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    value = lambda c, k: F.when(k % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int"))
    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))
    return total % 10 == 0


_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
KINDS = [
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        strict=lambda match: F.lit(True),
        # Common top-level domains.
        known=lambda match: F.lower(match).rlike(r"\.(?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|nl|ch|at|be|pt)$"),
        cues=r"(?i)(?:e-?mail|contact|write|reach|from|to)\W{0,3}$",
    ),
    Kind(
        "ip",
        "[0-9][.][0-9]",
        r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        strict=lambda match: match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        # Networks that aren't assigned to anyone.
        known=lambda match: ~match.rlike(r"^(?:0|10|127|169\.254|192\.168|2[2-5][0-9])\."),
        cues=r"(?i)(?:ip|host|server|address|from|client)\W{0,3}$",
    ),
    Kind(
        "card",
        "[0-9][ -]?[0-9]",
        r"(?:\G|(?<![0-9]))[0-9](?:[ -]?+[0-9])++",
        strict=lambda match: F.length(_digits(match)).between(16, 19) & luhn(_digits(match)),
        # First digits of large card issuers, on cards of 16 digits.
        known=lambda match: _digits(match).rlike(r"^(?:4[0-9]{3}|5[1-5][0-9]{2}|2[2-7][0-9]{2}|6011|65[0-9]{2}|35[2-8][0-9])[0-9]{12}$"),
        cues=r"(?i)(?:card|visa|mastercard|amex|credit|debit)\W{0,3}$",
    ),
    Kind(
        "phone",
        "[+]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        strict=lambda match: F.length(_digits(match)).between(8, 15),
        # Country codes.
        known=lambda match: match.rlike(r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"),
        cues=r"(?i)(?:phone|tel|call|mobile|fax|cell)\W{0,3}$",
    ),
    Kind(
        "secret",
        "[0-9]",
        r"(?:\G|(?<![A-Za-z0-9_+/-]))(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+",
        strict=lambda match: match.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"),
        # Lengths of common digests, and prefixes that issuers give their keys.
        known=lambda match: F.length(match).isin(32, 40, 64) | match.rlike("^(?:AKIA|ghp_|sk-|xox|eyJ)"),
        cues=r"(?i)(?:token|password|passwd|pwd|secret|key)\W{0,4}$",
        base=False,
    ),
]
#: Characters before a candidate that are searched for cue words.
CONTEXT = 24
#: Least probability of candidates that the classifier adds.
SURE = 0.9
#: Code points of a block of text while it is redacted.
BLOCK = 4096
FEATURES = ["kind", "strict", "known", "cue", "size"]


def candidates(text: Column) -> Column:
    """All candidates of a text: their features, and from where to where they stand."""
    return F.concat(*[_of_kind(text, k, kind) for k, kind in enumerate(KINDS)])


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and wherever it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, joined: Callable[[Column, Column], Column]) -> Column:
    """What ``joined`` (a sum, a maximum) makes of each value and all before it.

    Each step joins every value with the one 1, 2, 4, ... places before, so the work grows with
    n log n. A fold that adds to an array would copy it for every value.
    """
    onward = lambda known, step: F.transform(known, lambda value, k: F.when(k >= step, joined(value, F.get(known, k - step))).otherwise(value))
    steps = F.array(*[F.lit(1 << k) for k in range(31)])
    return bound(values, lambda known: F.aggregate(F.filter(steps, lambda step: step < F.size(known)), known, onward))


def _of_kind(text: Column, number: int, kind: Kind) -> Column:
    # Text between the matches and the matches themselves, in turn, give every place in the text.
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"))
    parts = F.filter(parts, lambda part: part["match"].isNotNull())
    size = lambda part: F.length(part["before"]) + F.length(part["match"])
    ended = bound(parts, lambda known: F.arrays_zip(known.alias("part"), running(F.transform(known, size), lambda a, b: a + b).alias("end")))
    placed = F.transform(
        ended,
        lambda one: F.struct(
            (one["end"] - F.length(one["part"]["match"])).alias("start"),
            one["part"]["match"].alias("match"),
            F.right(one["part"]["before"], F.lit(CONTEXT)).alias("before"),
        ),
    )
    described = F.transform(
        placed,
        lambda one: F.struct(
            F.lit(number).alias("kind"),
            one["start"].alias("start"),
            (one["start"] + F.length(one["match"])).alias("end"),
            kind.strict(one["match"]).alias("strict"),
            kind.known(one["match"]).alias("known"),
            one["before"].rlike(kind.cues).alias("cue"),
            F.least(F.lit(8), F.length(one["match"]) / 8).cast("int").alias("size"),
        ),
    )
    empty = F.array().cast("array<struct<kind:int,start:int,end:int,strict:boolean,known:boolean,cue:boolean,size:int>>")
    return F.when(text.rlike(kind.hint), described).otherwise(empty)


def posteriors(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """How likely candidates of each (kind, three votes, ...) are real, by expectation-maximisation.

    Labelers are taken to err independently of each other, each with its own rates.
    """
    share = defaultdict(lambda: 0.5)
    hit, false = [0.8] * 3, [0.2] * 3  # how often each labeler says yes to real and to other candidates
    found: dict[tuple, float] = {}
    for _ in range(rounds):
        for key in counts:
            real, other = share[key[0]], 1 - share[key[0]]
            for j, vote in enumerate(key[1:4]):
                real *= hit[j] if vote else 1 - hit[j]
                other *= false[j] if vote else 1 - false[j]
            found[key] = real / (real + other)
        weigh = [
            lambda pick: sum(n * found[key] for key, n in counts.items() if pick(key)),  # real candidates
            lambda pick: sum(n * (1 - found[key]) for key, n in counts.items() if pick(key)),  # others
        ]
        every = [one(lambda key: True) for one in weigh]
        # The added counts keep every rate off 0 and 1, and a labeler better than chance.
        hit = [(weigh[0](lambda key: key[1 + j]) + 4) / (every[0] + 5) for j in range(3)]
        false = [(weigh[1](lambda key: key[1 + j]) + 1) / (every[1] + 5) for j in range(3)]
        for kind in {key[0] for key in counts}:
            real, other = (one(lambda key: key[0] == kind) for one in weigh)
            share[kind] = (real + 1) / (real + other + 2)
    return found


def learn(docs: DataFrame, text: str) -> dict[tuple[str, object], float]:
    """Weights of the span classifier: log odds that each feature value adds, from all documents."""
    every = docs.select(F.inline(candidates(F.col(text)))).groupBy(*FEATURES).count()
    counts = {tuple(row)[:-1]: row["count"] for row in every.collect()}  # kinds x votes x sizes at most
    found = posteriors(counts)
    odds = lambda pick: math.log(
        (1 + sum(n * found[key] for key, n in counts.items() if pick(key))) / (1 + sum(n * (1 - found[key]) for key, n in counts.items() if pick(key)))
    )
    usual = odds(lambda key: True)
    weights: dict[tuple[str, object], float] = {("", None): usual}
    for j, name in enumerate(FEATURES):
        for value in {key[j] for key in counts}:
            weights[name, value] = odds(lambda key: key[j] == value) - usual
    return weights


def _probability(one: Column, weights: dict[tuple[str, object], float]) -> Column:
    total = F.lit(weights[("", None)])
    for name in FEATURES:
        step = F.lit(0.0)
        for (feature, value), weight in weights.items():
            if feature == name:
                step = F.when(one[name] == value, weight).otherwise(step)
        total = total + step
    return 1 / (1 + F.exp(-total))


def find(text: Column, weights: dict[tuple[str, object], float]) -> Column:
    """``array<struct<kind, start, end, base>>`` of each text, by kind in the order of ``KINDS``, then start."""
    base = lambda one: one["strict"] & one["kind"].isin([k for k, kind in enumerate(KINDS) if kind.base])
    kept = F.filter(candidates(text), lambda one: base(one) | (_probability(one, weights) >= SURE))
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    spans = F.transform(kept, lambda one: F.struct(F.get(names, one["kind"]).alias("kind"), one["start"].alias("start"), one["end"].alias("end"), base(one).alias("base")))
    return F.coalesce(spans, F.array().cast("array<struct<kind:string,start:int,end:int,base:boolean>>"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping ones become one, of the first's kind."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))

    def parted(ordered: Column) -> Column:
        """The first of each group of overlapping spans, with where the group before ends; then the end of the last."""
        reach = running(F.transform(ordered, lambda s: -s["end"]), lambda a, b: F.greatest(a, b))
        marked = F.arrays_zip(ordered.alias("span"), F.concat(F.array(F.lit(0)), reach).alias("from"))
        return F.filter(marked, lambda one: one["span"].isNull() | (one["span"]["start"] >= one["from"]))

    # Texts are cut into blocks first, as finding a place in a string means counting from its start.
    def put(blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            inside = lambda k: F.substring(F.get(blocks, k), F.greatest(start - k * BLOCK, F.lit(0)) + 1, F.least(end - k * BLOCK, F.lit(BLOCK)) - F.greatest(start - k * BLOCK, F.lit(0)))
            return F.when(end > start, F.array_join(F.transform(F.sequence((start / BLOCK).cast("int"), ((end - 1) / BLOCK).cast("int")), inside), "")).otherwise("")

        mark = lambda one: F.coalesce(F.concat(F.lit("["), one["span"]["kind"], F.lit("]")), F.lit(""))
        return F.array_join(F.transform(bound(ordered, parted), lambda one: F.concat(between(one["from"], F.coalesce(one["span"]["start"], F.length(text))), mark(one))), "")

    blocks = F.transform(F.sequence(F.lit(0), (F.length(text) / BLOCK).cast("int")), lambda k: F.substring(text, k * BLOCK + 1, F.lit(BLOCK)))
    return F.when(F.size(spans) > 0, bound(blocks, put)).otherwise(text)
