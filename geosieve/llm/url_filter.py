"""URL filtering by rules, and by path templates learned from what is labelled.

Rules decide where they fit. For all other pages, the paths of each host form a tree of
templates: segments that vary from page to page become wildcards. Labelled pages (those a rule
decides, or that hold a listed word) show how much of a template is unwanted; its other pages count
as clean ones, though for less, since unwanted pages needn't hold a listed word. Templates of one host
whose shares don't differ from its average beyond chance are merged, and a template is rejected if its share of
unwanted pages, smoothed towards one half, is high. Templates without labelled pages stay
allowed, whatever the rest of their host is like.

Pages are first summed per host and path shape, so a host with a third of all pages is no larger
than its variety of paths. A null URL, or one without ``://``, has an empty host and path. Repeated
rows are judged alike; columns of the input stay, and added ones replace those of the same name.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosieve.llm.rows import unwrapped, wrapped
from geosieve.session import checkpoint_root

#: Words in a URL that mark pages nobody wants in training data.
UNWANTED_WORDS = "adult ads bet bets casino pills porn sex spam viagra xxx".split()


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @staticmethod
    def parse(line: str) -> Rule:
        """``allow example.org/en/`` as a rule."""
        verdict, target = line.split(" ", 1)
        host, _, path = target.partition("/")
        return Rule(verdict, host, "/" + path)

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.endswith("host", F.lit("." + self.host))
        return host & F.startswith("path", F.lit(self.path))


@dataclass(frozen=True)
class Purity:
    """How templates are formed and judged."""

    min_pages: int = 10  # a segment rarer than this, or than the share, among its siblings is a wildcard
    min_share: float = 0.02
    chance: float = 2.0  # standard errors within which two shares count as alike
    weight: float = 5.0  # labelled pages, half of them unwanted, that are added to each template
    unlisted: float = 0.25  # labelled clean pages that a page without a label counts for
    max_unwanted: float = 0.7


def parsed(pages: DataFrame, url: str) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``."""
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    host = F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": part(2)})


def templates(shapes: DataFrame, purity: Purity) -> DataFrame:
    """The unwanted share of each row of ``shapes``: host, shape, and pages, labelled and unwanted ones."""
    sums = [F.sum(name).alias(name) for name in ("labelled", "evidence", "unwanted")]
    evidence = F.col("labelled") + purity.unlisted * (F.col("pages") - F.col("labelled"))
    # Each level reads the tree several times, so it is stored; it has one row per host and path shape.
    checkpoint_root(shapes.sparkSession)
    tree = shapes.select("*", evidence.alias("evidence"), F.split("shape", "/").alias("segments"), F.lit("").alias("template")).checkpoint()
    # From the root down, rare segments become wildcards; their subtrees thereby fall together.
    ended, level = [], 0
    while True:
        tree = tree.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        counts = tree.groupBy("host", "template", "segment").agg(F.sum("pages").alias("here"))
        totals = counts.groupBy("host", "template").agg(F.sum("here").alias("total"))
        tree = tree.join(counts.join(totals, ["host", "template"]), ["host", "template", "segment"])
        common = F.col("here") >= F.greatest(F.lit(purity.min_pages), purity.min_share * F.col("total"))
        # All that is left of a branch with few pages is rare.
        few, rest = F.col("total") < purity.min_pages, F.size("segments") - level
        longer = F.when(few, F.repeat(F.lit("/*"), rest)).otherwise(F.concat(F.lit("/"), F.when(common, F.col("segment")).otherwise("*")))
        tree = tree.withColumn("ended", few | (F.col("segment") == ""))
        tree = tree.withColumn("template", F.when(F.col("segment") == "", F.col("template")).otherwise(F.concat("template", longer)))
        tree = tree.drop("segment", "here", "total").checkpoint()
        level += 1
        if tree.where(~F.col("ended") & (F.size("segments") > level)).isEmpty():
            break
        ended.append(tree.where("ended"))
        tree = tree.where("not ended")
    tree = reduce(DataFrame.unionByName, ended, tree)
    leaves = tree.groupBy("host", "template").agg(*sums)
    share = (F.col("unwanted") + purity.weight / 2) / (F.col("evidence") + purity.weight)
    hosts = leaves.groupBy("host").agg(*sums).select("host", share.alias("host_share"))
    # Templates like the average of their host are merged into one branch; the others stand alone.
    error = F.sqrt(F.col("host_share") * (1 - F.col("host_share")) * F.col("evidence"))
    alike = (F.col("labelled") > 0) & (F.abs(F.col("unwanted") - F.col("host_share") * F.col("evidence")) <= purity.chance * error)
    judged = leaves.join(hosts, "host").withColumn("branch", F.when(alike, F.lit("*")).otherwise(F.col("template")))
    branches = judged.groupBy("host", "branch").agg(*sums)
    branches = branches.select("host", "branch", F.when(F.col("labelled") > 0, share).alias("unwanted_share"))
    verdicts = judged.select("host", "template", "branch").join(branches, ["host", "branch"]).drop("branch")
    return tree.join(verdicts, ["host", "template"]).select("host", "shape", "unwanted_share")


def judge(pages: DataFrame, url: str, rules: Sequence[Rule], purity: Purity = Purity(), words: Sequence[str] = tuple(UNWANTED_WORDS)) -> DataFrame:
    """``pages`` with host, path, the longest ``rule`` that fits, and the ``verdict`` allow or block."""
    staged = parsed(wrapped(pages, url=url), "url")
    by_length = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    pick = lambda value: reduce(lambda rest, rule: F.when(rule.fits(), F.lit(value(rule))).otherwise(rest), reversed(by_length), F.lit(None).cast("string"))
    staged = staged.withColumns({"rule": pick(lambda rule: rule.host + rule.path), "ruled": pick(lambda rule: rule.verdict)})
    # Digits vary from page to page in almost any site, so they are wildcards from the start.
    segments = F.filter(F.split(F.regexp_replace("path", "[0-9]+", "#"), "/"), lambda segment: segment != "")
    staged = staged.withColumn("shape", F.array_join(segments, "/"))
    listed = F.concat(F.col("host"), F.lit("/"), F.lower("path")).rlike(r"(?<![a-z])(?:" + "|".join(words) + r")(?![a-z])") if words else F.lit(False)
    unwanted = F.coalesce(F.col("ruled") == "block", F.when(listed, F.lit(True)))
    keys = ["host", "shape"]
    shapes = staged.select(*keys, unwanted.alias("bad")).groupBy(*keys)
    shapes = shapes.agg(F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.count_if("bad").alias("unwanted"))
    found = staged.join(templates(shapes, purity), keys, "left")
    verdict = F.coalesce("ruled", F.when(F.col("unwanted_share") > purity.max_unwanted, "block").otherwise("allow"))
    return unwrapped(found.withColumn("verdict", verdict), ["host", "path", "rule", "verdict", "unwanted_share"])
