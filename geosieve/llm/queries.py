"""The operators applied to whole tables, with production parameters.

Each function takes a session and a folder of Parquet tables and returns one row per document,
page, vector or piece, with digests of long results in place of the results themselves.
Vocabulary files are read from ``tokenizers``, a folder that defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosieve.llm import (
    bpe,
    embeddings,
    language,
    packing,
    periodic_runs,
    pii,
    quality_model,
    quality_rules,
    simhash,
    spelling,
    token_counts,
    toxicity,
    url_filter,
)
from geosieve.sources.tables import table_path

#: Tokens of a training sequence, and of the longest document that fits a model's context.
SEQUENCE_TOKENS, CONTEXT_TOKENS = 2048, 4096
#: Documents with at least this probability of being good are kept.
GOOD = 0.7
#: Documents with at least this probability of being toxic are flagged.
TOXIC = 0.3

#: Hosts and paths whose pages are wanted or not, whatever the rest of their site is like.
URL_RULES = ["allow org/", "block example.org/es/", "block example.org/en/1", "allow com/fr/", "block com/de/"]


def held_out() -> Column:
    """A quarter of all documents, by a checksum of the id, that is never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", *(columns or ["text"]))


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests show whether two runs agree."""
    docs = _documents(spark, data_dir)
    vocabulary = bpe.load_vocabulary(docs, _vocabulary("word_bpe_49k.json", tokenizers))
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select("doc_id", "ids", bpe.decode(F.col("ids"), vocabulary).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    docs = _documents(spark, data_dir)
    model = token_counts.load_model(docs, _vocabulary("piece_bpe_32k.model", tokenizers))
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens packed into training sequences, one row per piece."""
    docs = _documents(spark, data_dir)
    vocabulary = packing.load_vocabulary(docs, _vocabulary("byte_bpe_50k.json", tokenizers))
    pieces = docs.select("doc_id", F.inline(packing.token_pieces(F.col("text"), vocabulary, SEQUENCE_TOKENS)))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_documents(spark, data_dir), "doc_id", "text", keep=["doc_id"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near copies under its label, and the group they belong to."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    found = embeddings.near_duplicates(vectors, "vec_id", "embedding", "label", keep=["vec_id"])
    kept = F.coalesce(F.col("vec_id") == F.col("component"), F.lit(False))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), kept.alias("kept"))


def quality_of(docs: DataFrame, labels: DataFrame) -> Column:
    """The quality score of ``docs``, learned from the labels that aren't held out."""
    trusted = labels.where((F.col("quality") == 1) & ~held_out())
    excluded = labels.where((F.col("quality") == 0) | F.col("quality").isNull() | held_out())
    return quality_model.score(F.col("text"), quality_model.learn(docs, "doc_id", "text", trusted, excluded))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good text."""
    docs = _documents(spark, data_dir)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_of(docs, spark.read.parquet(table_path(data_dir, "labels"))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, told from its text."""
    docs = _documents(spark, data_dir, "text", "lang")
    model = language.learn(docs.where(~held_out()), "doc_id", "text", "lang")
    found = docs.select("doc_id", held_out().alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and distances from ordinary language, and whether it is kept."""
    docs = _documents(spark, data_dir, "text", "lang")
    judged = quality_rules.judge(docs, "text", quality_rules.references(docs, "text", "lang"), language="lang")
    return judged.drop("text", "lang")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the rule that fits it, and whether to keep the page."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    judged = url_filter.judge(pages, "url", [url_filter.Rule.parse(line) for line in URL_RULES])
    return judged.select("page_id", "host", "path", "rule", "verdict", "unwanted_share")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: counts, and all spans as text."""
    docs = _documents(spark, data_dir)
    found = docs.select("doc_id", pii.find(F.col("text"), pii.learn(docs, "text")).alias("found"))
    place = lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    base = F.filter("found", lambda span: span["base"])
    counts = {f"n_{kind.name}": F.size(F.filter(base, lambda span: span["kind"] == kind.name)).cast("bigint") for kind in pii.KINDS if kind.base}
    return found.select(
        "doc_id",
        *[count.alias(name) for name, count in counts.items()],
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("found", place), ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs, labels = _documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels"))
    model = toxicity.learn(docs, "doc_id", "text", labels.where(~held_out()), "toxic")
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document's number of periodic runs, the strongest of them, and digests of all runs and of what stays."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    found = found.withColumn("top", periodic_runs.strongest(F.col("runs")))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of the documents with the more frequent spelling that it varies, if any."""
    return spelling.variants(spelling.vocabulary(docs, "text"))
