"""The documents table turned into training sequences, stage by stage.

Each stage takes what the one before has kept, decides on whole texts and hands on the columns of
``documents``; the last returns packed pieces. Null texts count as empty: the first stages reject
them. Every stage may be given an empty table and then returns an empty one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosieve.llm import packing, pii, quality_rules, simhash
from geosieve.llm.queries import GOOD, SEQUENCE_TOKENS, quality_of
from geosieve.llm.rows import kept, unwrapped, wrapped
from geosieve.session import work_path
from geosieve.sources.tables import table_path


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier takes for good text."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return unwrapped(wrapped(docs, score=quality_of(docs, labels)).where(F.col("score") >= GOOD))


def quality_rules_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    known = quality_rules.references(docs, "text", "lang")
    return unwrapped(kept(quality_rules.judge(wrapped(docs, text="text", lang="lang"), "text", known, language="lang"), "kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    found = simhash.near_duplicates(wrapped(docs, id="doc_id", text="text"), "id", "text", keep=["row"])
    return unwrapped(found.where("first"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = wrapped(docs, text="text", spans=pii.find(F.col("text"), pii.learn(docs, "text")))
    redacted = found.select("row", pii.redact(F.col("text"), F.col("spans")).alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
    return unwrapped(redacted, ["text", "n_chars"]).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    vocabulary = packing.load_vocabulary(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = docs.select("doc_id", F.inline(packing.token_pieces(F.col("text"), vocabulary, SEQUENCE_TOKENS)))
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules_stage),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
