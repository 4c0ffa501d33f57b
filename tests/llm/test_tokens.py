"""Tokens agree with the vocabularies' own libraries, on whole texts of every odd kind."""

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from geosieve.llm import bpe, packing, token_counts

# Made-up texts: empty, blank, mixed scripts, special strings, and words longer than any buffer.
TEXTS = [
    None, "", " ", "\n\t ", "Plain words, twice. Plain words, twice.", "naïve café — 東京 \U0001f600‍\U0001f525 ﬁ", "a\x00b﻿",
    "<s> </s> <unk> <|endoftext|> [CLS]", "  two  spaces\r\n", "x" * 5000, "ab" * 3000 + " " + "é" * 999, "12345 " * 400, "word " * 3000,
    "a▁ \nb▁▁ c ▁", "a" + " " * 300000 + "b", "\n" * 300000 + " b" + "\t" * 20000 + "<|endoftext|>" + " " * 20000 + "c", " " * 1500000,
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def test_encoding_and_decoding_match_the_library(docs):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    codec = bpe.load_vocabulary(docs, vocabulary("word_bpe_49k.json"))
    coded = docs.withColumn("ids", bpe.encode(F.col("text"), codec)).withColumn("decoded", bpe.decode(F.col("ids"), codec))
    for row in coded.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids, row.text and row.text[:40]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_encoded_as_by_the_library():
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, codec = Tokenizer.from_str(definition), bpe.BpeCodec(definition)
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}B{c}" for c in characters[k : k + 64]) for k in range(0, len(characters), 64)]
    wrong = [hex(64 * k) for k, text in enumerate(texts) if codec.encode(text) != np.array(library.encode(text, add_special_tokens=False).ids, "<i4").tobytes()]
    assert not wrong


def test_token_counts_match_the_library(docs):
    library = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    counted = docs.withColumn("n", token_counts.count_tokens(F.col("text"), token_counts.load_model(docs, vocabulary("piece_bpe_32k.model"))))
    for row in counted.collect():
        assert row.n == len(library.encode(row.text or "")), row.text and row.text[:40]


def test_huge_texts_are_spliced_from_chunks_without_losing_tokens():
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = SentencePieceProcessor(model_proto=model)
    text = " ".join(f"item{k} costs {k * k} euros;" for k in range(400)) + "=" * 500 + "end"
    for chunk, overlap in ((64, 8), (257, 16), (1000, 1)):
        counter = token_counts.TokenCounter(model, chunk, overlap)
        assert counter.count(text) == counter.count_huge(text) == len(library.encode(text))


def test_tokens_after_a_long_run_are_counted_once():
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = SentencePieceProcessor(model_proto=model)
    words = " ".join(f"item{k} costs {k * k} euros;" for k in range(200))
    for run in (100, 300, 1000):
        text = words + "=" * run + words
        for chunk, overlap in ((64, 8), (257, 16)):
            assert token_counts.TokenCounter(model, chunk, overlap).count_huge(text) == len(library.encode(text))


def test_packing_places_every_token_once_and_without_gaps(docs):
    library, capacity = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), 256
    codec = packing.load_vocabulary(docs, vocabulary("byte_bpe_50k.json"))
    pieces = docs.select("doc_id", F.inline(packing.token_pieces(F.col("text"), codec, capacity)))
    packed = packing.pack(pieces, capacity).toPandas()
    for doc_id, mine in packed.sort_values("piece").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(part, "<u4") for part in mine["ids"]]).tolist()
        assert ids == library.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [0]
        assert (mine["length"].iloc[1:] == capacity).all() or len(mine) == 1
    assert set(packed.doc_id) == set(range(len(TEXTS)))
    for _, mine in packed.sort_values("offset").groupby("sequence_id"):
        assert mine["offset"].tolist() == [0, *mine["length"].cumsum()][:-1]
        assert mine["length"].sum() <= capacity
    assert packed.sequence_id.nunique() <= -(-packed["length"].sum() // capacity) + 1


def test_an_empty_table_packs_to_an_empty_one(spark):
    pieces = spark.createDataFrame([], "doc_id long, piece int, start long, length long")
    assert packing.pack(pieces, 256).count() == 0


def test_rare_words_take_little_memory():
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        codec = packing.ByteBpe(file.read())
    tracemalloc.start()
    for k in range(0, 500000, 1000):
        codec.encode(" ".join(f"w{n}" for n in range(k, k + 1000)))
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 45 * 2**20
