"""Token ids, packing and prefix counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from isoframe.llm import packing, token_counts
from isoframe.llm.tokens import TextEncoder


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    """Texts made of the cases in which the end of a part or prefix changes its tokens."""
    rng = random.Random(7)
    bits = ["it's", "we're", "they'll", "I've", "'", "'l", "  ", " ", "\n", "\n\n", "\t", " ", "12", "345", "!!", "don",
            "é", "ß", "日本語", "\U0001f642", "the", "Theory", "ing", "<|endoftext|>", "<|endo", "\x1c", "é", "ab", "x"]
    return ["".join(rng.choice(bits) for _ in range(rng.randrange(12))) for _ in range(250)] + [
        "", " ", "a" * 700, "the the  the", " <|endoftext|> ", "!!<|endoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    whole, encoder = Tokenizer.from_file(tokenizer_file(name)), TextEncoder(tokenizer_file(name))
    for text in made_up_texts() + ["It's THE Éclair, 12x; Øre!", "Ĳ Ǆ ǅ İ ı ſ ŉ they'LL", "<|startoftext|> Hello"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_prefix_counts_equal_encoding_every_prefix():
    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    counter = token_counts.PrefixCounter(tokenizer_file("byte_bpe_50k.json"))
    for text in made_up_texts():
        want = [len(whole.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == want, text


def test_budget_is_answered_from_stored_counts(spark):
    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    frame = spark.createDataFrame([(1, "The theory of everything, it's said."), (2, None), (2, None)], "doc_id INT, text STRING") \
        .selectExpr("*", "1 AS n_tokens")
    rows = token_counts.token_counts(frame, tokenizer_file("byte_bpe_50k.json"), prefixes=True) \
        .withColumn("fits", token_counts.characters_within(4)).orderBy("doc_id").collect()
    text = "The theory of everything, it's said."
    want = max(i for i in range(len(text) + 1) if len(whole.encode(text[:i]).ids) <= 4)
    assert [r.fits for r in rows] == [want, 0, 0] and rows[1].n_tokens == 0


def test_piece_lengths_are_the_binary_digits():
    for n in [1, 2, 3, 2047, 2048, 2049, 10_000]:
        pieces = packing.piece_lengths(n)
        assert sum(pieces) == n and all(p & (p - 1) == 0 and p <= 2048 for p in pieces)
        assert len([p for p in pieces if p < 2048]) == bin(n % 2048).count("1")


def test_pieces_join_to_the_document(spark, odd, tmp_path):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    whole = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces = defaultdict(list)
    sequences = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), longest=64)
    packing.write_buckets(sequences, str(tmp_path / "buckets"))
    for r in spark.read.parquet(str(tmp_path / "buckets")).orderBy("doc_id", "start").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(pieces[r.doc_id])
        pieces[r.doc_id] += ids
    assert pieces == {d: whole.encode(t or "", add_special_tokens=False).ids + [1] for d, t in texts.items()}


def test_sequences_come_from_buckets_of_equal_length(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    plain = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    last_stage = corpus_pipeline.pack(spark, docs, odd)
    assert last_stage.schema == plain.schema and sorted(last_stage.collect(), key=str) == sorted(plain.collect(), key=str)
    assert corpus_pipeline.pack(spark, docs.limit(0), odd).count() == 0
    for packed in (last_stage, packing.packed_sequences(spark, odd)):
        rows = packed.select("length", F.input_file_name().alias("file")).collect()
        assert rows and all(f"/length={r.length}/" in r.file for r in rows)


def test_reports_cover_every_document(spark, odd):
    n = spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    size = lambda text: len(whole.encode(text, add_special_tokens=False).ids)
    counts = token_counts.document_token_counts(spark, odd).collect()
    for r in counts:
        text, limit = texts[r.doc_id], token_counts.TOKEN_LIMIT
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), size(text), size(text) > limit)
        assert size(text[:r.fitting_chars]) <= limit
        assert r.fitting_chars == len(text) or size(text[:r.fitting_chars + 1]) > limit
    packed = packing.packed_sequences(spark, odd).collect()
    assert len(counts) == n == len({r.doc_id for r in packed}) and len({r.sequence_id for r in packed}) == len(packed)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert token_counts.token_counts(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
