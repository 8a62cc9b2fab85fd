"""Chunked byte-level BPE against the tokenizer library, on texts made up for the test."""

import hashlib
import random

import pytest
import tiktoken

from callscore.llm import chunked_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = "abe'ls ve\n\t  é中文ñ12.,!?-\U0001f600тест"


@pytest.fixture(scope="module")
def ranks():
    return chunked_bytes.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(count, length, seed=3):
    draw = random.Random(seed)
    return ["".join(draw.choice(SIGNS) for _ in range(draw.randrange(length))) for _ in range(count)]


def test_encoder_equals_the_library(ranks, library):
    texts = random_texts(2000, 60) + ["", "<|endoftext|>", "'ll'LL    x", "\x00\x1f\x85", "word" * 50]
    encoder = chunked_bytes.RankEncoder(ranks)
    assert encoder.encode([encoder.words(text) for text in texts])[1].to_pylist() == [library.encode_ordinary(text) for text in texts]


def test_chunks_join_to_the_encoding_of_the_whole_text(spark, ranks, library):
    texts = random_texts(120, 400) + [None, "", "x" * 300, "ab " * 40 + "y" * 200 + " end", " " * 150, "it's " * 60, "a" * 40, "a" * 41]
    rows = [(k, text, "clash", 1) for k, text in enumerate(texts)] + [(3, texts[3], "again", 1), (None, "no id " * 20, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, row int")
    out = chunked_bytes.decode_bytes(chunked_bytes.encode_long_texts(docs, ranks, chunk=40, overlap=12), ranks).collect()
    wanted = sorted((str(k), library.encode_ordinary(text or ""), (text or "").encode()) for k, text, _, _ in rows)
    assert sorted((str(row.doc_id), list(row.ids), bytes(row.bytes)) for row in out) == wanted


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert chunked_bytes.decode_bytes(chunked_bytes.encode_long_texts(docs, ranks), ranks).count() == 0


def test_digests_of_a_folder(spark, library, tmp_path):
    texts = {1: "Two words, twice. " * 5000, 2: None, 3: "", 4: "naïve 中文 text"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in chunked_bytes.byte_digests(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
