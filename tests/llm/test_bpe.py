"""Byte-level BPE against the tiktoken library, and exact round trips."""

import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def words():
    return bpe.vocabulary(bpe.read_ranks(FILE))


@pytest.fixture(scope="module")
def library(words):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=words.ids, special_tokens={})


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(), st.text("ab the'ion ", min_size=5), st.text("éüñ 漢字́😀\n\t 12")))
def test_same_ids_as_the_library(words, library, text):
    ids = words.encode(text)
    assert ids == library.encode_ordinary(text)
    assert words.decode(ids) == text


def test_long_pieces_and_repeats(words, library):
    rng = random.Random(4)
    parts = ["th", "er", "ing", "ü", "ción", "a", "aa", "x", "ne", "Str", "  ", "\n\n", "0", "12"]
    for n in (50, 3000):
        for text in ("".join(rng.choices(parts, k=n)), "a" * n, "".join(rng.choices(parts[:10], k=n))):
            assert words.encode(text) == library.encode_ordinary(text)


def test_decoding_across_chunks(words):
    text = "é漢😀" * 50
    assert words.decode(words.encode(text), chunk=1) == text


def test_small_bounds_keep_results(words, library, monkeypatch):
    monkeypatch.setattr(bpe, "_KEPT", 5)
    monkeypatch.setattr(bpe, "_SPAN", 20)
    text = "forgetting everything after a handful of words"
    for odd in (text * 3, text.replace(" ", "") * 9, "  a   b \n\n  c " * 4, "ab" * 300):
        assert words.encode(odd) == library.encode_ordinary(odd)


def test_columns(spark, library):
    ranks = bpe.read_ranks(FILE)
    texts = [None, "", " ", "<|endoftext|> is text", "one", "one", "long " * 60_000]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, ids int")
    got = df.select("doc_id", bpe.encode(ranks)("text").alias("ids")).select("doc_id", "ids", bpe.decode(ranks)("ids").alias("back"))
    for r in got.collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "") and r.back == (texts[r.doc_id] or "")
