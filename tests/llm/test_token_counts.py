"""Token counts against the tokenizer itself."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from garoa.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, n_tokens string, piece int"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(PATH)


def in_full(library, text):
    return len(library.encode(text or "", add_special_tokens=False).ids)


# Made up for the test: pieces that tokenizers treat in special ways.
PIECES = [
    "hello", "Hello", "it's", "'S", "12345", "ÀÉ", "é", "́", "ΑΣ", "İ", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>",
    " ", " ", "\x1c", "\x00", "日本語", "😀👍🏽", "​", "...!?", " ", "\t", "\n", "'", "ll", "½", "antidisestablishment",
]


@settings(max_examples=300, deadline=None)
@given(text=st.lists(st.sampled_from(PIECES) | st.text(max_size=4), max_size=12).map("".join))
def test_words_count_as_the_tokenizer_counts_the_text(library, counter, text):
    assert counter.counts(text.translate(dict.fromkeys(map(ord, "\t\n\r\v\f"), " ")).split(" ")).sum() == in_full(library, text)


def test_odd_rows(spark, library):
    texts = [None, "", " \n", "a " * 5000, "x" * 70_000, "<|endoftext|>é", "It's 1999, isn't it?", "same", "same"]
    rows = [(n // 2 or None, text, "clash", 1) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = token_counts.count_tokens(docs, PATH).collect()
    expected = [(i, len((t or "").encode()), in_full(library, t), in_full(library, t) > 2048) for i, t, *_ in rows]
    assert [tuple(r) for r in found] == expected
    assert token_counts.count_tokens(docs.limit(0), PATH).count() == 0


def test_all_documents(spark, library, sf001):
    found = {r.doc_id: r for r in token_counts.counted_documents(spark, sf001).collect()}
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(texts)
    for doc, text in texts:
        assert found[doc].n_tokens == in_full(library, text) and found[doc].n_bytes == len((text or "").encode())


def test_tokenizers_that_join_words_are_refused():
    with pytest.raises(ValueError):
        token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
