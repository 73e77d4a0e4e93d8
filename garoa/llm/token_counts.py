"""How many tokens a BPE tokenizer makes of each text, without tokenizing most of it.

Most words of a text are one token each. Before the job starts, every entry of the
vocabulary that ends a word is merged once; those that come out as a single token
are listed. In the tasks, a piece of text on this list counts as one token, and
only the other pieces go through the tokenizer's merges. Texts are split at white
space first, so each different word is looked at once for many texts.

This holds for tokenizers that never let a token reach across white space:
`TokenCounter` refuses others.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from garoa.llm import corpus
from garoa.llm.corpus import split_words, text_slices

#: Texts with more tokens than this do not fit the model's context.
LIMIT = 2048
#: Words whose counts a worker remembers, and the longest of them.
REMEMBERED, LONGEST = 400_000, 64


class TokenCounter:
    """Counts the tokens of words as the tokenizer in `path` does, without added begin or end tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.end = described["model"].get("end_of_word_suffix")
        added = described["added_tokens"]
        if not self.end or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"{path}: tokens of this tokenizer may depend on white space around words")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in added) or r"(?!)")
        self.whole = self.proven_whole()
        self.known: dict[str, int] = {}

    def proven_whole(self) -> frozenset[str]:
        """Pieces of text, in the tokenizer's own alphabet, that its merges turn into one token."""
        ends = [t for t in self.tokenizer.get_vocab(with_added_tokens=False) if t.endswith(self.end)]
        pieces = (t.removesuffix(self.end) for t in ends)
        return frozenset(p for p in pieces if p and len(self.tokenizer.model.tokenize(p)) == 1)

    def count(self, word: str) -> int:
        """Tokens of a word without ASCII white space. A special token's string inside it counts as one."""
        plain = self.special.split(word)
        tokens = len(plain) - 1
        for part in plain:
            if part:
                for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part)):
                    tokens += 1 if piece in self.whole else len(self.tokenizer.model.tokenize(piece))
        return tokens

    def counts(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        out = np.empty(len(words), np.int64)
        for i, word in enumerate(words):
            tokens = self.known.get(word)
            if tokens is None:
                tokens = self.count(word)
                if len(word) <= LONGEST:
                    self.known[word] = tokens
            out[i] = tokens
        return out


def token_counts(spark: SparkSession, path: str):
    """A column function: the number of tokens of a text. Null and empty texts have none."""
    shared = spark.sparkContext.broadcast(TokenCounter(path))

    @F.arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0, np.int64)]
        for _, part in text_slices(texts):
            words, each = split_words(part)
            coded = words.dictionary_encode()
            tokens = shared.value.counts(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            ends = np.cumsum(each)
            out.append(np.diff(np.concatenate([[0], np.cumsum(tokens)])[np.concatenate([[0], ends])]))
        return pa.array(np.concatenate(out), pa.int64())

    return of


def count_tokens(docs: DataFrame, path: str, limit: int = LIMIT) -> DataFrame:
    """Each row of `docs` by `doc_id`, with its bytes and tokens and whether it has more than `limit` tokens.

    `path` names the tokenizer's file on the machine that starts the job; tasks
    need no copy. Nothing is cut off: a text is counted to its end, in slices of
    whole texts, so one very long text takes memory for its words. Null texts
    count as empty, repeated rows and null ids stay as they are, further columns
    do not matter, and an empty table gives an empty result.
    """
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_counts(docs.sparkSession, path)("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def counted_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document with its tokens; `tokenizers` is the folder of the tokenizer files."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(corpus.documents(spark, folder), os.path.join(tokenizers, "word_bpe_49k.json"))
