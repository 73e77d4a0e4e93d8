"""Ranked search against scoring every document for every question in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from garoa.llm import ranked_search

SCHEMA = "doc_id long, text string, score string, rank int, question int"


def by_hand(docs, questions, top=10):
    def terms(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))

    held = [(doc, c, sum(c.values())) for doc, text in docs if (c := terms(text))]
    documents, words = len(held), sum(n for _, _, n in held)
    holding = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in questions:
        weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in terms(text)}
        scores = []
        for doc, c, n in held:
            m = 10 + 90 * n * documents // words
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    """Made up for the test: texts of very different lengths from a few hundred words, with odd signs and copies."""
    rng = random.Random(8)
    vocabulary = ["it's", "É", "é", "Tom", "tom", "x1", "日本", " ", *[f"w{int(rng.paretovariate(0.6))}" for _ in range(400)]]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(int(rng.paretovariate(0.5)) % 3000)) for _ in range(700)]
    docs = [*enumerate(texts), (None, texts[5]), (None, None), (7, texts[8]), (7, texts[8]), (900, ""), (901, "\x00-!")]
    questions = [(n, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(25)))) for n in range(90)]
    return docs, [*questions, (91, None), (92, "unknown words"), (93, "Tom, tom?")]


def test_results_match_scoring_everything(spark, tables):
    docs, questions = tables
    rows = spark.createDataFrame([(d, t, "x", 1, 2) for d, t in docs], SCHEMA).repartition(6)
    asked = spark.createDataFrame(questions, "item_id long, text string")
    assert sorted(map(tuple, ranked_search.search(rows, asked).collect()), key=str) == by_hand(docs, questions)
    assert ranked_search.search(rows.limit(0), asked).count() == 0
    assert ranked_search.search(rows, asked.limit(0)).count() == 0


def test_bounds_are_never_too_low_and_exclude_most(tables):
    docs, questions = tables
    texts = pa.array([t or "" for _, t in docs])
    words, counts = ranked_search.split_terms(texts)
    terms = words.dictionary.to_pylist()
    owner, codes = np.repeat(np.arange(len(texts)), counts), words.indices.to_numpy()
    times = np.zeros((len(terms), len(texts)), np.int64)
    np.add.at(times, (codes, owner), 1)
    held, of = np.nonzero(times)
    height, bits = ranked_search._signatures(ranked_search.hashed(terms)[held], of, times[held, of], len(texts))
    holds = [np.arange(k, len(terms), 29) for k in range(29)]
    asked = ranked_search.Questions([*range(29)], terms, holds, np.arange(len(terms)) % 50 + 1, len(docs), int(counts.sum()))
    most = ranked_search.bounds(asked, slice(0, 29), counts, height, bits)
    gains = ranked_search.gain(times, asked.damping(counts)) * asked.weights[:, None]
    exact = np.stack([gains[own].sum(0) for own in holds])
    assert (most >= exact).all() and most.sum() < 1.6 * exact.sum()


def test_all_documents(spark, sf001):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(key, "text").collect()]
    found = ranked_search.benchmark_matches(spark, sf001).collect()
    assert sorted(map(tuple, found), key=str) == by_hand(read("documents", "doc_id"), read("benchmark", "item_id"))
