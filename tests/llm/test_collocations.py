"""Phrase mining against a count of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from garoa.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n int, words string, phrase string, w1 int"


def by_hand(rows, least, top, longest=4):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            inside = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 80 * a for b in inside):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: few words, so that phrases repeat, with odd signs between them."""
    rng = random.Random(3)
    vocabulary = ["the", "The", "New", "york", "é", "É", "\x1c", " ", "a.b", "Times", "x", "y", "-", "日本", *[f"w{n}" for n in range(9)]]
    signs = [" "] * 14 + ["\t", "  ", ", ", ".", "\n", "\r", "\v", "! ", ";"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice(signs) for _ in range(rng.randrange(120))) for _ in range(300)]
    texts = [t.replace("york", "york times square", 1) for t in texts]
    odd = [None, "", " ", ",", "the", ".the", "the.", "new york times " * 3000, texts[0], texts[0]]
    return [(t, rng.choice(["en", "pt", None])) for t in texts + odd]


@pytest.mark.parametrize("least,top", [(3, 10_000), (30, 25)])
def test_phrases_match_a_count_by_hand(spark, rows, least, top):
    docs = spark.createDataFrame([(None, t, lang, 1, "x", "y", 2) for t, lang in rows], SCHEMA).repartition(5)
    found = collocations.mine_collocations(docs, least=least, top=top).collect()
    assert len(found) > 5 and sorted(map(tuple, found)) == by_hand(rows, least, top)


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_full_cells_change_nothing(spark, rows, monkeypatch):
    """With so few cells that every pair looks frequent, counts stay the same."""
    monkeypatch.setattr(collocations, "CELL_BITS", 2)
    docs = spark.createDataFrame([(None, t, lang, 1, "x", "y", 2) for t, lang in rows], SCHEMA)
    found = collocations.mine_collocations(docs, least=10).collect()
    assert sorted(map(tuple, found)) == by_hand(rows, 10, 2000)


def test_all_documents(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").collect()
    found = collocations.corpus_collocations(spark, sf001).collect()
    assert sorted(map(tuple, found)) == by_hand(texts, 30, 2000)
