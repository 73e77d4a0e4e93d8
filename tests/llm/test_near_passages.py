"""Near-duplicate passages in families of revised copies, against comparing all pairs."""

import random

import pytest

from garoa.llm import near_passages


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def revised(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def families():
    """Made up for the test: 30 families of 20 revisions, each in text of its own, and a common line in all."""
    rng = random.Random(8)
    line = [f"line{i}" for i in range(12)]
    rows = []
    for family in range(30):
        base = [f"f{family}w{i}" for i in range(100)]
        for _ in range(20):
            own = [f"own{rng.randrange(10**6)}" for _ in range(30)]
            rows.append((family, revised(rng, base, rng.choice([1, 1, 1, 2, 3])), own + line))
    rng.shuffle(rows)
    return [(n, family, " ".join(text), " ".join(own)) for n, (family, text, own) in enumerate(rows)]


@pytest.mark.parametrize("part_bytes", [4 << 20, 20_000])
def test_every_revision_finds_an_earlier_copy(spark, families, monkeypatch, part_bytes):
    monkeypatch.setattr(near_passages, "PART_BYTES", part_bytes)
    docs = spark.createDataFrame([(n, f"{own} {text}") for n, _, text, own in families], "doc_id long, text string")
    found = near_passages.find_near_passages(docs).collect()
    family = {n: f for n, f, _, _ in families}
    assert all(family[r.doc_id] == family[r.other_id] and r.other_id < r.doc_id for r in found)

    expected, earlier = set(), {}
    for n, f, text, _ in families:
        own = shingles(text)
        if any(len(own & other) / len(own | other) >= 0.8 for other in earlier.setdefault(f, [])):
            expected.add(n)
        earlier[f].append(own)
    assert len(expected) > 300
    assert expected - {r.doc_id for r in found} == set()


def test_no_rows_have_no_passages(spark):
    assert near_passages.find_near_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_with_added_or_missing_words_share_a_class(spark):
    """Made up for the test: revisions with a word or two added, left out or changed, each in text of its own."""
    rng = random.Random(3)
    texts, rows = {}, []
    for n in range(200):
        words = [f"f{n % 10}w{i}" for i in range(100)]
        for _ in range(rng.choice([1, 1, 2])):
            at, new = rng.randrange(len(words)), [f"new{rng.randrange(10**6)}"]
            words[at : at + rng.choice([0, 1])] = rng.choice([new, []])
        texts[n] = shingles(" ".join(words))
        own = [f"own{rng.randrange(10**6)}" for _ in range(60)]
        rows.append((n, " ".join(own[:30] + words + own[30:])))
    rows += [(200, None), (None, rows[0][1]), (None, "short")]
    found = near_passages.group_by_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = {r.doc_id: r.class_id for r in found if r.doc_id is not None}
    assert len(found) == 203 and classes[200] == 200
    assert {r.class_id for r in found if r.doc_id is None} == {classes[0], None}
    alike = [(a, b) for a in texts for b in range(a) if len(texts[a] & texts[b]) >= 0.8 * len(texts[a] | texts[b])]
    assert len(alike) > 1000 and all(classes[a] == classes[b] for a, b in alike)
    assert {a for a, _ in alike} <= {r.doc_id for r in found if r.passages}
    assert all(classes[a] % 10 == a % 10 for a in texts)


def test_a_passage_of_very_many_documents_is_shared_out_among_tasks(spark, families, monkeypatch):
    """No task holds more than two slices of a block, all rows of a block meet, and no revision loses its class."""
    monkeypatch.setattr(near_passages, "SLICE_BYTES", 20_000)
    windows = spark.createDataFrame([(n % 2, bytes([n]) * (1000 if n % 2 else 10)) for n in range(200)], "block int, windows binary")
    tasks = {}
    for row in near_passages._meetings(windows).collect():
        tasks.setdefault((row.block, row.low, row.high), []).append(bytes(row.windows))
    assert len(tasks) > 10 and max(sum(map(len, rows)) for rows in tasks.values()) < 70_000
    assert len({(a, b) for rows in tasks.values() for a in rows for b in rows}) == 2 * 100 * 100

    docs = spark.createDataFrame([(n, f"{own} {text}") for n, _, text, own in families], "doc_id long, text string")
    sliced = near_passages.group_by_passages(docs).select("doc_id", "class_id", "passages.other_id").collect()
    monkeypatch.setattr(near_passages, "SLICE_BYTES", 1 << 30)
    whole = near_passages.group_by_passages(docs).select("doc_id", "class_id", "passages.other_id").collect()
    assert {(r.doc_id, r.class_id, bool(r.other_id)) for r in sliced} == {(r.doc_id, r.class_id, bool(r.other_id)) for r in whole}
    assert len({r.class_id for r in sliced}) < 100
