"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Words, or their first
letters, that are far more common in toxic documents than chance allows mark
tokens as toxic in these documents; all other tokens are clean. A chain with the
states clean and toxic learns from these tokens. Forward and backward sums then
give each token's probability of being toxic, and a logistic curve fitted on the
same documents turns the expected number of toxic tokens into a score.

Most words carry no weight. The chain crosses a run of such words in one step, by
a power of its transition matrix, so a long clean text costs little more than
splitting it into words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from garoa.llm import corpus
from garoa.llm.corpus import SMALL_SLICE_BYTES, split_words, text_slices
from garoa.sources.tables import table_path

#: The classifier learns from labelled documents with about so many characters in all, picked by a hash of the text.
SAMPLE_CHARS = 12_000_000
#: Features kept, those with the strongest link to toxic documents.
FEATURES = 5_000
PREFIXES = (4, 5)
MARKS = ".,;:!?\"'()[]{}*#&|-%"
THRESHOLD = 0.7
#: Tokens that the training sees as one sequence, and such sequences worked on at once.
STRETCH, BATCH = 32, 4096
#: Cells that remember which runs of words earlier training texts have.
SEEN_CELLS = 1 << 25


def features(word: str) -> list[str]:
    """The word itself and its first letters; a trailing * tells a beginning from a word."""
    word = word.strip(MARKS)
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)] if word else []


@dataclass
class Chain:
    """Weights of the chain; the clean state scores 0 everywhere."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray  # from state, to state
    slope: float
    offset: float

    def weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word))

    def marginals(self, at: list[int], weight: list[float], length: int) -> list[float]:
        """Probability of being toxic for the tokens `at`, which carry `weight`; all others carry none."""
        step = np.exp(self.moves) * np.array([1.0, math.exp(self.bias)])
        values, vectors = np.linalg.eig(step)
        values = values / np.abs(values).max()
        inverse = np.linalg.inv(vectors)

        def across(tokens: int) -> np.ndarray:
            moved = (vectors * values**tokens) @ inverse
            return moved / moved.max()

        forward, backward = [], [np.ones(2)]
        state, last = np.array([1.0, 0.0]), -1
        for place, w in zip(at, weight):
            state = state @ across(place - last) * np.array([1.0, math.exp(min(w, 500.0))])
            state, last = state / state.sum(), place
            forward.append(state)
        after = length
        places = [*at, length]
        for k in range(len(at) - 1, -1, -1):
            if k == len(at) - 1:
                later = across(after - 1 - at[k]) @ np.ones(2)
            else:
                gain = np.array([1.0, math.exp(min(weight[k + 1], 500.0))])
                later = across(places[k + 1] - at[k]) @ (gain * backward[-1])
            backward.append(later / later.sum())
        both = np.array(forward) * np.array(backward[:0:-1])
        return (both[:, 1] / both.sum(1)).tolist()

    def score(self, expected: float) -> float:
        return 1 / (1 + math.exp(-(self.slope * math.log(expected + 1e-3) + self.offset)))


def _coded(texts: list[str]) -> tuple[list[str], list[np.ndarray]]:
    """The different words of all texts, in lower case, and the numbers of each text's words."""
    words, parts, counts = {}, [], []
    for _, part in text_slices(pa.array(texts, pa.string())):
        own, each = split_words(part)
        own = own.dictionary_encode()
        number = [words.setdefault(w.lower(), len(words)) for w in own.dictionary.to_pylist()]
        parts.append(np.array(number, np.int32)[own.indices.to_numpy()])
        counts.append(each)
    if not parts:
        return [], []
    return list(words), np.split(np.concatenate(parts), np.cumsum(np.concatenate(counts))[:-1])


def _unlike(texts: list[np.ndarray]) -> list[int]:
    """Places of texts of which at least half is new. The words of a text that has many copies prove nothing.

    Runs of three words are remembered in cells of a fixed number, which a few may share.
    """
    seen = np.zeros(SEEN_CELLS, bool)
    kept = []
    for place, words in enumerate(texts):
        first, second, third = words[:-2].astype(np.uint64), words[1:-1].astype(np.uint64), words[2:].astype(np.uint64)
        run = (first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xBF58476D1CE4E5B9) ^ third
        own = np.unique((run * np.uint64(0x94D049BB133111EB) >> np.uint64(32)) % np.uint64(SEEN_CELLS))
        if 2 * seen[own].sum() <= len(own):
            kept.append(place)
            seen[own] = True
    return kept


def _telling(words: list[str], texts: list[np.ndarray], toxic: np.ndarray) -> dict[str, list[int]]:
    """Features tied to toxic documents beyond chance, each with the numbers of the words that have it."""
    number: dict[str, int] = {}
    own = np.full((len(words), 1 + len(PREFIXES)), -1, np.int32)
    for place, word in enumerate(words):
        for nth, f in enumerate(features(word)):
            own[place, nth] = number.setdefault(f, len(number))
    seen, bad = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
    for text, label in zip(texts, toxic):
        found = np.unique(own[np.unique(text)])
        found = found[found >= 0]
        seen[found] += 1
        bad[found] += label
    share, least = toxic.mean() if len(toxic) else 1.0, math.log(len(number) + 1) + 2
    names, found = list(number), {}
    for f in np.flatnonzero(bad > 0.9 * seen):
        if share < 1:
            surprise = bad[f] * math.log(bad[f] / seen[f] / share) - (seen[f] - bad[f]) * 3
            if surprise > least:
                found[names[f]] = surprise
    kept = {f: [] for f in sorted(found, key=lambda f: (-found[f], f))[:FEATURES]}
    for place, word in enumerate(words):
        for f in features(word):
            if f in kept:
                kept[f].append(place)
    return kept


def _stretches(own: list[list[int]], texts: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The tokens to learn from in rows of `STRETCH`: place and feature of each hint, labels, and how often each row stands.

    Rows without any hint are all alike, so the first row stands for all of them.
    """
    hinted = np.array([bool(h) for h in own] or [False])
    rows, blank, places, hints, gold = 1, 0, [], [], [np.zeros((1, STRETCH), bool)]
    for text, label in zip(texts, toxic):
        at = np.flatnonzero(hinted[text])
        words = text[at]
        if not label:  # in clean texts only the number of other words matters, and not beyond a few rows
            at = np.arange(len(at))
            length = len(at) + STRETCH * min(4, len(text) // STRETCH)
        else:
            length = len(text)
        filled, row = np.unique(at // STRETCH, return_inverse=True)
        blank += -(-length // STRETCH) - len(filled)
        told = np.zeros((len(filled), STRETCH), bool)
        told[row, at % STRETCH] = label
        for place, word in zip((rows + row) * STRETCH + at % STRETCH, words):
            places += [place] * len(own[word])
            hints += own[word]
        gold.append(told)
        rows += len(filled)
    times = np.ones(rows)
    times[0] = blank
    return np.array(places, np.int64), np.array(hints, np.int64), np.concatenate(gold), times


def _expected(weights: np.ndarray, bias: float, moves: np.ndarray, hints: tuple[np.ndarray, np.ndarray], rows: int):
    """Forward and backward sums: each token's chance of being toxic, and the expected moves of each row."""
    at, feature = hints
    gain = np.exp(bias + np.bincount(at, weights[feature], rows * STRETCH).clip(-30, 30)).reshape(rows, STRETCH)
    emit, move = np.stack([np.ones_like(gain), gain], 2), np.exp(moves)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, STRETCH):
        forward[:, t] = forward[:, t - 1] @ move * emit[:, t]
        forward[:, t] /= forward[:, t].sum(1, keepdims=True)
    for t in range(STRETCH - 2, -1, -1):
        backward[:, t] = (backward[:, t + 1] * emit[:, t + 1]) @ move.T
        backward[:, t] /= backward[:, t].sum(1, keepdims=True)
    each = forward * backward
    pair = forward[:, :-1, :, None] * move * (emit * backward)[:, 1:, None, :]
    return each[:, :, 1] / each.sum(2), (pair / pair.sum((2, 3), keepdims=True)).sum(1)


def fit(texts: list[str], toxic: list[int], turns: int = 80) -> Chain:
    """The chain that explains the token labels best, by gradient ascent with a small penalty on weights.

    Sums run over batches of a fixed number of tokens, so memory follows the
    characters of the texts, not their number.
    """
    words, coded = _coded(texts)
    kept = _unlike(coded)
    coded, toxic = [coded[i] for i in kept], np.array([toxic[i] for i in kept], np.int64)
    found = _telling(words, coded, toxic)
    own: list[list[int]] = [[] for _ in words]
    for number, holders in enumerate(found.values()):
        for word in holders:
            own[word].append(number)
    chain = Chain({}, -8.0, np.zeros((2, 2)), 1.0, 0.0)
    if found:
        at, feature, gold, times = _stretches(own, coded, toxic)
        batches = []
        for start in range(0, len(gold), BATCH):
            inside = slice(*np.searchsorted(at, [start * STRETCH, (start + BATCH) * STRETCH]))
            batches.append(((at[inside] - start * STRETCH, feature[inside]), gold[start : start + BATCH], times[start : start + BATCH]))
        weights, bias, moves = np.zeros(len(found)), -4.0, np.zeros((2, 2))
        told = np.bincount(feature, gold.ravel()[at], len(found))
        seen = np.maximum(1, np.bincount(feature, minlength=len(found)))
        before, after = gold[:, :-1], gold[:, 1:]
        steps = np.array([[(((before == a) & (after == b)).sum(1) * times).sum() for b in (0, 1)] for a in (0, 1)])
        for _ in range(turns):
            expected, total, moved = np.zeros(len(found)), 0.0, np.zeros((2, 2))
            for hints, labels, often in batches:
                chance, pair = _expected(weights, bias, moves, hints, len(labels))
                expected += np.bincount(hints[1], chance.ravel()[hints[0]], len(found))
                total += (chance.sum(1) * often).sum()
                moved += (pair * often[:, None, None]).sum(0)
            weights += 4 * ((told - expected) / seen - 0.002 * weights)
            bias += 4 * ((gold.sum() - total) / max(1, gold.sum()) - 0.001 * bias)
            moves += 0.5 * ((steps - moved) / np.maximum(1, steps.sum(1, keepdims=True)) - 0.01 * moves)
        chain = Chain(dict(zip(found, weights.tolist())), float(bias), moves, 1.0, 0.0)

    # The share of toxic documents among the labelled ones sets the level for texts without any toxic token.
    weight = np.array([chain.weight(w) for w in words])
    mass = np.log(np.array([_toxic_mass(chain, weight[ws]) for ws in coded] or [0.0]) + 1e-3)
    label = toxic.astype(float) if len(toxic) else np.zeros(1)
    slope, offset = 1.0, 0.0
    for _ in range(400):
        guess = 1 / (1 + np.exp(-(slope * mass + offset)))
        curve = guess * (1 - guess) + 1e-6
        grad = np.array([((label - guess) * mass).sum() - 0.01 * slope, (label - guess).sum() - 0.01 * offset])
        hess = np.array([[(curve * mass * mass).sum(), (curve * mass).sum()], [(curve * mass).sum(), curve.sum()]])
        move = np.linalg.solve(hess + 0.01 * np.eye(2), grad).clip(-1, 1)
        slope, offset = slope + move[0], offset + move[1]
    return Chain(chain.weights, chain.bias, chain.moves, float(max(slope, 0.0)), float(offset))


def _toxic_mass(chain: Chain, weight: np.ndarray) -> float:
    """The expected number of toxic words in a text whose words carry these weights."""
    at = np.flatnonzero(weight)
    return sum(chain.marginals(at.tolist(), weight[at].tolist(), len(weight))) if len(at) else 0.0


def learn(docs: DataFrame, labels: DataFrame, sample_chars: int = SAMPLE_CHARS) -> Chain:
    """Fits the chain on a bounded sample of `docs`, with `toxic` of the same `doc_id` in `labels`.

    The sample takes whole texts in the order of a hash until `sample_chars`
    characters are reached; only a text that does not fit into the rest is passed
    over. Rows without a text or a label are left out. Lengths are taken before
    the join, so that only the texts of the sample are shuffled.
    """
    texts = docs.select("doc_id", "text", F.length("text").alias("chars")).where(F.col("chars") <= sample_chars)
    rows = texts.join(labels.select("doc_id", "toxic").where("toxic IS NOT NULL"), "doc_id")
    chars = rows.agg(F.sum("chars")).first()[0] or 1
    part = int(min(1.0, sample_chars / chars) * 1_000_000)
    order = F.xxhash64("text")
    picked = rows.where(F.pmod(order, F.lit(1_000_000)) < part).orderBy(order, "text", "toxic").select("text", "toxic")
    sample, toxic, left = [], [], sample_chars
    for text, label in picked.toLocalIterator():
        if len(text) <= left:
            sample.append(text)
            toxic.append(int(label))
            left -= len(text)
    return fit(sample, toxic)


def toxicity(chain: Chain):
    """A column function: `score` of a text from 0 to 1 and the `spans` of its toxic words (code points)."""
    kind = pa.struct(
        {"score": pa.float64(), "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))}
    )

    def spans(text: str, words: set[int]) -> list[dict]:
        """Places of the words with these numbers, counted as `split_words` does."""
        out, number, start = [], 0, None
        for i, c in enumerate(text + " "):
            if c in " \t\n\r\x0b\x0c":
                if start is not None:
                    if number in words:
                        out.append({"start": start, "end": i})
                    number, start = number + 1, None
            elif start is None:
                start = i
        return out

    @F.arrow_udf("struct<score: double, spans: array<struct<start: bigint, end: bigint>>>")
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in text_slices(texts, SMALL_SLICE_BYTES):
            words, counts = split_words(part)
            coded = words.dictionary_encode()
            weight = np.array([chain.weight(w.lower()) for w in coded.dictionary.to_pylist()])
            codes, ends = coded.indices.to_numpy(), np.cumsum(counts)
            heavy = np.flatnonzero(weight[codes]) if len(weight) else np.zeros(0, int)
            first = np.searchsorted(heavy, ends - counts)
            for doc, (a, b) in enumerate(zip(first, np.searchsorted(heavy, ends))):
                at = (heavy[a:b] - (ends[doc] - counts[doc])).tolist()
                chance = chain.marginals(at, weight[codes[heavy[a:b]]].tolist(), int(counts[doc])) if at else []
                toxic = {i for i, p in zip(at, chance) if p >= 0.5}
                out.append(
                    {"score": chain.score(sum(chance)), "spans": spans(part[doc].as_py(), toxic) if toxic else []}
                )
        return pa.array(out, kind)

    return of


def held_out() -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def learn_from_labels(spark: SparkSession, docs: DataFrame, folder: str) -> Chain:
    return learn(docs.where(~held_out()), spark.read.parquet(table_path(folder, "labels")))


def drop_toxic(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score below `threshold`."""
    rows = docs.select(corpus.whole_row(docs).alias("row"))
    return rows.where(toxicity(chain)("row.text").score < threshold).select("row.*")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score, the decision and the toxic places.

    Null and empty texts, and texts without a known toxic word, get the score of
    a text in which nothing was found.
    """
    docs = corpus.documents(spark, folder)
    found = toxicity(learn_from_labels(spark, docs, folder))
    return docs.select("doc_id", held_out().alias("held_out"), found("text").alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        "found.spans",
    )
