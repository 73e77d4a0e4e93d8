"""The chain's sums against all label sequences, and the memory that training takes."""

import itertools
import math
import random
import tracemalloc

import numpy as np

from garoa.llm import toxicity


def test_marginals_match_all_label_sequences():
    rng = random.Random(6)
    moves = np.array([[0.3, -1.0], [-0.5, 0.8]])
    chain = toxicity.Chain({}, -1.2, moves, 1.0, 0.0)
    for length in (1, 2, 5, 8):
        weight = [rng.choice([0, 0, 1.5, -0.7, 4.0]) for _ in range(length)]
        total, toxic = 0.0, np.zeros(length)
        for states in itertools.product((0, 1), repeat=length):
            path = sum(moves[a, b] for a, b in zip((0, *states), states))
            mass = math.exp(path + sum(s * (w - 1.2) for s, w in zip(states, weight)))
            total += mass
            toxic += mass * np.array(states)
        at = [i for i, w in enumerate(weight) if w]
        if at:
            found = chain.marginals(at, [weight[i] for i in at], length)
            assert np.allclose(found, (toxic / total)[at])


def peak(texts):
    tracemalloc.start()
    toxicity.fit(texts, [int("blurgh" in t) for t in texts], turns=2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return most


def test_short_texts_take_no_more_memory_than_long_ones():
    """Made up for the test: the same characters as few long or many short texts; "blurgh" stands for an insult."""
    rng = random.Random(2)
    words = [f"w{rng.randrange(5000)}" if n % 97 or n > 30_000 else "blurgh" for n in range(240_000)]
    long = [" ".join(words[i : i + 2000]) for i in range(0, len(words), 2000)]
    short = [" ".join(words[i : i + 20]) for i in range(0, len(words), 20)]
    peak(short[:9])  # loads what is imported at first use
    assert peak(short) < 1.2 * peak(long)


def test_odd_training_texts():
    """Made up for the test: no texts, no words, one label only, and copies."""
    for texts, toxic in [([], []), ([""], [1]), (["", " "], [0, 1]), (["a b c"] * 9, [1] * 9), (["same words here"] * 50, [0, 1] * 25)]:
        chain = toxicity.fit(texts, toxic, turns=3)
        assert 0 <= chain.score(0.0) <= 1
