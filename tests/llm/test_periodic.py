"""Periodic runs against a plain search through every period. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from itemflow.llm.periodic import find_periodic_runs, token_runs


def plain_runs(words: list, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                length = i - start + period
                if i > start and length >= max(min_words, min_repeats * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random, letters: int) -> list[int]:
    words = [rng.randrange(letters) for _ in range(rng.randint(1, 50))]
    at, period = rng.randrange(len(words)), rng.randint(1, 9)
    part = words[at : at + period]
    return words[:at] + part * rng.randint(1, 8) + words[at:]


@pytest.mark.parametrize("min_words, min_repeats", [(1, 2), (6, 2), (4, 3), (24, 3)])
def test_runs_of_several_texts_equal_a_plain_search(min_words, min_repeats):
    rng = random.Random(min_words)
    for _ in range(200):
        texts = [repetitive(rng, rng.choice([1, 2, 3, 5])) for _ in range(3)]
        tokens, expected = [], []
        for k, words in enumerate(texts):
            expected += [(s + len(tokens), n, p) for s, n, p in plain_runs(words, min_words, min_repeats)]
            tokens += [w + 10 * k for w in words] + [10 * k + 9]
        found = token_runs(np.array(tokens), min_words, min_repeats)
        assert list(zip(*(x.tolist() for x in found))) == expected


def test_texts_with_odd_rows(spark):
    song = "la " * 30 + "end"
    rows = [
        (None, None, 1), (1, "", 2), (2, " \n\t", 3), (3, song, 4), (3, song, 4), (4, "é ü " * 12, 5),
        (5, "a b c " * 8 + "d", 6), (6, "a  b\nc", 7), (7, "x " * 23, 8), (8, "w" * 300_000 + " v" * 50_000, 9),
    ]
    documents = spark.createDataFrame(rows, "doc_id int, text string, runs int").coalesce(1)
    found = find_periodic_runs(documents)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert got == [
        (None, [], None), (1, [], ""), (2, [], ""), (3, [(0, 30, 1)], "la end"), (3, [(0, 30, 1)], "la end"),
        (4, [(0, 24, 2)], "é ü"), (5, [(0, 24, 3)], "a b c d"), (6, [], "a b c"), (7, [], " ".join("x" * 23)),
        (8, [(1, 50_000, 1)], "w" * 300_000 + " v"),
    ]
    assert find_periodic_runs(documents.limit(0)).count() == 0
