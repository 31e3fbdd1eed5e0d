"""Repeated passages and the FM-index against plain searches, on texts made up for the tests."""

import random

import numpy as np
import pytest

from quarry.llm import repeated_passages
from quarry.llm.fm_index import FMIndex

DOCUMENTS = "doc_id bigint, text string, start string, n_words string"


def by_brute_force(rows, window):
    last = float("inf")
    split = [(last if i is None else i, (t or "").encode().split()) for i, t, *_ in rows]
    first = {}
    for i, words in split:
        for a in range(len(words) - window + 1):
            run = tuple(words[a : a + window])
            first[run] = min(first.get(run, last), i)
    out = []
    for i, words in split:
        gone = {a + j for a in range(len(words) - window + 1) if first[tuple(words[a : a + window])] < i for j in range(window)}
        out.append((None if i == last else i, b" ".join(w for j, w in enumerate(words) if j not in gone).decode(), len(words), len(gone)))
    return sorted(out, key=repr)


def made_up_rows(seed):
    """Texts of few different words, with shared passages, copies and a passage that most texts hold."""
    rng = random.Random(seed)
    words = lambda n, kinds=40: [f"w{rng.randrange(kinds)}" for _ in range(n)]
    passages, everywhere = [words(rng.randint(4, 40)) for _ in range(10)], words(30, 500)
    rows = []
    for i in range(150):
        text = words(rng.randint(0, 40), 500)
        for _ in range(rng.randint(0, 3)):
            text += rng.choice(passages) + words(rng.randint(0, 9), 500)
        if i % 3:
            text += everywhere + words(3, 500)
        rows.append((i * 7 % 150, rng.choice([" ", "  ", "\n"]).join(text), None, None))
    rows += [(200 + i, rows[5][1], "clash", None) for i in range(40)]
    rows += [rows[8], rows[8], (3, rows[9][1], None, None), (None, rows[10][1], None, None), (None, "a " * 30, None, None), (None, "a " * 30, None, None)]
    return rows + [(300, None, None, None), (301, "", None, None), (302, "w1 " * 50_000, None, None), (303, "w1 " * 20, None, None), (304, "one word   été", None, None)]


@pytest.mark.parametrize("window, shard_bytes, buffer", [(13, 32 << 20, 48 << 20), (5, 20_000, 9_000)])
def test_words_of_repeated_passages_go(spark, monkeypatch, window, shard_bytes, buffer):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeated_passages, "BUFFER_BYTES", buffer)
    rows = made_up_rows(window)
    found = repeated_passages.without_repeated_passages(spark.createDataFrame(rows, DOCUMENTS).repartition(3), window)
    assert sorted(map(tuple, found.collect()), key=repr) == by_brute_force(rows, window)


def test_nothing_repeats(spark):
    for rows in [], [(1, None, None, None)], [(1, "a " * 40, None, None)]:
        assert sorted(map(tuple, repeated_passages.without_repeated_passages(spark.createDataFrame(rows, DOCUMENTS)).collect())) == by_brute_force(rows, 13)


@pytest.mark.parametrize("depth", [2, 5, 8, 13])
def test_windows_are_found_in_the_index(depth):
    rng = np.random.default_rng(depth)
    text = np.append(rng.integers(0, 4, 3000), 0)
    index = FMIndex(text, depth)
    held = {tuple(text[i : i + depth]) for i in range(len(text) - depth + 1)}
    query = np.concatenate([text[100:900], rng.integers(1, 6, 3000)])
    starts, ends = np.array([0, 700, 850, 851]), np.array([700, 850, 851, len(query)])
    groups = index.windows(query, starts, ends)
    for a, b in zip(starts, ends):
        for i in range(a, b):
            run = tuple(query[i : i + depth])
            inside = i + depth <= b and 0 not in run and run in held
            assert (groups[i] >= 0) == inside
            if inside:
                at = index.order[index.first[groups[i]]]
                assert tuple(text[at : at + depth]) == run
