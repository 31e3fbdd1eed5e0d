"""Ranked search against plain scoring of all documents, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import lexical_search

DOCUMENTS, ITEMS = "doc_id bigint, text string, item_id string", "item_id bigint, text string, doc_id int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def by_brute_force(documents, items, k):
    counts = [(i, Counter(split(t))) for i, t, _ in documents]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for i, text, _ in items:
        asked.setdefault(i, set()).update(split(text))
    out = []
    for item, words in asked.items():
        scored = []
        for i, c in counts:
            m = 100 - 50 + 50 * c.total() * n_docs // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (1000000000 * c[w] // (1000 * c[w] + 20 * m)) for w in words if c[w])
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return sorted(out, key=repr)


def made_up_words(rng, n):
    return " ".join(rng.choice(["the", "The", "of", "a", *(f"w{int(rng.paretovariate(0.7))}" for _ in range(3)), "été", "É", "日本", "x-y", "1.5"]) for _ in range(n))


@pytest.mark.parametrize("k, step, shard", [(5, 2, 64), (50, 128, 1 << 15)])
def test_ranks_equal_plain_scoring(spark, monkeypatch, k, step, shard):
    rng = random.Random(k)
    documents = [(i, made_up_words(rng, rng.randint(0, 60)), None) for i in range(400)]
    documents += [(1000 + i, "the same w1 w2 words", None) for i in range(80)]  # ties
    documents += [documents[3], (None, "w1 the 日本", None), (None, "w1 the 日本", None), (2000, None, None), (2001, "", None), (2002, " .,\n", None), (2003, "w5 " * 70_000, None)]
    items = [(i, made_up_words(rng, 12), None) for i in range(12)]
    items += [items[0], (20, "the same", None), (20, "w9", None), (21, None, None), (22, "unknownword", None), (None, "of", None)]
    monkeypatch.setattr(lexical_search, "FIRST_STEP", step)
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    found = lexical_search.ranked_search(spark.createDataFrame(documents, DOCUMENTS).repartition(2), spark.createDataFrame(items, ITEMS), k)
    assert sorted(map(tuple, found.collect()), key=repr) == by_brute_force(documents, items, k)


def test_blocks_of_queries_give_the_same_rows(spark, monkeypatch):
    rng = random.Random(1)
    documents, items = [(i, made_up_words(rng, 20), None) for i in range(50)], [(i, made_up_words(rng, 6), None) for i in range(9)]
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 100)
    found = lexical_search.ranked_search(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS), 7)
    assert sorted(map(tuple, found.collect()), key=repr) == by_brute_force(documents, items, 7)


def test_nothing_to_find(spark):
    some = [(1, "a word", None)]
    for documents, items in ([], some), (some, []), ([(1, None, None)], some), (some, [(1, "", None)]):
        assert lexical_search.ranked_search(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS)).count() == 0


def test_search_stops_before_the_end_of_the_lists():
    import numpy as np
    size, starts = 20_000, np.array([0, 20_000, 40_000])
    impact = np.concatenate([np.arange(size), np.arange(size)])
    lists = lexical_search.ImpactLists(starts, np.tile(np.arange(size, dtype=np.uint16), 2), impact)
    documents, scores = lists.best([0, 1], 10, 0, size)
    assert sorted(documents)[-10:] == list(range(size - 10, size)) and scores.max() == 2 * (size - 1)
    assert len(documents) < 200
