"""Hard negatives against a plain search over all pairs, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives

ROWS = "vec_id bigint, embedding array<float>, label int, rank string"


def by_brute_force(rows, k=5):
    usable = {(i, label, tuple(int(np.floor(256 * float(np.float32(x)))) for x in v)) for i, v, label, _ in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    width = max(len(v) for _, _, v in usable)
    usable = [(i, label, np.array(v + (0,) * (width - len(v)), np.int64)) for i, label, v in usable]
    out = []
    for a, label, v in usable:
        if a % 10 == 0:
            scored = sorted((-int(v @ w), i, other) for i, other, w in usable if i != a)
            for s, p, _ in [x for x in scored if x[2] == label][:k]:
                fitting = [(-n, i) for n, i, other in scored if other != label and 80 * -s <= 100 * -n <= 100 * -s]
                out += [(a, p, r + 1, i, -s, n) for r, (n, i) in enumerate(fitting[:k])]
    return sorted(out)


def made_up_rows(seed, n, width, spread=1.0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    rows = []
    for i in range(n):
        v = centres[i % 4] + spread * rng.normal(size=width)
        rows.append((i, [float(np.float32(x)) for x in v / np.linalg.norm(v)], int(rng.integers(3)), "clash"))
    return rows


@pytest.mark.parametrize("width, spread", [(5, 1.0), (64, 0.3), (70, 3.0)])
def test_all_hard_negatives_are_found(spark, width, spread):
    rows = made_up_rows(width, 300, width, spread)
    rows += [(1000 + i, rows[3][1], i % 3, None) for i in range(40)]  # many equal vectors: ties
    rows += [rows[0], rows[7], (2000, [0.0] * width, 1, None), (2010, rows[4][1][: width // 2], 1, None), (2020, [], 0, None)]
    rows += [(3000, None, 1, None), (3010, [None] * width, 1, None), (3020, [float("nan")] + [0.1] * (width - 1), 1, None), (3030, rows[1][1], None, None), (None, rows[1][1], 1, None)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, ROWS).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows)


def test_small_blocks_give_the_same_rows(spark, monkeypatch):
    rows = made_up_rows(1, 200, 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 1000)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows)


def test_nothing_to_mine(spark):
    for rows in [], [(1, [0.5], 1, None)], [(10, [0.5], 1, None), (20, [0.5], 2, None)], [(10, None, 1, None)]:
        assert hard_negatives.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).count() == 0


def test_intervals_hold_and_exclude_rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 128))
    rows = np.floor(256 * (centres[rng.integers(5, size=500)] + 0.4 * rng.normal(size=(500, 128))))
    anchors = hard_negatives.Anchors(np.arange(20), np.zeros(20), rows[:20])
    turned = hard_negatives.rotated(rows)
    norms = np.linalg.norm(rows, axis=1)
    assert np.allclose(np.linalg.norm(turned, axis=1), norms)
    alignment = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / norms
    least, most = anchors.intervals(slice(0, 20), hard_negatives.as_bits(turned >= 0), norms, alignment)
    true = rows @ rows[:20].T
    assert (least <= true).all() and (true <= most).all()
    fifth = np.sort(true, axis=0)[-6]
    assert (most < fifth).mean() > 0.5  # over half of the rows need no scoring
