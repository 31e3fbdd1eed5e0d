"""Nearest neighbours against a search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import neighbours as N
from quarry.plans import ratings, samples
from tests.conftest import duck


def share_within(rows, truth, k):
    """Share of the true k-th distances that the rows keep to; checks places and completeness."""
    found = {}
    for r in rows:
        found.setdefault(r[0], []).append(r)
    good = total = 0
    assert set(found) == {i for i, d in truth.items() if len(d)}
    for i, own in found.items():
        own.sort(key=lambda r: r["position"])
        assert [r["position"] for r in own] == list(range(1, len(own) + 1)) and len({r[1] for r in own}) == len(own)
        assert [(r["distance"], r[1]) for r in own] == sorted((r["distance"], r[1]) for r in own)
        assert len(own) == min(k, len(truth[i])) and i not in {r[1] for r in own}
        for r in own:
            assert r["distance"] == pytest.approx(truth[i][r[1]], abs=1e-9)
            good += r["distance"] <= sorted(truth[i].values())[len(own) - 1] + 1e-9
            total += 1
    return good / total if total else 1.0


def euclidean(points):
    if not points:
        return {}
    x = np.array(list(points.values()), float).reshape(len(points), -1)
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    ids = list(points)
    return {a: {b: d[i, j] for j, b in enumerate(ids) if i != j} for i, a in enumerate(ids)}


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_nearest_samples(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = duck(root, "SELECT sample_id, features FROM samples WHERE len(features) = 16")
    points = {int(i): np.array(f[:4], float) for i, f in zip(rows.sample_id, rows.features) if np.isfinite(np.array(f, float)).all()}
    assert share_within(samples.sample_nearest_members(spark, root).collect(), euclidean(points), 2) >= 0.95


def test_equal_points_and_far_points(spark):
    rng = np.random.default_rng(1)
    points = {i: rng.normal(size=2).tolist() for i in range(200)} | {200 + i: [0.5, 0.5] for i in range(150)} | {900: [1e9, 0.0], 901: [-1e6, 5.0]}
    rows = spark.createDataFrame([(i, p) for i, p in points.items()], "i bigint, p array<double>")
    for some in rows, rows.where("i < 3"), rows.where("i < 1"), rows.where("i < 0"):
        ids = [r["i"] for r in some.collect()]
        near = N.nearest_rows(some, "i", [F.col("p")[0], F.col("p")[1]], 3).select("id", "neighbour", "distance", "position").collect()
        assert share_within(near, euclidean({i: points[i] for i in ids}), 3) >= 0.95


def jaccard(sets):
    return {a: {b: 1 - len(x & y) / len(x | y) for b, y in sets.items() if a != b and x & y} for a, x in sets.items()}


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_similar_movies(spark, request, folder):
    root = request.getfixturevalue(folder)
    sets = {}
    for movie, member in duck(root, "SELECT DISTINCT movie_id, member_id FROM ratings WHERE rating IS NOT NULL").itertuples(index=False):
        sets.setdefault(int(movie), set()).add(int(member))
    rows = ratings.movie_similar_movies(spark, root).collect()
    assert all(r["shared"] == len(sets[r["movie_id"]] & sets[r["neighbour_id"]]) for r in rows)
    assert share_within(rows, jaccard(sets), 2) >= 0.95


def test_members_of_most_sets_dont_pair_them_all(spark):
    rng = np.random.default_rng(2)
    sets = {i: {0} | ({1} if i % 2 else set()) | set(rng.integers(2, 400, rng.integers(0, 5)).tolist()) for i in range(400)}
    rows = spark.createDataFrame([(i, m) for i, s in sets.items() for m in s], "s int, m int")
    near = N.similar_sets(rows, "s", "m", 2, popular=50).select("id", "neighbour", "shared", "distance", "position").collect()
    assert share_within(near, jaccard(sets), 2) >= 0.9
