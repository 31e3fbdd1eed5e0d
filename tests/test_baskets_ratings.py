import math
from itertools import combinations

import pandas as pd
import pytest
from quarry.plans import ratings as R
from tests.conftest import data_dir, duck


def _sets(root):
    src = duck(root, "SELECT basket_id, member_id, checked_out_at, items FROM baskets")
    out = []
    for bid, mid, ts, items in zip(src.basket_id, src.member_id, src.checked_out_at, src["items"]):
        seen = []
        for x in items:
            x = x.strip().lower()
            if x not in seen:
                seen.append(x)
        out.append((int(bid), None if pd.isna(mid) else int(mid), ts, seen))
    return out


def _frequent(sets, min_support):
    n = len(sets)
    need = math.ceil(min_support * n)
    counts = {}
    for s in sets:
        for k in range(1, len(s) + 1):
            for c in combinations(sorted(s), k):
                counts[c] = counts.get(c, 0) + 1
    return {c: f for c, f in counts.items() if f >= need}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_als_errors_stay_in_bounds(spark, scale):
    pred = R.movie_als_explicit(spark, data_dir(scale)).toPandas()
    assert math.sqrt(((pred.rating - pred.prediction) ** 2).mean()) <= 1.3
    implicit = R.movie_als_implicit(spark, data_dir(scale)).toPandas()
    assert implicit.prediction.between(0, 1).all()
    assert math.sqrt(((implicit.prediction - implicit.liked.astype(float)) ** 2).mean()) < 0.6


def test_recommendations_beat_random_order(spark, medium):
    recs = R.movie_recommend_top_n(spark, medium).toPandas()
    assert (recs.groupby("member_id").size() == 10).all()
    ratings = duck(medium, "SELECT member_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL")
    recommended = ratings.merge(recs, on=["member_id", "movie_id"])
    # What members rated themselves among their recommendations, against all that they rated.
    assert len(recommended) > 30 and recommended.rating.mean() > ratings.rating.mean() + 0.3


def test_recommend_top_n(spark, small):
    recs = R.movie_recommend_top_n(spark, small).toPandas()
    members = duck(small, "SELECT DISTINCT member_id FROM ratings WHERE rating IS NOT NULL")
    assert set(recs.member_id) == set(members.member_id)
    for _, g in recs.groupby("member_id"):
        g = g.sort_values("position")
        assert list(g.position) == list(range(1, len(g) + 1))
        assert (g.score.diff().dropna() <= 1e-6).all()
