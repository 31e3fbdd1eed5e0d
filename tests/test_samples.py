import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import samples as S
from tests.conftest import assert_same_rows, duck

SQL_CASES = [
    (S.sample_column_similarities, S.SAMPLE_COLUMN_SIMILARITIES_SQL),
    (S.sample_feature_summary, S.SAMPLE_FEATURE_SUMMARY_SQL),
    (S.sample_correlations, S.SAMPLE_CORRELATIONS_SQL),
    (S.sample_row_sampling, S.SAMPLE_ROW_SAMPLING_SQL),
    (S.sample_train_test_split, S.SAMPLE_TRAIN_TEST_SPLIT_SQL),
    (S.sample_custom_transformer, S.SAMPLE_CUSTOM_TRANSFORMER_SQL),
    (S.product_category_encoding, S.PRODUCT_CATEGORY_ENCODING_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root, sql), rel=1e-6)


def _usable(root, need=()):
    s = duck(root, "SELECT * FROM samples")
    keep = []
    for _, r in s.iterrows():
        f = r.features
        if not isinstance(f, (list, np.ndarray)) or len(f) != 16:
            continue
        f = np.asarray(f, dtype=float)
        if np.isnan(f).any() or any(pd.isna(r[c]) for c in need):
            continue
        keep.append((int(r.sample_id), f, r))
    return keep


def test_kmeans_assigns_nearest_and_from_centers(spark, medium):
    rows = _usable(medium)
    X = np.array([f for _, f, _ in rows])
    got = S.sample_kmeans_from_centers(spark, medium).orderBy("cluster").toPandas()
    C = np.array([np.asarray(c) for c in got.centre])
    # Lloyd iterations in NumPy from the five smallest ids, for comparison.
    order = np.argsort([i for i, _, _ in rows])
    ref = X[order[:5]].copy()
    for _ in range(100):
        lab = np.argmin(((X[:, None, :] - ref[None]) ** 2).sum(-1), axis=1)
        new = np.array([X[lab == k].mean(0) if (lab == k).any() else ref[k] for k in range(5)])
        moved = ((new - ref) ** 2).sum()
        ref = new
        if moved <= 0.001:
            break
    assert np.allclose(C, ref, atol=1e-6)
    assert got["size"].sum() == len(X)
    km = S.sample_kmeans(spark, medium).toPandas()
    assert set(km.cluster) <= set(range(5)) and len(km) == len(X)


def test_bisecting_and_mixture(spark, small):
    b = S.sample_bisecting_kmeans(spark, small).toPandas()
    assert b.cluster.nunique() <= 5
    g = S.sample_gaussian_mixture(spark, small).toPandas()
    assert np.allclose(g.p0 + g.p1, 1.0, atol=1e-9)
    assert ((g.p1 > g.p0) == (g.cluster == 1)).mean() > 0.99


def test_nearest_neighbours_exact(spark, small):
    rows = _usable(small)
    ids = [i for i, _, _ in rows]
    X = np.array([f[:4] for _, f, _ in rows])
    exact = set()
    for a in range(len(ids)):
        d = np.sqrt(((X - X[a]) ** 2).sum(1))
        for b in np.nonzero(d < 0.3)[0]:
            if ids[a] < ids[b]:
                exact.add((ids[a], ids[b]))
    got = S.sample_nearest_neighbours(spark, small).toPandas()
    assert (got.distance < 0.3).all()
    assert set(zip(got.sample_a, got.sample_b)) == exact


def test_pca_svd_against_numpy(spark, small):
    X = np.array([f for _, f, _ in _usable(small)])
    got = S.sample_pca_svd(spark, small).orderBy("component").toPandas()
    ev = np.sort(np.linalg.eigvalsh(np.cov(X.T)))[::-1]
    sv = np.linalg.svd(X, compute_uv=False)
    assert np.allclose(got.explained_variance, (ev / ev.sum())[:3], rtol=1e-6)
    assert np.allclose(got.singular_value, sv[:3], rtol=1e-6)


def test_discretize(spark, medium):
    d = S.sample_discretize(spark, medium).toPandas()
    share = d.quantile_bucket.value_counts(normalize=True)
    assert share.between(0.30, 0.37).all()
    x = duck(medium, "SELECT sample_id, features[1]::DOUBLE AS x FROM samples WHERE features[1] IS NOT NULL "
                     "AND NOT isnan(features[1])").set_index("sample_id").x
    d = d.set_index("sample_id").join(x)
    assert ((d.x > 0.5) == (d.binary == 1.0)).all()
    assert (d.bucket == np.searchsorted([-0.5, 0.0, 0.5], d.x, side="right")).all()


def test_scaling_and_expansion(spark, small):
    rows = _usable(small)
    X = np.array([f for _, f, _ in rows])
    sc = S.sample_vector_scaling(spark, small).toPandas().set_index("sample_id").loc[[i for i, _, _ in rows]]
    std = X.std(0, ddof=1)
    assert np.allclose(np.stack(sc.standard), X / np.where(std == 0, 1, std), atol=1e-9)
    mx = np.abs(X).max(0)
    assert np.allclose(np.stack(sc.maxabs), X / np.where(mx == 0, 1, mx), atol=1e-9)
    ex = S.sample_vector_expansion(spark, small).toPandas().set_index("sample_id").loc[[i for i, _, _ in rows]]
    x = X[0]
    p = np.asarray(ex.poly.iloc[0])
    assert len(p) == 19 and p[0] == pytest.approx(x[0]) and p[3] == pytest.approx(x[0] ** 2)
    assert p[4] == pytest.approx(x[0] * x[1]) and p[-1] == pytest.approx(x[2] ** 3)
    n = 16
    dct = [sum(x[j] * math.cos(math.pi / n * (j + 0.5) * k) for j in range(n)) *
           (math.sqrt(1 / n) if k == 0 else math.sqrt(2 / n)) for k in range(n)]
    assert np.allclose(ex.dct.iloc[0], dct)
    assert np.allclose(ex.sliced.iloc[0], x[[3, 7, 11]])


def test_linear_regression_exact(spark, small):
    rows = _usable(small, need=("target",))
    X = np.array([f for _, f, _ in rows])
    y = np.array([r.target for _, _, r in rows], dtype=float)
    A = np.hstack([np.ones((len(X), 1)), X])
    beta = np.linalg.lstsq(A, y, rcond=None)[0]
    got = S.sample_linear_regression(spark, small).toPandas().set_index("term").coefficient
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-4, abs=1e-8)
    for i in range(16):
        assert got[f"x{i}"] == pytest.approx(beta[i + 1], rel=1e-4, abs=1e-8)
    glm = S.sample_glm(spark, small).toPandas()
    gauss = glm[glm.family == "gaussian"].set_index("term").coefficient
    assert gauss["x0"] == pytest.approx(beta[1], rel=1e-4, abs=1e-8)


def test_gradient_descent_matches_numpy(spark, small):
    rows = _usable(small, need=("target",))
    X = np.array([f for _, f, _ in rows])
    y = np.array([r.target for _, _, r in rows], dtype=float)
    w = np.zeros(16)
    for t in range(1, 101):
        w -= (1 / math.sqrt(t)) * ((X @ w - y)[:, None] * X).mean(0)
    got = S.sample_gradient_descent_fits(spark, small).toPandas()
    lin = got[got.model == "linear"].sort_values("slot").weight.to_numpy()
    assert np.allclose(lin, w, rtol=1e-6, atol=1e-9)
    known = [(f, 1 if r.class_label >= 2 else -1) for _, f, r in rows if not pd.isna(r.class_label)]
    X, y, w = np.array([f for f, _ in known]), np.array([c for _, c in known]), np.zeros(16)
    for _ in range(5):
        w = w - X.T @ (y * (1 / (1 + np.exp(-np.clip(y * (X @ w), -700, 700))) - 1))
    logistic = got[got.model == "logistic"].sort_values("slot").weight.to_numpy()
    assert np.allclose(logistic, w, rtol=1e-6, atol=1e-9)


def _auc(labels, scores):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    s = pd.Series(scores)
    ranks = s.rank().to_numpy()
    pos = np.asarray(labels) == 1
    return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


def test_binary_classifiers(spark, medium):
    lr = S.sample_logistic_regression(spark, medium).toPandas()
    assert lr.probability.between(0, 1).all()
    assert ((lr.probability > 0.5) == (lr.prediction == 1.0)).all()
    light = S.sample_logistic_regression(spark, medium, reg_param=0.01).toPandas()
    assert _auc(light.label, light.probability) >= 0.75
    svm = S.sample_linear_svm(spark, medium).toPandas()
    assert (svm.label == svm.prediction).mean() >= 0.8
    est = S.sample_custom_estimator(spark, medium).toPandas()
    assert np.allclose(est.raw_negative, -est.raw_positive)


def test_multiclass_classifiers(spark, medium):
    labels = duck(medium, "SELECT class_label FROM samples WHERE class_label IS NOT NULL").class_label
    majority = labels.value_counts(normalize=True).max()
    for job in (S.sample_multinomial_regression, S.sample_naive_bayes, S.sample_one_vs_rest,
                S.sample_mlp_classifier):
        out = job(spark, medium).toPandas()
        assert set(out.prediction) <= set(float(c) for c in labels.unique())
        assert (out.label == out.prediction).mean() >= majority, job.__name__


def test_tree_models_beat_their_baselines(spark, medium):
    trees = S.sample_tree_models(spark, medium).toPandas().set_index("model")
    target = np.std([r.target for _, _, r in _usable(medium, need=("target",))])
    assert len(trees) == 6
    for model, row in trees.iterrows():
        assert row.value >= 0.7 if model.endswith("classifier") else row.value < target, model


def test_survival_time_falls_with_its_hazard(spark, medium):
    times = S.sample_survival_regression(spark, medium).toPandas().set_index("sample_id")
    assert (times.q30 <= times.q60).all()
    rows = _usable(medium)
    first = pd.Series([f[0] for _, f, _ in rows], index=[i for i, _, _ in rows])
    assert np.corrcoef(first.loc[times.index], np.log(times.prediction))[0, 1] > 0.3


def test_hypothesis_statistics_match_direct_formulas(spark, medium):
    rows = _usable(medium, need=("class_label",))
    x, label = np.array([f for _, f, _ in rows]), np.array([int(r.class_label) for _, _, r in rows])
    got = S.sample_hypothesis_tests(spark, medium).toPandas().set_index("test")
    counts = np.bincount(label)
    assert got.statistic["fit"] == pytest.approx(((counts - counts.mean()) ** 2 / counts.mean()).sum())
    for i in range(12, 16):
        values, at = np.unique(x[:, i], return_inverse=True)
        table = np.zeros((len(values), len(counts)))
        np.add.at(table, (at, label), 1)
        mean = np.outer(table.sum(1), table.sum(0)) / table.sum()
        assert got.statistic[f"independence_x{i}"] == pytest.approx(((table - mean) ** 2 / mean).sum())
        assert got.dof[f"independence_x{i}"] == (len(values) - 1) * (len(counts) - 1)
    ordered = np.sort(x[:, 0])
    normal = np.array([0.5 * (1 + math.erf(v / math.sqrt(2))) for v in ordered])
    steps = np.arange(len(ordered) + 1) / len(ordered)
    assert got.statistic["ks_x0"] == pytest.approx(max((steps[1:] - normal).max(), (normal - steps[:-1]).max()))
    assert got.p_value.between(0, 1).all()


def test_libsvm_text_keeps_every_row(spark, small):
    back = S.sample_libsvm_round_trip(spark, small).collect()
    rows = _usable(small, need=("class_label",))
    order = lambda pairs: np.array(sorted((float(c), *map(float, f)) for c, f in pairs))
    assert np.allclose(order((r["label"], r["features"]) for r in back), order((r.class_label, f) for _, f, r in rows), rtol=1e-5)


def test_stream_models(spark, small):
    rows = _usable(small)
    km = S.sample_stream_kmeans(spark, small).toPandas()
    assert set(km.cluster) <= set(range(5))
    lin = S.sample_stream_linear_regression(spark, small).toPandas()
    assert np.allclose(lin.label - lin.prediction, lin.residual)
    target = duck(small, "SELECT target FROM samples WHERE target IS NOT NULL").target
    assert np.sqrt((lin.residual ** 2).mean()) < np.sqrt(((target - target.mean()) ** 2).mean()) * 1.5
    log = S.sample_stream_logistic_regression(spark, small).toPandas()
    assert log.probability.between(0, 1).all()
    assert (log.label == log.prediction).mean() >= 0.6
    assert len(rows) > 0


def test_stream_kmeans_single_batch_is_one_weighted_step(spark, tmp_path):
    from quarry.streaming import models as SM
    # Two files of the same shape arrive as two micro-batches.
    import pandas as pd
    folder = tmp_path / "pts"
    folder.mkdir()
    pd.DataFrame({"features": [[0.0, 0.0], [0.0, 2.0]]}).to_parquet(folder / "a.parquet")
    pd.DataFrame({"features": [[10.0, 10.0]]}).to_parquet(folder / "b.parquet")
    schema = spark.read.parquet(str(folder)).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder))
    state = str(tmp_path / "state")
    SM.run_stream_kmeans(stream, [[0.0, 0.0], [10.0, 10.0]], state, str(tmp_path / "ck"), decay=0.5)
    got = {r["cluster"]: (r["centre"], r["weight"]) for r in SM.latest_model(spark, state).collect()}
    assert got[0][0] == pytest.approx([0.0, 1.0]) and got[0][1] == pytest.approx(1.0)
    assert got[1][0] == pytest.approx([10.0, 10.0]) and got[1][1] == pytest.approx(1.0)


def test_weighted_split_and_exact_size_sample(spark):
    from pyspark.sql import functions as F
    df = spark.range(3000).withColumnRenamed("id", "sample_id")
    parts = df.select("sample_id", S.weighted_split_index("sample_id", (1, 2, 1), 7).alias("split"))
    counts = {r[0]: r[1] for r in parts.groupBy("split").count().collect()}
    assert sum(counts.values()) == 3000 and set(counts) == {0, 1, 2}
    for k, share in ((0, 0.25), (1, 0.5), (2, 0.25)):
        sd = (3000 * share * (1 - share)) ** 0.5
        assert abs(counts[k] - 3000 * share) <= 4 * sd
    a = S.exact_size_sample(df, "sample_id", 123, 7)
    b = S.exact_size_sample(df, "sample_id", 123, 7)
    assert a.count() == 123
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    assert a.select(F.countDistinct("sample_id")).first()[0] == 123


def test_low_rank_residuals_match_numpy(spark, small, tmp_path):
    usable = _usable(small)
    X = np.array([f for _, f, _ in usable])
    got = S.sample_low_rank_residuals(spark, small, directions=str(tmp_path / "d")).toPandas().set_index("sample_id")
    kept = spark.read.parquet(str(tmp_path / "d")).toPandas().sort_values("direction")
    values, right = kept.singular_value.to_numpy(), np.stack(kept.right_vector)
    assert np.allclose(values, np.linalg.svd(X, compute_uv=False)[:5])
    near = np.stack(got.loc[[r.sample_id for _, _, r in usable]].u) * values @ right
    residual = got.loc[[r.sample_id for _, _, r in usable]].residual
    assert np.allclose(np.linalg.norm(X - near, axis=1), residual, atol=1e-6)


def test_sampled_column_similarities(spark, medium):
    exact = S.sample_sampled_column_similarities(spark, medium, threshold=0).toPandas()
    assert len(exact) == 120 and exact.mean_abs_error.max() < 1e-9
    sampled = S.sample_sampled_column_similarities(spark, medium).toPandas()
    assert 0 < sampled.mean_abs_error.iloc[0] <= 0.1


def test_class_report(spark, medium):
    report = S.sample_class_report(spark, medium).toPandas()
    total, each = report[report.label.isna()].iloc[0], report[report.label.notna()].sort_values("label")
    matrix = np.stack(each.confusion)
    assert (matrix.sum(1) == each.support).all() and (matrix.sum(0) == total.confusion).all()
    assert np.allclose(each.recall, np.diag(matrix) / matrix.sum(1))
    assert np.allclose(each.precision, np.diag(matrix) / np.maximum(matrix.sum(0), 1))
    assert total.recall > each.support.max() / total.support + 0.1


def test_sql_stage(spark, odd):
    rows = S.sample_sql_stage(spark, odd).toPandas()
    assert len(rows) == S.samples(spark, odd).count()
    assert np.allclose(rows.v3, rows.v1 + rows.v2, equal_nan=True) and np.allclose(rows.v4, rows.v1 * rows.v2, equal_nan=True)


def test_stream_logistic_weights_follow_full_gradient_steps(spark):
    from quarry.streaming import models as SM
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 3))
    y = (rng.random(500) < 1 / (1 + np.exp(-(x @ [1.5, -1.0, 0.2])))).astype(float)
    rows = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "features array<double>, y double")
    gradient = SM.logistic_gradient("features", "y", 3)(rows)
    got, exact = np.zeros(3), np.zeros(3)
    for t in range(1, 51):
        got = got - np.array(gradient(got.tolist())) / math.sqrt(t)
        exact = exact - x.T @ (1 / (1 + np.exp(-(x @ exact))) - y) / 500 / math.sqrt(t)
    assert np.allclose(got, exact, atol=0.02)


def test_close_points_are_not_broadcast(spark):
    """The copies that points have in other cells outnumber the points, which are all that Spark goes by."""
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(size=(300, 4)) * 0.3, [[0.6, 0.0, -0.6, 0.3]] * 3, [[1e9, 0.0, 0.0, 0.0]]])
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id bigint, p array<double>")
    got = S.euclidean_pairs(rows, "id", [F.col("p")[i] for i in range(4)], 0.3)
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
    distance = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    near = {(a, b) for a, b in zip(*np.nonzero(distance < 0.3)) if a < b}
    assert near and sorted((r["a"], r["b"]) for r in got.collect()) == sorted(near)
