"""Category slots, formulas and penalised fits against plain computations."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.linear import Moments, penalised_fit
from quarry.plans import features
from tests.conftest import duck


def finite_rows(root, columns="sample_id"):
    rows = duck(root, f"SELECT {columns}, features FROM samples WHERE len(features) = 16")
    return [(*r[:-1], np.array(r[-1], float)) for r in rows.itertuples(index=False) if np.isfinite(np.array(r[-1], float)).all()]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_category_slots_are_recoded(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    rows = finite_rows(root)
    slots = np.stack([f for _, f in rows]).T
    expected = []
    for own in slots:
        values = sorted(set(own.tolist()), key=lambda v: (v != 0, v))
        expected.append([values.index(v) for v in own.tolist()] if len(values) <= 10 else own)
    got = {r[0]: r[1] for r in features.sample_slot_recoding(spark, root, codes=str(tmp_path / "codes")).collect()}
    assert got == {i: list(map(float, f)) for (i, _), f in zip(rows, zip(*expected))}
    codes = spark.read.parquet(str(tmp_path / "codes")).collect()
    assert {(r["slot"], r["value"], r["code"]) for r in codes} == {(i, v, c) for i, own in enumerate(slots) if len(set(own)) <= 10 for c, v in enumerate(sorted(set(own.tolist()), key=lambda v: (v != 0, v)))}


def test_slot_values_dont_depend_on_the_tasks(spark):
    rows = spark.createDataFrame([([float(i % 3), float(i), -1.0],) for i in range(300)], "features array<double>")
    found = [features.aggregate_records(rows.repartition(n), features.slot_values(3, 5)) for n in (1, 7, 150)]
    assert found == [({0.0, 1.0, 2.0}, None, {-1.0})] * 3
    assert features.aggregate_records(rows.limit(0), features.slot_values(3, 5)) == (frozenset(),) * 3


def by_formula(rows, label, terms, numbers):
    rows = {r["feed_row_id"]: r for r in rows}.values()
    def typed(r, c):
        if c not in numbers or r[c] is None:
            return r[c]
        text = r[c].strip(" ")
        return int(text) if text.lstrip("+-").isdigit() else None
    kept = [{c: typed(r, c) for c in [label, *terms]} | {"feed_row_id": r["feed_row_id"]} for r in rows]
    kept = [r for r in kept if all(r[c] is not None for c in [label, *terms])]
    order = {c: [v for v, _ in sorted(collections.Counter(r[c] for r in kept).items(), key=lambda x: (-x[1], x[0].encode()))] for c in {label, *terms} - set(numbers)}
    out = {}
    for r in kept:
        f = []
        for t in terms:
            f += [float(r[t])] if t in numbers else [float(r[t] == v) for v in order[t][:-1]]
        out[r["feed_row_id"]] = (f, float(order[label].index(r[label]) if label in order else r[label]))
    return out, [(t, v) for t in terms for v in (order[t][:-1] if t in order else [None])]


@pytest.mark.parametrize("formula", ["product_life ~ brand_line + size_class + quantity_within_set", " use_yn~gender ", "gender ~ quantity_within_set + use_yn"])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_features_by_formula(spark, request, folder, formula, tmp_path):
    root = request.getfixturevalue(folder)
    label, terms = features.parse_formula(formula)
    rows = [r.asDict() for r in spark.read.parquet(f"{root}/product_feed.parquet").collect()]
    expected, positions = by_formula(rows, label, terms, features.FEED_NUMBERS)
    got = features.product_formula_input(spark, root, formula, str(tmp_path / "positions"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == expected
    assert [tuple(r)[1:] for r in spark.read.parquet(str(tmp_path / "positions")).orderBy("position").collect()] == positions


def test_other_text_is_no_formula():
    for text in "a", "a ~", "a ~ b +", "~ b", "a ~ b - c":
        with pytest.raises(ValueError):
            features.parse_formula(text)


def is_minimum(slope, weights, penalty, kind):
    """The conditions that hold at the minimum only: no slope, or less than an L1 penalty where the weight is 0."""
    if kind == "L2":
        return np.abs(slope + penalty * weights).max() < 1e-6
    at_zero = weights == 0
    return (np.abs(slope[at_zero]) <= penalty + 1e-6).all() and np.abs(slope + penalty * np.sign(weights))[~at_zero].max(initial=0) < 1e-6


@pytest.mark.parametrize("start", [None, [3.0] * 16])
def test_penalty_path_ends_in_the_minimum(spark, medium, start):
    rows = [(t, f) for t, f in finite_rows(medium, "target") if np.isfinite(t)]
    y, x = np.array([t for t, _ in rows]), np.stack([f for _, f in rows])
    fits = {}
    for r in features.sample_penalty_path(spark, medium, start=start).collect():
        fits.setdefault((r["kind"], r["penalty"]), {})[r["term"]] = r["coefficient"]
    assert len(fits) == 10
    for (kind, penalty), own in fits.items():
        weights = np.array([own[f"x{i}"] for i in range(16)])
        error = own["intercept"] + x @ weights - y
        assert abs(error.mean()) < 1e-6
        assert is_minimum(x.T @ error / len(y), weights, penalty, kind)
    assert any(own["x0"] == 0 for own in fits.values()) or any(c == 0 for own in fits.values() for c in own.values())


def test_one_feature_by_hand():
    sums = Moments(np.array([[2.0]]), np.array([3.0]), np.array([1.0]), 10.0)
    assert penalised_fit(sums, 1.0, "l1") == (pytest.approx(9.0), pytest.approx([1.0]))
    assert penalised_fit(sums, 4.0, "l1", [5.0]) == (10.0, [0.0])
    assert penalised_fit(sums, 1.0, "l2")[1] == pytest.approx([1.0])


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_feature_selection_matches_contingency_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = duck(root, "SELECT features, class_label FROM samples WHERE class_label IS NOT NULL AND len(features) = 16")
    x = np.array([np.asarray(f, float) for f in rows.features])
    kept = ~np.isnan(x).any(axis=1)
    x, y = x[kept], rows.class_label.to_numpy()[kept]
    expected = {}
    for i in range(16):
        values, at = np.unique(x[:, i], return_inverse=True)
        if len(values) <= 10:
            table = np.zeros((len(values), 5))
            np.add.at(table, (at, y.astype(int)), 1)
            table = table[:, table.sum(axis=0) > 0]
            mean = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.sum()
            expected[i] = (len(values), ((table - mean) ** 2 / mean).sum())
    got = features.sample_feature_selection(spark, root).toPandas().set_index("slot")
    assert set(got.index) == set(expected)
    for i, (size, statistic) in expected.items():
        assert got.distinct_values[i] == size and got.statistic[i] == pytest.approx(statistic)
    best = sorted(expected, key=lambda i: (-expected[i][1], i))[:2]
    assert set(got.index[got.selected]) == set(best)
