"""Array and vector helpers for numeric feature tables.

Feature vectors travel as ``array<double>`` at the API edge and become ML vectors only
inside ``pyspark.ml`` stages. Per-slot statistics are single aggregations with one column
per slot (or per slot pair), so a table is scanned once and partial aggregates combine
map-side; only the k-by-k summary reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slot(col: str, i: int) -> Column:
    return F.col(col)[i].cast("double")


def usable_features(df: DataFrame, col: str = "features", width: int = 16) -> Column:
    """True when the array has ``width`` slots and none is NaN (null arrays are unusable)."""
    arr = F.col(col)
    return (arr.isNotNull() & (F.size(arr) == width)
            & ~F.exists(arr, lambda x: x.isNull() | F.isnan(x)))


def as_doubles(col: str = "features") -> Column:
    return F.transform(F.col(col), lambda x: x.cast("double"))


def to_vector(col: str = "features") -> Column:
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(as_doubles(col))


def to_array(col: str) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))


def gram_and_covariance(df: DataFrame, col: str, width: int):
    """X^T X and the sample covariance from one aggregation pass (one sum per slot pair and
    per slot); returns two NumPy arrays."""
    import numpy as np

    xs = [slot(col, i) for i in range(width)]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(x).alias(f"s{i}") for i, x in enumerate(xs)]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"p{i}_{j}") for i in range(width) for j in range(i, width)]
    r = df.agg(*aggs).first()
    g = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            g[i, j] = g[j, i] = r[f"p{i}_{j}"]
    n = r["n"]
    s = np.array([r[f"s{i}"] for i in range(width)])
    cov = (g - np.outer(s, s) / n) / (n - 1) if n > 1 else np.full((width, width), np.nan)
    return g, cov


def gram_matrix(df: DataFrame, col: str, width: int, centred: bool = False):
    """The width x width matrix X^T X (or the sample covariance when ``centred``)."""
    g, cov = gram_and_covariance(df, col, width)
    return cov if centred else g


def least_squares_slope(df: DataFrame, features: str, label: str, width: int):
    """The mean gradient of the squared error as a function of the weights. One pass over the rows
    sums their products; every later call works on that small matrix alone."""
    import numpy as np

    rows = df.select(F.concat(features, F.array(F.col(label).cast("double"), F.lit(1.0))).alias("_row"))
    sums = gram_matrix(rows, "_row", width + 2)
    products, targets, n = sums[:width, :width], sums[:width, width], sums[-1, -1]
    return lambda weights: ((products @ np.asarray(weights) - targets) / n).tolist()


def dct_matrix(n: int):
    """Rows of the orthonormal DCT-II: out_k = sum_j x_j * m[k][j]."""
    rows = []
    for k in range(n):
        scale = math.sqrt(1.0 / n) if k == 0 else math.sqrt(2.0 / n)
        rows.append([scale * math.cos(math.pi / n * (j + 0.5) * k) for j in range(n)])
    return rows


def linear_map(col: str, matrix) -> Column:
    """Array of row . x for each matrix row, as built-in expressions (no Python per row)."""
    outs = []
    for row in matrix:
        terms = [slot(col, j) * F.lit(float(w)) for j, w in enumerate(row) if w != 0.0]
        acc = terms[0] if terms else F.lit(0.0)
        for t in terms[1:]:
            acc = acc + t
        outs.append(acc)
    return F.array(*outs)


def graded_monomials(n_vars: int, max_degree: int):
    """Exponent tuples of all monomials of degree 1..max_degree, graded lexicographic."""
    out = []

    def rec(prefix, remaining, var):
        if var == n_vars - 1:
            out.append(tuple(prefix + [remaining]))
            return
        for e in range(remaining, -1, -1):
            rec(prefix + [e], remaining - e, var + 1)

    for d in range(1, max_degree + 1):
        rec([], d, 0)
    return out


def polynomial_expansion(cols: list[Column], max_degree: int) -> Column:
    terms = []
    for exps in graded_monomials(len(cols), max_degree):
        acc = F.lit(1.0)
        for c, e in zip(cols, exps):
            for _ in range(e):
                acc = acc * c
        terms.append(acc)
    return F.array(*terms)


def nearest_to(df: DataFrame, col: str, point, k: int, metric: str = "euclidean") -> DataFrame:
    """The ``k`` rows closest to ``point`` (exact), with a ``distance`` column.

    One pass: each task keeps its own k best rows and only those are merged, so the cost
    grows with the data while the result stays k rows. ``metric`` is 'euclidean' for
    numeric arrays or 'jaccard' for arrays treated as sets."""
    if metric == "euclidean":
        p = F.lit([float(x) for x in point])
        dist = F.sqrt(F.aggregate(F.zip_with(F.col(col), p, lambda a, b: (a - b) * (a - b)),
                                  F.lit(0.0), lambda acc, x: acc + x))
    elif metric == "jaccard":
        p = F.array_distinct(F.lit(list(point)))
        s = F.array_distinct(F.col(col))
        dist = 1.0 - F.size(F.array_intersect(s, p)) / F.size(F.array_union(s, p))
    else:
        raise ValueError("metric must be 'euclidean' or 'jaccard'")
    return df.withColumn("distance", dist).orderBy("distance").limit(k)
