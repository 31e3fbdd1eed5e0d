"""Jobs over the numeric ``samples`` table: clustering, statistics, sampling, feature
transforms and supervised models.

Usable rows have a 16-slot feature array without NaN; other rows are rejected and counted.
Splits and samples use the seeded hash of sample_id, so they do not depend on partitioning.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_fraction, seeded_fraction_sql
from quarry.operators import vectors as V
from quarry.operators.evaluation import class_report
from quarry.operators.monotone import monotone_fit
from quarry.operators.neighbours import nearest_rows
from quarry.session import read_table, scratch_path

log = logging.getLogger(__name__)

SEED = 42
WIDTH = 16
SLOTS = [f"x{i}" for i in range(WIDTH)]


def samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "samples")


def usable(spark: SparkSession, root: str, need: tuple[str, ...] = ()) -> DataFrame:
    """Rows with 16 NaN-free slots (and non-null ``need`` columns), features as doubles."""
    df = samples(spark, root)
    cond = V.usable_features(df)
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).withColumn("features", V.as_doubles("features"))


def rejected_count(spark: SparkSession, root: str) -> int:
    df = samples(spark, root)
    return df.where(~V.usable_features(df)).count()


def with_vector(df: DataFrame, col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, V.to_vector(col))


def split(df: DataFrame, test_share: float = 0.2, seed: int = SEED):
    frac = seeded_fraction("sample_id", seed)
    return df.where(frac >= test_share), df.where(frac < test_share)


# ---------------------------------------------------------------- k-means

def sample_kmeans(spark: SparkSession, root: str, k: int = 5, max_iter: int = 20) -> DataFrame:
    """k-means (k-means|| initialisation, seeded); centres and within-cluster sum of squares
    are logged."""
    from pyspark.ml.clustering import KMeans

    data = with_vector(usable(spark, root)).cache()
    model = KMeans(k=k, maxIter=max_iter, seed=SEED, featuresCol="vec").fit(data)
    log.info("k-means cost %s; centres %s", model.summary.trainingCost,
             [c.tolist() for c in model.clusterCenters()])
    return model.transform(data).select("sample_id", F.col("prediction").cast("int").alias("cluster"))


def _nearest(centres: list[list[float]], col: str = "features") -> Column:
    """Index of the nearest centre (ties to the lowest index).

    The centres travel as one array literal, so every round compiles to the same code
    and only the literal's value changes."""
    cs = F.lit([[float(v) for v in c] for c in centres])
    dist = F.transform(cs, lambda ctr: F.aggregate(
        F.zip_with(F.col(col), ctr, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    return (F.array_position(dist, F.array_min(dist)) - 1).cast("int")


def lloyd(data: DataFrame, centres: list[list[float]], tol: float = 0.001,
          max_rounds: int = 100) -> tuple[list[list[float]], list[int]]:
    """Lloyd iterations from ``centres``: assign to the nearest centre, move each centre to
    its members' mean (an empty cluster keeps its centre), until the summed squared
    movement is at most ``tol``. Each round is one aggregation; only k x width means reach
    the driver."""
    width = len(centres[0])
    sizes = [0] * len(centres)
    for r in range(1, max_rounds + 1):
        assigned = data.select(_nearest(centres).alias("c"), "features")
        agg = (assigned.groupBy("c")
               .agg(F.count(F.lit(1)).alias("n"), *[F.avg(V.slot("features", j)).alias(f"m{j}")
                                                    for j in range(width)]).collect())
        new = [list(c) for c in centres]
        sizes = [0] * len(centres)
        for row in agg:
            new[row["c"]] = [row[f"m{j}"] for j in range(width)]
            sizes[row["c"]] = row["n"]
        moved = sum((a - b) ** 2 for c0, c1 in zip(centres, new) for a, b in zip(c0, c1))
        centres = new
        if moved <= tol:
            log.info("Lloyd iterations settled after %s rounds", r)
            break
    return centres, sizes


def sample_kmeans_from_centers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Lloyd iterations starting from the features of the ``k`` smallest sample ids."""
    data = usable(spark, root).select("sample_id", "features").cache()
    start = [r["features"] for r in data.orderBy("sample_id").limit(k).collect()]
    centres, sizes = lloyd(data, start)
    return spark.createDataFrame([(i, [float(v) for v in c], int(s)) for i, (c, s) in
                                  enumerate(zip(centres, sizes))],
                                 "cluster int, centre array<double>, size bigint")


def sample_bisecting_kmeans(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    from pyspark.ml.clustering import BisectingKMeans

    data = with_vector(usable(spark, root)).cache()
    model = BisectingKMeans(k=k, seed=SEED, featuresCol="vec").fit(data)
    log.info("bisecting k-means cost %s", model.summary.trainingCost)
    return model.transform(data).select("sample_id", F.col("prediction").cast("int").alias("cluster"))


def sample_gaussian_mixture(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Two-component Gaussian mixture over slots 0 and 1 with soft assignments."""
    from pyspark.ml.clustering import GaussianMixture
    from pyspark.ml.functions import array_to_vector

    data = usable(spark, root).withColumn(
        "vec", array_to_vector(F.array(V.slot("features", 0), V.slot("features", 1)))).cache()
    model = GaussianMixture(k=k, tol=0.01, maxIter=100, seed=SEED, featuresCol="vec").fit(data)
    log.info("mixture weights %s", model.weights)
    out = model.transform(data).withColumn("p", V.to_array("probability"))
    return out.select("sample_id", F.col("prediction").cast("int").alias("cluster"),
                      F.col("p")[0].alias("p0"), F.col("p")[1].alias("p1"))


# ---------------------------------------------------------------- Euclidean neighbours

def euclidean_pairs(points: DataFrame, id_col: str, dims: list[Column], threshold: float) -> DataFrame:
    """All pairs a < b closer than ``threshold`` (exact), by a grid join. Returns (a, b, distance).

    Space is cut into cells twice as wide as the threshold, and a point is copied only to the cells
    that it is closer to than the threshold. As pairs have no order, copies go to later cells only."""
    names = [f"x{i}" for i in range(len(dims))]
    base = points.select(F.col(id_col).alias("id"), *[c.cast("double").alias(x) for c, x in zip(dims, names)])
    cell = lambda value: F.floor(value / (2 * threshold))
    cells = [f"cell{i}" for i in range(len(dims))]
    home = base.select("*", *[cell(F.col(x)).alias(c) for x, c in zip(names, cells)])
    copies = base.select(F.col("id").alias("id_b"), *[F.col(x).alias(f"{x}_b") for x in names])
    for x, c in zip(names, cells):
        copies = copies.select("*", F.explode(F.sequence(cell(F.col(f"{x}_b") - threshold), cell(F.col(f"{x}_b") + threshold))).alias(c))
    own = F.struct(*[cell(F.col(f"{x}_b")) for x in names])
    copies = copies.withColumn("own", F.struct(*cells) == own).where(F.col("own") | (F.struct(*cells) > own))
    squares = [(F.col(x) - F.col(f"{x}_b")) * (F.col(x) - F.col(f"{x}_b")) for x in names]
    # Spark takes the copies for as small as the points, so it is told not to broadcast them.
    return (copies.hint("merge").join(home, cells).where(~F.col("own") | (F.col("id") < F.col("id_b")))
            .select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b"), F.sqrt(sum(squares, F.lit(0.0))).alias("distance"))
            .where(F.col("distance") < threshold))


def sample_nearest_neighbours(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    data = usable(spark, root)
    pairs = euclidean_pairs(data, "sample_id", [V.slot("features", i) for i in range(4)], threshold)
    return pairs.select(F.col("a").alias("sample_a"), F.col("b").alias("sample_b"), "distance")


def finite_samples(spark: SparkSession, root: str) -> DataFrame:
    """Usable rows whose slots are all finite."""
    return usable(spark, root).where(~F.exists("features", lambda x: F.abs(x) == float("inf")))


def sample_nearest_members(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The k samples nearest to each sample over slots 0 to 3, however far away they are."""
    near = nearest_rows(finite_samples(spark, root), "sample_id", [V.slot("features", i) for i in range(4)], k)
    return near.select(F.col("id").alias("sample_id"), F.col("neighbour").alias("neighbour_id"), "distance", "position")


# ---------------------------------------------------------------- column similarities

def _pairs_sql(width: int, expr) -> str:
    parts = [f"SELECT {i} AS i, {j} AS j, {expr(i, j)} AS cosine FROM s"
             for i in range(width) for j in range(i + 1, width)]
    return "\nUNION ALL\n".join(parts)


def _column_similarities_sql(width: int = WIDTH) -> str:
    sums = ", ".join([f"sum(f[{i + 1}] * f[{j + 1}]) AS p{i}_{j}"
                      for i in range(width) for j in range(i, width)])
    body = _pairs_sql(width, lambda i, j: (
        f"CASE WHEN p{i}_{i} = 0 OR p{j}_{j} = 0 THEN NULL ELSE p{i}_{j} / sqrt(p{i}_{i} * p{j}_{j}) END"))
    return f"""
WITH u AS (SELECT list_transform(features, lambda x: x::DOUBLE) AS f FROM samples
           WHERE len(features) = 16 AND NOT list_bool_or(list_transform(features, lambda x: isnan(x) OR x IS NULL))),
s AS (SELECT {sums} FROM u)
{body}
"""


SAMPLE_COLUMN_SIMILARITIES_SQL = _column_similarities_sql()


def column_cosines(df: DataFrame, col: str, width: int) -> DataFrame:
    """Cosine similarity of every pair of slots (null for an all-zero slot) from the
    width x width Gram matrix, which one aggregation pass produces."""
    g = V.gram_matrix(df, col, width)
    rows = []
    for i in range(width):
        for j in range(i + 1, width):
            ok = g[i, i] > 0 and g[j, j] > 0
            rows.append((i, j, float(g[i, j] / math.sqrt(g[i, i] * g[j, j])) if ok else None))
    return df.sparkSession.createDataFrame(rows, "i int, j int, cosine double")


def sample_column_similarities(spark: SparkSession, root: str) -> DataFrame:
    return column_cosines(usable(spark, root), "features", WIDTH)


# ---------------------------------------------------------------- PCA and SVD

def sample_pca_svd(spark: SparkSession, root: str, k: int = 3, projected: str | None = None) -> DataFrame:
    """Explained-variance shares of the top ``k`` principal components (covariance of the
    centred data) and the top singular values of the uncentred matrix; projected rows (not
    centred) are written out. Both spectra come from one-pass 16x16 aggregates."""
    from pyspark.ml.feature import PCA

    data = usable(spark, root).cache()
    gram, cov = V.gram_and_covariance(data, "features", WIDTH)
    ev = np.sort(np.linalg.eigvalsh(cov))[::-1]
    sv = np.sqrt(np.clip(np.sort(np.linalg.eigvalsh(gram))[::-1], 0, None))
    share = ev / ev.sum()
    vec = with_vector(data)
    model = PCA(k=k, inputCol="vec", outputCol="pc").fit(vec)
    (model.transform(vec).select("sample_id", V.to_array("pc").alias("pc"))
     .write.mode("errorifexists").parquet(projected or scratch_path(spark, "pca_rows")))
    return spark.createDataFrame([(i, float(share[i]), float(sv[i])) for i in range(k)],
                                 "component int, explained_variance double, singular_value double")


# ---------------------------------------------------------------- per-slot summary

SAMPLE_FEATURE_SUMMARY_SQL = """
WITH u AS (SELECT features FROM samples
           WHERE len(features) = 16 AND NOT list_bool_or(list_transform(features, lambda x: isnan(x) OR x IS NULL))),
x AS (SELECT CAST(i - 1 AS INTEGER) AS slot, features[i]::DOUBLE AS v FROM u, range(1, 17) r(i)),
y AS (SELECT * FROM x UNION ALL SELECT -1, target FROM samples WHERE target IS NOT NULL
      UNION ALL SELECT -2, duration FROM samples WHERE duration IS NOT NULL)
SELECT slot, count(*) AS n, avg(v) AS mean, var_samp(v) AS variance,
       count(*) FILTER (WHERE v <> 0) AS nonzeros, min(v) AS min, max(v) AS max
FROM y GROUP BY slot
"""


def sample_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample variance, non-zeros, min and max per slot, and of target (-1) and
    duration (-2). Slots are unpivoted and grouped; the 18 groups aggregate map-side."""
    all_rows = samples(spark, root)
    feats = usable(spark, root).select(F.posexplode("features").alias("slot", "v"))
    extra = (all_rows.where(F.col("target").isNotNull()).select(F.lit(-1).alias("slot"), F.col("target").alias("v"))
             .unionAll(all_rows.where(F.col("duration").isNotNull())
                       .select(F.lit(-2).alias("slot"), F.col("duration").alias("v"))))
    long = feats.select(F.col("slot").cast("int"), "v").unionAll(extra)
    return long.groupBy("slot").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
                                    F.var_samp("v").alias("variance"),
                                    F.count_if(F.col("v") != 0).alias("nonzeros"),
                                    F.min("v").alias("min"), F.max("v").alias("max"))


# ---------------------------------------------------------------- correlations

def _correlations_sql() -> str:
    names = SLOTS + ["target"]
    cols = ", ".join([f"f[{i + 1}]::DOUBLE AS x{i}" for i in range(WIDTH)] + ["target"])
    parts = [f"SELECT '{a}' AS a, '{b}' AS b, corr({a}, {b}) AS r FROM u"
             for i, a in enumerate(names) for b in names[i + 1:]]
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH u AS (SELECT {cols} FROM (SELECT features AS f, target FROM samples
           WHERE target IS NOT NULL AND len(features) = 16
             AND NOT list_bool_or(list_transform(features, lambda x: isnan(x) OR x IS NULL))))
{union}
"""


SAMPLE_CORRELATIONS_SQL = _correlations_sql()


def sample_correlations(spark: SparkSession, root: str, method: str = "pearson") -> DataFrame:
    """Correlation (Pearson by default, or Spearman) of every pair among x0..x15 and target
    (null when a series is constant), from Spark's correlation matrix over one vector
    column."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation

    data = usable(spark, root, need=("target",))
    vec = data.select(array_to_vector(F.concat("features", F.array(F.col("target")))).alias("v"))
    m = Correlation.corr(vec, "v", method).first()[0].toArray()
    names = SLOTS + ["target"]
    rows = []
    for i, a in enumerate(names):
        for j in range(i + 1, len(names)):
            r = float(m[i, j])
            rows.append((a, names[j], None if math.isnan(r) else r))
    return spark.createDataFrame(rows, "a string, b string, r double")


# ---------------------------------------------------------------- hypothesis tests

def sample_hypothesis_tests(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square goodness of fit of class frequencies against uniform, chi-square
    independence of slots 12-15 against the class, and Kolmogorov-Smirnov of slot 0
    against the standard normal."""
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.stat import ChiSquareTest, KolmogorovSmirnovTest
    from pyspark.mllib.linalg import Vectors as OldVectors
    from pyspark.mllib.stat import Statistics

    data = usable(spark, root, need=("class_label",)).cache()
    counts = [r["n"] for r in data.groupBy("class_label").agg(F.count(F.lit(1)).alias("n"))
              .orderBy("class_label").collect()]
    fit = Statistics.chiSqTest(OldVectors.dense([float(c) for c in counts]))
    rows = [("fit", float(fit.statistic), int(fit.degreesOfFreedom), float(fit.pValue))]
    from pyspark.ml.functions import array_to_vector
    counts_vec = data.select(F.col("class_label").cast("double").alias("label"),
                             array_to_vector(F.array(*[V.slot("features", i) for i in (12, 13, 14, 15)]))
                             .alias("cnt"))
    ind = ChiSquareTest.test(counts_vec, "cnt", "label").first()
    for pos, s in enumerate((12, 13, 14, 15)):
        rows.append((f"independence_x{s}", float(ind.statistics[pos]), int(ind.degreesOfFreedom[pos]),
                     float(ind.pValues[pos])))
    ks = KolmogorovSmirnovTest.test(data.select(V.slot("features", 0).alias("x0")), "x0", "norm", 0.0, 1.0).first()
    rows.append(("ks_x0", float(ks.statistic), None, float(ks.pValue)))
    _ = Vectors
    return spark.createDataFrame(rows, "test string, statistic double, dof int, p_value double")


# ---------------------------------------------------------------- sampling and splits

ROW_SAMPLE_FRACTION = 0.1


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    return df.where(seeded_fraction(key, seed) < fraction)


def sample_row_sampling(spark: SparkSession, root: str, fraction: float = ROW_SAMPLE_FRACTION,
                        seed: int = SEED) -> DataFrame:
    """Hash-mode sample: rows whose seeded hash fraction of sample_id is below ``fraction``.
    The random modes (Bernoulli with and without replacement, exact size) are logged by size."""
    df = samples(spark, root)
    n_bern = df.sample(withReplacement=False, fraction=fraction, seed=seed).count()
    n_pois = df.sample(withReplacement=True, fraction=fraction, seed=seed).count()
    log.info("random samples: %s without replacement, %s with replacement", n_bern, n_pois)
    return hash_sample(df, "sample_id", fraction, seed).select("sample_id")


SAMPLE_ROW_SAMPLING_SQL = (f"SELECT sample_id FROM samples WHERE "
                           f"{seeded_fraction_sql('sample_id', SEED)} < {ROW_SAMPLE_FRACTION}")


def exact_size_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows: the ``n`` smallest seeded hashes (a bounded global top-n)."""
    return df.withColumn("_h", seeded_fraction(key, seed)).orderBy("_h", key).limit(n).drop("_h")


def weighted_split_index(key: str, weights, seed: int) -> Column:
    total = float(sum(weights))
    frac = seeded_fraction(key, seed)
    bounds = np.cumsum([w / total for w in weights])
    idx = F.lit(len(weights) - 1)
    for i in range(len(weights) - 2, -1, -1):
        idx = F.when(frac < F.lit(float(bounds[i])), F.lit(i)).otherwise(idx)
    return idx


SAMPLE_TRAIN_TEST_SPLIT_SQL = (f"SELECT sample_id, CASE WHEN {seeded_fraction_sql('sample_id', SEED)} "
                               f"< 0.8 THEN 0 ELSE 1 END AS split FROM samples")


def sample_train_test_split(spark: SparkSession, root: str, weights=(0.8, 0.2), seed: int = SEED) -> DataFrame:
    """Each row to exactly one split by its seeded hash against cumulative weights."""
    return samples(spark, root).select("sample_id", weighted_split_index("sample_id", weights, seed)
                                       .cast("int").alias("split"))


# ---------------------------------------------------------------- discretisation

BUCKET_SPLITS = (-float("inf"), -0.5, 0.0, 0.5, float("inf"))


def sample_discretize(spark: SparkSession, root: str) -> DataFrame:
    """Binarize (> 0.5), bucketize by fixed splits and quantile-discretize slot 0 into 3."""
    from pyspark.ml.feature import Binarizer, Bucketizer, QuantileDiscretizer

    df = samples(spark, root)
    x0 = F.get(F.col("features"), 0).cast("double")
    data = df.where(x0.isNotNull() & ~F.isnan(x0)).select("sample_id", x0.alias("x0"))
    data = Binarizer(threshold=0.5, inputCol="x0", outputCol="binary").transform(data)
    data = Bucketizer(splits=list(BUCKET_SPLITS), inputCol="x0", outputCol="bucket").transform(data)
    qd = QuantileDiscretizer(numBuckets=3, inputCol="x0", outputCol="q", relativeError=0.001)
    data = qd.fit(data).transform(data)
    return data.select("sample_id", "binary", F.col("bucket").cast("int"), F.col("q").cast("int")
                       .alias("quantile_bucket"))


# ---------------------------------------------------------------- scaling

def sample_vector_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Standard (divide by sample sd, not centred), min-max (0.5 for a constant slot),
    max-abs scaling and unit L2 normalisation of each row."""
    from pyspark.ml.feature import MaxAbsScaler, MinMaxScaler, Normalizer, StandardScaler

    data = with_vector(usable(spark, root)).cache()
    data = StandardScaler(withMean=False, withStd=True, inputCol="vec", outputCol="s").fit(data).transform(data)
    data = MinMaxScaler(inputCol="vec", outputCol="m").fit(data).transform(data)
    data = MaxAbsScaler(inputCol="vec", outputCol="a").fit(data).transform(data)
    data = Normalizer(p=2.0, inputCol="vec", outputCol="l").transform(data)
    return data.select("sample_id", V.to_array("s").alias("standard"), V.to_array("m").alias("minmax"),
                       V.to_array("a").alias("maxabs"), V.to_array("l").alias("l2"))


# ---------------------------------------------------------------- expansion

def sample_vector_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Polynomial expansion of slots 0-2 (degrees 1-3, graded lexicographic), orthonormal
    DCT-II of all slots, element-wise weights 1..16, slots 3, 7, 11 and the interaction of
    slot 0 with slots 12-14 -- all as built-in expressions."""
    data = usable(spark, root)
    s = [V.slot("features", i) for i in range(WIDTH)]
    return data.select(
        "sample_id",
        V.polynomial_expansion(s[:3], 3).alias("poly"),
        V.linear_map("features", V.dct_matrix(WIDTH)).alias("dct"),
        F.array(*[s[i] * float(i + 1) for i in range(WIDTH)]).alias("weighted"),
        F.array(s[3], s[7], s[11]).alias("sliced"),
        F.array(*[s[0] * s[j] for j in (12, 13, 14)]).alias("interaction"))


# ---------------------------------------------------------------- classifiers

def binary_rows(spark: SparkSession, root: str) -> DataFrame:
    """Usable rows with a class; label 1 when class_label >= 2."""
    df = usable(spark, root, need=("class_label",))
    return with_vector(df).withColumn("label", (F.col("class_label") >= 2).cast("double"))


def class_rows(spark: SparkSession, root: str) -> DataFrame:
    df = usable(spark, root, need=("class_label",))
    return with_vector(df).withColumn("label", F.col("class_label").cast("double"))


def _fit_score(estimator, rows: DataFrame) -> tuple:
    train, test = split(rows)
    model = estimator.fit(train.cache())
    return model, model.transform(test)


def sample_logistic_regression(spark: SparkSession, root: str, reg_param: float = 0.3,
                               elastic_net: float = 0.8, max_iter: int = 10) -> DataFrame:
    """Elastic-net logistic regression on the binary label; rejected rows, coefficients and
    the objective history are logged."""
    from pyspark.ml.classification import LogisticRegression

    log.info("logistic regression: %s rows rejected", rejected_count(spark, root))
    lr = LogisticRegression(regParam=reg_param, elasticNetParam=elastic_net, maxIter=max_iter,
                            featuresCol="vec")
    model, pred = _fit_score(lr, binary_rows(spark, root))
    log.info("coefficients %s intercept %s history %s", model.coefficients, model.intercept,
             model.summary.objectiveHistory)
    return pred.select("sample_id", "label", V.to_array("probability")[1].alias("probability"), "prediction")


def _class_predictions(estimator, rows: DataFrame) -> DataFrame:
    _, pred = _fit_score(estimator, rows)
    return pred.select("sample_id", "label", F.col("prediction").cast("double"))


def sample_multinomial_regression(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.ml.classification import LogisticRegression

    lr = LogisticRegression(family="multinomial", regParam=0.01, maxIter=100, featuresCol="vec")
    return _class_predictions(lr, class_rows(spark, root))


def sample_linear_svm(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.ml.classification import LinearSVC

    svm = LinearSVC(regParam=0.01, maxIter=100, featuresCol="vec")
    _, pred = _fit_score(svm, binary_rows(spark, root))
    return pred.select("sample_id", "label", V.to_array("rawPrediction")[1].alias("margin"), "prediction")


def sample_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.functions import array_to_vector

    rows = usable(spark, root, need=("class_label",)).select(
        "sample_id", F.col("class_label").cast("double").alias("label"),
        array_to_vector(F.array(*[V.slot("features", i) for i in (12, 13, 14, 15)])).alias("vec"))
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial", featuresCol="vec")
    return _class_predictions(nb, rows)


def sample_mlp_classifier(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.ml.classification import MultilayerPerceptronClassifier

    mlp = MultilayerPerceptronClassifier(layers=[WIDTH, 8, 5], blockSize=128, maxIter=100, seed=SEED,
                                         featuresCol="vec")
    return _class_predictions(mlp, class_rows(spark, root))


def sample_one_vs_rest(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.ml.classification import LogisticRegression, OneVsRest

    ovr = OneVsRest(classifier=LogisticRegression(maxIter=100, tol=1e-6), featuresCol="vec")
    return _class_predictions(ovr, class_rows(spark, root))


def sample_tree_models(spark: SparkSession, root: str, predictions: str | None = None) -> DataFrame:
    """Tree, forest and boosted-tree classifiers (class >= 2) and regressors (target),
    compared on one split; test predictions per model are written out."""
    from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                           RandomForestClassifier)
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
    from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor

    base = with_vector(usable(spark, root)).cache()
    cls = base.where(F.col("class_label").isNotNull()).withColumn("label", (F.col("class_label") >= 2).cast("double"))
    reg = base.where(F.col("target").isNotNull()).withColumn("label", F.col("target"))
    common = dict(featuresCol="vec", maxDepth=5, maxBins=32, seed=SEED)
    models = [
        ("tree_classifier", DecisionTreeClassifier(impurity="gini", **common), cls),
        ("forest_classifier", RandomForestClassifier(numTrees=10, **common), cls),
        ("gbt_classifier", GBTClassifier(maxIter=10, **common), cls),
        ("tree_regressor", DecisionTreeRegressor(impurity="variance", **common), reg),
        ("forest_regressor", RandomForestRegressor(numTrees=10, **common), reg),
        ("gbt_regressor", GBTRegressor(maxIter=10, **common), reg),
    ]
    out_dir = predictions or scratch_path(spark, "tree_predictions")
    rows = []
    for name, est, data in models:
        _, pred = _fit_score(est, data)
        pred.select("sample_id", "label", "prediction").write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        if name.endswith("classifier"):
            value = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(pred)
            rows.append((name, "accuracy", float(value)))
        else:
            value = RegressionEvaluator(metricName="rmse").evaluate(pred)
            rows.append((name, "rmse", float(value)))
    return spark.createDataFrame(rows, "model string, metric string, value double")


# ---------------------------------------------------------------- regressions

def target_rows(spark: SparkSession, root: str) -> DataFrame:
    return with_vector(usable(spark, root, need=("target",))).withColumn("label", F.col("target"))


def sample_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary least squares with intercept on all usable rows (normal equations, exact);
    RMSE, R squared and residuals are logged."""
    from pyspark.ml.regression import LinearRegression

    model = LinearRegression(regParam=0.0, solver="normal", featuresCol="vec").fit(target_rows(spark, root))
    s = model.summary
    log.info("linear regression RMSE %s R2 %s; residuals %s rows", s.rootMeanSquaredError, s.r2,
             s.residuals.count())
    rows = [("intercept", float(model.intercept))] + [(SLOTS[i], float(c)) for i, c in enumerate(model.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def sample_glm(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian (identity) GLM of target and binomial (logit) GLM of class_label >= 2 with
    standard errors, t and p values; dispersion, deviances and AIC are logged."""
    from pyspark.ml.regression import GeneralizedLinearRegression

    rows = []
    data = target_rows(spark, root).cache()
    specs = [("gaussian", "identity", data),
             ("binomial", "logit", data.where(F.col("class_label").isNotNull())
              .withColumn("label", (F.col("class_label") >= 2).cast("double")))]
    for family, link, df in specs:
        model = GeneralizedLinearRegression(family=family, link=link, regParam=0.0, maxIter=100,
                                            featuresCol="vec").fit(df)
        s = model.summary
        log.info("%s GLM: dispersion %s, null deviance %s, residual deviance %s, AIC %s", family,
                 s.dispersion, s.nullDeviance, s.deviance, s.aic)
        se, tv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
        coefs = list(model.coefficients)
        for i, c in enumerate(coefs):
            rows.append((family, SLOTS[i], float(c), float(se[i]), float(tv[i]), float(pv[i])))
        rows.append((family, "intercept", float(model.intercept), float(se[-1]), float(tv[-1]), float(pv[-1])))
    return spark.createDataFrame(rows, "family string, term string, coefficient double, std_error double, "
                                       "t_value double, p_value double")


def gradient_descent(gradient: callable, iterations: int, step, width: int = WIDTH):
    """Full-batch gradient descent from zero weights."""
    w = [0.0] * width
    for t in range(1, iterations + 1):
        g = gradient(w)
        lr = step(t)
        w = [wi - lr * gi for wi, gi in zip(w, g)]
    return w


def _dot(w) -> Column:
    """features . w with the weights as one array literal (stable generated code)."""
    return F.aggregate(F.zip_with(F.col("features"), F.lit([float(x) for x in w]), lambda a, b: a * b),
                       F.lit(0.0), lambda acc, x: acc + x)


def logistic_gradient(data: DataFrame, w) -> list[float]:
    y = F.col("y")
    coef = y * (F.lit(1.0) / (F.lit(1.0) + F.exp(-(y * _dot(w)))) - F.lit(1.0))
    r = data.agg(*[F.sum(V.slot("features", i) * coef).alias(f"g{i}") for i in range(WIDTH)]).first()
    return [r[f"g{i}"] for i in range(WIDTH)]


def sample_gradient_descent_fits(spark: SparkSession, root: str) -> DataFrame:
    """Logistic (5 steps of 1.0 on summed gradients, y in {-1, +1}) and least-squares
    (100 steps of 1/sqrt(t) on mean gradients) fits without intercept. The least-squares steps need
    one pass over the rows in all, the logistic ones one each."""
    data = usable(spark, root, need=("target",)).cache()
    logit = data.where(F.col("class_label").isNotNull()).withColumn(
        "y", F.when(F.col("class_label") >= 2, 1.0).otherwise(-1.0)).cache()
    w_log = gradient_descent(lambda w: logistic_gradient(logit, w), 5, lambda t: 1.0)
    w_lin = gradient_descent(V.least_squares_slope(data, "features", "target", WIDTH), 100, lambda t: 1.0 / math.sqrt(t))
    rows = [("logistic", i, float(v)) for i, v in enumerate(w_log)] + \
           [("linear", i, float(v)) for i, v in enumerate(w_lin)]
    return spark.createDataFrame(rows, "model string, slot int, weight double")


def sample_isotonic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Non-decreasing least-squares fit of target on slot 0 (pool adjacent violators)."""
    x0 = F.get(F.col("features"), 0).cast("double")
    usable_rows = F.col("target").isNotNull() & x0.isNotNull() & ~F.isnan(x0)
    return monotone_fit(samples(spark, root).where(usable_rows).select(x0.alias("x"), "target"), "x", "target")


def sample_survival_regression(spark: SparkSession, root: str) -> DataFrame:
    """Weibull accelerated-failure-time model of duration with censoring; 0.3 and 0.6
    quantiles of the predicted time."""
    from pyspark.ml.regression import AFTSurvivalRegression

    data = with_vector(usable(spark, root)).select(
        "sample_id", "vec", F.col("duration").alias("label"), F.col("observed").cast("double").alias("censor"))
    aft = AFTSurvivalRegression(featuresCol="vec", censorCol="censor", quantileProbabilities=[0.3, 0.6],
                                quantilesCol="q")
    model = aft.fit(data)
    log.info("survival coefficients %s scale %s", model.coefficients, model.scale)
    out = model.transform(data).withColumn("q", V.to_array("q"))
    return out.select("sample_id", "prediction", F.col("q")[0].alias("q30"), F.col("q")[1].alias("q60"))


# ---------------------------------------------------------------- category encoding

PRODUCT_CATEGORY_ENCODING_SQL = """
WITH c AS (SELECT brand_line AS value, count(*) AS cnt FROM product_feed
           WHERE brand_line IS NOT NULL GROUP BY 1),
r AS (SELECT value, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, value) - 1 AS INTEGER) AS idx,
             count(*) OVER () AS n FROM c)
SELECT value, cnt, idx,
       list_transform(range(n - 1), lambda i: CASE WHEN i = idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM r
"""


def product_category_encoding(spark: SparkSession, root: str, column: str = "brand_line") -> DataFrame:
    """Frequency index of a category column (ties by value), mapped back to the value and
    one-hot encoded with the last category dropped."""
    from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer

    feed = read_table(spark, root, "product_feed").where(F.col(column).isNotNull())
    counts = feed.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    indexer = StringIndexer(inputCol="value", outputCol="idx_d", stringOrderType="frequencyDesc").fit(feed.select(
        F.col(column).alias("value")))
    indexed = indexer.transform(counts)
    back = IndexToString(inputCol="idx_d", outputCol="value_back", labels=indexer.labels).transform(indexed)
    enc = OneHotEncoder(inputCol="idx_d", outputCol="oh", dropLast=True).fit(back).transform(back)
    return enc.select("value", "cnt", F.col("idx_d").cast("int").alias("idx"), V.to_array("oh").alias("one_hot"))


# ---------------------------------------------------------------- user-defined stages

def sample_custom_transformer(spark: SparkSession, root: str, shift: float = 0.5,
                              folder: str | None = None) -> DataFrame:
    """Apply the shift stage to duration, save it, reload it and check identical output."""
    from quarry.operators.stages import ShiftTransformer

    stage = ShiftTransformer(inputCol="duration", outputCol="shifted", shift=shift)
    path = folder or scratch_path(spark, "shift_stage")
    stage.write().save(path)
    loaded = ShiftTransformer.load(path)
    data = samples(spark, root).select("sample_id", "duration")
    out = stage.transform(data).select("sample_id", "shifted")
    again = loaded.transform(data).select("sample_id", "shifted")
    if out.exceptAll(again).limit(1).count():
        raise RuntimeError("reloaded stage differs")
    return out


SAMPLE_CUSTOM_TRANSFORMER_SQL = "SELECT sample_id, duration + 0.5 AS shifted FROM samples"


def sample_custom_estimator(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Fit the margin classifier on the binary label, save and reload the model, and return
    raw predictions of the reloaded model for every usable row."""
    from quarry.operators.stages import MarginClassifierModel, MarginClassifier

    rows = usable(spark, root, need=("class_label",)).withColumn(
        "label", (F.col("class_label") >= 2).cast("double")).cache()
    model = MarginClassifier(featuresCol="features", labelCol="label", max_iter=100).fit(rows)
    path = folder or scratch_path(spark, "margin_classifier")
    model.write().save(path)
    loaded = MarginClassifierModel.load(path)
    return loaded.transform(rows).select("sample_id", "raw_negative", "raw_positive", "prediction")


# ---------------------------------------------------------------- LIBSVM round trip

def sample_libsvm_round_trip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Export usable labelled rows as sparse 'label i:v' lines and as dense 'label,x ...'
    lines, then load the sparse file back as labels and 16-slot vectors."""
    from quarry.sources import files

    data = usable(spark, root, need=("class_label",))
    base = folder or scratch_path(spark, "libsvm")
    files.libsvm_lines(data, "class_label", "features").write.mode("errorifexists").text(f"{base}/sparse")
    files.dense_lines(data, "class_label", "features").write.mode("errorifexists").text(f"{base}/dense")
    dense = files.parse_dense_lines(spark.read.text(f"{base}/dense"))
    log.info("dense lines read back: %s", dense.count())
    back = files.read_libsvm(spark, f"{base}/sparse", WIDTH)
    return back.select("label", V.to_array("features").alias("features"))


# ---------------------------------------------------------------- models updated by a stream

def _usable_stream(spark: SparkSession, root: str, need: tuple[str, ...] = ()) -> DataFrame:
    from quarry.streaming.runner import table_stream

    s = table_stream(spark, root, "samples")
    cond = V.usable_features(s)
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return s.where(cond).withColumn("features", V.as_doubles("features"))


def sample_stream_kmeans(spark: SparkSession, root: str, k: int = 5, decay: float = 1.0,
                         state: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Streaming k-means over the training share of the samples stream (centres start at the
    k training rows with the smallest seeded hash, with weight 0); returns the held-out rows
    assigned to the final centres."""
    from quarry.streaming import models as SM

    train_stream = _usable_stream(spark, root).where(seeded_fraction("sample_id", SEED) >= 0.2)
    start = (usable(spark, root).where(seeded_fraction("sample_id", SEED) >= 0.2)
             .orderBy(seeded_fraction("sample_id", SEED + 1), "sample_id").limit(k)
             .select("features").collect())
    state = state or scratch_path(spark, "stream_kmeans_state")
    SM.run_stream_kmeans(train_stream, [r[0] for r in start], state,
                         checkpoint or scratch_path(spark, "stream_kmeans_ckpt"), decay)
    centres = [r["centre"] for r in SM.latest_model(spark, state).orderBy("cluster").collect()]
    _, test = split(usable(spark, root))
    return test.select("sample_id", SM.nearest_index("features", centres).alias("cluster"))


def _stream_weights(spark: SparkSession, root: str, label: Column, gradient, step: float,
                    iterations: int, name: str) -> list[float]:
    from quarry.streaming import models as SM

    need = ("target",) if name == "linear" else ("class_label",)
    train_stream = (_usable_stream(spark, root, need).where(seeded_fraction("sample_id", SEED) >= 0.2)
                    .withColumn("y", label))
    state = scratch_path(spark, f"stream_{name}_state")
    SM.run_stream_sgd(train_stream, gradient("features", "y", WIDTH), WIDTH, state,
                      scratch_path(spark, f"stream_{name}_ckpt"), step, iterations)
    return [r["weight"] for r in SM.latest_model(spark, state).orderBy("slot").collect()]


def sample_stream_linear_regression(spark: SparkSession, root: str, step: float = 0.1,
                                    iterations: int = 50) -> DataFrame:
    """Least-squares weights (no intercept) updated by gradient steps on each micro-batch of
    the samples stream; held-out rows get predictions and residuals."""
    from quarry.streaming import models as SM

    w = _stream_weights(spark, root, F.col("target"), SM.least_squares_gradient, step, iterations, "linear")
    _, test = split(usable(spark, root, need=("target",)))
    pred = SM._dot("features", w)
    return test.select("sample_id", F.col("target").alias("label"), pred.alias("prediction"),
                       (F.col("target") - pred).alias("residual"))


def sample_stream_logistic_regression(spark: SparkSession, root: str, step: float = 1.0,
                                      iterations: int = 50) -> DataFrame:
    """Logistic weights (label class_label >= 2) updated per micro-batch; held-out rows get a
    probability and a prediction."""
    from quarry.streaming import models as SM

    label = (F.col("class_label") >= 2).cast("double")
    w = _stream_weights(spark, root, label, SM.logistic_gradient, step, iterations, "logistic")
    _, test = split(usable(spark, root, need=("class_label",)))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-SM._dot("features", w)))
    return test.select("sample_id", label.alias("label"), p.alias("probability"),
                       (p > 0.5).cast("double").alias("prediction"))


# ---------------------------------------------------------------- low-rank residuals

def sample_low_rank_residuals(spark: SparkSession, root: str, rank: int = 5,
                              directions: str | None = None) -> DataFrame:
    """Each sample in the ``rank`` strongest singular directions, and its distance from what they
    can express: a large residual marks an unusual sample. The singular values and right singular
    vectors are written to ``directions``."""
    data = usable(spark, root)
    squares, vectors = np.linalg.eigh(np.nan_to_num(V.gram_matrix(data, "features", WIDTH).astype(float)))
    values, right = np.sqrt(np.clip(squares[::-1], 0, None)), vectors[:, ::-1].T
    (spark.createDataFrame([(i, float(values[i]), right[i].tolist()) for i in range(rank)],
                           "direction int, singular_value double, right_vector array<double>")
     .write.parquet(directions or scratch_path(spark, "singular_directions")))
    u = [F.try_divide(_dot(right[i]), F.lit(float(values[i]))) for i in range(rank)]
    left_out = [F.pow(_dot(right[i]), 2) for i in range(rank, WIDTH)]
    return data.select("sample_id", F.array(*u).alias("u"), F.sqrt(sum(left_out, F.lit(0.0))).alias("residual"))


# ---------------------------------------------------------------- sampled column similarities

def sample_sampled_column_similarities(spark: SparkSession, root: str, threshold: float = 0.1,
                                       seed: int = SEED) -> DataFrame:
    """Cosines of all column pairs estimated from sampled entries, beside the exact ones.

    The longer a column, the fewer of its entries are drawn (Zadeh and Carlsson's DIMSUM): the
    number of entries that count stays the same however many rows there are. Similarities above
    ``threshold`` are estimated well; at 0 every entry is drawn."""
    data = usable(spark, root)
    exact = V.gram_matrix(data, "features", WIDTH).astype(float)
    lengths = np.sqrt(np.nan_to_num(np.diag(exact)))
    enough = math.sqrt(10 * math.log(WIDTH) / threshold) if threshold else math.inf
    drawn = []
    for i, length in enumerate(lengths.tolist()):
        divisor = min(enough, length) or 1.0
        keep = seeded_fraction(F.concat_ws("/", "sample_id", F.lit(i)), seed) * length < enough
        drawn.append(F.when(keep, V.slot("features", i) / divisor).otherwise(0.0))
    sampled = V.gram_matrix(data.select(F.array(*drawn).alias("drawn")), "drawn", WIDTH)
    pairs = []
    for i in range(WIDTH):
        for j in range(i + 1, WIDTH):
            if lengths[i] and lengths[j]:
                cosine, estimate = float(exact[i, j] / lengths[i] / lengths[j]), float(sampled[i, j])
                pairs.append((i, j, cosine, estimate, abs(cosine - estimate)))
            else:
                pairs.append((i, j, None, None, None))
    errors = [p[4] for p in pairs if p[4] is not None]
    mean = sum(errors) / len(errors) if errors else None
    return spark.createDataFrame([(*p, mean) for p in pairs], "i int, j int, cosine double, estimate double, "
                                                              "abs_error double, mean_abs_error double")


# ---------------------------------------------------------------- report on a classifier

def sample_class_report(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Confusion matrix and quality of each class on held-out rows, for a multinomial regression
    trained on the other 60%; the row without a label has the averages weighted by support."""
    from pyspark.ml.classification import LogisticRegression

    rows = usable(spark, root, need=("class_label",)).select("sample_id", "features", "class_label")
    labels = [r[0] for r in rows.select("class_label").distinct().orderBy("class_label").collect()]
    place = F.array_position(F.lit(labels), F.col("class_label")) - 1
    train, test = split(with_vector(rows).withColumn("label", place.cast("double")), 0.4, seed)
    model = LogisticRegression(family="multinomial", regParam=0.01, maxIter=100, featuresCol="vec").fit(train)
    return class_report(model.transform(test), labels)


# ---------------------------------------------------------------- SQL as a stage of a model

def sample_sql_stage(spark: SparkSession, root: str,
                     statement: str = "SELECT *, v1 + v2 AS v3, v1 * v2 AS v4 FROM __THIS__",
                     path: str | None = None) -> DataFrame:
    """Prepare model input by a SQL statement over ``__THIS__``. It is saved as a stage of a
    pipeline model under ``path``; the result comes from the model as loaded from there."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import SQLTransformer

    rows = samples(spark, root).select("sample_id", F.col("target").cast("double").alias("v1"),
                                       F.col("duration").cast("double").alias("v2"))
    path = path or scratch_path(spark, "sql_stage")
    Pipeline(stages=[SQLTransformer(statement=statement)]).fit(rows).save(path)
    return PipelineModel.load(path).transform(rows)
