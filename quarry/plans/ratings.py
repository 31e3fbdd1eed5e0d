"""Movie rating models: explicit and implicit ALS factorisation and top-N recommendations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_fraction
from quarry.operators.neighbours import similar_sets
from quarry.session import read_table, scratch_path

log = logging.getLogger(__name__)

SEED = 42
INT_MAX = 2**31 - 1
IMPLICIT_ITERATIONS = 5
IMPLICIT_ALPHA = 40.0  # weight of a seen pair against an unseen one


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (member, movie): the latest rated_at, ties by the highest rating;
    null ratings are dropped first."""
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("member_id", "movie_id")
            .agg(F.max(F.struct("rated_at", "rating")).alias("r"))
            .select("member_id", "movie_id", F.col("r.rating").alias("rating"),
                    F.col("r.rated_at").alias("rated_at")))


def int_index(df: DataFrame, col: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Add an int column ``name`` for a 64-bit id column, as ALS needs int ids.

    When every id already fits in an int it is used as is (no extra pass over the data);
    otherwise distinct ids are numbered with a distributed zipWithIndex. Returns the frame
    and the (id, index) mapping.
    """
    b = df.agg(F.min(col), F.max(col)).first()
    if b[0] is None or (b[0] >= 0 and b[1] <= INT_MAX):
        mapping = df.select(col).distinct().withColumn(name, F.col(col).cast("int"))
        return df.withColumn(name, F.col(col).cast("int")), mapping
    ids = df.select(col).distinct()
    spark = df.sparkSession
    mapping = spark.createDataFrame(ids.rdd.zipWithIndex().map(lambda r: (r[0][0], int(r[1]))),
                                    f"{col} long, {name} int")
    return df.join(mapping, col), mapping


def pair_split(df: DataFrame, seed: int = SEED, test_share: float = 0.2):
    key = F.concat_ws(":", F.col("member_id").cast("string"), F.col("movie_id").cast("string"))
    frac = seeded_fraction(key, seed)
    return df.where(frac >= test_share), df.where(frac < test_share)


def _als(rank=10, reg=0.01, iters=5, implicit=False, cold="drop", alpha=1.0):
    from pyspark.ml.recommendation import ALS

    return ALS(rank=rank, regParam=reg, maxIter=iters, implicitPrefs=implicit, alpha=alpha, userCol="user",
               itemCol="movie_id", ratingCol="rating", coldStartStrategy=cold, seed=SEED)


def _centred(ratings: DataFrame) -> tuple[DataFrame, float]:
    """Ratings less their mean, and the mean: factors then describe taste, not the usual level."""
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    return ratings.withColumn("rating", F.col("rating") - mean), mean


def movie_als_explicit(spark: SparkSession, root: str, factors: str | None = None) -> DataFrame:
    """Explicit ALS on the latest rating per pair, 80/20 pair split; predictions for test
    pairs whose member and movie were seen in training. Test RMSE and the number of
    cold-start pairs dropped are logged; member and movie factors are written out."""
    from pyspark.ml.evaluation import RegressionEvaluator

    data, mapping = int_index(latest_ratings(read_table(spark, root, "ratings")), "member_id", "user")
    train, test = pair_split(data)
    centred, mean = _centred(train)
    model = _als().fit(centred)
    pred = model.transform(test).withColumn("prediction", F.col("prediction") + mean).cache()
    n_test, n_kept = test.count(), pred.count()
    rmse = RegressionEvaluator(metricName="rmse", labelCol="rating",
                               predictionCol="prediction").evaluate(pred) if n_kept else float("nan")
    log.info("ALS explicit: test RMSE %.4f, %s of %s test pairs dropped as cold start",
             rmse, n_test - n_kept, n_test)
    out = factors or scratch_path(spark, "als_factors")
    (model.userFactors.join(mapping.withColumnRenamed("user", "id"), "id")
     .select("member_id", "features").write.mode("errorifexists").parquet(f"{out}/members"))
    model.itemFactors.select(F.col("id").alias("movie_id"), "features") \
        .write.mode("errorifexists").parquet(f"{out}/movies")
    return pred.select("member_id", "movie_id", "rating", F.col("prediction").cast("float"))


def movie_als_implicit(spark: SparkSession, root: str) -> DataFrame:
    """Implicit-feedback ALS with preference rating - 2.5 (negative = disliked); test pairs
    get a prediction clamped to [0, 1] (0 for members or movies unseen in training)."""
    data, _ = int_index(latest_ratings(read_table(spark, root, "ratings")), "member_id", "user")
    data = data.withColumn("liked", F.col("rating") > 2.5).withColumn(
        "rating", F.col("rating") - 2.5)
    train, test = pair_split(data)
    model = _als(reg=1.0, iters=IMPLICIT_ITERATIONS, implicit=True, cold="nan", alpha=IMPLICIT_ALPHA).fit(train)
    pred = model.transform(test)
    p = F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction").cast("double"))
    return pred.select("member_id", "movie_id", "liked",
                       F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("prediction"))


def movie_recommend_top_n(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` best movies per member from explicit ALS trained on all latest ratings."""
    data, mapping = int_index(latest_ratings(read_table(spark, root, "ratings")), "member_id", "user")
    centred, mean = _centred(data)
    model = _als().fit(centred)
    recs = model.recommendForAllUsers(n)
    flat = recs.select("user", F.posexplode("recommendations").alias("p", "r"))
    return (flat.join(mapping, "user")
            .select("member_id", F.col("r.movie_id").alias("movie_id"),
                    (F.col("r.rating") + mean).cast("float").alias("score"),
                    (F.col("p") + 1).cast("int").alias("position")))


def movie_similar_movies(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The k movies with the most similar audience for each movie, by Jaccard distance between the
    sets of members who rated them, whatever the score."""
    near = similar_sets(read_table(spark, root, "ratings").where("rating IS NOT NULL"), "movie_id", "member_id", k)
    return near.select(F.col("id").alias("movie_id"), F.col("neighbour").alias("neighbour_id"), "shared", "distance", "position")
