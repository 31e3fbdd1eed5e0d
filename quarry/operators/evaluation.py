"""Model evaluation over scored DataFrames: binary threshold curves, ranking metrics and
multiclass, multilabel and regression summaries."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass
class BinaryCurves:
    points: DataFrame  # threshold, precision, recall, f1, fpr
    area_under_roc: float
    area_under_pr: float
    best_threshold: float | None


def binary_metrics(scored: DataFrame, score: str = "score", label: str = "label",
                   beta: float = 1.0) -> BinaryCurves:
    """Precision, recall, F-beta and false-positive rate at every distinct score.

    Rows are first reduced to positive and negative counts per distinct score (map-side
    combined). Cumulative counts from the highest score down are range-partitioned sums
    with range offsets, so no single task holds every distinct score. Areas use the
    trapezoid rule over the ROC points (from (0, 0) to (1, 1)) and over the
    precision-recall points (starting at recall 0 with the first precision).
    """
    per = (scored.groupBy(F.col(score).cast("double").alias("threshold"))
           .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
                F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg")))
    from quarry.operators.topk import cumulative_sums

    per = per.cache()
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    cum = (cumulative_sums(per, F.col("threshold").desc(), ["pos", "neg"])
           .select("threshold", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
                   F.lit(totals["P"] or 0).alias("P"), F.lit(totals["N"] or 0).alias("N")))
    b2 = beta * beta
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    rec = F.when(F.col("P") > 0, F.col("tp") / F.col("P")).otherwise(F.lit(0.0))
    f = F.when((prec + rec) > 0, (1 + b2) * prec * rec / (b2 * prec + rec)).otherwise(F.lit(0.0))
    fpr = F.when(F.col("N") > 0, F.col("fp") / F.col("N")).otherwise(F.lit(0.0))
    points = cum.select("threshold", prec.alias("precision"), rec.alias("recall"),
                        f.alias("f1"), fpr.alias("fpr")).cache()
    # Each point's predecessor (next higher threshold) comes from a self-join on the
    # threshold rank, which the range-partitioned sums already order.
    ranked = cumulative_sums(points.withColumn("_one", F.lit(1)), F.col("threshold").desc(), ["_one"])
    prev = ranked.select((F.col("cum__one") + 1).alias("k"), F.col("recall").alias("r0"),
                         F.col("fpr").alias("f0"), F.col("precision").alias("p0"))
    seg = (ranked.withColumnRenamed("cum__one", "k").join(prev, "k", "left")
           .select("threshold", "precision", "recall", "fpr", F.coalesce("r0", F.lit(0.0)).alias("r0"),
                   F.coalesce("f0", F.lit(0.0)).alias("f0"), "p0"))
    seg = seg.select("*", F.coalesce("p0", "precision").alias("p0f"))
    areas = seg.agg(
        F.sum((F.col("fpr") - F.col("f0")) * (F.col("recall") + F.col("r0")) / 2).alias("roc"),
        F.sum((F.col("recall") - F.col("r0")) * (F.col("precision") + F.col("p0f")) / 2).alias("pr"),
        F.max("fpr").alias("last_fpr"), F.max("recall").alias("last_recall")).first()
    roc = (areas["roc"] or 0.0) + (1.0 - (areas["last_fpr"] or 0.0)) * (1.0 + (areas["last_recall"] or 0.0)) / 2 \
        if areas["last_fpr"] is not None and areas["last_fpr"] < 1.0 else (areas["roc"] or 0.0)
    best = points.orderBy(F.col("f1").desc(), F.col("threshold").desc()).select("threshold").first()
    return BinaryCurves(points, float(roc), float(areas["pr"] or 0.0), best[0] if best else None)


def ranking_metrics(ranked: DataFrame, prediction: str, labels: str, ks=(1, 3, 5)) -> DataFrame:
    """Precision@k, NDCG@k (binary relevance, log2 discounts) and mean average precision of
    ranked lists against relevant sets; one row per k. Lists with no relevant item score 0.
    Computed by Spark's ranking evaluator on double-valued arrays."""
    from pyspark.ml.evaluation import RankingEvaluator

    df = ranked.select(F.col(prediction).cast("array<double>").alias("prediction"),
                       F.col(labels).cast("array<double>").alias("label")).cache()
    ev = RankingEvaluator(predictionCol="prediction", labelCol="label")
    mean_ap = ev.setMetricName("meanAveragePrecision").evaluate(df)
    rows = [(k, ev.setMetricName("precisionAtK").setK(k).evaluate(df),
             ev.setMetricName("ndcgAtK").setK(k).evaluate(df), mean_ap) for k in ks]
    df.unpersist()
    return ranked.sparkSession.createDataFrame(
        rows, "k int, precision_at_k double, ndcg_at_k double, map double")


def multiclass_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    ev = MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction)
    names = {"accuracy": "accuracy", "weighted_precision": "weightedPrecision",
             "weighted_recall": "weightedRecall", "weighted_f1": "f1"}
    return {k: ev.setMetricName(m).evaluate(pred) for k, m in names.items()}


def class_report(pred: DataFrame, labels: list, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Confusion matrix and per-class figures. ``label`` and ``prediction`` are places in ``labels``.

    One row for each label: its support, its rows by predicted label, precision, recall, false
    positive rate and F1; a row with a null label has the totals and the averages weighted by
    support. Figures without a denominator are 0."""
    n = len(labels)
    seen = {(int(r[0]), int(r[1])): r[2] for r in pred.groupBy(label, prediction).count().collect()}
    matrix = [[seen.get((i, j), 0) for j in range(n)] for i in range(n)]
    support, predicted = [sum(row) for row in matrix], [sum(column) for column in zip(*matrix)]
    total = sum(support)
    share = lambda part, whole: part / whole if whole else 0.0
    figures = [(share(matrix[i][i], predicted[i]), share(matrix[i][i], support[i]),
                share(predicted[i] - matrix[i][i], total - support[i]),
                share(2 * matrix[i][i], predicted[i] + support[i])) for i in range(n)]
    average = [share(sum(f[k] * s for f, s in zip(figures, support)), total) for k in range(4)]
    rows = [(labels[i], support[i], matrix[i], *figures[i]) for i in range(n)] + [(None, total, list(predicted), *average)]
    return pred.sparkSession.createDataFrame(rows, "label int, support bigint, confusion array<bigint>, precision double, "
                                                   "recall double, false_positive_rate double, f1 double")


def category_report(pairs: DataFrame, truth: str, predicted: str) -> DataFrame:
    """Quality of predicted sets against true ones, both non-empty arrays without repeats.

    Rows (metric, category, value): precision, recall and f1 of each category in any truth; with a
    null category, averages over rows, figures from summed counts (``micro_``), the share of exact
    predictions and the Hamming loss. Figures without a denominator are 0."""
    ratio = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    def long(wide: DataFrame, metrics: dict) -> DataFrame:
        entries = [F.struct(F.lit(name).alias("metric"), F.col("category"), value.cast("double").alias("value"))
                   for name, value in metrics.items()]
        return wide.select(F.inline(F.array(*entries)))

    both = F.array_intersect(truth, predicted)
    categories = (pairs.select(F.explode(F.array_union(truth, predicted)).alias("category"), truth, predicted)
                  .groupBy("category").agg(
                      F.count_if(F.array_contains(truth, F.col("category"))).alias("t"),
                      F.count_if(F.array_contains(predicted, F.col("category"))).alias("p"),
                      F.count_if(F.array_contains(truth, F.col("category")) & F.array_contains(predicted, F.col("category"))).alias("hit"))
                  .where("t > 0"))
    each = long(categories, {"precision": ratio("hit", "p"), "recall": ratio("hit", "t"),
                             "f1": ratio(2 * F.col("hit"), F.col("t") + F.col("p"))})
    hit, t, p = F.size(both), F.size(truth), F.size(predicted)
    sums = pairs.agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hit"), F.sum(t).alias("t"), F.sum(p).alias("p"),
                     F.avg(hit / p).alias("precision"), F.avg(hit / t).alias("recall"), F.avg(2 * hit / (t + p)).alias("f1"),
                     F.avg(hit / (t + p - hit)).alias("accuracy"), F.avg(((hit == t) & (hit == p)).cast("int")).alias("exact"),
                     F.lit(None).cast("string").alias("category"))
    averages = {name: F.coalesce(name, F.lit(0.0)) for name in ("precision", "recall", "f1", "accuracy")}
    wrong = F.col("t") + F.col("p") - 2 * F.col("hit")
    return each.unionByName(long(sums, averages | {
        "subset_accuracy": F.coalesce("exact", F.lit(0.0)), "micro_precision": ratio("hit", "p"),
        "micro_recall": ratio("hit", "t"), "micro_f1": ratio(2 * F.col("hit"), F.col("t") + F.col("p")),
        "hamming_loss": ratio(wrong, F.col("n") * categories.count())}))


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    """MSE, RMSE, MAE, R squared (1 - SSres/SStot) and explained variance
    (1 - Var(residual)/Var(label)), from one aggregation pass."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    r = pred.agg(F.avg((y - p) * (y - p)).alias("mse"), F.avg(F.abs(y - p)).alias("mae"),
                 F.var_pop(y).alias("vy"), F.var_pop(y - p).alias("vr")).first()
    mse, vy = r["mse"], r["vy"]
    return {"mse": mse, "rmse": mse ** 0.5, "mae": r["mae"],
            "r2": 1.0 - mse / vy if vy else float("nan"),
            "explained_variance": 1.0 - r["vr"] / vy if vy else float("nan")}


def multilabel_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    from pyspark.ml.evaluation import MultilabelClassificationEvaluator

    ev = MultilabelClassificationEvaluator(labelCol=label, predictionCol=prediction)
    names = {"hamming_loss": "hammingLoss", "subset_accuracy": "subsetAccuracy",
             "micro_f1": "microF1Measure"}
    return {k: ev.setMetricName(m).evaluate(pred) for k, m in names.items()}


def metrics_table(spark, *groups: dict) -> DataFrame:
    rows = [(k, float(v)) for g in groups for k, v in g.items()]
    return spark.createDataFrame(rows, "metric string, value double")
