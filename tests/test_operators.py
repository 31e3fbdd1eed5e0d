import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators.evaluation import binary_metrics
from quarry.operators.topk import cumulative_sums, top_k_per_group


def test_cumulative_sums_across_ranges(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"t": rng.permutation(500).astype(float), "v": rng.integers(0, 5, 500)})
    got = cumulative_sums(spark.createDataFrame(pdf), F.col("t").desc(), ["v"], ranges=7).toPandas()
    exp = pdf.sort_values("t", ascending=False).assign(cum_v=lambda d: d.v.cumsum())
    merged = got.merge(exp, on="t")
    assert (merged.cum_v_x == merged.cum_v_y).all() and len(merged) == 500


def test_binary_auc_brute_force(spark):
    rng = np.random.default_rng(2)
    score = rng.integers(0, 50, 400) / 50.0
    label = (rng.random(400) < score).astype(float)
    curves = binary_metrics(spark.createDataFrame(pd.DataFrame({"score": score, "label": label})))
    pos, neg = score[label == 1], score[label == 0]
    auc = ((pos[:, None] > neg[None]).sum() + 0.5 * (pos[:, None] == neg[None]).sum()) / (len(pos) * len(neg))
    assert curves.area_under_roc == pytest.approx(auc, rel=1e-9)


def test_top_k_per_group_hot_group(spark):
    # one hot group with most rows, plus small groups; order by value then id
    rows = [("hot", i, float(i % 97)) for i in range(3000)] + [("a", i, float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 4).toPandas()
    hot = sorted([r for r in rows if r[0] == "hot"], key=lambda r: (-r[2], r[1]))[:4]
    assert list(got[got.g == "hot"].sort_values("rank").id) == [r[1] for r in hot]
    assert len(got[got.g == "a"]) == 3


def test_nearest_to(spark):
    from quarry.operators.vectors import nearest_to
    rows = [(i, [float(i), 0.0]) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, x array<double>")
    got = nearest_to(df, "x", [10.2, 0.0], 3).collect()
    assert [r["id"] for r in got] == [10, 11, 9]
    sets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "c", "d"]), (3, ["x"])], "id long, s array<string>")
    near = nearest_to(sets, "s", ["a", "b", "c"], 2, metric="jaccard").collect()
    assert [r["id"] for r in near] == [1, 2] and near[0]["distance"] == pytest.approx(1 / 3)


def test_text_stream(spark, tmp_path):
    from quarry.streaming.runner import text_stream
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("one\ntwo\n")
    seen = []
    q = (text_stream(spark, str(tmp_path / "in")).writeStream
         .foreachBatch(lambda b, i: seen.extend(r[0] for r in b.collect()))
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(seen) == ["one", "two"]


def test_cumulative_sums_keep_other_columns(spark):
    """A million rows from few partitions: boundaries must be the same for totals and rows."""
    rows = spark.range(0, 1_000_000, 1, 2).select(
        F.xxhash64("id").alias("t"), (F.col("id") % 3).alias("v"), F.col("id").cast("string").alias("extra"))
    got = cumulative_sums(rows, F.col("t"), ["v"]).toPandas().sort_values("t")
    assert (got.cum_v.to_numpy() == got.v.cumsum().to_numpy()).all() and got.extra.nunique() == 1_000_000


def test_binary_auc_of_many_distinct_scores(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = spark.range(0, 300_000, 1, 2).select(
        (F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / F.lit(float(1 << 40))).alias("score"), F.col("id"))
    scored = scored.withColumn("label", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)) / 1000 < F.col("score")).cast("double"))
    area = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(scored)
    assert binary_metrics(scored).area_under_roc == pytest.approx(area, abs=1e-6)


def test_unreadable_results_are_not_taken_for_missing(spark, tmp_path):
    from quarry.session import read_if_written

    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_bytes(b"deliberately damaged for this test")
    with pytest.raises(Exception, match="(?i)parquet|footer|file"):
        read_if_written(spark, str(tmp_path / "damaged"))
