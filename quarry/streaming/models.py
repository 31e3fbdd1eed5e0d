"""Models updated by a stream: k-means with decay and linear or logistic regression by
gradient steps per micro-batch.

The model (centres or weights) is small. Each micro-batch reads the model written for the
previous batch id, updates it with one aggregation over the batch rows per step, and writes
its own model under ``<state>/_batch=<id>`` with overwrite. A batch replayed after a restart
therefore starts from the same model and writes the same result, and the model after batch n
depends only on batches 0..n.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.vectors import gram_matrix, least_squares_slope
from quarry.session import read_if_written
from quarry.streaming.runner import BATCH_COLUMN


def _read_model(spark: SparkSession, state: str, batch_id: int):
    """Rows of the model written by the latest batch before ``batch_id`` (None if none)."""
    df = read_if_written(spark, state)
    if df is None:
        return None
    prev = df.where(F.col(BATCH_COLUMN) < batch_id).agg(F.max(BATCH_COLUMN)).first()[0]
    if prev is None:
        return None
    return df.where(F.col(BATCH_COLUMN) == prev).drop(BATCH_COLUMN).collect()


def _write_model(spark: SparkSession, state: str, batch_id: int, rows, schema: str) -> None:
    (spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite")
     .parquet(f"{state.rstrip('/')}/{BATCH_COLUMN}={batch_id}"))


def nearest_index(features: str, centres: list[list[float]]) -> Column:
    cs = F.lit([[float(v) for v in c] for c in centres])
    dist = F.transform(cs, lambda ctr: F.aggregate(
        F.zip_with(F.col(features), ctr, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    return (F.array_position(dist, F.array_min(dist)) - 1).cast("int")


KMEANS_SCHEMA = "cluster int, centre array<double>, weight double"


def run_stream_kmeans(stream: DataFrame, initial: list[list[float]], state: str, checkpoint: str,
                      decay: float = 1.0, features: str = "features") -> None:
    """Streaming k-means: per batch, c' = (c * n * decay + sum of assigned points) /
    (n * decay + m), n' = n * decay + m; a cluster with no points only decays."""
    spark = stream.sparkSession
    width = len(initial[0])

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = _read_model(spark, state, batch_id)
        if rows is None:
            centres, weights = [list(c) for c in initial], [0.0] * len(initial)
        else:
            rows = sorted(rows, key=lambda r: r["cluster"])
            centres, weights = [list(r["centre"]) for r in rows], [r["weight"] for r in rows]
        agg = (batch.select(nearest_index(features, centres).alias("c"), features)
               .groupBy("c").agg(F.count(F.lit(1)).alias("m"),
                                 *[F.sum(F.col(features)[j]).alias(f"s{j}") for j in range(width)])
               .collect())
        new_c = [list(c) for c in centres]
        new_w = [w * decay for w in weights]
        for r in agg:
            i, m = r["c"], r["m"]
            old = weights[i] * decay
            new_c[i] = [(centres[i][j] * old + r[f"s{j}"]) / (old + m) for j in range(width)]
            new_w[i] = old + m
        _write_model(spark, state, batch_id, [(i, c, float(w)) for i, (c, w) in
                                              enumerate(zip(new_c, new_w))], KMEANS_SCHEMA)

    q = (stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


WEIGHTS_SCHEMA = "slot int, weight double"


def run_stream_sgd(stream: DataFrame, slope: Callable[[DataFrame], Callable[[list[float]], list[float]]],
                   width: int, state: str, checkpoint: str, step: float, iterations: int) -> None:
    """Per micro-batch, ``iterations`` full-batch gradient steps of size step / sqrt(t) from
    the previous batch's weights (zeros before the first batch). ``slope`` turns the rows of a
    batch into a function that gives the gradient at some weights."""
    spark = stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = _read_model(spark, state, batch_id)
        w = [0.0] * width if rows is None else [r["weight"] for r in sorted(rows, key=lambda r: r["slot"])]
        data = batch.persist()
        if data.limit(1).count():
            gradient = slope(data)
            for t in range(1, iterations + 1):
                g = gradient(w)
                w = [wi - step / math.sqrt(t) * gi for wi, gi in zip(w, g)]
        data.unpersist()
        _write_model(spark, state, batch_id, [(i, float(v)) for i, v in enumerate(w)], WEIGHTS_SCHEMA)

    q = (stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_model(spark: SparkSession, state: str) -> DataFrame:
    df = spark.read.parquet(state)
    last = df.agg(F.max(BATCH_COLUMN)).first()[0]
    return df.where(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)


def _dot(features: str, w: list[float]) -> Column:
    return F.aggregate(F.zip_with(F.col(features), F.lit([float(x) for x in w]), lambda a, b: a * b),
                       F.lit(0.0), lambda acc, x: acc + x)


def least_squares_gradient(features: str, label: str, width: int):
    return lambda data: least_squares_slope(data, features, label, width)


def logistic_gradient(features: str, label: str, width: int):
    """Mean gradient of the logistic loss for 0/1 labels.

    A pass over the batch gives the gradient and its curvature at the weights of one step; the steps
    after it follow that curvature. Steps get shorter, so the passes get rarer: they are made at steps
    1, 2, 4, 8 and so on, six for 50 steps."""
    def slope(data: DataFrame):
        calls, seen = 0, None

        def gradient(w: list[float]) -> list[float]:
            nonlocal calls, seen
            calls += 1
            if calls & (calls - 1) == 0:
                seen = np.array(w), *_logistic_sums(data, features, label, width, w)
            at, level, curvature = seen
            return (level + curvature @ (np.array(w) - at)).tolist()
        return gradient
    return slope


def _logistic_sums(data: DataFrame, features: str, label: str, width: int, w: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Mean gradient and second derivatives of the logistic loss at the weights ``w``, in one pass."""
    p = data.select(features, F.col(label).cast("double").alias("_y"),
                    (F.lit(1.0) / (F.lit(1.0) + F.exp(-_dot(features, w)))).alias("_p"))
    spread = F.sqrt(F.greatest(F.col("_p") * (1 - F.col("_p")), F.lit(1e-12)))
    row = F.concat(F.transform(features, lambda x: x * F.col("_s")), F.array((F.col("_p") - F.col("_y")) / F.col("_s"), F.lit(1.0)))
    sums = gram_matrix(p.withColumn("_s", spread).select(row.alias("_row")), "_row", width + 2)
    return sums[:width, width] / sums[-1, -1], sums[:width, :width] / sums[-1, -1]


TOTALS_SCHEMA = "key long, total long"


def run_keyed_running_count(stream: DataFrame, key: str, order: list[str], keep: list[str],
                            output: str, state: str, checkpoint: str) -> None:
    """Per-key running count emitted once per record, without sending a key's rows to one task.

    Inside each micro-batch, rows are put in (key, order..., row) order and range-partitioned
    along it; running totals within ranges plus range offsets give every row its position,
    and the key's first position turns it into a within-key count. Counts of earlier batches
    come from the totals table written by the previous batch; each batch writes its rows to
    ``output/_batch=<id>`` and the updated totals to ``state/_batch=<id>`` (both overwritten
    on replay)."""
    from quarry.operators.topk import cumulative_sums

    spark = stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        prev = spark.createDataFrame([], TOTALS_SCHEMA)
        if (written := read_if_written(spark, state)) is not None:
            last = written.where(F.col(BATCH_COLUMN) < batch_id).agg(F.max(BATCH_COLUMN)).first()[0]
            if last is not None:
                prev = written.where(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)
        cols = list(dict.fromkeys([key, *order, *keep]))
        rows = (batch.where(F.col(key).isNotNull()).select(*cols)
                .withColumn("_u", F.monotonically_increasing_id()).withColumn("_one", F.lit(1)))
        ordering = [F.col(key), *[F.col(c) for c in order], F.col("_u")]
        ranked = cumulative_sums(rows, F.struct(*ordering), ["_one"]).persist()
        first = ranked.groupBy(key).agg(F.min("cum__one").alias("_first"), F.count(F.lit(1)).alias("_n"))
        base = first.join(prev.withColumnRenamed("key", key), key, "left").select(
            key, "_first", "_n", F.coalesce("total", F.lit(0)).alias("_prev"))
        out = ranked.join(base, key).select(
            *keep, key, (F.col("_prev") + F.col("cum__one") - F.col("_first") + 1).alias("running"))
        out.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
        totals = (prev.withColumnRenamed("key", key)
                  .join(base.select(key, (F.col("_prev") + F.col("_n")).alias("_new")), key, "full")
                  .select(F.col(key).alias("key"), F.coalesce("_new", "total").cast("long").alias("total")))
        totals.write.mode("overwrite").parquet(f"{state.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
        ranked.unpersist()

    q = (stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
