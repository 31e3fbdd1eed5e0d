"""Forecasts of what members will do, learned from what they did before."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage, read_table, scratch_path

log = logging.getLogger(__name__)

#: What members do: name, table, time of the event, and the key that replays of one event share.
ACTIVITIES = (("orders", "baskets", "checked_out_at", "basket_id"), ("views", "page_views", "event_time", "view_id"),
              ("ratings", "ratings", "rated_at", None), ("reviews", "reviews", "posted_at", "review_id"))
RECENT = ("7 days", "28 days")
AHEAD = "7 days"


def _from(time: str, start: Column, length: str) -> Column:
    return (F.col(time) >= start) & (F.col(time) < start + F.expr(f"INTERVAL {length}"))


def member_histories(spark: SparkSession, root: str, days: list[Column]) -> DataFrame:
    """A row for each member with, for every day i: ``<activity>_i``, what the member had done before it, and the
    part of this in each of the RECENT periods; and ``ordered_i``, whether an order followed within AHEAD. Each
    table is read once for all days."""
    histories = [read_table(spark, root, "members").select("member_id", "joined_at")]
    for name, table, time, key in ACTIVITIES:
        events = read_table(spark, root, table).where(F.col("member_id").isNotNull()).select("member_id", time, *([key] if key else []))
        if events.schema[time].dataType.typeName() == "long":  # seconds since 1970
            events = events.withColumn(time, F.timestamp_seconds(time))
        counts = []
        for i, day in enumerate(days):
            counts.append(F.count_if(F.col(time) < day).alias(f"{name}_{i}"))
            counts += [F.count_if(_from(time, day - F.expr(f"INTERVAL {r}"), r)).alias(f"{name}_{i}_{n}") for n, r in enumerate(RECENT)]
            if name == "orders":
                counts.append(F.count_if(_from(time, day, AHEAD)).alias(f"ordered_{i}"))
        histories.append((events.dropDuplicates([key]) if key else events).groupBy("member_id").agg(*counts))
    joined = reduce(lambda a, b: a.join(b, "member_id", "left"), histories)
    return joined.fillna(0)


def _known_at(histories: DataFrame, i: int, day: Column) -> DataFrame:
    """The members who had joined by day i, with model input and whether they ordered soon after."""
    from pyspark.ml.functions import array_to_vector

    counts = [f"{name}_{i}{part}" for name, *_ in ACTIVITIES for part in ("", *(f"_{n}" for n in range(len(RECENT))))]
    age = F.log1p((F.unix_micros(day) - F.unix_micros("joined_at")) / 86_400e6)
    return histories.where(F.col("joined_at") < day).select(
        "member_id", F.col(f"views_{i}").alias("views"), F.col(f"orders_{i}").alias("orders"),
        array_to_vector(F.array(age, *[F.log1p(c) for c in counts])).alias("features"),
        (F.col(f"ordered_{i}") > 0).alias("ordered"))


def member_order_forecast(spark: SparkSession, root: str, as_of: str = "2026-03-22 00:00:00", model_path: str | None = None) -> DataFrame:
    """The probability that each member orders in the week from ``as_of`` (UTC), and whether that happened.

    The model learns from the week before ``as_of``: what members had done until then, and who ordered in it. It
    sees nothing later. It is saved to ``model_path``. Without members to learn from, all probabilities are 0."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    now = F.lit(as_of).cast("timestamp")
    before = now - F.expr(f"INTERVAL {AHEAD}")
    histories = cut_lineage(member_histories(spark, root, [before, now]))
    past, present = _known_at(histories, 0, before), _known_at(histories, 1, now)
    if past.isEmpty():
        return present.select("member_id", "views", "orders", F.lit(0.0).alias("probability"), "ordered")
    model = LogisticRegression(regParam=0.001).fit(past.select("features", F.col("ordered").cast("double").alias("label")))
    model.write().save(model_path or scratch_path(spark, "order-forecast"))
    scored = model.transform(present.withColumn("label", F.col("ordered").cast("double")))
    log.info("area under the ROC curve: %s", BinaryClassificationEvaluator().evaluate(scored))
    # Sums over tasks differ in their last digits from run to run.
    return scored.select("member_id", "views", "orders", F.round(vector_to_array("probability")[1], 6).alias("probability"), "ordered")
