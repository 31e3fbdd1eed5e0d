"""Non-decreasing least-squares fits over tables of any size."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

RANGE_ROWS = 200_000  # blocks that one task pools at a time
BLOCKS = "low double, high double, total double, weight double"


def falls(total: float, weight: float, next_total: float, next_weight: float) -> bool:
    """Whether the mean of the next block isn't above that of this one."""
    return total * next_weight >= next_total * weight


def pool_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Join neighbouring blocks until each has a higher mean than the one before."""
    pooled: list[list[float]] = []
    for low, high, total, weight in blocks.sort_values("low")[["low", "high", "total", "weight"]].itertuples(index=False):
        while pooled and falls(*pooled[-1][2:], total, weight):
            low, _, before, held = pooled.pop()
            total, weight = total + before, weight + held
        pooled.append([low, high, total, weight])
    return pd.DataFrame(pooled, columns=["low", "high", "total", "weight"])


def monotone_fit(rows: DataFrame, x: str, y: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """The non-decreasing steps closest to ``y`` as a function of ``x``: (boundary, prediction) for both ends of
    every step. Neither column is null or NaN.

    Equal ``x`` are pooled first. Ranges of ``x`` are then fitted side by side; pooling in any order leads to the
    same steps, so this repeats, with ranges cut elsewhere, until no step falls from one range to the next. Only the
    ends of ranges reach the driver."""
    point = F.col(x).cast("double")
    blocks = cut_lineage(rows.groupBy(point.alias("low")).agg(F.sum(y).cast("double").alias("total"), F.count(F.lit(1)).cast("double").alias("weight"))
                         .select("low", F.col("low").alias("high"), "total", "weight"))
    shift, block = 0.0, F.struct("total", "weight")
    while True:
        ranges = 1 + blocks.count() // range_rows
        cuts = blocks.approxQuantile("low", [(i - shift) / ranges for i in range(1, ranges + (shift > 0))], 0.1 / ranges) if ranges > 1 else []
        place = F.size(F.filter(F.lit(cuts), lambda cut: cut < F.col("low"))) if cuts else F.lit(0)
        blocks = cut_lineage(blocks.groupBy(place.alias("range")).applyInPandas(pool_violators, BLOCKS))
        ends = (blocks.groupBy(place.alias("range")).agg(F.min_by(block, "low").alias("first"), F.max_by(block, "low").alias("last"))
                .orderBy("range").collect())
        if not any(falls(*a["last"], *b["first"]) for a, b in zip(ends, ends[1:])):
            break
        shift = 0.5 - shift
    ends = F.array_distinct(F.array("low", "high"))
    return blocks.select(F.explode(ends).alias("boundary"), (F.col("total") / F.col("weight")).alias("prediction"))
