"""Top-k per group without gathering a hot group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

SALT_BUCKETS = 32


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    salt: Column | None = None, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be a total order), with a
    1-based ``rank_name``.

    Two stages: rows are first ranked within (group, salt bucket), keeping at most k per
    bucket, then the surviving candidates (at most k per bucket) are ranked per group. A
    group holding a third of the table is therefore spread over ``SALT_BUCKETS`` tasks.
    """
    salt = salt if salt is not None else F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]),
                                                F.lit(SALT_BUCKETS))
    first = (df.withColumn("_salt", salt)
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_salt", "_r"))
    return (first.withColumn(rank_name, F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order)))
            .where(F.col(rank_name) <= k))


def cumulative_sums(df: DataFrame, order: Column, values: list[str], ranges: int | None = None) -> DataFrame:
    """Running totals of ``values`` along a global ``order`` (a total order), without
    moving the whole table into one task.

    Rows are range-partitioned along the order; each range is summed, the small table of
    range totals gives every range its starting offset, and rows add their range offset to
    their running total inside the range. Adds ``cum_<value>`` columns.

    The ranged rows are stored once, and both the totals and the rows are read from that copy:
    range boundaries are sampled, so partitioning twice could cut the order in different places.
    Without ``ranges``, the session's shuffle partitions set their number.
    """
    parted = df.repartitionByRange(ranges, order) if ranges else df.repartitionByRange(order)
    ranged = cut_lineage(parted.withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy("_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0))
                                        .alias(f"_o_{v}") for v in values])
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(v).over(inside).alias(f"_c_{v}") for v in values])
    return (local.join(F.broadcast(offsets), "_range")
            .select(*df.columns, *[(F.col(f"_o_{v}") + F.col(f"_c_{v}")).alias(f"cum_{v}") for v in values]))
