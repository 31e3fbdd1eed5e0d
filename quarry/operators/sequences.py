"""Questions about rows in the order of time within a key: what came last before a row, and which
rows belong together.

Both work in two steps, first inside short stretches of time and then over one row for each
stretch, so the rows of a hot key are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, key: str, time: str, order: list[str], value: str, into: str,
                stretch: str = "1 day") -> DataFrame:
    """Add ``into``: the last non-null ``value`` among the key's rows before this one by ``order``,
    which begins with ``time`` and has no ties; null if there is none. Keys and times are not null."""
    cut = rows.withColumn("_stretch", F.window(time, stretch).start)
    before = Window.partitionBy(key, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    latest = cut.groupBy(key, "_stretch").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_latest"))
    earlier = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    far = latest.select(key, "_stretch", F.last("_latest", ignorenulls=True).over(earlier).alias("_far"))
    return (cut.withColumn("_near", F.last(value, ignorenulls=True).over(before))
            .join(far, [key, "_stretch"])
            .select(*rows.columns, F.coalesce("_near", "_far").alias(into)))


def sessions(events: DataFrame, key: str, time: str, tie: str, value: str, gap: str,
             stretch: str = "1 hour") -> DataFrame:
    """Group the events of each key into sessions; a new one begins ``gap`` or more after the event
    before. Returns key, session_start, session_end, events, and the first and last ``value``.

    Only the first and last row of each session leave the sorted rows, so a task never sorts an
    event with more than one copy of its value."""
    pause = F.expr(f"INTERVAL {gap}")

    def joined(df: DataFrame, within: list[str], start: str, end: str, first: str, last: str, events: Column) -> DataFrame:
        order = Window.partitionBy(*within).orderBy(start, tie)
        so_far = F.sum(events).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        edges = df.select(
            "*", so_far.alias("_so_far"),
            F.coalesce(F.col(start) >= F.lag(end).over(order) + pause, F.lit(True)).alias("_begins"),
            F.coalesce(F.lead(start).over(order) >= F.col(end) + pause, F.lit(True)).alias("_ends")).where("_begins OR _ends")
        closing = F.struct(F.col(end).alias("end"), F.col(last).alias("last"), F.col("_so_far").alias("so_far"))
        return (edges.withColumn("_closing", F.when(F.col("_ends"), closing).otherwise(F.lead(closing).over(order)))
                .where("_begins")
                .select(*within, F.col(start).alias("_start"), tie, F.col("_closing.end").alias("_end"),
                        F.col(first).alias("_first"), F.col("_closing.last").alias("_last"),
                        (F.col("_closing.so_far") - F.col("_so_far") + events).alias("_events")))

    cut = events.select(key, time, tie, value, F.window(time, stretch).start.alias("_stretch"))
    parts = joined(cut, [key, "_stretch"], time, time, value, value, F.lit(1).cast("long"))
    return joined(parts.drop("_stretch"), [key], "_start", "_end", "_first", "_last", F.col("_events")).select(
        key, F.col("_start").alias("session_start"), F.col("_end").alias("session_end"), F.col("_events").alias("events"),
        F.col("_first").alias("first_value"), F.col("_last").alias("last_value"))
