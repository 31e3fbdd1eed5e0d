"""Landing a stream in a table by day, each row once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import read_if_written
from quarry.streaming.runner import BATCH_COLUMN


def land_batch(batch: DataFrame, batch_id: int, table: str, key: str, time: str) -> None:
    """Add the rows of one micro-batch that no earlier batch has landed to ``table``, a folder with one
    folder for each UTC ``day`` of ``time``. Rows equal in ``key`` are copies; neither column is null.

    A batch writes only folders under its own number, so one that is repeated after a stop replaces what it
    had written. Copies share their day, so only the days of the batch are searched for them."""
    spark = batch.sparkSession
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = batch.dropDuplicates([key]).withColumn("day", F.to_date(time))
    landed = read_if_written(spark, table)
    if landed is not None:
        days = [row["day"] for row in rows.select("day").distinct().collect()]
        earlier = landed.where((F.col(BATCH_COLUMN) < batch_id) & F.col("day").isin(days)).select("day", key)
        rows = rows.join(earlier, ["day", key], "left_anti")
    (rows.withColumn(BATCH_COLUMN, F.lit(batch_id)).hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", BATCH_COLUMN).parquet(table))


def land_stream(stream: DataFrame, table: str, checkpoint: str, key: str, time: str) -> DataFrame:
    """Land all available input and return the table. With the same ``checkpoint`` it goes on where it stopped."""
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: land_batch(batch, batch_id, table, key, time))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    landed = read_if_written(stream.sparkSession, table)
    if landed is None:  # no input yet
        return stream.sparkSession.createDataFrame([], stream.schema).select(F.to_date(time).alias("day"), "*")
    return landed.select("day", *stream.columns)
