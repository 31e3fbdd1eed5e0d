"""Running totals over a stream that continue from a table of opening balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.topk import cumulative_sums
from quarry.streaming.runner import stream_job


def running_balances(stream: DataFrame, opening: DataFrame, key: str, order: list[str], amount: str, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Every row of the stream with ``total``: the key's opening balance (0 if it has none) plus its amounts up to this
    row, by ``order`` (which must be total). ``opening`` holds the key and its ``balance``.

    Micro-batches only add their rows to ``output``, each under its own number, so a batch that is repeated after a
    stop counts once, and totals don't depend on which rows arrive together or late. Totals run over all
    keys in one order, cut into ranges: a key with most of the rows is spread over many tasks."""

    def totals(rows: DataFrame) -> DataFrame:
        kept = rows.select(*stream.columns)
        summed = cumulative_sums(kept, F.struct(key, *order), [amount])
        before = summed.groupBy(key).agg(F.min(F.col(f"cum_{amount}") - F.col(amount)).alias("before"))
        start = before.join(opening.select(key, "balance"), key, "left").select(key, (F.coalesce("balance", F.lit(0)) - F.col("before")).alias("start"))
        return summed.join(start, key).select(*stream.columns, (F.col("start") + F.col(f"cum_{amount}")).alias("total"))

    return stream_job(stream.sparkSession, stream, lambda batch, _: batch, totals, "running-balances", output, checkpoint)
