"""Aggregates defined by their steps, for use on whole records or by name in SQL.

An :class:`Aggregate` reduces a batch of records to a small buffer, merges buffers, and turns the
last one into a result. Tasks reduce their own rows, so only buffers are moved, and the result
doesn't depend on how the rows are spread.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FAN_IN = 64  # buffers that one task merges


@dataclass(frozen=True)
class Aggregate:
    """``start`` is the buffer of no rows. ``add`` takes a buffer and a batch (a table of whole records, or the
    column given in SQL), ``merge`` two buffers. Neither may depend on the order of rows."""

    start: Any
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]


def aggregate_records(records: DataFrame, aggregate: Aggregate) -> Any:
    """The aggregate of all rows. Each task sends one buffer; they are merged in rounds of ``FAN_IN``,
    and the driver gets the last ones only."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"buffer": [pickle.dumps(reduce(aggregate.add, batches, aggregate.start))]})

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = (pickle.loads(b.as_py()) for batch in batches for b in batch.column(0))
        yield pa.RecordBatch.from_pydict({"buffer": [pickle.dumps(reduce(aggregate.merge, buffers, aggregate.start))]})

    tasks = records.rdd.getNumPartitions()
    buffers = records.mapInArrow(partial, "buffer binary")
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        buffers = buffers.repartition(tasks).mapInArrow(combine, "buffer binary")
    return aggregate.finish(reduce(aggregate.merge, (pickle.loads(bytes(row[0])) for row in buffers.toLocalIterator()), aggregate.start))


def register_aggregate(spark: SparkSession, name: str, aggregate: Aggregate, result: str) -> None:
    """Make the aggregate callable from SQL in two steps: ``<name>_partial(column)`` gives the buffer of a
    part of a group, ``<name>(buffer)`` the result of all its parts::

        SELECT key, name(part) FROM (SELECT key, name_partial(x) AS part FROM t GROUP BY key, salt) GROUP BY key

    With a salt in the inner grouping, a group that holds most rows is spread over many tasks."""

    @F.arrow_udf("binary")
    def partial(values: pa.Array) -> bytes:
        return pickle.dumps(aggregate.add(aggregate.start, values))

    @F.arrow_udf(result)
    def final(buffers: pa.Array) -> float:
        return aggregate.finish(reduce(aggregate.merge, map(pickle.loads, buffers.to_pylist()), aggregate.start))

    spark.udf.register(f"{name}_partial", partial)
    spark.udf.register(name, final)
