"""Running stream queries into restartable, exactly-once output tables.

A stream job is a micro-batch function that turns each batch into *partial* rows that can
be merged (additive counts, distinct keys, per-batch top-k candidates), plus a merge step
that folds all partials into the answer. The sink writes each micro-batch's partials to
``<output>/_batch=<id>`` with overwrite, so a batch replayed after a failure or restart
replaces its own output instead of duplicating it; the checkpoint records which batches
are done. Because partials merge exactly, the answer does not depend on how the stream
was cut into micro-batches, and no per-key state grows inside the streaming engine.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_if_written, scratch_path

log = logging.getLogger(__name__)

BATCH_COLUMN = "_batch"


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet`` as a file stream (schema from the
    table itself); new files added under the same path arrive as new micro-batches. A micro-batch has at
    most ``max_files_per_trigger`` files, so the first one isn't the whole of a large table."""
    path = os.path.join(root, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob lets the stream address a table stored as a single file or as a folder; this one
    # matches the table alone, not names that only begin like it.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_partials(stream: DataFrame, partial: Callable[[DataFrame, int], DataFrame],
                 output: str, checkpoint: str, query_name: str | None = None) -> None:
    """Run ``stream`` until the available input is processed, writing ``partial(batch, id)``
    of every micro-batch to ``output/_batch=<id>`` (overwrite, hence replay-safe)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        partial(batch, batch_id).write.mode("overwrite").parquet(
            f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


def read_partials(spark: SparkSession, output: str, template: DataFrame) -> DataFrame:
    """All partial rows written so far (with ``_batch``), or an empty frame of the same
    schema when no batch has produced output."""
    written = read_if_written(spark, output)
    return written if written is not None else template.limit(0).withColumn(BATCH_COLUMN, F.lit(0).cast("int"))


def stream_job(spark: SparkSession, stream: DataFrame,
               partial: Callable[[DataFrame, int], DataFrame],
               merge: Callable[[DataFrame], DataFrame], name: str,
               output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run a partial/merge stream job to completion and return the merged answer.

    ``output`` and ``checkpoint`` default to new folders under the shared checkpoint root;
    passing the same ones again resumes the stream where it stopped.
    """
    output = output or scratch_path(spark, f"{name}-out")
    checkpoint = checkpoint or scratch_path(spark, f"{name}-ckpt")
    run_partials(stream, partial, output, checkpoint, query_name=None)
    empty = spark.createDataFrame([], stream.schema)
    parts = read_partials(spark, output, partial(empty, -1))
    return merge(parts)


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files in ``folder`` as a stream of lines (column ``value``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)
