"""Tokenized corpora as compressed files, in document order.

Documents are range-partitioned by id, so every task tokenizes and writes one stretch of the
global order. A stretch is written as rows of blocks: each block holds the ids of whole documents
(an end id after each), coded by :mod:`quarry.llm.range_coder`, and can be read on its own.
Spark's Parquet writer carries the blocks, so a lost executor leaves no partial files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import load_encoder, tokenizer_file
from quarry.llm.range_coder import decode_block, encode_block
from quarry.session import read_table, scratch_path

BLOCK_IDS = 1 << 20
BLOCKS = "stretch int, block int, ids_before bigint, vocabulary int, doc_ids array<bigint>, lengths array<int>, payload binary"
_BLOCKS = pa.schema({"stretch": pa.int32(), "block": pa.int32(), "ids_before": pa.int64(), "vocabulary": pa.int32(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32()), "payload": pa.binary()})
_DOCUMENTS = pa.schema({"stretch": pa.int32(), "start": pa.int64(), "doc_id": pa.int64(), "ids": pa.binary()})


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize ``documents`` (doc_id, text) and write them to ``path`` in ascending order of
    doc_id; null ids come first, equal ids in an order that depends on their texts only. Null texts hold the end id
    alone. A block closes with the document that fills it, so no document is split."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        vocabulary = encoder.tokenizer.get_vocab_size()
        stretch, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        parts: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            payload = encode_block(np.frombuffer(b"".join(parts), "<u4"), vocabulary)
            row = [stretch, block, before, vocabulary, doc_ids, [len(p) // 4 for p in parts], payload]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCKS)], schema=_BLOCKS)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                parts.append(ids + end)
                doc_ids.append(doc_id)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield close()
                    before, block, size = before + size, block + 1, 0
                    doc_ids, parts = [], []
        if parts:
            yield close()

    (documents.select("doc_id", "text")
     .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, ``start`` (ids of all documents before it) and
    ``ids`` (little-endian unsigned 32-bit integers, end id included)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = decode_block(row["payload"], row["vocabulary"]).tobytes()
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                texts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array([row["stretch"]] * len(texts), pa.int32()), pa.array(starts + row["ids_before"]), pa.array(row["doc_ids"], pa.int64()), pa.array(texts, pa.binary())], schema=_DOCUMENTS)

    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("stretch").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    # One row for each task that wrote, so both the window and the broadcast are small.
    offsets = sizes.select("stretch", F.coalesce(F.sum("n").over(Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    documents = blocks.mapInArrow(decode, "stretch int, start bigint, doc_id bigint, ids binary")
    return documents.join(F.broadcast(offsets), "stretch").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "ids")


def token_file_digest(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the documents as token files in the shared folder, read them back, and return for
    each document its place, its number of ids and their crc32."""

    @F.arrow_udf("bigint")
    def crc32(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x.as_buffer()) for x in ids], pa.int64())

    path = scratch_path(spark, "token-files")
    write_token_files(documents, path, tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id)
    return read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), crc32("ids").alias("ids_crc32"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files of the whole documents table, checked by reading them back."""
    return token_file_digest(spark, read_table(spark, root, "documents"))
