"""Removes passages of text that stand in an earlier document, word for word.

Comparing every document with every shard of the corpus would grow with its square. Instead,
documents are cut into overlapping segments by content: each window of words belongs to the run of
``KEY`` words in it whose hash is the smallest, and neighbouring windows with the same run make up
a segment. Equal windows choose equal runs, so they meet in the shard of that run, wherever they come
from. A shard holds an FM-index (:mod:`quarry.llm.fm_index`) of its segments, through which all
segments are streamed; windows that an earlier document also has are reported.

Runs of words that very many documents share would fill one shard. They are chosen only by windows
that have no others, and those segments are dealt by document: each shard finds the repeats among its
own documents, and only the first of them are compared across shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.fm_index import FMIndex
from quarry.llm.stored import stored
from quarry.session import read_table

WINDOW = 13
KEY = 3
SHARD_BYTES = 32 << 20  # text of a shard's segments, about
BUFFER_BYTES = 48 << 20  # text of the segments that a task packs at a time
SAMPLE = 2000  # documents among which common runs of words are looked for; they only steer the dealing
COMMON = 0.01  # share of the sampled documents that makes a run common
NO_ID = np.iinfo(np.int64).max

_PACK = pa.schema({"shard": pa.int64(), "keys": pa.binary(), "doc_ids": pa.binary(), "texts": pa.binary(), "starts": pa.binary(), "common": pa.binary(), "segments": pa.binary()})
PACK = "shard bigint, keys binary, doc_ids binary, texts binary, starts binary, common binary, segments binary"
_FOUND = pa.schema({"doc_id": pa.int64(), "text_id": pa.int32(), "start": pa.int32(), "stop": pa.int32(), "segment": pa.binary(), "key": pa.int64()})
FOUND = "doc_id bigint, text_id int, start int, stop int, segment binary, key bigint"


def run_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of the ``KEY`` words from each position on."""
    single = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(1)), np.uint64, len(words))
    runs = max(0, len(words) - KEY + 1)
    out = single[:runs].copy()
    for i in range(1, KEY):
        out = out * np.uint64(0x9E3779B97F4A7C15) + single[i : runs + i]
    return out ^ out >> np.uint64(32)


def segments(words: list[bytes], window: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last word (exclusive) of each segment, its key and whether that is a common run."""
    runs = run_hashes(words)
    rare_first = runs >> np.uint64(1)
    if len(common):
        found = common[np.minimum(np.searchsorted(common, runs), len(common) - 1)] == runs
        rare_first |= found.astype(np.uint64) << np.uint64(63)
    choices = window - KEY + 1
    chosen = np.lib.stride_tricks.sliding_window_view(rare_first, choices).argmin(axis=1) + np.arange(len(runs) - choices + 1)
    starts = np.flatnonzero(np.diff(chosen, prepend=-1))
    ends = np.append(starts[1:], len(chosen)) + window - 1
    return starts, ends, runs[chosen[starts]], rare_first[chosen[starts]] >> np.uint64(63) == 1


def common_runs(documents: DataFrame, rows: int) -> np.ndarray:
    """Hashes of runs of words that many documents hold, in ascending order."""
    step = max(1, rows // SAMPLE)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(run_hashes(text.as_py().encode().split())).view(np.int64))], ["run"])

    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).where("text IS NOT NULL").select("text")
    counts = sample.mapInArrow(of, "run bigint").groupBy("run").count().where(F.col("count") >= max(10, COMMON * min(rows, SAMPLE)))
    return np.sort(counts.toPandas()["run"].to_numpy(np.int64).view(np.uint64))


def packed(shards: np.ndarray, keys: np.ndarray, doc_ids: np.ndarray, texts: np.ndarray, starts: np.ndarray, common: np.ndarray, parts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Segments as one compressed row for each shard."""
    compress = zstandard.ZstdCompressor(level=5).compress
    order = np.lexsort((keys, shards))
    for own in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
        if len(own):
            columns = [compress(x[own].tobytes()) for x in (keys, doc_ids, texts, starts, common)]
            row = [int(shards[own[0]]), *columns, compress(b"\n".join([parts[i] for i in own.tolist()]))]
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _PACK)], schema=_PACK)


def dealt(documents: DataFrame, shards: int, window: int, common: np.ndarray) -> DataFrame:
    """Segments of all documents (doc_id, text_id, text), packed by shard."""
    sent = documents.sparkSession.sparkContext.broadcast(common)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        parts: list[bytes] = []
        size = 0
        for batch in batches:
            for doc_id, text_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                if len(words) < window:
                    continue
                starts, ends, keys, is_common = segments(words, window, sent.value)
                offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
                joined = b" ".join(words)
                parts += [joined[a:b] for a, b in zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())]
                shard = np.where(is_common, text_id % shards, (keys % np.uint64(shards)).astype(np.int64))
                kept.append((shard, (keys >> np.uint64(32)).astype(np.uint32), np.full(len(keys), NO_ID if doc_id is None else doc_id), np.full(len(keys), text_id, np.int32), starts.astype(np.int32), is_common))
                size += int((offsets[ends] - offsets[starts]).sum())
                if size >= BUFFER_BYTES:
                    yield from packed(*map(np.concatenate, zip(*kept)), parts)
                    kept, parts, size = [], [], 0
        if kept:
            yield from packed(*map(np.concatenate, zip(*kept)), parts)

    return documents.mapInArrow(deal, PACK)


def repeats(keys: np.ndarray, doc_ids: np.ndarray, texts: np.ndarray, starts: np.ndarray, common: np.ndarray, parts: list[bytes], window: int) -> pa.RecordBatch:
    """Repeated passages among the segments of a shard, and the segments with common keys that hold
    the first occurrence of a window here."""
    order = np.lexsort((doc_ids, keys))
    edge = np.flatnonzero(np.diff(keys[order].astype(np.int64), prepend=-1))
    last = np.append(edge[1:], len(order)) - 1
    shared = doc_ids[order[edge]] < doc_ids[order[last]]  # in at least two documents
    some = np.sort(order[np.repeat(shared, last - edge + 1) | common[order]])
    keys, doc_ids, texts, starts, common = (x[some] for x in (keys, doc_ids, texts, starts, common))
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    number = np.fromiter((numbers[parts[i]] for i in some.tolist()), np.int64, len(some))
    if not len(some):
        return pa.RecordBatch.from_pylist([], schema=_FOUND)

    codes: dict[bytes, int] = defaultdict(count(1).__next__)
    words = b" \n ".join(numbers).split(b" ")
    codes[b"\n"] = 0
    text = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    text = np.append(text, 0)
    ends = np.flatnonzero(text == 0)
    begins = np.concatenate([[0], ends[:-1] + 1])
    index = FMIndex(text, window)
    earliest = np.full(len(numbers), NO_ID)
    np.minimum.at(earliest, number, doc_ids)
    owner = np.append(np.repeat(earliest, ends - begins + 1), NO_ID)[: len(text)]
    first = np.minimum.reduceat(owner[index.order], index.first)  # document that has a window first
    group = index.windows(text, begins, ends)

    windows = (ends - begins - window + 1)[number]  # of every segment, also of equal ones
    segment = np.repeat(np.arange(len(some)), windows)
    inside = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    earlier = first[group[begins[number][segment] + inside]]
    lost = earlier < doc_ids[segment]
    begin = np.flatnonzero(lost & ~(np.append(False, lost[:-1]) & (inside > 0)))
    end = np.flatnonzero(lost & ~(np.append(lost[1:], False) & np.append(inside[1:] > 0, False)))
    leading = np.unique(segment[common[segment] & ~lost])
    of = np.concatenate([segment[begin], leading])
    start = np.concatenate([starts[segment[begin]] + inside[begin], starts[leading]])
    stop = np.concatenate([starts[segment[end]] + inside[end] + window, starts[leading]])
    texts_of = [None] * len(begin) + [parts[i] for i in some[leading].tolist()]
    columns = [doc_ids[of], texts[of], start, stop, texts_of, keys[of]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)


def searched(packs: DataFrame, window: int) -> DataFrame:
    """Repeated passages (start, stop) of all shards; rows with a ``segment`` are first occurrences."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (np.uint32, np.int64, np.int32, np.int32, bool)
        unpack = zstandard.ZstdDecompressor().decompress
        shard, columns, parts = None, [], []
        for batch in batches:
            for i in range(batch.num_rows):
                number, *row = (c[i].as_py() for c in batch.columns)
                if columns and number != shard:
                    yield repeats(*map(np.concatenate, zip(*columns)), parts, window)
                    columns, parts = [], []
                shard = number
                columns.append(tuple(np.frombuffer(unpack(x), kind) for x, kind in zip(row, kinds)))
                parts += unpack(row[-1]).split(b"\n")
        if columns:
            yield repeats(*map(np.concatenate, zip(*columns)), parts, window)

    return packs.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, FOUND)


def repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Passages of documents (doc_id, text_id, text) that stand in one with a smaller doc_id: doc_id,
    text_id and ``passages``, an array of first and last word (exclusive), which may overlap."""
    rows, size = documents.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    shards = 1 + 3 * (size or 0) // SHARD_BYTES
    found = stored(searched(dealt(documents, shards, window, common_runs(documents, rows)), window))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts, starts, _, parts, keys = batch.columns
            keys = keys.to_numpy()
            yield from packed(keys % shards, keys.astype(np.uint32), doc_ids.to_numpy(), texts.to_numpy(), starts.to_numpy(), np.zeros(len(keys), bool), parts.to_pylist())

    across = searched(found.where("segment IS NOT NULL").mapInArrow(pack, PACK), window)
    passages = found.where("segment IS NULL").union(across)
    return passages.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("start", "stop")).alias("passages"))  # bounded by the text's own words


def without_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents (doc_id, text) without the words that lie in a window of so many words which also
    starts in a document with a smaller doc_id: doc_id, ``text`` (the words kept, with single
    spaces), n_words and n_removed.

    Words are parted by ASCII white space. Documents that share an id keep the passages they have in
    common, and documents without id come last. Null and empty texts have no words and give an empty text."""
    key = [F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc_id"), F.hash("text").alias("text_id")]
    passages = repeated_passages(documents.select(*key, "text"), window)

    @F.arrow_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def cut(texts: pa.Array, passages: pa.Array) -> pa.Array:
        kept, sizes, removed = [], [], []
        for text, found in zip(texts, passages):
            words = (text.as_py() or "").encode().split()
            sizes.append(len(words))
            if found.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, found.values.field("start").to_numpy(), 1)
                np.add.at(change, found.values.field("stop").to_numpy(), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])

    joined = documents.select(*key, "text").join(passages, ["doc_id", "text_id"], "left").withColumn("cut", cut("text", "passages"))
    return joined.select(F.when(F.col("doc_id") < int(NO_ID), F.col("doc_id")).alias("doc_id"), "cut.text", "cut.n_words", "cut.n_removed")


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without passages of earlier ones: counts and a digest."""
    return without_repeated_passages(read_table(spark, root, "documents")).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
