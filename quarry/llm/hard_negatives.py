"""Hard negatives for contrastive training: rows of another label that score almost as high for an
anchor as its positives do.

Vectors are kept as integers, and scores are their inner products. Every row also has a one-bit
code: its vector is rotated at random and only the signs are kept. The stored alignment is the
cosine ``a`` between the vector and its code. As the part of the vector that the code doesn't
explain is at right angles to the code, the Cauchy-Schwarz inequality bounds the cosine to any
anchor: it lies within ``sqrt(1 - a^2) * sqrt(1 - e^2)`` of ``a * e``, where ``e`` is the cosine
between code and anchor, which popcounts give. Only rows whose interval reaches the scores looked
for are scored. The intervals always hold, so no row is lost.

Anchors are a share of all rows. They are taken in blocks of bounded size; every block is sent to
all tasks, which pass over their own rows. Rows are never moved and never grouped by label.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.session import read_table

SCALE = 256  # components become floor(SCALE * x)
BLOCK_BYTES = 16 << 20  # vectors of the anchors that are sent out at a time
PLANES = 6  # bits to which an anchor's rotated components are rounded for the popcounts
TILE = 64  # anchors compared at a time
SEED = 7

INDEX = "vec_id bigint, label bigint, vector binary, code binary, norm double, alignment double"
_INDEX = pa.schema({"vec_id": pa.int64(), "label": pa.int64(), "vector": pa.binary(), "code": pa.binary(), "norm": pa.float64(), "alignment": pa.float64()})
_FOUND = pa.schema({"request": pa.int32(), "vec_id": pa.int64(), "score": pa.int64()})


def rotated(vectors: np.ndarray) -> np.ndarray:
    """The same random rotation of all rows: sign flips and Walsh-Hadamard transforms, in turn."""
    width = max(64, 1 << max(0, vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors
    for signs in np.random.default_rng(SEED).choice([-1.0, 1.0], (3, width)):
        out *= signs
        step = 1
        while step < width:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
            step *= 2
        out /= np.sqrt(width)
    return out


def as_bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    return np.packbits(flags, axis=-1, bitorder="little").view(np.uint64)


def padded(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix: missing components at the end are 0, null ones not a number."""
    lengths = np.array(column.value_lengths().fill_null(0))
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def encoded(rows: DataFrame, width: int) -> DataFrame:
    """The usable ones of the rows (vec_id, label, embedding) with their codes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = padded(batch.column(2), width)
            usable = np.isfinite(values).all(axis=1)
            vectors = np.clip(np.floor(SCALE * values[usable]), -(2**31), 2**31 - 1)
            norms = np.linalg.norm(vectors, axis=1)
            turned = rotated(vectors)
            alignment = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / np.where(norms > 0, norms, 1)
            kept = batch.filter(pa.array(usable))
            columns = [kept.column(0), kept.column(1), [v.tobytes() for v in vectors.astype("<i4")], [c.tobytes() for c in as_bits(turned >= 0)], norms, alignment]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _INDEX)], schema=_INDEX)

    return rows.mapInArrow(encode, INDEX)


def matrix(column: pa.Array, kind: str) -> np.ndarray:
    """A column of equally long byte strings as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


class Anchors:
    """A block of anchors, ready for comparison with rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(np.float64)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        turned = rotated(self.vectors / np.where(self.norms > 0, self.norms, 1)[:, None])
        self.low = turned.min(axis=1)
        self.step = np.maximum(turned.max(axis=1) - self.low, 1e-12) / ((1 << PLANES) - 1)
        rounded = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = np.stack([as_bits(rounded >> p & 1) for p in range(PLANES)])  # [plane, anchor, word]
        back = self.low[:, None] + rounded * self.step[:, None]
        self.total, self.width = back.sum(axis=1), turned.shape[1]
        self.error = np.abs(turned - back).sum(axis=1) / np.sqrt(self.width) + 1e-9

    def intervals(self, some: slice, codes: np.ndarray, norms: np.ndarray, alignment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the scores of rows (down) with some of the anchors (across)."""
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        weighted = np.zeros((len(codes), len(self.ids[some])), np.int32)
        for plane in range(PLANES):
            for word in range(codes.shape[1]):
                weighted += np.bitwise_count(codes[:, word, None] & self.planes[plane, some, word]).astype(np.int32) << plane
        cosine = (2 * (weighted * self.step[some] + ones[:, None] * self.low[some]) - self.total[some]) / np.sqrt(self.width)
        rest = np.sqrt(np.maximum(0, 1 - alignment**2))[:, None]
        away = np.sqrt(1 - np.maximum(0, np.minimum(1, np.abs(cosine)) - self.error[some]) ** 2)
        middle, reach = alignment[:, None] * cosine, alignment[:, None] * self.error[some] + rest * away + 1e-9
        length = norms[:, None] * self.norms[some]
        return (middle - reach) * length, (middle + reach) * length


def scores(rows: np.ndarray, anchors: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Integer inner products, at least where wanted (elsewhere they may be missing: the lowest integer)."""
    exact = max(1.0, np.abs(rows).max(initial=0)) * max(1.0, np.abs(anchors).max(initial=0)) * rows.shape[1] < 2**53
    if exact and wanted.mean() > 0.02:  # one matrix product costs less than many single ones
        return (rows @ anchors.T).astype(np.int64)
    out = np.full(wanted.shape, np.iinfo(np.int64).min)
    for column in np.flatnonzero(wanted.any(axis=0)):
        at = np.flatnonzero(wanted[:, column])
        out[at, column] = rows[at].astype(np.int64) @ anchors[column].astype(np.int64)
    return out


def best(request: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first k of every request, by score and then id; repeated rows count once."""
    order = np.lexsort((ids, -score, request))
    request, ids, score = request[order], ids[order], score[order]
    new = np.ones(len(order), bool)
    new[1:] = (request[1:] != request[:-1]) | (ids[1:] != ids[:-1]) | (score[1:] != score[:-1])
    request, ids, score = request[new], ids[new], score[new]
    kept = np.arange(len(request)) - np.searchsorted(request, request) < k
    return request[kept], ids[kept], score[kept]


def search(index: DataFrame, anchors: Anchors, request: dict[str, np.ndarray], same_label: bool, k: int) -> DataFrame:
    """For every request, the k best rows of the anchor's label or of others: request, vec_id,
    score, rank. A request names its ``anchor`` (by place, ascending) and the ``low`` and ``high`` ends of the
    scores it takes."""
    sent = index.sparkSession.sparkContext.broadcast((anchors, request))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, asked = sent.value
        low, high = asked["low"].copy(), asked["high"]
        found = (np.empty(0, np.int64),) * 3
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
            vectors, codes = matrix(batch.column(2), "<i4").astype(np.float64), matrix(batch.column(3), np.uint64)
            norms, alignment = (batch.column(i).to_numpy() for i in (4, 5))
            new = [found]
            for start in range(0, len(anchors.ids), TILE):
                some = slice(start, start + TILE)
                first, last = np.searchsorted(asked["anchor"], [start, start + TILE])
                if first == last:
                    continue
                of = asked["anchor"][first:last] - start
                allowed = ((labels[:, None] == anchors.labels[some]) == same_label) & (ids[:, None] != anchors.ids[some])
                floor, ceiling = np.full(len(anchors.ids[some]), np.inf), np.full(len(anchors.ids[some]), -np.inf)
                np.minimum.at(floor, of, low[first:last])
                np.maximum.at(ceiling, of, high[first:last])
                least, most = anchors.intervals(some, codes, norms, alignment)
                allowed &= (most >= floor) & (least <= ceiling)
                if not allowed.any():
                    continue
                score = scores(vectors, anchors.vectors[some], allowed)
                for r in range(first, last):
                    column = asked["anchor"][r] - start
                    at = np.flatnonzero(allowed[:, column] & (score[:, column] >= low[r]) & (score[:, column] <= high[r]))
                    if len(at) > 4 * k:  # all that tie with the k-th stay
                        own = score[at, column]
                        at = at[own >= np.partition(own, len(own) - k)[len(own) - k]]
                    new.append((np.full(len(at), r), ids[at], score[at, column]))
            found = best(*map(np.concatenate, zip(*new)), k)
            full = np.flatnonzero(np.bincount(found[0], minlength=len(low)) == k)
            # Requests are in order, and so are their rows: the last one is the k-th best so far.
            low[full] = np.maximum(low[full], found[2][np.searchsorted(found[0], full, "right") - 1])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(found, _FOUND)], schema=_FOUND)

    # Every task returns at most k rows for a request.
    order = Window.partitionBy("request").orderBy(F.desc("score"), "vec_id")
    return index.mapInArrow(scan, "request int, vec_id bigint, score bigint").distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: tuple[int, int] = (4, 5)) -> DataFrame:
    """Hard negatives of the rows (vec_id, label, embedding) for which ``is_anchor`` holds:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Positives are the best rows of the anchor's label, negatives the best of other labels that
    score no higher than the positive and at least ``least`` (a fraction) of it. Equal scores go by
    vec_id. Rows without id, label or vector, or with a component that is null or not finite, take
    no part. Shorter vectors are filled up with zeros, components are held within 32 bits, and
    repeated rows count once. Without anchors or positives there are no rows."""
    spark = rows.sparkSession
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    index = stored(encoded(usable, width))
    anchors = index.where(is_anchor)
    blocks = -(-anchors.count() * width * 8 // BLOCK_BYTES)
    parts = []
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        own = part.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.*").orderBy("vec_id").toArrow().combine_chunks()
        if not len(own):
            continue
        own = own.to_batches()[0]
        sent = Anchors(own.column(0).to_numpy(), own.column(1).to_numpy(), matrix(own.column(2), "<i4"))
        every = np.arange(len(own))
        limits = np.iinfo(np.int64)
        near = search(index, sent, {"anchor": every, "low": np.full(len(own), limits.min + 1), "high": np.full(len(own), limits.max)}, True, positives)
        near = near.orderBy("request", "rank").toPandas()  # a few rows for each anchor of the block
        high = near["score"].to_numpy(np.int64)
        of = near["request"].to_numpy(np.int64)
        low = -(-high * least[0] // least[1])
        hard = search(index, sent, {"anchor": of, "low": low, "high": high}, False, negatives)
        asked = spark.createDataFrame(pa.table({"request": np.arange(len(of), dtype=np.int32), "anchor_id": sent.ids[of], "positive_id": near["vec_id"].to_numpy(np.int64), "positive_score": high}))
        parts.append(hard.join(F.broadcast(asked), "request").select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    nothing = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    return reduce(DataFrame.union, parts) if parts else nothing


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector of the embeddings table, whose labels are
    shifted by one for every seventh vector."""
    rows = read_table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
