"""SimHash near duplicates, with pigeonring filtering.

Fingerprints of 64 bits are cut into five segments on a ring. If two of them differ in at most two
bits, then from some segment on, every chain of consecutive segments keeps within its proportional
share of the two bits (l * 2 / 5 for l segments, rounded down: 0, 0, 1, 1, 2). The first two
segments of that chain are therefore equal and serve as join key; the longer chains prune
candidates before all 64 bits are compared.

A key shared by very many different fingerprints would give pairs that grow with the square of
their number. Such fingerprints are linked another way, exact and linear: two fingerprints differ
in at most two bits exactly if some 64-bit value is within one bit of both, so each is listed
under its 65 neighbouring values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.operators.graph import connected_components
from quarry.session import read_table

SEED = 42
BITS, DISTANCE, SEGMENTS = 64, 2, 5
PAIRED = 32  # keys with more different fingerprints are linked by neighbouring values
_BYTES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, words: int = 3) -> np.ndarray:
    """XXH64 of every run of ``words`` words, A-Z in lower case; a shorter text is one shingle."""
    split = text.encode().lower().split() if text else []  # bytes: ASCII letters and white space only
    if len(split) > words:
        shingles = map(b" ".join, zip(*(split[i:] for i in range(words))))
    else:
        shingles = [b" ".join(split)] if split else []
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The majority of every bit; zero without hashes."""
    if not len(hashes):
        return 0
    starts = np.arange(0, len(hashes), 255)  # so that sums of single bits fit in a byte
    bits = np.empty((8, 8), np.int64)  # [bit of its byte, byte]
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _BYTES, starts)
        bits[shift] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits((bits * 2 > len(hashes)).T.reshape(-1), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(text: Column | str, words: int = 3) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(shingle_hashes(t.as_py(), words)) for t in batch], pa.int64())

    return of(text)


def _mask(start: int, segments: int) -> int:
    """Bits of so many consecutive segments on the ring, as a signed 64-bit integer."""
    edges = [BITS * i // SEGMENTS for i in range(SEGMENTS + 1)]
    bits = sum(1 << b for i in range(segments) for b in range(edges[(start + i) % SEGMENTS], edges[(start + i) % SEGMENTS + 1]))
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def links(values: DataFrame) -> DataFrame:
    """Edges (src, dst) between distinct fingerprints (``value``) of at most two differing bits:
    all of them, but where a key is crowded only enough to connect the same fingerprints."""
    keyed = values.select("value", F.posexplode(F.array(*[F.col("value").bitwiseAND(F.lit(_mask(i, 2))) for i in range(SEGMENTS)])).alias("start", "key"))
    keys = keyed.groupBy("start", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(keyed.join(keys, ["start", "key"]))

    few = shared.where(F.col("n") <= PAIRED)
    pairs = few.select("start", "key", F.col("value").alias("src")).join(few.select("start", "key", F.col("value").alias("dst")), ["start", "key"]).where("src < dst")
    differ = F.col("src").bitwiseXOR(F.col("dst"))
    in_budget = lambda length: F.element_at(F.array(*[F.bit_count(differ.bitwiseAND(F.lit(_mask(i, length)))) for i in range(SEGMENTS)]), F.col("start") + 1) <= length * DISTANCE // SEGMENTS
    candidates = pairs.where(in_budget(3) & in_budget(4))
    near = candidates.where(F.bit_count(differ) <= DISTANCE).select("src", "dst")

    crowded = shared.where(F.col("n") > PAIRED).select("value").distinct()
    one_bit = [0, *[1 << b for b in range(BITS - 1)], -(1 << (BITS - 1))]
    around = crowded.select("value", F.explode(F.transform(F.array(*map(F.lit, one_bit)), lambda b: b.bitwiseXOR(F.col("value")))).alias("point"))
    # At most 65 fingerprints meet in a point, and any two of them differ in two bits or fewer.
    met = around.groupBy("point").agg(F.collect_set("value").alias("values")).where(F.size("values") > 1)
    joined = met.select(F.array_min("values").alias("src"), F.explode("values").alias("dst")).where("src <> dst")
    return near.unionByName(joined).distinct()


def near_duplicates(documents: DataFrame, words: int = 3) -> DataFrame:
    """Groups of documents (doc_id, text) whose fingerprints are linked, directly or through
    others: doc_id, ``value`` (fingerprint) and ``component_id``, the smallest doc_id of the group.

    Texts without words have fingerprint zero. Documents without an id get their group's id, or
    null if none of the group has one; repeated rows are kept."""
    marked = stored(documents.select("doc_id", fingerprints("text", words).alias("value")))
    values = stored(marked.groupBy("value").agg(F.min("doc_id").alias("first")))
    groups = connected_components(links(values.select("value")))
    labelled = values.join(groups.select(F.col("id").alias("value"), "component"), "value", "left").withColumn("component", F.coalesce("component", "value"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(labelled.join(smallest, "component").select("value", "component_id"), "value").select("doc_id", "value", "component_id")


def without_near_duplicates(documents: DataFrame, words: int = 3) -> DataFrame:
    """One document of each group: the one with the smallest id. Rows that repeat its id and
    text go too; a group whose documents have no ids keeps the smallest text."""
    hashed = documents.withColumns({"_row1": F.xxhash64("doc_id", "text"), "_row2": F.xxhash64("text", F.lit(1), "doc_id")})
    marked = stored(hashed.select("doc_id", "_row1", "_row2", fingerprints("text", words).alias("value")))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row1", "_row2")
    values = stored(marked.groupBy("value").agg(F.min(order).alias("first")))
    groups = connected_components(links(values.select("value")))
    kept = (values.join(groups.select(F.col("id").alias("value"), "component"), "value", "left")
            .groupBy(F.coalesce("component", "value").alias("component")).agg(F.min("first").alias("first")).select("first._row1", "first._row2"))
    return hashed.join(kept, ["_row1", "_row2"], "left_semi").dropDuplicates(["_row1", "_row2"]).select(*documents.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table, with readable fingerprints."""
    return near_duplicates(read_table(spark, root, "documents")).select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
