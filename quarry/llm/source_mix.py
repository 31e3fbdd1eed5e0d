"""Mixing sources to target weights by systematic sampling.

Every document has an expected number of copies, the same within a source: its source's target
divided by its source's size. The expected copies are summed along each source, one random offset
is added, and a document is emitted once for each integer boundary that the running sum crosses
in it. Along a source, documents are ordered by length class, so long and short ones are drawn in
proportion and the words taken come near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Target of every source. ``sizes`` has one row for each source (key, source_size).

    Sources in order of key take ``weights`` in turn and split ``share`` times the total size. No
    source gets more than ``most`` times its size; what it can't take is shared by weight among
    the others. Sources fill up in order of size for weight, so one sorted pass finds the level.
    The windows see one row for each source, not for each document."""
    turn = (F.pmod(F.row_number().over(Window.orderBy("key")) - 1, F.lit(len(weights))) + 1).cast("int")
    weighed = sizes.select("*", F.element_at(F.array(*map(F.lit, map(float, weights))), turn).alias("weight"))
    everyone = Window.partitionBy()
    fuller = Window.orderBy(F.col("source_size") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(fuller), F.lit(0))
    left = F.lit(float(share)) * F.sum("source_size").over(everyone) - F.lit(float(most)) * before("source_size")
    levels = weighed.select("*", (left / (F.sum("weight").over(everyone) - before("weight"))).alias("level"))
    fits = F.col("level") * F.col("weight") <= most * F.col("source_size")
    first = F.min(F.when(fits, F.struct(F.col("source_size") / F.col("weight"), "key", "level"))).over(everyone)["level"]
    target = F.least(F.col("weight") * F.coalesce(first, F.lit(float("inf"))), F.lit(float(most)) * F.col("source_size"))
    return levels.select("key", "source_size", target.alias("target"))


def _offset(seed: int) -> Column:
    """The same number in [0, 1) for a source in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("key")), F.lit(1 << 30)) / F.lit(float(1 << 30))


def sample_copies(documents: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``copies``, source_size and target to documents (doc_id, key, size).

    Running sums are taken in two steps, so a source of any size is spread over many tasks: rows
    fall into groups by source, length class and a hash of the id; the groups' sums give every
    group its start, and rows add their own place in their group."""
    classed = documents.withColumn("length", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
    classes = (classed.groupBy("key", "length").agg(F.count(F.lit(1)).alias("rows")).join(targets, "key")
               .select("key", "length", "source_size", "target", F.ceil(F.col("rows") / GROUP_ROWS).alias("parts")))
    grouped = (classed.join(classes, ["key", "length"])
               .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")))
    along = Window.partitionBy("key").orderBy("length", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (grouped.groupBy("key", "length", "part").agg(F.count(F.lit(1)).alias("rows"))
              .select("key", "length", "part", F.coalesce(F.sum("rows").over(along), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("key", "length", "part").orderBy("size", "doc_id"))
    # Expected copies are equal within a source, so their running sum is a product, free of drift.
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = lambda n: F.floor(n * expected + _offset(seed))
    return (grouped.withColumn("inside", inside).join(starts, ["key", "length", "part"])
            .withColumn("place", F.col("start") + F.col("inside"))
            .select(*documents.columns, "source_size", "target", (crossed(F.col("place")) - crossed(F.col("place") - 1)).alias("copies")))


def document_sizes(documents: DataFrame, *keep: str) -> DataFrame:
    """doc_id, ``key`` (sorts sources by code point, null last), size in words (null text: 0), and
    the columns to keep."""
    key = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source"))
    return documents.select("doc_id", key.alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *keep)


def document_copies(documents: DataFrame, *keep: str, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes every document: doc_id, key, size, source_size, target, copies."""
    sizes = stored(document_sizes(documents, *keep))
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    return sample_copies(sizes, source_targets(sources, list(weights), share, most))


def mix(documents: DataFrame) -> DataFrame:
    """The mixed documents themselves, each as often as it was drawn. Rows are told apart by
    hashes of id, source and text; what equal rows got is added up."""
    hashed = documents.withColumns({"_row1": F.xxhash64("doc_id", "source", "text"), "_row2": F.xxhash64("text", F.lit(1), "source", "doc_id")})
    drawn = document_copies(hashed, "_row1", "_row2").groupBy("_row1", "_row2").agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    once = hashed.join(drawn, ["_row1", "_row2"]).dropDuplicates(["_row1", "_row2"])
    return once.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*documents.columns)


def document_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target. Documents
    without words or without a source are mixed like others; equal rows count one by one."""
    mixed = document_copies(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", F.col("target").cast("double").alias("target"), (F.col("size") * F.col("copies")).alias("taken"), "copies")
