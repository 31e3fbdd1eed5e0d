"""Line deduplication with a tree of templates, as log parsers build it.

The tree has a fixed depth: lines are parted by their number of tokens, then by their leading
tokens, with runs of digits as wildcards. A leaf holds any number of templates: lines belong
together if they share their most frequent tokens in enough positions, and the other positions are
variable fields. Templates, and single lines, that recur in many documents stay in the one with the
smallest id and are dropped from the others. Long lines are passages of text, not page furniture: two
documents are enough for them.

All steps count with partial aggregation, so a line or leaf that fills a third of the corpus is
never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import broadcast_if_small, stored
from quarry.session import read_table

LEADING = 3
LEAST_DOCUMENTS = 10
LONG = 50  # tokens; lines with more are long
AGREEMENT = 0.6  # share of positions after the leading tokens that a template fixes


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def without_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\d+", "<*>")


def masked(line: Column) -> Column:
    """The line with single spaces between tokens and, unless it is long, runs of digits as
    wildcards: rows of figures are the same only if the figures are."""
    spaces = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))
    return bound(F.trim(F.regexp_replace(line, r"\s+", " ")), lambda x: F.when((F.length(x) > 2 * LONG) & (spaces(x) >= LONG), x).otherwise(without_digits(x)))


def lines_of(text: Column | str) -> Column:
    return F.split(text, "\n")


def recurring_lines(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Hashes of masked lines (``line``) that are to be dropped and the ``first`` doc_id, where they stay. Lines
    and templates count once for each document, however often it holds them."""
    tokens = F.split("masked", " ")
    long = F.size("tokens") > LONG
    wild = lambda some: F.when(long, F.transform(some, without_digits)).otherwise(some)
    each = (documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.explode(F.array_distinct(F.transform(lines_of("text"), masked))).alias("masked")).where("masked <> ''")
            .select("doc_id", "row", F.xxhash64("masked").alias("line"), tokens.alias("tokens"))
            .select("doc_id", "row", "line", "tokens", long.alias("long"), F.xxhash64(F.size("tokens"), wild(F.slice("tokens", 1, LEADING))).alias("leaf")))
    counted = stored(each.groupBy("line", "leaf", "long").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first")))

    # Only leaves with several different lines have variable fields; only their texts are moved.
    leaves = stored(counted.groupBy("leaf").agg(F.sum("documents").alias("total"), F.count(F.lit(1)).alias("different")).where((F.col("total") >= least) & (F.col("different") > 1)).select("leaf"))
    inside = stored(each.where(F.size("tokens") > LEADING).join(broadcast_if_small(leaves), "leaf"))
    members = stored(inside.groupBy("leaf", "line", "long").agg(F.first("tokens").alias("tokens"), F.count(F.lit(1)).alias("documents")))
    # A template's fixed tokens stand in at least as many documents as the template.
    size = F.size("tokens") - LEADING
    placed = members.select("line", "long", "documents", size.alias("size"), "leaf", F.posexplode(wild(F.slice("tokens", LEADING + 1, size))).alias("position", "token")).withColumn("field", F.xxhash64("leaf", "position", "token"))
    fields = stored(placed.groupBy("field").agg(F.sum("documents").alias("n")).where(F.col("n") >= least))
    # So many of a line's most frequent tokens, in one order for all lines, make up its template.
    # One token more is taken and each left out in turn, as a variable field may hold a frequent one.
    line = ["line", "documents"]
    fixed = F.greatest(F.lit(1), F.ceil(AGREEMENT * F.col("size"))).cast("int")
    frequent = (placed.select(*line, "size", "position", "field").join(broadcast_if_small(fields), "field")
                .groupBy(*line, "size").agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "position", "field"))).alias("fields"))
                .where(F.size("fields") >= fixed).select(*line, fixed.alias("fixed"), F.slice("fields.field", 1, fixed + 1).alias("fields")))
    without_one = F.transform("fields", lambda _, left: F.xxhash64(F.filter("fields", lambda _, i: i != left)))
    templates = F.when(F.size("fields") > F.col("fixed"), without_one).otherwise(F.array(F.xxhash64("fields")))
    fitting = stored(frequent.select(*line, F.explode(templates).alias("template")))
    # Several lines of a template may stand in one document, so those of templates with enough lines are counted anew.
    enough = fitting.groupBy("template").agg(F.sum("documents").alias("n")).where(F.col("n") >= least).select("template")
    held = stored(fitting.join(enough, "template").select("line", "template"))
    recurring = (inside.select("doc_id", "row", "line").join(held, "line").groupBy("template", "row").agg(F.min("doc_id").alias("doc_id"))
                 .groupBy("template").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).where(F.col("n") >= least))
    alone = counted.where(F.col("documents") >= F.when(F.col("long"), 2).otherwise(least)).select("line", "first")
    return alone.union(held.join(recurring, "template").select("line", "first")).groupBy("line").agg(F.min("first").alias("first"))


def without_recurring_lines(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Documents with ``text`` freed of lines that recur, but for the document with the smallest id that holds them,
    and ``dropped_lines``. Texts that held nothing else become empty; null texts stay null."""
    others = [c for c in documents.columns if c not in ("doc_id", "text", "dropped_lines")]
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("key"), F.struct("doc_id", *others).alias("given"))
    dropped = stored(recurring_lines(documents, least))
    hashes = F.transform(lines_of("text"), lambda x: F.xxhash64(masked(x)))
    found = (rows.select("key", F.explode(F.array_distinct(hashes)).alias("line")).join(dropped, "line")
             .groupBy("key").agg(F.collect_set(F.struct("line", "first")).alias("dropped")))  # bounded by the text's own lines
    goes = lambda line: F.exists("dropped", lambda d: (d["line"] == line) & ~d["first"].eqNullSafe(F.col("doc_id")))
    kept = F.filter(lines_of("text"), lambda x: ~bound(F.xxhash64(masked(x)), goes))
    cleaned = rows.join(found, "key", "left").withColumn("kept", F.when(F.col("dropped").isNotNull(), kept))
    return cleaned.select("doc_id", F.coalesce(F.array_join("kept", "\n"), "text").alias("text"), *[F.col("given")[c].alias(c) for c in others], F.coalesce(F.size(lines_of("text")) - F.size("kept"), F.lit(0)).alias("dropped_lines"))


def document_line_templates(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return without_recurring_lines(read_table(spark, root, "documents").select("doc_id", "text"))
