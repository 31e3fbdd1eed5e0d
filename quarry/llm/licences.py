"""Licence scans: normalised texts compared with licence templates by Dice coefficient over word
bigrams.

Compared are each whole text, each of its lines, and runs of words as long as a template, since
licences also stand inside longer lines or are wrapped over several. A run is tried only where
enough of the template's bigrams that are rare among the templates lie in line. The
coefficient 2 * common / (a + b) can reach the threshold only if the numbers of bigrams a and b
are close enough, so a text's length alone rules out most templates before any bigram is made.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.licence_texts import LICENCES
from quarry.llm.stored import broadcast_if_small, stored
from quarry.session import read_table

THRESHOLD = 0.8
LONGEST_LINE = 400  # bigrams; longer templates are compared with runs only, which any copy of them has


def normalised(text: Column | str, keep: str = "") -> Column:
    """Lower case words with single spaces between them, and the characters to keep."""
    return F.trim(F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}{keep}]+", " "))


def bigrams(words: Column) -> Column:
    """Neighbouring words, joined; none for fewer than two words."""
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def template_bigrams(spark: SparkSession, licences: dict[str, list[str]]) -> DataFrame:
    """Bigrams of all templates with their counts: licence, template, size, bigram, expected."""
    rows = [(name, i, text) for name, texts in licences.items() for i, text in enumerate(texts)]
    words = spark.createDataFrame(rows, "licence string, template int, text string").withColumn("words", F.split(normalised("text"), " "))
    pairs = words.select("licence", "template", (F.size("words") - 1).alias("size"), F.explode(bigrams(F.col("words"))).alias("bigram"))
    return pairs.groupBy("licence", "template", "size", "bigram").agg(F.count(F.lit(1)).alias("expected"))


def template_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def rare_bigrams(licences: dict[str, list[str]], threshold: float) -> list[tuple]:
    """The rarer half of each template's bigrams: bigram, licence, template, size, place, and how
    many of them a run must have to reach the threshold."""
    pairs = {(name, i): [" ".join(p) for p in zip(words, words[1:])] for name, texts in licences.items() for i, text in enumerate(texts) for words in [template_words(text)]}
    templates = Counter(pair for own in pairs.values() for pair in set(own))
    rows = []
    for (name, i), own in pairs.items():
        rare = sorted(set(own), key=lambda pair: (templates[pair], pair))[: math.ceil(len(own) / 2)]
        needed = max(1, len(rare) - int((1 - threshold) * len(own) + 1e-9))
        rows += [(pair, name, i, len(own), own.index(pair), needed) for pair in rare]
    return rows


def possible_runs(documents: DataFrame, licences: dict[str, list[str]], threshold: float) -> DataFrame:
    """Where templates may start: text_hash and ``runs`` of licence, template, size, start."""
    rare = documents.sparkSession.createDataFrame(rare_bigrams(licences, threshold), "bigram string, licence string, template int, size int, place int, needed int")
    words = documents.select(F.xxhash64("text").alias("text_hash"), F.split(normalised("text"), " ").alias("words"))
    hits = (words.select("text_hash", F.posexplode(bigrams(F.col("words"))).alias("at", "bigram")).join(F.broadcast(rare), "bigram")
            .groupBy("text_hash", "licence", "template", "size", "needed", (F.col("at") - F.col("place")).alias("start")).agg(F.count(F.lit(1)).alias("n")))
    # Words put in or left out move the start by less than a quarter of the template, so all of a
    # copy's hits lie in one of two overlapping stretches.
    stretch = F.floor(F.col("start") / F.ceil(F.col("size") / 4 + 1))
    starts = (hits.withColumn("stretch", F.explode(F.array(stretch, stretch + 1))).groupBy("text_hash", "licence", "template", "size", "needed", "stretch")
              .agg(F.sum("n").alias("n"), F.max_by("start", F.struct("n", "start")).alias("start")).where("n >= needed"))
    run = F.struct("licence", "template", "size", F.greatest("start", F.lit(0)).alias("start"))
    return starts.groupBy("text_hash").agg(F.collect_set(run).alias("runs"))


def line_at(lines: Column | str, start: Column) -> Column:
    """Number of the line, from 1, that holds the word at ``start``."""
    step = lambda n, x: F.when(n["seen"] > start, n).otherwise(F.struct((n["seen"] + F.when(x[0] == "", 0).otherwise(F.size(x))).alias("seen"), (n["line"] + 1).alias("line")))
    return F.aggregate(lines, F.struct(F.lit(0).alias("seen"), F.lit(0).alias("line")), step)["line"]


def find_licences(documents: DataFrame, licences: dict[str, list[str]] = LICENCES, threshold: float = THRESHOLD) -> DataFrame:
    """Licences found in documents (doc_id, text): doc_id, ``line`` where it starts (from 1; 0 for the whole text),
    the closest ``licence`` and its ``dice`` coefficient. Null and empty texts give no rows;
    repeated documents give repeated rows."""
    templates = template_bigrams(documents.sparkSession, licences)
    within = (2 - threshold) / threshold
    sizes = sorted({size for texts in licences.values() for text in texts if (size := len(template_words(text)) - 1) <= LONGEST_LINE})
    possible = lambda n: F.exists(F.array(*map(F.lit, sizes)), lambda size: (n * within >= size) & (n <= size * within))

    # Texts are normalised once; the words of lines and whole texts come out of the explode as
    # they are, so that the filter on their number doesn't compute them again.
    words = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), F.transform(F.split(normalised("text", keep="\n"), "\n"), lambda x: F.split(F.trim(x), " ")).alias("lines"))
    total = F.aggregate("lines", F.lit(0), lambda n, x: n + F.size(x))  # an empty line counts as one word
    short = (F.size("lines") > 1) & (total - F.size("lines") <= 1 + sizes[-1] * within)
    whole = F.when(short, F.filter(F.flatten("lines"), lambda w: w != "")).otherwise(F.array())
    units = words.select("row", "doc_id", F.posexplode(F.concat(F.array(whole), "lines")).alias("line", "words")).where(possible(F.size("words") - 1))
    runs = broadcast_if_small(stored(possible_runs(documents, licences, threshold)))
    flat = F.filter(F.flatten("lines"), lambda w: w != "")
    parts = (words.join(runs, "text_hash").select("row", "doc_id", "lines", flat.alias("flat"), F.explode("runs").alias("run"))
             .select("row", "doc_id", line_at("lines", F.col("run.start")).alias("line"), F.slice("flat", F.col("run.start").cast("int") + 1, F.col("run.size") + 1).alias("words"), "run"))
    pairs = (units.withColumn("run", F.lit(None).cast(parts.schema["run"].dataType)).unionByName(parts)
             .select("row", "doc_id", "line", "run", (F.size("words") - 1).alias("found_size"), F.explode(bigrams(F.col("words"))).alias("bigram")))
    close = (F.col("found_size") * within >= F.col("size")) & (F.col("found_size") <= F.col("size") * within)
    close &= F.when(F.col("run").isNull(), F.col("size") <= LONGEST_LINE).otherwise((F.col("run.licence") == F.col("licence")) & (F.col("run.template") == F.col("template")))
    # The templates are constants of the library, a few hundred rows.
    common = (pairs.join(F.broadcast(templates), "bigram").where(close)
              .groupBy("row", "doc_id", "line", "run", "licence", "template", "found_size", "size", "bigram").agg(F.least(F.count(F.lit(1)), F.first("expected")).alias("common"))
              .groupBy("row", "doc_id", "line", "run", "licence", "template", "found_size", "size").agg(F.sum("common").alias("common"))
              .withColumn("dice", 2 * F.col("common") / (F.col("found_size") + F.col("size"))).where(F.col("dice") >= threshold))
    # Licences that differ by a few words are found in one stretch of text, perhaps from different
    # lines on; the closest of them counts.
    found = F.when(F.col("run").isNotNull(), F.struct("run.start", "run.size", "dice"))
    same = lambda other: (F.abs(other["start"] - F.col("run.start")) <= F.col("size") / 4 + 1) & (other["size"] * within >= F.col("size")) & (other["size"] <= F.col("size") * within)
    common = (common.withColumn("others", F.collect_set(found).over(Window.partitionBy("row")))
              .where(F.col("run").isNull() | ~F.exists("others", lambda other: (other["dice"] > F.col("dice")) & same(other))))
    best = Window.partitionBy("row", "line").orderBy(F.desc("dice"), "licence", "template")
    return common.withColumn("rank", F.row_number().over(best)).where("rank = 1").select("doc_id", "line", "licence", "dice")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts and notices in the whole documents table."""
    return find_licences(read_table(spark, root, "documents"))
