"""Model input: categories found among numeric slots, features by formula, and how much each feature matters."""

from __future__ import annotations

import logging
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import Aggregate, aggregate_records
from quarry.operators.linear import moments, penalised_fit
from quarry.plans.samples import SLOTS, WIDTH, finite_samples, usable
from quarry.session import read_table, scratch_path

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- category slots

Values = tuple[frozenset[float] | None, ...]


def slot_values(width: int, most: int) -> Aggregate:
    """The different values of every slot of ``features``; None for a slot once it has more than ``most``, so
    the buffer stays small whatever the rows hold."""

    def merge(a: Values, b: Values) -> Values:
        both = [None if x is None or y is None else x | y for x, y in zip(a, b)]
        return tuple(None if x is None or len(x) > most else x for x in both)

    def add(known: Values, records: pa.RecordBatch) -> Values:
        slots = records.column("features").flatten().to_numpy().reshape(-1, width).T
        return merge(known, tuple(None if x is None else frozenset(np.unique(own).tolist()) for x, own in zip(known, slots)))

    return Aggregate((frozenset(),) * width, add, merge, lambda known: known)


def codes_of(values: frozenset[float]) -> list[float]:
    """The values in order of their codes: 0 first, so that it keeps its meaning, the others ascending."""
    return sorted(values, key=lambda v: (v != 0, v))


def sample_slot_recoding(spark: SparkSession, root: str, max_categories: int = 10, codes: str | None = None) -> DataFrame:
    """Samples with the slots that hold at most ``max_categories`` different values re-coded as 0, 1, 2, ... The
    values and codes of each such slot are written to the folder ``codes``."""
    rows = finite_samples(spark, root).select("sample_id", "features")
    known = aggregate_records(rows, slot_values(WIDTH, max_categories))
    places = {i: codes_of(values) for i, values in enumerate(known) if values}
    table = [(i, v, c) for i, values in places.items() for c, v in enumerate(values)]
    spark.createDataFrame(table, "slot int, value double, code int").write.parquet(codes or scratch_path(spark, "slot-codes"))
    code = lambda i: F.array_position(F.lit(places[i]), F.col("features")[i]).cast("double") - 1
    return rows.select("sample_id", F.array(*[code(i) if i in places else F.col("features")[i] for i in range(WIDTH)]).alias("features"))


# ---------------------------------------------------------------- feature selection

def sample_feature_selection(spark: SparkSession, root: str, top: int = 2, max_distinct: int = 10) -> DataFrame:
    """Chi-square statistic of each slot with at most ``max_distinct`` values against the class; the
    ``top`` highest are selected (ties by slot)."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import ChiSquareTest

    rows = usable(spark, root, need=("class_label",)).select("features", F.col("class_label").cast("double").alias("label"))
    sizes = {i: len(values) for i, values in enumerate(aggregate_records(rows, slot_values(WIDTH, max_distinct))) if values}
    if not sizes:
        return spark.createDataFrame([], "slot int, distinct_values int, statistic double, selected boolean")
    slots = rows.select("label", array_to_vector(F.array(*[F.col("features")[i] for i in sizes])).alias("slots"))
    statistics = ChiSquareTest.test(slots, "slots", "label").first().statistics
    ranked = sorted(zip(sizes, map(float, statistics)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(i, sizes[i], s, place < top) for place, (i, s) in enumerate(ranked)],
                                 "slot int, distinct_values int, statistic double, selected boolean")


# ---------------------------------------------------------------- formulas

FEED_NUMBERS = ("product_life", "quantity_within_set")


def parse_formula(formula: str) -> tuple[str, list[str]]:
    """Label and terms of 'label ~ term + term ...'."""
    found = re.fullmatch(r"\s*(\w+)\s*~\s*(\w+(?:\s*\+\s*\w+)*)\s*", formula)
    if not found:
        raise ValueError(f"not a formula of the form 'label ~ a + b': {formula!r}")
    return found[1], re.split(r"\s*\+\s*", found[2])


def formula_features(rows: DataFrame, formula: str) -> tuple[DataFrame, DataFrame]:
    """Rows without a null in the formula's columns, with ``features`` and ``label``, and what each
    feature position stands for (position, column_name, value).

    Numbers stand for themselves. A text term has one position for each of its values, most frequent first, except
    for the last value, which has zeros only. A text label becomes the place of its value. As
    every row holds a position for each value, the values are few enough for the driver."""
    label, terms = parse_formula(formula)
    kept = rows.dropna(subset=[label, *terms])
    is_text = {c: kept.schema[c].dataType.simpleString() == "string" for c in [label, *terms]}
    values: dict[str, list[str]] = {}
    for column in filter(is_text.get, is_text):
        counted = kept.groupBy(column).count().orderBy(F.desc("count"), column)
        values[column] = [row[0] for row in counted.toLocalIterator()]
    spark = rows.sparkSession
    encoded, positions = kept, []
    for column, own in values.items():
        places = spark.createDataFrame(list(zip(own, range(len(own)))), f"`{column}` string, `_{column}` int")
        encoded = encoded.join(F.broadcast(places), column)

    def feature(term: str) -> Column:
        positions.extend((term, v) for v in (values[term][:-1] if is_text[term] else [None]))
        if not is_text[term]:
            return F.array(F.col(term).cast("double"))
        zeros = F.array_repeat(F.lit(0.0), len(values[term]) - 1)
        return F.transform(zeros, lambda _, i: (i == F.col(f"_{term}")).cast("double"))

    features = F.concat(*[feature(t) for t in terms])
    encoded = encoded.withColumns({"features": features, "label": F.col(f"_{label}" if is_text[label] else label).cast("double")})
    meaning = spark.createDataFrame([(i, *p) for i, p in enumerate(positions)], "position int, column_name string, value string")
    return encoded, meaning


def product_formula_input(spark: SparkSession, root: str, formula: str = "product_life ~ brand_line + size_class + quantity_within_set", positions: str | None = None) -> DataFrame:
    """The product feed as model input by a formula over its columns. What each feature position stands
    for is written to the folder ``positions``."""
    feed = read_table(spark, root, "product_feed").dropDuplicates(["feed_row_id"])
    typed = feed.withColumns({c: F.trim(c).try_cast("int") for c in FEED_NUMBERS})
    encoded, meaning = formula_features(typed, formula)
    meaning.write.parquet(positions or scratch_path(spark, "formula-positions"))
    return encoded.select("feed_row_id", "features", "label")


# ---------------------------------------------------------------- penalty path

def sample_penalty_path(spark: SparkSession, root: str, penalties: tuple[float, ...] = (2, 1, 0.5, 0.1, 0.01), start: list[float] | None = None) -> DataFrame:
    """Coefficients of the target's least-squares model as its penalty is relaxed. Each fit starts from the one
    before it, and all of them from the same sums over the rows."""
    rows = finite_samples(spark, root).where("target IS NOT NULL AND NOT isnan(target) AND abs(target) <> double('infinity')")
    sums = moments(rows, "features", "target", WIDTH)
    out = []
    for kind in ("l1", "l2"):
        weights = start
        for penalty in penalties:
            intercept, weights = penalised_fit(sums, penalty, kind, weights)
            out += [(kind.upper(), float(penalty), term, float(c)) for term, c in zip(["intercept", *SLOTS], [intercept, *weights])]
    return spark.createDataFrame(out, "kind string, penalty double, term string, coefficient double")
