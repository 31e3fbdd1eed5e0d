"""JSON records without a declared schema: their fields and types are found in the records themselves.

All records count, so a field or kind that stands in only one of them is found, too. Types merge by
partial aggregation; only the list of fields reaches the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field's name with its colon, or a type, in the schemas of variant values.
_NAME_OR_TYPE = re.compile(r"(?P<name>(?:`(?:[^`]|``)*`|[^\s<>,:`]+): )|(?P<type>[A-Z]+(?:\(\d+,\d+\))?)(?P<empty><>)?")
_TYPES = {"OBJECT": "struct", "ARRAY": "array", "BIGINT": "bigint", "BOOLEAN": "boolean", "DECIMAL": "double", "DOUBLE": "double", "FLOAT": "double"}


def json_object(text: Column | str) -> Column:
    """The text as a variant value if all of it is one JSON object, else null."""
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text) if isinstance(text, str) else text, F.lit("]")))
    value = F.try_variant_get(listed, "$[0]", "variant")
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(is_object(value) & alone, value)


def is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT<")


def sql_type(found: str) -> str:
    """The schema of a variant value as a type for casts. Numbers that are not all whole are doubles; values of
    mixed kinds, nulls only and objects without fields are text."""

    def replaced(part: re.Match) -> str:
        if part["name"]:
            return part["name"]
        return "string" if part["empty"] else _TYPES.get(part["type"].split("(")[0], "string")

    return _NAME_OR_TYPE.sub(replaced, found)


def found_fields(records: DataFrame, column: str) -> DataFrame:
    """One row for each field of the variant objects in a column: path (outer fields first, joined by
    dots), data_type, and how many records have a value there (``present``) or none (``missing``)."""
    spark = records.sparkSession
    total = records.count()
    level = records.select(F.lit("").alias("outer"), F.col(column).alias("value"))
    fields: list[tuple[str, str, int, int]] = []
    while True:
        inner = spark.sql("SELECT concat(r.outer, e.key) AS path, e.value FROM {rows} r, LATERAL variant_explode(r.value) e", rows=level)
        found = inner.groupBy("path").agg(F.schema_of_variant_agg("value"), F.count_if(~F.is_variant_null("value"))).collect()
        if not found:
            break
        for path, kind, present in found:
            data_type = "struct" if kind.startswith("OBJECT<") else re.sub("struct<.*?>(?=>*$)", "struct", sql_type(kind))
            fields.append((path, data_type, present, total - present))
        level = inner.where(is_object(F.col("value"))).select(F.concat("path", F.lit(".")).alias("outer"), "value")
    return spark.createDataFrame(fields, "path string, data_type string, present bigint, missing bigint")


def write_typed(records: DataFrame, column: str, path: str) -> None:
    """Write the records with the variant column cast to the type found in all of them. Names that differ
    only by case stay apart."""
    spark = records.sparkSession
    found = records.agg(F.schema_of_variant_agg(column)).first()[0]
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        records.withColumn(column, F.try_variant_get(column, "$", sql_type(found))).write.parquet(path)
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
