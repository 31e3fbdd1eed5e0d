"""Vectorised Python functions registered for SQL.

These are for logic that built-in functions do not express; they run on Arrow batches, one
pandas Series per batch, never one Python call per row.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

_WS = re.compile(r"[ \t\n\r\f\v]+")


@pandas_udf(IntegerType())
def distinct_word_count(text: pd.Series) -> pd.Series:
    """Number of distinct lower-cased white-space tokens of each text (null stays null)."""
    return text.map(lambda t: None if t is None else len({w for w in _WS.split(t.lower()) if w}),
                    na_action="ignore").astype("Int32")


def register_text_functions(spark: SparkSession, prefix: str = "quarry_") -> list[str]:
    """Register the vectorised text functions for SQL; returns their SQL names."""
    name = f"{prefix}distinct_word_count"
    spark.udf.register(name, distinct_word_count)
    return [name]
