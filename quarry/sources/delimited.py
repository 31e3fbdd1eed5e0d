"""Line-oriented delimited records: split text lines into typed columns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Named delimiters accepted in addition to literal ones, by conventional name.
NAMED_DELIMITERS = {
    "COMMA": ",", "TAB": "\t", "SPACE": " ", "PIPE": "|", "SEMICOLON": ";", "COLON": ":",
    "DOUBLE_COLON": "::", "CTRL_A": "\u0001", "CTRL_B": "\u0002", "CTRL_C": "\u0003",
    "HASH": "#", "AT": "@", "DOLLAR": "$", "PERCENT": "%", "AMPERSAND": "&", "TILDE": "~",
    "CARET": "^", "SLASH": "/", "DOUBLE_PIPE": "||", "PERIOD": ".", "ASTERISK": "*", "HYPEN": "-",
    "HYPHEN": "-", "CROSSHATCH": "#", "EXCLAMATION_MARK": "!", "QUOTATION_MARK": '"', "CIRCUMFLEX": "^",
}


def delimiter_regex(delimiter: str) -> str:
    """Regex for a literal or named delimiter (multi-character delimiters included)."""
    return re.escape(NAMED_DELIMITERS.get(delimiter.upper(), delimiter)) if delimiter else ","


def split_fields(line: Column | str, delimiter: str = ",") -> Column:
    """Array of fields, empty fields kept (trailing ones too)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, delimiter_regex(delimiter), -1)


def delimited_records(df: DataFrame, line_col: str, schema: T.StructType | list[str],
                      delimiter: str = ",", trim: bool = False, blank_as_null: bool = True,
                      missing: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Parse ``line_col`` into the columns of ``schema`` (a StructType or a list of names).

    Field i goes to column i; missing fields become ``missing`` (null by default), extra
    fields are ignored, empty fields stay empty strings. A blank line gives a row of nulls
    when ``blank_as_null``. Values are cast to the declared type with ``try_cast``.
    """
    if not isinstance(schema, T.StructType):
        schema = T.StructType([T.StructField(n, T.StringType(), True) for n in schema])
    parts = split_fields(line_col, delimiter)
    blank = F.trim(F.col(line_col)) == ""
    cols = [F.col(k) for k in (keep or [])]
    for i, f in enumerate(schema.fields):
        v = F.get(parts, i)
        if missing is not None:
            v = F.coalesce(v, F.lit(missing))
        if trim:
            v = F.trim(v)
        if blank_as_null:
            v = F.when(~blank, v)
        if not isinstance(f.dataType, T.StringType):
            v = v.try_cast(f.dataType)
        cols.append(v.alias(f.name))
    return df.select(*cols)
