"""Date helpers: mixed-format parsing, date keys and calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted registration date layouts, tried in this order.
DATE_PATTERNS = ("yyyy-MM-dd", "yyyyMMdd", "yyyy/MM/dd HH:mm:ss", "dd.MM.yyyy")
# Regular expressions that a text must match in full for the layout of the same position.
_DATE_SHAPES = (r"^\d{4}-\d{2}-\d{2}$", r"^\d{8}$", r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$",
                r"^\d{2}\.\d{2}\.\d{4}$")


def parse_mixed_date(text: Column | str, patterns=DATE_PATTERNS, shapes=_DATE_SHAPES) -> Column:
    """Trim and parse with the first layout whose shape matches; impossible dates give null."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    out = None
    for pat, shape in zip(patterns, shapes):
        parsed = F.to_date(F.try_to_timestamp(t, F.lit(pat)))
        branch = F.when(t.rlike(shape), parsed)
        out = branch if out is None else out.when(t.rlike(shape), parsed)
    return out


def ymd_key(d: Column) -> Column:
    """yyyyMMdd text of a date."""
    return F.date_format(d, "yyyyMMdd")


def parse_ymd_key(key: Column | str) -> Column:
    """Date of a yyyyMMdd key; null when the key is null or not a real date."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.rlike(r"^\d{8}$"), F.to_date(F.try_to_timestamp(k, F.lit("yyyyMMdd"))))


def shift_ymd_key(key: Column | str, days: int) -> Column:
    """Move a yyyyMMdd key by ``days`` and render it as yyyyMMdd again."""
    return ymd_key(F.date_add(parse_ymd_key(key), days))
