"""URL and path helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings whose presence makes a path invalid.
INVALID_PATH_PARTS = ("//", "/ /", "null")


def url_path(url: Column | str) -> Column:
    """The path of a URL: scheme and host stripped, query string removed."""
    c = F.col(url) if isinstance(url, str) else url
    no_host = F.regexp_replace(c, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "")
    return F.regexp_replace(no_host, r"\?.*$", "")


def path_parts(path: Column) -> dict[str, Column]:
    """name, ext, stem, parent and valid of a path.

    name is the last segment; ext the text after its last dot ('' when none); stem the name
    without '.ext'; parent the path before the last '/' ('/' when that slash is the first
    character); valid is false when the path holds '//', '/ /' or 'null'.
    """
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    has_dot = F.instr(name, ".") > 0
    ext = F.when(has_dot, F.regexp_extract(name, r"\.([^.]*)$", 1)).otherwise(F.lit(""))
    stem = F.when(has_dot, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    slash = F.length(path) - F.length(name)  # 1-based position of the last '/', 0 if none
    parent = (F.when(slash == 1, F.lit("/"))
              .when(slash > 1, F.substring(path, F.lit(1), slash - 1))
              .otherwise(F.lit("")))
    valid = F.lit(True)
    for bad in INVALID_PATH_PARTS:
        valid = valid & ~path.contains(bad)
    return {"name": name, "ext": ext, "stem": stem, "parent": parent, "valid": valid}
