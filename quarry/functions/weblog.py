"""Parsing of web-server access lines in the combined log format.

``ip ident user [dd/Mon/yyyy:HH:mm:ss +zzzz] "request" status bytes "referrer" "agent"``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The combined log format; groups: ip, ident, user, time, request, status, bytes, referrer, agent.
COMBINED_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "([^"]*)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"\s*$'
)
# Timestamp format inside the brackets.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_combined(line: Column | str) -> Column:
    """Struct of parsed fields; every field is null when the line does not match."""
    c = F.col(line) if isinstance(line, str) else line
    ok = c.rlike(COMBINED_LOG_PATTERN)

    def grp(i: int) -> Column:
        return F.when(ok, F.regexp_extract(c, COMBINED_LOG_PATTERN, i))

    user = grp(3)
    return F.struct(
        grp(1).alias("ip"),
        F.when(user.isin("-", '"-"'), F.lit(None)).otherwise(user).alias("user"),
        F.try_to_timestamp(grp(4), F.lit(LOG_TIME_FORMAT)).alias("time"),
        grp(5).alias("request"),
        grp(6).cast("int").alias("status"),
        F.when(grp(7) == "-", F.lit(0)).otherwise(grp(7).cast("long")).alias("bytes"),
        grp(8).alias("referrer"),
        grp(9).alias("agent"),
    )


def bracket_time(line: Column | str) -> Column:
    """The timestamp inside the first ``[...]`` of a line, or null when absent or unparsable."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract(c, r"\[([^\]]*)\]", 1)
    return F.try_to_timestamp(F.when(raw != "", raw), F.lit(LOG_TIME_FORMAT))
