"""Data-quality operators: duplicate reports, unique constraints, allow-lists, typed loading,
stored rules and keyed master-table merges.

All of them are single-pass DataFrame plans. Grouping uses Spark's partial aggregation, so a
hot value (a Y/N flag holding half the table) is pre-aggregated on the map side before the
shuffle and never gathered into one task.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- duplicate report

def duplicate_groups(df: DataFrame, keys: list[str], order_by: str, carry: list[str],
                     count_name: str = "cnt") -> DataFrame:
    """Groups of ``keys`` (null is a group) with more than one row.

    Each group reports its row count and the ``carry`` columns taken together from the row
    with the smallest ``order_by`` value.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in carry]), F.col(order_by)).alias("_first")
    out = (df.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias(count_name), picked)
           .where(F.col(count_name) > 1))
    return out.select(*keys, count_name, *[F.col(f"_first.{c}").alias(c) for c in carry])


# ---------------------------------------------------------------- unique constraints

def unique_violations(df: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    """Every row whose value in a constrained column occurs more than once in that column.

    All columns are checked in one pass: rows are unpivoted to (column, value), counted per
    (column, value) with map-side combining, and joined back. Null is one group. A row is
    reported once per column that it violates.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("constraint_column"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    long = df.select(F.col(id_col), pairs.alias("p")).select(
        id_col, "p.constraint_column", "p.value")
    keyed = long.withColumn("_isnull", F.col("value").isNull()).withColumn(
        "_v", F.coalesce(F.col("value"), F.lit("")))
    counts = (keyed.groupBy("constraint_column", "_isnull", "_v")
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))
    return (keyed.join(counts, ["constraint_column", "_isnull", "_v"])
            .select("constraint_column", id_col, "value", "occurrences"))


# ---------------------------------------------------------------- allow-list flag

def flag_disallowed(df: DataFrame, column: str, allowed: str, match: str = "any",
                    id_col: str | None = None, sep: str = ";") -> DataFrame:
    """Add ``disallowed``: the value is not in the ``sep``-separated allow-list.

    ``match='any'``: disallowed when the value equals no token (exact, case and spaces count).
    ``match='all'``: disallowed unless the value equals every token.
    An empty list flags nothing; otherwise a null value is flagged.
    """
    tokens = [t for t in allowed.split(sep) if t != ""]
    v = F.col(column)
    if not tokens:
        flag = F.lit(False)
    elif match == "any":
        flag = F.coalesce(~v.isin(*tokens), F.lit(True))
    elif match == "all":
        equals_every = F.lit(True)
        for t in tokens:
            equals_every = equals_every & (v == F.lit(t))
        flag = F.coalesce(~equals_every, F.lit(True))
    else:
        raise ValueError(f"match must be 'any' or 'all', not {match!r}")
    cols = ([F.col(id_col)] if id_col else []) + [v.alias("value"), flag.alias("disallowed")]
    return df.select(*cols)


# ---------------------------------------------------------------- blanks and labels

def fill_blanks(df: DataFrame, columns: list[str], fill: str = " ") -> DataFrame:
    """Replace null or empty strings in ``columns`` with ``fill``; other values are unchanged."""
    return df.withColumns({
        c: F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(fill)).otherwise(F.col(c))
        for c in columns})


def upper_label(df: DataFrame, column: str, suffix: str, name: str = "label") -> DataFrame:
    """Upper-case ``column`` (full Unicode mapping) and append ``suffix``; null stays null."""
    return df.withColumn(name, F.concat(F.upper(F.col(column)), F.lit(suffix)))


# ---------------------------------------------------------------- typed loading

# Type names understood by typed_load, matched ignoring case; any other name is text.
TYPE_NAMES = {
    "STRING": T.StringType(), "VARCHAR": T.StringType(),
    "BINARY": T.BinaryType(), "BLOB": T.BinaryType(), "CLOB": T.BinaryType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(), "TIMESTAMP": T.TimestampType(),
    "DOUBLE": T.DoubleType(), "FLOAT": T.FloatType(),
    "BYTE": T.ByteType(), "CHAR": T.ByteType(),
    "INT": T.IntegerType(), "INTEGER": T.IntegerType(),
    "LONG": T.LongType(), "SHORT": T.ShortType(),
}


def resolve_type(name: str | None) -> T.DataType:
    return TYPE_NAMES.get((name or "").strip().upper(), T.StringType())


def _convert(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.StringType):
        return c
    if isinstance(dt, T.BinaryType):
        return c.cast("binary")
    return F.trim(c).try_cast(dt)


@dataclass
class TypedLoad:
    table: DataFrame
    report: DataFrame


def typed_load(df: DataFrame, spec: list[tuple[str, str]]) -> TypedLoad:
    """Type string columns by type name; values that do not convert become null and are counted.

    Returns the typed table (listed columns converted, others kept) and a report with one row
    per listed column: column_name, type_name, nulls_in, failed.
    """
    types = [(c, resolve_type(t)) for c, t in spec]
    converted = {c: _convert(F.col(c), dt) for c, dt in types}
    typed = df.withColumns(converted)
    aggs = []
    for c, dt in types:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & converted[c].isNull()).alias(f"f__{c}"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(dt.simpleString().lower()).alias("type_name"),
                 F.col(f"n__{c}").alias("nulls_in"), F.col(f"f__{c}").alias("failed"))
        for c, dt in types]))
    report = wide.select(rows.alias("r")).select("r.*")
    return TypedLoad(typed, report)


# ---------------------------------------------------------------- stored rules

@dataclass
class Rule:
    rule_id: int
    tables: list[str]
    selected: list[tuple[str, str, str]]  # (column, function with $VALUE, alias)
    operator: str
    columns: list[str]


@dataclass
class RuleCheck:
    violations: DataFrame
    rejected: list[int] = field(default_factory=list)


def parse_rule(rule_id: int, rule_json: str) -> Rule:
    """Parse one rule definition: tables, selected expressions and one grouping condition. The
    operators of several conditions are joined, and no such combination is supported."""
    spec = json.loads(rule_json)
    conditions = spec.get("condition") or [{}]
    return Rule(
        rule_id=int(rule_id),
        tables=[t.get("name", "") for t in spec.get("tables", [])],
        selected=[(s["column"], s.get("function", "$VALUE"), s.get("as", s["column"]))
                  for s in spec.get("selected", [])],
        operator=" AND ".join(str(c.get("operator", "")).upper() for c in conditions),
        columns=[name for c in conditions for name in c.get("columns", [])],
    )


SUPPORTED_RULE_OPERATORS = ("GROUP_BY",)


def check_rules(table: DataFrame, rules: list[Rule]) -> RuleCheck:
    """Apply grouping rules to ``table`` and return one row per rule and violating group.

    A GROUP_BY rule groups rows by the raw values of its columns (null equals null) and
    keeps groups of more than one row. Each selected ``function`` (Spark SQL with ``$VALUE``
    standing for the column) is evaluated on the group's key values. Column names are
    matched ignoring case. Rules with other operators are rejected and produce no rows.
    """
    lookup = {c.lower(): c for c in table.columns}
    parts, rejected = [], []
    for rule in rules:
        if rule.operator not in SUPPORTED_RULE_OPERATORS:
            rejected.append(rule.rule_id)
            log.warning("rule %s rejected: unsupported operator %s", rule.rule_id, rule.operator)
            continue
        keys = [lookup[c.lower()] for c in rule.columns]
        grouped = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).where("cnt > 1")
        entries = []
        for col, fn, alias in rule.selected:
            real = lookup[col.lower()]
            expr = F.expr(fn.replace("$VALUE", f"`{real}`")).cast("string")
            if real not in keys:
                raise ValueError(f"rule {rule.rule_id}: selected column {col} is not grouped")
            entries += [F.lit(alias), expr]
        parts.append(grouped.select(F.lit(rule.rule_id).alias("rule_id"),
                                    F.create_map(*entries).alias("selected"), "cnt"))
    if not parts:
        schema = "rule_id int, selected map<string,string>, cnt bigint"
        return RuleCheck(table.sparkSession.createDataFrame([], schema), rejected)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return RuleCheck(out, rejected)


# ---------------------------------------------------------------- keyed master merge

def latest_changes(changes: DataFrame, key: str, order_col: str) -> DataFrame:
    """For each non-null key, the change row with the highest ``order_col`` (a struct per key)."""
    cols = [c for c in changes.columns]
    return (changes.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != key]), F.col(order_col))
                 .alias("_w"))
            .select(key, "_w.*"))


def merge_master(master: DataFrame, changes: DataFrame, key: str, order_col: str,
                 is_delete: Column) -> DataFrame:
    """Apply keyed changes to a master table: upsert the latest change per key, or delete it.

    ``is_delete`` is evaluated on the winning change row. Master rows whose key has no
    change are kept. Re-applying the same changes yields the same master.
    """
    win = latest_changes(changes, key, order_col).withColumn(
        "_del", F.coalesce(is_delete, F.lit(False)))
    cols = master.columns
    kept = master.join(win.select(key), key, "left_anti")
    upserts = win.where(~F.col("_del")).select(*cols)
    return kept.unionByName(upserts)
