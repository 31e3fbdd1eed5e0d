"""Product-catalogue jobs: raw line loading, duplicate and constraint reports, stored rules,
label and blank clean-up, typed loading, date clean-up and the keyed product master.

Each job takes the session and the folder holding the tables (``<root>/<name>.parquet``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import parse_mixed_date, shift_ymd_key, ymd_key
from quarry.operators import quality
from quarry.session import read_table, scratch_path
from quarry.sources.delimited import NAMED_DELIMITERS, delimited_records, split_fields

log = logging.getLogger(__name__)

# Declared schema of a raw product line: four nullable strings.
PRODUCT_LINE_SCHEMA = T.StructType([
    T.StructField("product_classification", T.StringType(), True),
    T.StructField("product_nm", T.StringType(), True),
    T.StructField("brand_line", T.StringType(), True),
    T.StructField("use_yn", T.StringType(), True),
])


def product_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw product lines parsed with the declared four-column schema (line_no kept)."""
    lines = read_table(spark, root, "product_lines")
    return delimited_records(lines, "line", PRODUCT_LINE_SCHEMA, ",", keep=["line_no"])


# ---------------------------------------------------------------- duplicates in raw lines

PRODUCT_CSV_GROUP_DUPLICATES_SQL = """
WITH p AS (
  SELECT line_no,
         CASE WHEN trim(line) <> '' THEN string_split(line, ',') END AS a
  FROM product_lines
), r AS (
  SELECT line_no, a[1] AS product_classification, a[2] AS product_nm, a[3] AS brand_line
  FROM p
)
SELECT product_classification, count(*) AS cnt,
       arg_min(product_nm, line_no) AS product_nm,
       arg_min(brand_line, line_no) AS brand_line
FROM r GROUP BY product_classification HAVING count(*) > 1
"""


def product_csv_group_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Classifications entered more than once in the raw lines, with the first entry's name
    and brand (first = smallest line number)."""
    rec = product_records(spark, root)
    # One scan: per-classification counts (with the 'Y' count carried along) are cached, the
    # reported totals are summed from that small table, and the duplicates filtered from it.
    groups = (rec.groupBy("product_classification")
              .agg(F.count(F.lit(1)).alias("cnt"), F.count_if(F.col("use_yn") == "Y").alias("use_y"),
                   F.min_by(F.struct("product_nm", "brand_line"), F.col("line_no")).alias("_first"))
              .cache())
    total = groups.agg(F.sum("cnt").alias("rows"), F.sum("use_y").alias("use_y")).first()
    log.info("product lines: %s rows, %s with use_yn = 'Y'", total["rows"], total["use_y"])
    return groups.where(F.col("cnt") > 1).select(
        "product_classification", "cnt", F.col("_first.product_nm").alias("product_nm"),
        F.col("_first.brand_line").alias("brand_line"))


# ---------------------------------------------------------------- grouped key match

DEFAULT_GROUPED_KEY = "0fenipo18"

PRODUCT_GROUPED_KEY_MATCH_SQL = """
WITH p AS (SELECT line_no, string_split(line, ',') AS a FROM product_lines),
r AS (
  SELECT line_no, coalesce(a[1], '') AS product_classification,
         coalesce(a[2], '') AS product_nm, coalesce(a[3], '') AS brand_line
  FROM p
)
SELECT line_no, product_classification, product_nm, brand_line,
       product_classification || product_nm || brand_line AS grouped_key
FROM r WHERE product_classification || product_nm || brand_line = '0fenipo18'
"""


def grouped_key_match(lines: DataFrame, value: str, sep: str = "") -> DataFrame:
    """Rows whose key (first three comma fields joined by ``sep``) equals ``value``.

    Joining without a separator is the default (the original key layout), so
    ('ab', 'c') and ('a', 'bc') share a key. The match is a filter: no shuffle.
    """
    parts = split_fields("line", ",")
    names = ["product_classification", "product_nm", "brand_line"]
    rec = lines.select("line_no", *[F.coalesce(F.get(parts, i), F.lit("")).alias(n)
                                    for i, n in enumerate(names)])
    keyed = rec.withColumn("grouped_key", F.concat_ws(sep, *names))
    return keyed.where(F.col("grouped_key") == F.lit(value))


def product_grouped_key_match(spark: SparkSession, root: str, value: str = DEFAULT_GROUPED_KEY,
                              sep: str = "") -> DataFrame:
    return grouped_key_match(read_table(spark, root, "product_lines"), value, sep)


# ---------------------------------------------------------------- unique constraints

DEFAULT_UNIQUE_COLUMNS = ("product_classification", "use_yn")

PRODUCT_UNIQUE_VIOLATIONS_SQL = """
WITH long AS (
  SELECT 'product_classification' AS constraint_column, feed_row_id,
         product_classification AS value FROM product_feed
  UNION ALL
  SELECT 'use_yn', feed_row_id, use_yn FROM product_feed
), c AS (
  SELECT constraint_column, value, count(*) AS occurrences
  FROM long GROUP BY constraint_column, value HAVING count(*) > 1
)
SELECT l.constraint_column, l.feed_row_id, l.value, c.occurrences
FROM long l JOIN c ON l.constraint_column = c.constraint_column
 AND l.value IS NOT DISTINCT FROM c.value
"""


def product_unique_violations(spark: SparkSession, root: str,
                              columns=DEFAULT_UNIQUE_COLUMNS) -> DataFrame:
    """Feed rows that break a per-column unique constraint (null counts as a value)."""
    feed = read_table(spark, root, "product_feed")
    return quality.unique_violations(feed, list(columns), "feed_row_id")


# ---------------------------------------------------------------- stored rules

def product_rule_check(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stored grouping rule to the product feed; report violating groups.

    The rule catalogue is a small configuration table: it is read on the driver, and each
    rule becomes one aggregation over the feed, all combined into one result.
    """
    rules_df = read_table(spark, root, "quality_rules").select("rule_id", "rule_json")
    rules = [quality.parse_rule(r["rule_id"], r["rule_json"]) for r in rules_df.collect()]
    feed = read_table(spark, root, "product_feed")
    result = quality.check_rules(feed, rules)
    if result.rejected:
        log.warning("rejected rules: %s", result.rejected)
    return result.violations


# ---------------------------------------------------------------- allow-list flag

PRODUCT_FLAG_DISALLOWED_SQL = """
SELECT feed_row_id, use_yn AS value,
       coalesce(use_yn NOT IN ('Y', 'N'), true) AS disallowed
FROM product_feed
"""


def product_flag_disallowed(spark: SparkSession, root: str, column: str = "use_yn",
                            allowed: str = "Y;N", match: str = "any") -> DataFrame:
    feed = read_table(spark, root, "product_feed")
    return quality.flag_disallowed(feed, column, allowed, match, id_col="feed_row_id")


# ---------------------------------------------------------------- blanks and labels

DEFAULT_FILL_COLUMNS = ("product_classification", "product_nm", "brand_line", "use_yn")

PRODUCT_FILL_BLANKS_SQL = """
SELECT feed_row_id,
  CASE WHEN product_classification IS NULL OR product_classification = '' THEN ' '
       ELSE product_classification END AS product_classification,
  CASE WHEN product_nm IS NULL OR product_nm = '' THEN ' ' ELSE product_nm END AS product_nm,
  CASE WHEN brand_line IS NULL OR brand_line = '' THEN ' ' ELSE brand_line END AS brand_line,
  CASE WHEN use_yn IS NULL OR use_yn = '' THEN ' ' ELSE use_yn END AS use_yn
FROM product_feed
"""


def product_fill_blanks(spark: SparkSession, root: str, columns=DEFAULT_FILL_COLUMNS,
                        fill: str = " ") -> DataFrame:
    feed = read_table(spark, root, "product_feed").select("feed_row_id", *columns)
    return quality.fill_blanks(feed, list(columns), fill)


# Suffix appended to display labels by default (Korean for "value").
DEFAULT_LABEL_SUFFIX = " 값"

PRODUCT_LABEL_UPPER_SQL = """
SELECT feed_row_id, upper(product_nm) || ' 값' AS label FROM product_feed
"""


def product_label_upper(spark: SparkSession, root: str, column: str = "product_nm",
                        suffix: str = DEFAULT_LABEL_SUFFIX) -> DataFrame:
    feed = read_table(spark, root, "product_feed")
    return quality.upper_label(feed, column, suffix).select("feed_row_id", "label")


# ---------------------------------------------------------------- typed load

DEFAULT_TYPE_SPEC = (
    ("quantity_within_set", "INT"), ("product_life", "INT"), ("size_cd", "SHORT"),
    *[(column, "STRING") for column in (
        "product_classification", "product_nm", "brand_line", "use_yn", "size_class", "color_nm", "material_nm",
        "gender", "type_class", "type_cd", "product_reference_num", "brand_cd", "registered_on", "sale_start_ymd")],
)

PRODUCT_TYPED_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{column}' AS column_name, 'string' AS type_name, count(*) - count({column}) AS nulls_in, 0 AS failed FROM product_feed"
    for column, kind in DEFAULT_TYPE_SPEC if kind == "STRING") + """
UNION ALL
SELECT 'quantity_within_set' AS column_name, 'int' AS type_name,
       count(*) FILTER (WHERE quantity_within_set IS NULL) AS nulls_in,
       count(*) FILTER (WHERE quantity_within_set IS NOT NULL
                        AND TRY_CAST(trim(quantity_within_set) AS INTEGER) IS NULL) AS failed
FROM product_feed
UNION ALL
SELECT 'product_life', 'int',
       count(*) FILTER (WHERE product_life IS NULL),
       count(*) FILTER (WHERE product_life IS NOT NULL
                        AND TRY_CAST(trim(product_life) AS INTEGER) IS NULL)
FROM product_feed
UNION ALL
SELECT 'size_cd', 'smallint',
       count(*) FILTER (WHERE size_cd IS NULL),
       count(*) FILTER (WHERE size_cd IS NOT NULL AND TRY_CAST(trim(size_cd) AS SMALLINT) IS NULL)
FROM product_feed
"""


def product_typed_load(spark: SparkSession, root: str, spec=DEFAULT_TYPE_SPEC,
                       output: str | None = None) -> DataFrame:
    """Type the feed by the (column, type name) list and report failed conversions.

    The typed table (failed values as null) is written as Parquet to ``output`` or to a new
    folder under the checkpoint root.
    """
    feed = read_table(spark, root, "product_feed")
    res = quality.typed_load(feed, list(spec))
    res.table.write.mode("errorifexists").parquet(output or scratch_path(spark, "typed_feed"))
    return res.report


# ---------------------------------------------------------------- product master

MASTER_COLUMNS = ("product_reference_num", "feed_row_id", "product_classification", "product_nm",
                  "brand_line", "use_yn")

PRODUCT_MASTER_MERGE_SQL = """
WITH w AS (
  SELECT product_reference_num, max(feed_row_id) AS feed_row_id
  FROM product_feed WHERE product_reference_num IS NOT NULL GROUP BY 1
), r AS (
  SELECT DISTINCT f.product_reference_num, f.feed_row_id, f.product_classification,
         f.product_nm, f.brand_line, f.use_yn
  FROM product_feed f JOIN w USING (product_reference_num, feed_row_id)
)
SELECT * FROM r WHERE upper(trim(coalesce(use_yn, ''))) <> 'N'
"""


def merge_product_master(master: DataFrame, feed: DataFrame) -> DataFrame:
    changes = feed.select(*MASTER_COLUMNS)
    return quality.merge_master(master, changes, "product_reference_num", "feed_row_id",
                                F.upper(F.trim(F.col("use_yn"))) == "N")


def product_master_merge(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Fold the feed into an (initially empty) product master and write it to a new location.
    Merging the same feed again changes nothing."""
    feed = read_table(spark, root, "product_feed")
    rejected = feed.where(F.col("product_reference_num").isNull()).count()
    log.info("product master: %s change rows rejected for a null key", rejected)
    empty = spark.createDataFrame([], feed.select(*MASTER_COLUMNS).schema)
    target = output or scratch_path(spark, "product_master")
    merge_product_master(empty, feed).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- date clean-up

PRODUCT_DATE_CLEANUP_SQL = """
WITH t AS (SELECT feed_row_id, trim(registered_on) AS r, registered_on, sale_start_ymd
           FROM product_feed),
p AS (
  SELECT *, CASE
    WHEN regexp_full_match(r, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(r, '%Y-%m-%d')::DATE
    WHEN regexp_full_match(r, '\\d{8}') THEN try_strptime(r, '%Y%m%d')::DATE
    WHEN regexp_full_match(r, '\\d{4}/\\d{2}/\\d{2} \\d{2}:\\d{2}:\\d{2}')
      THEN try_strptime(r, '%Y/%m/%d %H:%M:%S')::DATE
    WHEN regexp_full_match(r, '\\d{2}\\.\\d{2}\\.\\d{4}') THEN try_strptime(r, '%d.%m.%Y')::DATE
  END AS reg_date,
  CASE WHEN regexp_full_match(sale_start_ymd, '\\d{8}')
       THEN try_strptime(sale_start_ymd, '%Y%m%d')::DATE END AS sale
  FROM t
)
SELECT feed_row_id, reg_date,
  CASE WHEN registered_on IS NULL THEN NULL ELSE reg_date IS NOT NULL END AS reg_ok,
  strftime(reg_date, '%Y%m%d') AS reg_ymd, strftime(reg_date, '%Y%m') AS reg_ym,
  date_trunc('month', reg_date)::DATE AS month_first, last_day(reg_date) AS month_last,
  strftime(sale - INTERVAL 7 DAY, '%Y%m%d') AS sale_before,
  strftime(sale + INTERVAL 7 DAY, '%Y%m%d') AS sale_after
FROM p
"""


def product_date_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Parse mixed-format registration dates, add period keys and shift sale-start keys."""
    feed = read_table(spark, root, "product_feed")
    reg = parse_mixed_date("registered_on")
    return feed.select(
        "feed_row_id",
        reg.alias("reg_date"),
        F.when(F.col("registered_on").isNotNull(), reg.isNotNull()).alias("reg_ok"),
        ymd_key(reg).alias("reg_ymd"),
        F.date_format(reg, "yyyyMM").alias("reg_ym"),
        F.trunc(reg, "month").alias("month_first"),
        F.last_day(reg).alias("month_last"),
        shift_ymd_key("sale_start_ymd", -7).alias("sale_before"),
        shift_ymd_key("sale_start_ymd", 7).alias("sale_after"),
    )


# ---------------------------------------------------------------- catalogue table

def load_catalog_table(spark: SparkSession, lines: DataFrame, table: str = "product_raw",
                       location: str | None = None) -> None:
    """Create the catalogue table if it does not exist and append the parsed lines to it."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (classification STRING, name STRING, "
              f"brand STRING, use_yn STRING) USING parquet{loc}")
    rec = delimited_records(lines, "line", ["classification", "name", "brand", "use_yn"], ",")
    rec.write.insertInto(table)


PRODUCT_CATALOG_TABLE_LOAD_SQL = """
WITH p AS (SELECT CASE WHEN trim(line) <> '' THEN string_split(line, ',') END AS a
           FROM product_lines)
SELECT a[4] AS use_yn, count(*) AS cnt FROM p GROUP BY 1
"""


def product_catalog_table_load(spark: SparkSession, root: str, table: str | None = None,
                               location: str | None = None) -> DataFrame:
    """Create a catalogue table if missing, append the raw product lines and count by flag.

    Without arguments a fresh table name and location are used, so the result is that of
    one load; call again with the same table to append a second time.
    """
    import uuid

    table = table or f"product_raw_{uuid.uuid4().hex[:10]}"
    location = location or scratch_path(spark, "catalog")
    load_catalog_table(spark, read_table(spark, root, "product_lines"), table, location)
    return spark.table(table).groupBy("use_yn").agg(F.count(F.lit(1)).alias("cnt"))


# ---------------------------------------------------------------- delimited exchange

EXCHANGE_DELIMITERS = ("SPACE", "TAB", "PIPE", "DOUBLE_PIPE", "COMMA", "PERIOD", "SEMICOLON", "COLON",
                       "ASTERISK", "HYPEN", "TILDE", "CROSSHATCH", "EXCLAMATION_MARK", "DOLLAR", "AMPERSAND",
                       "PERCENT", "QUOTATION_MARK", "CIRCUMFLEX")


PRODUCT_DELIMITED_EXCHANGE_SQL = """
WITH f AS (SELECT [coalesce(product_classification, ''), coalesce(product_nm, ''), coalesce(brand_line, ''),
                   coalesce(use_yn, '')] AS v FROM product_feed),
d AS (SELECT * FROM (VALUES """ + ", ".join(f"('{name}', '{NAMED_DELIMITERS[name]}')" for name in EXCHANGE_DELIMITERS) + """) d(name, delimiter)),
t AS (SELECT name, delimiter, string_split(v[1] || delimiter || v[2] || delimiter || v[3] || delimiter || v[4], delimiter) = v
             AND NOT regexp_matches(v[1] || v[2] || v[3] || v[4], '[\n\r]') AS ok FROM f, d)
SELECT name, delimiter, count(*) FILTER (WHERE ok) AS loaded, count(*) FILTER (WHERE NOT ok) AS rejected
FROM t GROUP BY ALL
"""


def product_delimited_exchange(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """How many feed rows survive being written as text under each named delimiter, without quotes
    or escapes, and split again. ``output`` gets the rows by delimiter: those that came back whole
    under ``loaded=true``, the others under ``loaded=false``."""
    columns = PRODUCT_LINE_SCHEMA.names
    values = F.array(*[F.coalesce(c, F.lit("")) for c in columns])
    feed = read_table(spark, root, "product_feed").select("feed_row_id", *columns, values.alias("_values"))
    one_line = ~F.exists("_values", lambda v: v.rlike("[\\n\\r]"))
    trips = [F.struct(F.lit(name).alias("name"), (one_line & (split_fields(
        F.array_join("_values", NAMED_DELIMITERS[name]), name) == F.col("_values"))).alias("loaded"))
        for name in EXCHANGE_DELIMITERS]
    output = output or scratch_path(spark, "delimited_exchange")
    (feed.select("feed_row_id", *columns, F.inline(F.array(*trips)))
     .write.partitionBy("loaded", "name").parquet(output))
    written = spark.read.schema("feed_row_id long, name string, loaded boolean").parquet(output)
    counts = written.groupBy("name").agg(F.count_if("loaded").alias("n"), F.count_if(~F.col("loaded")).alias("bad"))
    names = spark.createDataFrame([(n, NAMED_DELIMITERS[n]) for n in EXCHANGE_DELIMITERS], "name string, delimiter string")
    return names.join(counts, "name", "left").select(
        "name", "delimiter", F.coalesce("n", F.lit(0)).cast("long").alias("loaded"),
        F.coalesce("bad", F.lit(0)).cast("long").alias("rejected"))


# ---------------------------------------------------------------- feed intake

PRODUCT_FEED_INTAKE_SQL = r"""
WITH f AS (SELECT DISTINCT ON (feed_row_id) *, trim(registered_on) AS r FROM product_feed),
t AS (SELECT *,
        CASE WHEN regexp_full_match(trim(quantity_within_set), '[+-]?\d+') THEN TRY_CAST(trim(quantity_within_set) AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(trim(product_life), '[+-]?\d+') THEN TRY_CAST(trim(product_life) AS INTEGER) END AS life,
        CASE WHEN regexp_full_match(r, '\d{4}-\d{2}-\d{2}') THEN try_strptime(r, '%Y-%m-%d')
             WHEN regexp_full_match(r, '\d{8}') THEN try_strptime(r, '%Y%m%d')
             WHEN regexp_full_match(r, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(r, '%Y/%m/%d %H:%M:%S')
             WHEN regexp_full_match(r, '\d{2}\.\d{2}\.\d{4}') THEN try_strptime(r, '%d.%m.%Y') END::DATE AS registered
      FROM f),
u AS (SELECT *, list_filter([
        CASE WHEN life IS NULL AND product_life IS NOT NULL THEN 'product_life' END,
        CASE WHEN trim(coalesce(product_reference_num, '')) = '' THEN 'product_reference_num' END,
        CASE WHEN quantity IS NULL AND quantity_within_set IS NOT NULL THEN 'quantity_within_set' END,
        CASE WHEN registered IS NULL AND registered_on IS NOT NULL THEN 'registered_on' END,
        CASE WHEN coalesce(use_yn, '') NOT IN ('Y', 'N') THEN 'use_yn' END], lambda x: x IS NOT NULL) AS reasons FROM t)
SELECT feed_row_id, len(reasons) = 0 AS accepted, reasons,
       CASE WHEN coalesce(product_classification, '') = '' THEN ' ' ELSE product_classification END AS product_classification,
       CASE WHEN coalesce(product_nm, '') = '' THEN ' ' ELSE product_nm END AS product_nm, quantity, life, registered
FROM u
"""


def product_feed_intake(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Type and check every feed row once. ``output`` gets three tables: ``clean``, ``rejected``
    (rows as delivered, with the names of the columns that fail) and ``reasons`` (rows of each)."""
    feed = read_table(spark, root, "product_feed").dropDuplicates(["feed_row_id"])

    def whole(column: str):
        text = F.trim(column)
        return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int"))

    typed = feed.withColumns({"quantity": whole("quantity_within_set"), "life": whole("product_life"),
                              "registered": parse_mixed_date("registered_on")})
    failed = {"product_life": F.col("product_life").isNotNull() & F.col("life").isNull(),
              "product_reference_num": F.trim(F.coalesce("product_reference_num", F.lit(""))) == "",
              "quantity_within_set": F.col("quantity_within_set").isNotNull() & F.col("quantity").isNull(),
              "registered_on": F.col("registered_on").isNotNull() & F.col("registered").isNull(),
              "use_yn": ~F.coalesce(F.col("use_yn").isin("Y", "N"), F.lit(False))}
    reasons = F.array_compact(F.array(*[F.when(bad, F.lit(column)) for column, bad in failed.items()]))
    output = output or scratch_path(spark, "feed_intake")
    typed.withColumn("reasons", reasons).write.parquet(f"{output}/checked")
    checked = spark.read.parquet(f"{output}/checked")
    filled = {c: F.when(F.coalesce(c, F.lit("")) == "", " ").otherwise(F.col(c)) for c in ("product_classification", "product_nm")}
    result = checked.withColumns(filled).select(
        "feed_row_id", (F.size("reasons") == 0).alias("accepted"), "reasons", *filled, "quantity", "life", "registered")
    result.where("accepted").drop("accepted", "reasons").write.parquet(f"{output}/clean")
    checked.where(F.size("reasons") > 0).select(*feed.columns, "reasons").write.parquet(f"{output}/rejected")
    (checked.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
     .write.parquet(f"{output}/reasons"))
    return result


# ---------------------------------------------------------------- one record for each product

FEED_ATTRIBUTES = (
    "product_classification", "product_nm", "brand_line", "use_yn", "size_class", "size_cd", "color_nm", "material_nm",
    "gender", "type_class", "type_cd", "quantity_within_set", "product_life", "brand_cd", "registered_on", "sale_start_ymd")


def _best_record_sql() -> str:
    conflicts = " + ".join(f"(count(DISTINCT {a}) FILTER (WHERE trim({a}) <> '') > 1)::INT" for a in FEED_ATTRIBUTES)
    newest = ", ".join(f"arg_max({a}, feed_row_id) FILTER (WHERE trim({a}) <> '') AS {a}" for a in FEED_ATTRIBUTES)
    return f"""
SELECT product_reference_num, count(DISTINCT feed_row_id) AS feed_rows, CAST({conflicts} AS INTEGER) AS conflicts, {newest}
FROM product_feed WHERE trim(product_reference_num) <> '' GROUP BY product_reference_num
"""


PRODUCT_BEST_RECORD_SQL = _best_record_sql()


def merged_records(rows: DataFrame, key: str, version: str, rows_name: str = "feed_rows") -> DataFrame:
    """One record for each ``key`` with the newest usable value of every other column, so it may combine
    several rows. Null, empty and blank values are not usable; rows without a usable key are left out.

    ``conflicts`` is the number of columns with different usable values. Rows equal in ``version`` are
    copies and count once."""
    usable = lambda c: F.when(F.trim(c) != "", F.col(c))
    attributes = [c for c in rows.columns if c not in (key, version)]
    merged = (rows.where(F.trim(key) != "").groupBy(key).agg(
        F.count_distinct(version).alias(rows_name),
        *[F.max_by(c, F.when(usable(c).isNotNull(), F.col(version))).alias(c) for c in attributes],
        *[(F.min(usable(c)) != F.max(usable(c))).alias(f"differs_{c}") for c in attributes]))
    conflicts = sum((F.coalesce(F.col(f"differs_{c}"), F.lit(False)).cast("int") for c in attributes), F.lit(0))
    return merged.select(key, rows_name, conflicts.alias("conflicts"), *attributes)


def product_best_record(spark: SparkSession, root: str) -> DataFrame:
    """Every product of the feed as one record, made of the newest usable value of each attribute."""
    return merged_records(read_table(spark, root, "product_feed"), "product_reference_num", "feed_row_id")


# ---------------------------------------------------------------- column profile

PRODUCT_FEED_PROFILE_SQL = """
WITH f AS (SELECT DISTINCT ON (feed_row_id) * FROM product_feed),
v AS (SELECT column_name, value FROM f UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (feed_row_id))))),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL),
t AS (SELECT DISTINCT ON (column_name) column_name, value AS top_value, n AS top_count
      FROM c WHERE value IS NOT NULL ORDER BY column_name, n DESC, value)
SELECT column_name, CAST(sum(n) AS BIGINT) AS feed_rows,
       CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS nulls,
       CAST(coalesce(sum(n) FILTER (WHERE trim(value) = ''), 0) AS BIGINT) AS blanks,
       count(value) AS distinct_values, any_value(top_value) AS top_value, coalesce(any_value(top_count), 0) AS top_count,
       CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length
FROM c LEFT JOIN t USING (column_name) GROUP BY column_name
"""


def profile_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """For each text column: rows, nulls, blanks, distinct values, the commonest value (ties to the smallest)
    and the lengths of values. Values are counted first, so a frequent one reaches the summary as one row."""
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("v"))
    counts = values.select("v.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("less"), "value")))
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("feed_rows"), F.sum(F.when(~known, F.col("n"))).alias("nulls"),
        F.sum(F.when(F.trim("value") == "", F.col("n"))).alias("blanks"), F.count("value").alias("distinct_values"),
        top.alias("top"), F.min(F.length("value")).alias("min_length"), F.max(F.length("value")).alias("max_length"))
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("feed_rows", "nulls", "blanks", "distinct_values")],
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_count"), "min_length", "max_length")


def product_feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, distinct values, commonest value and text lengths of every column of the product feed."""
    feed = read_table(spark, root, "product_feed").dropDuplicates(["feed_row_id"])
    return profile_columns(feed, [c for c in feed.columns if c != "feed_row_id"])
