import pytest
from pyspark.sql import functions as F

from quarry.operators import quality
from quarry.plans import products as P
from tests.conftest import assert_same_rows, duck

SQL_CASES = [
    (P.product_best_record, P.PRODUCT_BEST_RECORD_SQL),
    (P.product_feed_profile, P.PRODUCT_FEED_PROFILE_SQL),
    (P.product_delimited_exchange, P.PRODUCT_DELIMITED_EXCHANGE_SQL),
    (P.product_feed_intake, P.PRODUCT_FEED_INTAKE_SQL),
    (P.product_csv_group_duplicates, P.PRODUCT_CSV_GROUP_DUPLICATES_SQL),
    (P.product_grouped_key_match, P.PRODUCT_GROUPED_KEY_MATCH_SQL),
    (P.product_unique_violations, P.PRODUCT_UNIQUE_VIOLATIONS_SQL),
    (P.product_flag_disallowed, P.PRODUCT_FLAG_DISALLOWED_SQL),
    (P.product_fill_blanks, P.PRODUCT_FILL_BLANKS_SQL),
    (P.product_label_upper, P.PRODUCT_LABEL_UPPER_SQL),
    (P.product_typed_load, P.PRODUCT_TYPED_LOAD_SQL),
    (P.product_master_merge, P.PRODUCT_MASTER_MERGE_SQL),
    (P.product_date_cleanup, P.PRODUCT_DATE_CLEANUP_SQL),
    (P.product_catalog_table_load, P.PRODUCT_CATALOG_TABLE_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root, sql))


def test_rule_check_rejects_unsupported(spark, medium):
    out = P.product_rule_check(spark, medium)
    ids = {r["rule_id"] for r in out.select("rule_id").distinct().collect()}
    assert 5 not in ids
    assert out.where("cnt < 2").count() == 0
    # Rule 3 groups by the reference number alone: compare with a direct count.
    expected = duck(medium, """SELECT product_reference_num AS ref, count(*) AS cnt
        FROM product_feed GROUP BY 1 HAVING count(*) > 1""")
    got = out.where("rule_id = 3").select(F.col("selected")["REF"].alias("ref"), "cnt")
    assert_same_rows(got, expected)


def test_catalog_second_load_doubles(spark, small):
    name = "product_raw_twice"
    first = {r["use_yn"]: r["cnt"] for r in P.product_catalog_table_load(spark, small, name).collect()}
    second = {r["use_yn"]: r["cnt"] for r in P.product_catalog_table_load(spark, small, name).collect()}
    assert second == {k: 2 * v for k, v in first.items()}


def test_flag_all_mode(spark):
    df = spark.createDataFrame([("Y",), ("N",), (None,)], "use_yn string")
    from quarry.operators.quality import flag_disallowed
    rows = flag_disallowed(df, "use_yn", "Y;N", "all").collect()
    assert all(r["disallowed"] for r in rows)
    rows = flag_disallowed(df, "use_yn", "Y", "all").orderBy("value").collect()
    assert [r["disallowed"] for r in rows] == [True, True, False]
    assert flag_disallowed(df, "use_yn", "", "any").where("disallowed").count() == 0


def test_master_merge_is_idempotent(spark, small):
    master = P.product_master_merge(spark, small)
    again = P.merge_product_master(master, spark.read.parquet(f"{small}/product_feed.parquet"))
    assert again.exceptAll(master).count() == master.exceptAll(again).count() == 0


def test_rules_with_several_conditions_are_rejected(spark):
    rule = quality.parse_rule(1, '{"selected": [], "condition": [{"operator": "GROUP_BY", "columns": ["A"]},'
                                 ' {"operator": "GROUP_BY", "columns": ["B"]}]}')
    assert quality.check_rules(spark.range(2).selectExpr("id AS a", "id AS b"), [rule]).rejected == [1]


def test_best_record_combines_rows_and_counts_conflicts(spark):
    rows = [(1, "P", "red", "S"), (2, "P", " ", "M"), (2, "P", " ", "M"), (3, "P", None, "M"), (4, " ", "x", "y"), (5, None, "x", "y")]
    feed = spark.createDataFrame(rows, "feed_row_id long, ref string, color string, size string")
    assert [tuple(r) for r in P.merged_records(feed, "ref", "feed_row_id").collect()] == [("P", 3, 1, "red", "M")]


def test_profile_of_empty_and_null_columns(spark):
    rows = spark.createDataFrame([(None, "b"), (None, "a"), (None, "")], "x string, y string")
    got = {r[0]: tuple(r)[1:] for r in P.profile_columns(rows, ["x", "y"]).collect()}
    assert got == {"x": (3, 3, 0, 0, None, 0, None, None), "y": (3, 0, 1, 3, "", 1, 0, 1)}
    assert P.profile_columns(rows.limit(0), ["x"]).first()[1:5] == (0, 0, 0, 0)
