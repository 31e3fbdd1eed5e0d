"""The order forecast: better than chance, with exact counts, and blind to what comes later."""

import shutil

from pyspark.sql import functions as F

from quarry.plans.forecasts import ACTIVITIES, member_order_forecast
from tests.conftest import assert_same_rows, duck

AS_OF = "2026-03-22 00:00:00"
FACTS = f"""
SELECT member_id, (SELECT count(DISTINCT view_id) FROM page_views v WHERE v.member_id = m.member_id AND event_time < TIMESTAMP '{AS_OF}') AS views,
       (SELECT count(*) FROM baskets b WHERE b.member_id = m.member_id AND checked_out_at < TIMESTAMP '{AS_OF}') AS orders,
       EXISTS (SELECT 1 FROM baskets b WHERE b.member_id = m.member_id AND checked_out_at >= TIMESTAMP '{AS_OF}'
               AND checked_out_at < TIMESTAMP '{AS_OF}' + INTERVAL 7 DAY) AS ordered
FROM members m WHERE joined_at < TIMESTAMP '{AS_OF}'
"""


def test_forecast_ranks_members_who_order_first(spark, medium):
    forecast = member_order_forecast(spark, medium)
    assert_same_rows(forecast.drop("probability"), duck(medium, FACTS))
    rows = forecast.toPandas()
    ranks = rows.probability.rank()
    yes, no = rows.ordered.sum(), (~rows.ordered).sum()
    assert (ranks[rows.ordered].sum() - yes * (yes + 1) / 2) / (yes * no) >= 0.75


def test_later_events_change_no_probability(spark, small, tmp_path):
    shutil.copy(f"{small}/members.parquet", tmp_path)
    for _, table, time, _ in ACTIVITIES:
        events = spark.read.parquet(f"{small}/{table}.parquet")
        events.where(F.col(time).cast("timestamp") < F.lit(AS_OF).cast("timestamp")).write.parquet(str(tmp_path / f"{table}.parquet"))
    found = [{r.member_id: r.probability for r in member_order_forecast(spark, root).collect()} for root in (small, str(tmp_path))]
    assert found[0] == found[1] and len(set(found[0].values())) > 1


def test_odd_tables_and_no_history(spark, odd):
    assert_same_rows(member_order_forecast(spark, odd).drop("probability"), duck(odd, FACTS))
    assert member_order_forecast(spark, odd, "1990-01-01 00:00:00").count() == 0
