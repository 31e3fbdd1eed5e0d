import numpy as np
import pytest

from quarry.plans import streams as S
from tests.conftest import assert_same_rows, duck

SQL_CASES = [
    (S.page_view_url_counts, S.PAGE_VIEW_URL_COUNTS_SQL),
    (S.page_view_sliding_counts, S.PAGE_VIEW_SLIDING_COUNTS_SQL),
    (S.page_view_error_rate, S.PAGE_VIEW_ERROR_RATE_SQL),
    (S.page_view_active_users, S.PAGE_VIEW_ACTIVE_USERS_SQL),
    (S.page_view_watchlist, S.PAGE_VIEW_WATCHLIST_SQL),
    (S.page_view_member_running_count, S.PAGE_VIEW_MEMBER_RUNNING_COUNT_SQL),
    (S.page_view_batch_sql, S.PAGE_VIEW_BATCH_SQL_SQL),
    (S.access_line_grep, S.ACCESS_LINE_GREP_SQL),
    (S.review_stream_windowed_words, S.REVIEW_STREAM_WINDOWED_WORDS_SQL),
    (S.review_stream_running_words, S.REVIEW_STREAM_RUNNING_WORDS_SQL),
    (S.review_stream_blocklist_counts, S.REVIEW_STREAM_BLOCKLIST_COUNTS_SQL),
    (S.review_stream_seeded_totals, S.REVIEW_STREAM_SEEDED_TOTALS_SQL),
    (S.review_stream_top_sentiment, S.REVIEW_STREAM_TOP_SENTIMENT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root, sql))


def test_student_t_p_values():
    # Two-sided tail probabilities from published t tables.
    p = S.student_t_two_sided_p(np.array([2.228, 2.0, 1.96, 0.0]), np.array([10.0, 10.0, 1e6, 5.0]))
    assert p[0] == pytest.approx(0.05, abs=1e-4)
    assert p[1] == pytest.approx(0.0734, abs=1e-4)
    assert p[2] == pytest.approx(0.05, abs=1e-4)
    assert p[3] == pytest.approx(1.0)


def test_ab_test_matches_direct_welch(spark, medium):
    out = S.page_view_ab_test(spark, medium).orderBy("batch_day").toPandas()
    assert len(out) >= 1
    views = duck(medium, "SELECT CAST(logged_at AS DATE) AS d, arm, latency_ms FROM page_views "
                         "WHERE arm IS NOT NULL AND latency_ms IS NOT NULL")
    for _, row in out.iterrows():
        upto = views[views.d <= __import__("pandas").Timestamp(row.batch_day)]
        a = upto[upto.arm == "A"].latency_ms.astype(float)
        b = upto[upto.arm == "B"].latency_ms.astype(float)
        assert row.n_a == len(a) and row.n_b == len(b)
        assert row.var_a == pytest.approx(a.var(ddof=1), rel=1e-9)
        t = (a.mean() - b.mean()) / np.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
        assert row.t == pytest.approx(t, rel=1e-9)
    assert (out.p_value.iloc[:-1] >= 0.05).all()


def test_blocklist_restart_writes_no_batch_twice(spark, small, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = S.review_stream_blocklist_counts(spark, small, out, ck)
    rows1 = sorted(first.collect(), key=str)
    again = S.review_stream_blocklist_counts(spark, small, out, ck)
    assert sorted(again.collect(), key=str) == rows1
    import os
    batches = [d for d in os.listdir(out) if d.startswith("_batch=")]
    assert len(batches) == 1


def test_running_count_across_batches_with_hot_key(spark, tmp_path):
    import pandas as pd
    from quarry.streaming import models as SM
    folder = tmp_path / "views"
    folder.mkdir()
    base = pd.Timestamp("2026-03-01", tz="UTC")
    first = pd.DataFrame({"member_id": [1] * 300 + [2, 2], "view_id": list(range(300)) + [7, 7],
                          "logged_at": [base + pd.Timedelta(seconds=i) for i in range(300)] + [base] * 2})
    second = pd.DataFrame({"member_id": [1, 3], "view_id": [900, 901],
                           "logged_at": [base + pd.Timedelta(hours=1)] * 2})
    first.to_parquet(folder / "a.parquet", coerce_timestamps="us")
    second.to_parquet(folder / "b.parquet", coerce_timestamps="us")
    schema = spark.read.parquet(str(folder)).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder))
    out = str(tmp_path / "out")
    SM.run_keyed_running_count(stream, "member_id", ["logged_at", "view_id"], ["view_id"], out,
                               str(tmp_path / "state"), str(tmp_path / "ck"))
    got = spark.read.parquet(out).toPandas()
    m1 = got[got.member_id == 1].sort_values("running")
    assert list(m1.running) == list(range(1, 302)) and m1.view_id.iloc[-1] == 900
    assert list(m1.view_id.iloc[:300]) == list(range(300))
    assert sorted(got[got.member_id == 2].running) == [1, 2]
    assert list(got[got.member_id == 3].running) == [1]


def test_ab_test_with_too_few_rows_and_peace(spark, tmp_path):
    """Made-up days: arm B is empty, then has one row, then enough; days of peace leave no trace."""
    from datetime import datetime

    days = [[("A", 10), ("A", 12)], [("B", 11)], [("A", 11), ("B", 12), ("B", 14)], [("A", 13), ("B", 10), ("A", 9), ("B", 12)]]
    rows = [(datetime(2026, 3, 1 + d, 12), arm, ms) for d, day in enumerate(days) for arm, ms in day]
    spark.createDataFrame(rows, "logged_at timestamp, arm string, latency_ms int").write.parquet(str(tmp_path / "page_views.parquet"))
    out = S.page_view_ab_test(spark, str(tmp_path)).orderBy("batch_day").collect()
    assert [(r.n_a, r.n_b) for r in out] == [(2, 0), (2, 1), (3, 3), (5, 5)]
    assert out[0].mean_b is None and out[1].mean_b == 11 and out[1].var_b is None and out[1].t is None and out[2].t is not None
    rested = S.page_view_ab_test(spark, str(tmp_path), peace=2).orderBy("batch_day").collect()
    assert [(r.n_a, r.n_b) for r in rested] == [(1, 2), (3, 4)]
    last = S.page_view_ab_test(spark, str(tmp_path), window=1).orderBy("batch_day").collect()
    assert [(r.n_a, r.n_b) for r in last] == [(2, 0), (0, 1), (1, 2), (2, 2)]
