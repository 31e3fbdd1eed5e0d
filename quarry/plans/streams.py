"""Stream jobs over the click stream, the access log and the review stream.

Every job reads its table as a file stream (``table_stream``), turns each micro-batch into
mergeable partial rows, writes them replay-safely with a restartable checkpoint and merges
them into the answer (see ``quarry.streaming.runner``). Batches defined by time ("hourly
batches") are epoch-aligned buckets of the arrival-time column, so the result does not
depend on how the engine happened to cut micro-batches.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from quarry.functions.profiles import profile_age
from quarry.functions.text import whitespace_tokens
from quarry.functions.weblog import bracket_time
from quarry.operators.topk import top_k_per_group
from quarry.session import read_table, scratch_path
from quarry.streaming.runner import stream_job, table_stream

log = logging.getLogger(__name__)

US = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def hour_of(col: str | Column) -> Column:
    """Start of the epoch-aligned hour holding the timestamp."""
    return F.window(col, "1 hour").start


def _sum_back(parts: DataFrame, keys: list[str], value: str) -> DataFrame:
    return parts.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


# ---------------------------------------------------------------- SQL helpers (DuckDB)

def _bucket_sql(ts: str, unit_us: int) -> str:
    return f"make_timestamp((epoch_us({ts}) // {unit_us}) * {unit_us})"


def _sliding_cte(source: str, ts: str, size_us: int, slide_us: int) -> str:
    """CTE text expanding each source row into the sliding windows holding ``ts``."""
    n = -(-size_us // slide_us)
    return f"""b AS (SELECT *, epoch_us({ts}) AS _t FROM {source}),
w AS (SELECT b.*, (b._t // {slide_us}) * {slide_us} - r.k * {slide_us} AS _ws
      FROM b, range(0, {n}) r(k)),
x AS (SELECT *, make_timestamp(_ws) AS window_start, make_timestamp(_ws + {size_us}) AS window_end
      FROM w WHERE _ws + {size_us} > _t)"""


# ---------------------------------------------------------------- URL counts (tumbling)

PAGE_VIEW_URL_COUNTS_SQL = f"""
SELECT {_bucket_sql('event_time', US['hour'])} AS window_start,
       {_bucket_sql('event_time', US['hour'])} + INTERVAL 1 HOUR AS window_end,
       url, count(*) AS views
FROM page_views GROUP BY 1, 2, 3
"""


def micros(interval: str) -> int:
    amount, unit = interval.split()
    return int(amount) * US[unit.rstrip("s")]


def pane_width(size: str, slide: str) -> str:
    """The longest interval that divides both: sliding windows are made of whole panes of it."""
    return f"{math.gcd(micros(size), micros(slide))} microseconds"


def windowed_url_counts(size: str, slide: str | None = None):
    """Micro-batches count views per pane and URL; only these counts are copied into the
    windows that hold the pane, never the views."""
    slide = slide or size
    pane = F.window("event_time", pane_width(size, slide)).start

    def partial(batch: DataFrame, _id: int) -> DataFrame:
        return batch.groupBy(pane.alias("pane"), "url").agg(F.count(F.lit(1)).alias("views"))

    def merge(parts: DataFrame) -> DataFrame:
        panes = _sum_back(parts, ["pane", "url"], "views")
        return (panes.groupBy(F.window("pane", size, slide).alias("w"), "url")
                .agg(F.sum("views").alias("views"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "url", "views"))

    return partial, merge


def page_view_url_counts(spark: SparkSession, root: str, interval: str = "1 hour",
                         output: str | None = None, checkpoint: str | None = None,
                         table: str | None = None) -> DataFrame:
    """Views per URL in tumbling event-time windows; late rows count in their own window. The
    counts are written to ``table``, a new Parquet folder, and returned from there."""
    _utc(spark)
    partial, merge = windowed_url_counts(interval)
    counts = stream_job(spark, table_stream(spark, root, "page_views"), partial, merge,
                        "url_counts", output, checkpoint)
    table = table or scratch_path(spark, "url_counts")
    counts.write.parquet(table)
    return spark.read.parquet(table)


# ---------------------------------------------------------------- sliding URL counts

PAGE_VIEW_SLIDING_COUNTS_SQL = f"""
WITH {_sliding_cte('page_views', 'event_time', 10 * US['minute'], 2 * US['minute'])}
SELECT window_start, window_end, url, count(*) AS views FROM x GROUP BY 1, 2, 3
"""


def page_view_sliding_counts(spark: SparkSession, root: str, size: str = "10 minutes",
                             slide: str = "2 minutes") -> DataFrame:
    _utc(spark)
    partial, merge = windowed_url_counts(size, slide)
    return stream_job(spark, table_stream(spark, root, "page_views"), partial, merge,
                      "sliding_counts")


# ---------------------------------------------------------------- error rate per zip code

PAGE_VIEW_ERROR_RATE_SQL = f"""
WITH {_sliding_cte('(SELECT * FROM page_views WHERE zip_code IS NOT NULL)', 'event_time',
                   30 * US['minute'], 2 * US['minute'])}
SELECT window_start, zip_code, count(*) AS views, count(*) FILTER (WHERE status <> 200) AS errors,
       count(*) FILTER (WHERE status <> 200) / count(*) AS error_rate,
       count(*) FILTER (WHERE status <> 200) * 20 >= count(*) AS alert
FROM x GROUP BY 1, 2
"""


def page_view_error_rate(spark: SparkSession, root: str, size: str = "30 minutes",
                         slide: str = "2 minutes") -> DataFrame:
    """Share of non-200 views per zip code and sliding window; alert at 5% or more."""
    _utc(spark)

    def partial(batch: DataFrame, _id: int) -> DataFrame:
        return (batch.where(F.col("zip_code").isNotNull())
                .groupBy(F.window("event_time", pane_width(size, slide)).start.alias("pane"), "zip_code")
                .agg(F.count(F.lit(1)).alias("views"),
                     F.count_if(F.col("status") != 200).alias("errors")))

    def merge(parts: DataFrame) -> DataFrame:
        sums = [F.sum("views").alias("views"), F.sum("errors").alias("errors")]
        panes = parts.groupBy("pane", "zip_code").agg(*sums)
        g = panes.groupBy(F.window("pane", size, slide).start.alias("window_start"), "zip_code").agg(*sums)
        return g.select("window_start", "zip_code", "views", "errors",
                        (F.col("errors") / F.col("views")).alias("error_rate"),
                        (F.col("errors") * 20 >= F.col("views")).alias("alert"))

    return stream_job(spark, table_stream(spark, root, "page_views"), partial, merge, "error_rate")


# ---------------------------------------------------------------- active members

PAGE_VIEW_ACTIVE_USERS_SQL = f"""
WITH {_sliding_cte('(SELECT * FROM page_views WHERE member_id IS NOT NULL)', 'event_time',
                   15 * US['minute'], 2 * US['minute'])}
SELECT window_start, window_end, count(DISTINCT member_id) AS active_members FROM x GROUP BY 1, 2
"""


def page_view_active_users(spark: SparkSession, root: str, size: str = "15 minutes",
                           slide: str = "2 minutes") -> DataFrame:
    """Exact distinct members per sliding window. Partials are distinct (pane, member) pairs, which
    merge exactly across micro-batches.

    A pane lies in a run of windows. Of each member's panes in order of time, every one adds only the
    windows that the pane before it didn't reach, so a member counts once in each window. Equal runs
    are counted together, and only these counts are copied into the windows."""
    _utc(spark)
    length, step = micros(size), micros(slide)

    def partial(batch: DataFrame, _id: int) -> DataFrame:
        pane = F.window("event_time", pane_width(size, slide)).start
        return batch.where(F.col("member_id").isNotNull()).select(pane.alias("pane"), "member_id").distinct()

    def merge(parts: DataFrame) -> DataFrame:
        at = F.unix_micros("pane")
        last = at - F.pmod(at, F.lit(step))
        first = at - length - F.pmod(at - length, F.lit(step)) + step
        reached = F.lag(last).over(Window.partitionBy("member_id").orderBy("pane"))
        runs = (parts.select("pane", "member_id").distinct()
                .select(F.greatest(first, reached + step).alias("first"), last.alias("last"))
                .where("first <= last").groupBy("first", "last").agg(F.count(F.lit(1)).alias("members")))
        return (runs.select(F.explode(F.sequence("first", "last", F.lit(step))).alias("start"), "members")
                .groupBy("start").agg(F.sum("members").alias("active_members"))
                .select(F.timestamp_micros("start").alias("window_start"),
                        F.timestamp_micros(F.col("start") + length).alias("window_end"), "active_members"))

    return stream_job(spark, table_stream(spark, root, "page_views"), partial, merge, "active_users")


# ---------------------------------------------------------------- watch list

WATCH_AGE = 80
WATCH_LIMIT = 10

PAGE_VIEW_WATCHLIST_SQL = f"""
WITH watched AS (
  SELECT member_id, display_name FROM members
  WHERE json_valid(profile) AND json_extract(profile, '$.age')::BIGINT >= {WATCH_AGE}),
v AS (
  SELECT {_bucket_sql('logged_at', US['hour'])} AS batch_start, p.view_id, p.member_id,
         w.display_name, p.url, p.logged_at
  FROM page_views p JOIN watched w USING (member_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY logged_at, view_id) AS seq FROM v)
SELECT batch_start, view_id, member_id, display_name, url, CAST(seq AS INTEGER) AS seq
FROM r WHERE seq <= {WATCH_LIMIT}
"""


def watched_members(members: DataFrame, min_age: int = WATCH_AGE) -> DataFrame:
    return (members.where(profile_age("profile") >= min_age)
            .select("member_id", "display_name"))


def page_view_watchlist(spark: SparkSession, root: str, min_age: int = WATCH_AGE,
                        limit: int = WATCH_LIMIT) -> DataFrame:
    """Sightings of watched members per hourly batch of arrival, first ``limit`` by arrival.

    The stream is joined to the static watch list; each micro-batch keeps its first
    ``limit`` sightings per hour (candidates), and the merge keeps the first ``limit`` of
    all candidates of that hour, which is exact.
    """
    _utc(spark)
    watched = watched_members(read_table(spark, root, "members"), min_age)
    order = [F.col("logged_at"), F.col("view_id")]

    def partial(batch: DataFrame, _id: int) -> DataFrame:
        hits = (batch.join(watched, "member_id")
                .select(hour_of("logged_at").alias("batch_start"), "view_id", "member_id",
                        "display_name", "url", "logged_at"))
        return top_k_per_group(hits, ["batch_start"], order, limit, rank_name="seq")

    def merge(parts: DataFrame) -> DataFrame:
        best = top_k_per_group(parts.drop("seq", "_batch"), ["batch_start"], order, limit,
                               rank_name="seq")
        return best.select("batch_start", "view_id", "member_id", "display_name", "url",
                           F.col("seq").cast("int"))

    return stream_job(spark, table_stream(spark, root, "page_views"), partial, merge, "watchlist")


# ---------------------------------------------------------------- A/B test

def _betacf(a, b, x, iters=300, eps=1e-15):
    """Continued fraction for the regularised incomplete beta function (Lentz's method)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h *= delta
        if np.all(np.abs(delta - 1.0) < eps):
            break
    return h


def regularized_beta(a, b, x):
    """I_x(a, b) for arrays, by the continued fraction on the converging side."""
    from math import lgamma

    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    x = np.asarray(x, dtype=float)
    out = np.full(np.broadcast(a, b, x).shape, np.nan)
    a, b, x = np.broadcast_arrays(a, b, x)
    lg = np.vectorize(lgamma)
    with np.errstate(divide="ignore", invalid="ignore"):
        ln_front = lg(a + b) - lg(a) - lg(b) + a * np.log(x) + b * np.log1p(-x)
        front = np.exp(ln_front)
        direct = x < (a + 1.0) / (a + b + 2.0)
        r1 = front * _betacf(a, b, x) / a
        r2 = 1.0 - front * _betacf(b, a, 1.0 - x) / b
    out = np.where(direct, r1, r2)
    out = np.where(x <= 0, 0.0, np.where(x >= 1, 1.0, out))
    return out


def student_t_two_sided_p(t, df):
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


def welch_p_values(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(student_t_two_sided_p(t.to_numpy(), dof.to_numpy()))


def variance(n: Column, total: Column, squares: Column) -> Column:
    """Sample variance from exact sums of whole numbers; null for fewer than two rows."""
    whole = lambda c: c.cast("decimal(20,0)")
    spread = whole(n) * squares - whole(total) * whole(total)
    return F.try_divide(spread.cast("double"), n.cast("double") * (n - 1))


def page_view_ab_test(spark: SparkSession, root: str, peace: int = 0, window: int = 0,
                      alpha: float = 0.05) -> DataFrame:
    """Cumulative Welch t-test of latency between arms A and B after each daily batch.

    Micro-batches add per (day, arm) count, sum and sum of squares. These are whole numbers and kept
    exactly, so variances lose no digits however many rows there are. The merge accumulates them over days (the last ``window`` days when set), leaves out the first ``peace`` days altogether, and
    stops after the first day whose p-value is below ``alpha``. While an arm has too few rows
    for a mean or variance, the statistics that need it are null.
    """
    from pyspark.sql.functions import pandas_udf

    _utc(spark)

    def partial(batch: DataFrame, _id: int) -> DataFrame:
        x = F.col("latency_ms").cast("long")
        return (batch.where(F.col("arm").isNotNull() & F.col("latency_ms").isNotNull())
                .groupBy(F.to_date(F.window("logged_at", "1 day").start).alias("batch_day"), "arm")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("s"), F.sum((x * x).cast("decimal(20,0)")).alias("ss")))

    p_udf = pandas_udf(welch_p_values, "double")

    def merge(parts: DataFrame) -> DataFrame:
        per_day = (parts.groupBy("batch_day")
                   .agg(*[F.sum(F.when(F.col("arm") == a, F.col(c)).otherwise(0)).alias(f"{c}_{a}")
                          for a in ("A", "B") for c in ("n", "s", "ss")]))
        order = Window.orderBy("batch_day")  # one row per day: a small table
        per_day = per_day.withColumn("_day", F.row_number().over(order)).where(F.col("_day") > peace)
        frame = order.rowsBetween(-(window - 1) if window else Window.unboundedPreceding, 0)
        cum = per_day.select("batch_day", *[F.sum(c).over(frame).alias(c) for c in per_day.columns
                                            if c not in ("batch_day", "_day")],
                             F.col("_day").alias("_k"))
        stats = cum.select(
            "batch_day", "_k", F.col("n_A").cast("long").alias("n_a"), F.col("n_B").cast("long").alias("n_b"),
            F.try_divide("s_A", "n_A").alias("mean_a"), F.try_divide("s_B", "n_B").alias("mean_b"),
            *[variance(F.col(f"n_{a}"), F.col(f"s_{a}"), F.col(f"ss_{a}")).alias(f"var_{a.lower()}") for a in ("A", "B")])
        se_a = F.try_divide("var_a", "n_a")
        se_b = F.try_divide("var_b", "n_b")
        stats = stats.withColumn("t", F.try_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(se_a + se_b)))
        stats = stats.withColumn("df", F.try_divide(
            F.pow(se_a + se_b, 2),
            F.try_divide(F.pow(se_a, 2), F.col("n_a") - 1) + F.try_divide(F.pow(se_b, 2), F.col("n_b") - 1)))
        stats = stats.withColumn("p_value", p_udf("t", "df"))
        stats = stats.cache()  # one row per day
        stop = stats.where(F.col("p_value") < alpha).agg(F.min("_k")).first()[0]
        out = stats if stop is None else stats.where(F.col("_k") <= F.lit(stop))
        return out.select("batch_day", "n_a", "n_b", "mean_a", "mean_b", "var_a", "var_b", "t",
                          "df", "p_value")

    return stream_job(spark, table_stream(spark, root, "page_views"), partial, merge, "ab_test")


# ---------------------------------------------------------------- running count per member

PAGE_VIEW_MEMBER_RUNNING_COUNT_SQL = """
SELECT view_id, member_id,
       row_number() OVER (PARTITION BY member_id ORDER BY logged_at, view_id) AS running
FROM page_views WHERE member_id IS NOT NULL
"""

_RUNNING_SCHEMA = "view_id long, member_id long, running long"


def _running_counts(key, frames, state):
    total = state.get[0] if state.exists else 0
    pdf = pd.concat(list(frames), ignore_index=True)
    pdf = pdf.sort_values(["logged_at", "view_id"], kind="mergesort")
    running = total + np.arange(1, len(pdf) + 1, dtype=np.int64)
    if len(pdf):
        state.update((int(running[-1]),))
    yield pd.DataFrame({"view_id": pdf["view_id"].to_numpy(dtype=np.int64),
                        "member_id": np.full(len(pdf), key[0], dtype=np.int64),
                        "running": running})


def running_count_stream(stream: DataFrame) -> DataFrame:
    """Per-member running count, emitted once per record, with the count kept as state.

    Rows of a member within one micro-batch are ordered by (logged_at, view_id); the
    stream must deliver a member's records in arrival order across batches, as a
    partitioned log does. Trigger size bounds the rows a key brings to one call.
    """
    keyed = stream.where(F.col("member_id").isNotNull()).select("member_id", "view_id", "logged_at")
    return keyed.groupBy("member_id").applyInPandasWithState(
        _running_counts, _RUNNING_SCHEMA, "total long", "append", GroupStateTimeout.NoTimeout)


def page_view_member_running_count(spark: SparkSession, root: str, output: str | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    """Per-member running view counts from the view stream, one row per record.

    Uses the range-partitioned running count, so a member holding a large share of the
    views is spread over many tasks (``running_count_stream`` keeps the count as
    per-key state instead, for streams without such hot keys)."""
    from quarry.streaming import models as SM

    _utc(spark)
    output = output or scratch_path(spark, "running_count_out")
    SM.run_keyed_running_count(table_stream(spark, root, "page_views"), "member_id",
                               ["logged_at", "view_id"], ["view_id"], output,
                               scratch_path(spark, "running_count_state"),
                               checkpoint or scratch_path(spark, "running_count_ckpt"))
    return spark.read.parquet(output).select("view_id", "member_id", "running")


# ---------------------------------------------------------------- SQL per micro-batch

PAGE_VIEW_BATCH_SQL_SQL = f"""
SELECT {_bucket_sql('logged_at', US['hour'])} AS batch_start, url, count(*) AS views,
       count(DISTINCT member_id) AS members
FROM page_views GROUP BY 1, 2
"""

# Statement run on every micro-batch (registered as the view ``batch``): mergeable partials
# of views and distinct members per hourly batch and URL.
BATCH_STATEMENT = """
SELECT window(logged_at, '1 hour').start AS batch_start, url, member_id, count(*) AS views
FROM batch GROUP BY 1, 2, 3
"""


def page_view_batch_sql(spark: SparkSession, root: str, statement: str = BATCH_STATEMENT) -> DataFrame:
    """Run a SQL statement on each micro-batch of the view stream, then merge per hour and URL."""
    _utc(spark)

    def partial(batch: DataFrame, batch_id: int) -> DataFrame:
        view = f"batch_{max(batch_id, 0)}"
        batch.createOrReplaceTempView(view)
        return batch.sparkSession.sql(statement.replace("FROM batch", f"FROM {view}"))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("batch_start", "url").agg(
            F.sum("views").cast("long").alias("views"),
            F.count_distinct("member_id").alias("members"))

    return stream_job(spark, table_stream(spark, root, "page_views"), partial, merge, "batch_sql")


# ---------------------------------------------------------------- log grep over merged host streams

ACCESS_LINE_GREP_SQL = f"""
WITH t AS (
  SELECT line, try_strptime(regexp_extract(line, '\\[([^\\]]*)\\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM access_lines)
SELECT CASE WHEN ts IS NULL THEN NULL ELSE {_bucket_sql('ts', US['hour'])} END AS interval_start,
       count(*) AS matches
FROM t WHERE contains(line, 'POST') GROUP BY 1
"""


def access_line_grep(spark: SparkSession, root: str, needle: str = "POST") -> DataFrame:
    """Count lines of all hosts that contain ``needle`` per hour of the time inside the brackets
    (null when the line has none). The log is one stream, so hosts may appear at any time."""
    _utc(spark)

    def partial(batch: DataFrame, _id: int) -> DataFrame:
        hits = batch.where(F.col("line").contains(needle))
        return (hits.groupBy(F.window(bracket_time("line"), "1 hour").start.alias("interval_start"))
                .agg(F.count(F.lit(1)).alias("matches")))

    def merge(parts: DataFrame) -> DataFrame:
        return _sum_back(parts, ["interval_start"], "matches")

    return stream_job(spark, table_stream(spark, root, "access_lines"), partial, merge, "access_grep")


# ---------------------------------------------------------------- review word streams

_TOKENS_SQL = """
tok AS (SELECT r.*, unnest(regexp_split_to_array(r.text, '\\s+')) AS word FROM reviews r
        WHERE r.text IS NOT NULL),
tokens AS (SELECT * FROM tok WHERE word <> '')"""


def review_tokens(df: DataFrame, *keep: str) -> DataFrame:
    return df.select(*keep, F.explode(whitespace_tokens("text")).alias("word"))


REVIEW_STREAM_WINDOWED_WORDS_SQL = f"""
WITH {_TOKENS_SQL},
{_sliding_cte('tokens', 'posted_at', 10 * US['minute'], 5 * US['minute'])}
SELECT window_start, window_end, word, count(*) AS cnt FROM x GROUP BY 1, 2, 3
"""


def review_stream_windowed_words(spark: SparkSession, root: str, size: str = "10 minutes",
                                 slide: str = "5 minutes") -> DataFrame:
    _utc(spark)

    def partial(batch: DataFrame, _id: int) -> DataFrame:
        w = F.window("posted_at", size, slide)
        return (review_tokens(batch, "posted_at")
                .groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "word")
                .agg(F.count(F.lit(1)).alias("cnt")))

    def merge(parts: DataFrame) -> DataFrame:
        return _sum_back(parts, ["window_start", "window_end", "word"], "cnt")

    return stream_job(spark, table_stream(spark, root, "reviews"), partial, merge, "windowed_words")


REVIEW_STREAM_RUNNING_WORDS_SQL = f"""
WITH {_TOKENS_SQL}
SELECT word, count(*) AS cnt FROM tokens GROUP BY word
"""


def review_stream_running_words(spark: SparkSession, root: str) -> DataFrame:
    def partial(batch: DataFrame, _id: int) -> DataFrame:
        return review_tokens(batch).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    return stream_job(spark, table_stream(spark, root, "reviews"), partial,
                      lambda p: _sum_back(p, ["word"], "cnt"), "running_words")


REVIEW_STREAM_BLOCKLIST_COUNTS_SQL = f"""
WITH {_TOKENS_SQL},
blocked AS (SELECT DISTINCT word FROM word_lists WHERE list_name = 'block'),
t AS (SELECT {_bucket_sql('posted_at', US['hour'])} AS batch_start, tokens.word,
             blocked.word IS NOT NULL AS is_blocked
      FROM tokens LEFT JOIN blocked ON tokens.word = blocked.word),
hours AS (SELECT DISTINCT {_bucket_sql('posted_at', US['hour'])} AS batch_start FROM reviews)
SELECT batch_start, word, count(*) AS cnt FROM t WHERE NOT is_blocked GROUP BY 1, 2
UNION ALL
SELECT batch_start, NULL, count(*) FILTER (WHERE is_blocked) FROM hours LEFT JOIN t USING (batch_start) GROUP BY 1
"""


def _small_table(df: DataFrame, limit_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` when its row count is within ``limit_rows``; otherwise leave the join
    strategy to Spark."""
    n = df.count()
    return F.broadcast(df) if n <= limit_rows else df


def review_stream_blocklist_counts(spark: SparkSession, root: str, output: str | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    """Per hourly batch of arrival: counts of words not on the block list, plus one row
    (word null) with the number of blocked occurrences dropped. Per-batch counts are
    written to files; rerunning with the same output and checkpoint resumes without
    writing any batch twice."""
    _utc(spark)
    blocked = _small_table(read_table(spark, root, "word_lists")
                           .where(F.col("list_name") == "block").select("word").distinct()
                           .withColumn("_blocked", F.lit(True)))

    def partial(batch: DataFrame, _id: int) -> DataFrame:
        t = (review_tokens(batch, "posted_at").join(blocked, "word", "left")
             .select(hour_of("posted_at").alias("batch_start"), "word",
                     F.coalesce("_blocked", F.lit(False)).alias("_blocked")))
        kept = (t.where(~F.col("_blocked")).groupBy("batch_start", "word")
                .agg(F.count(F.lit(1)).alias("cnt")))
        dropped = (t.groupBy("batch_start")
                   .agg(F.count_if("_blocked").alias("cnt"))
                   .select("batch_start", F.lit(None).cast("string").alias("word"), "cnt"))
        # Hours whose reviews hold no token are reported too.
        hours = batch.select(hour_of("posted_at").alias("batch_start"), F.lit(None).cast("string").alias("word"),
                             F.lit(0).cast("long").alias("cnt")).distinct()
        return kept.unionByName(dropped).unionByName(hours)

    def merge(parts: DataFrame) -> DataFrame:
        return _sum_back(parts, ["batch_start", "word"], "cnt")

    return stream_job(spark, table_stream(spark, root, "reviews"), partial, merge,
                      "blocklist_counts", output, checkpoint)


REVIEW_STREAM_SEEDED_TOTALS_SQL = f"""
WITH {_TOKENS_SQL},
seeds AS (SELECT DISTINCT word, 1 AS seed FROM word_lists WHERE list_name = 'sentiment'),
c AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT coalesce(s.word, c.word) AS word, coalesce(s.seed, 0) + coalesce(c.n, 0) AS total
FROM seeds s FULL OUTER JOIN c ON s.word = c.word
"""


def review_stream_seeded_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running word totals starting from seeds (1 per sentiment word), every seed reported."""
    seeds = (read_table(spark, root, "word_lists").where(F.col("list_name") == "sentiment")
             .select("word").distinct().withColumn("seed", F.lit(1).cast("long")))

    def partial(batch: DataFrame, _id: int) -> DataFrame:
        return review_tokens(batch).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def merge(parts: DataFrame) -> DataFrame:
        counts = parts.groupBy("word").agg(F.sum("n").alias("n"))
        return (seeds.join(counts, "word", "full")
                .select("word", (F.coalesce("seed", F.lit(0)) + F.coalesce("n", F.lit(0)))
                        .cast("long").alias("total")))

    return stream_job(spark, table_stream(spark, root, "reviews"), partial, merge, "seeded_totals")


SENTIMENT_TOP = 5

REVIEW_STREAM_TOP_SENTIMENT_SQL = f"""
WITH {_TOKENS_SQL},
lex AS (SELECT word, max(score) AS score FROM word_lists WHERE list_name = 'sentiment' GROUP BY word),
c AS (SELECT {_bucket_sql('posted_at', US['hour'])} AS batch_start, word, count(*) AS cnt
      FROM tokens JOIN lex USING (word) GROUP BY 1, 2),
r AS (SELECT c.batch_start, c.word, c.cnt, lex.score, lex.score * c.cnt AS impact,
             row_number() OVER (PARTITION BY c.batch_start ORDER BY lex.score * c.cnt DESC, c.word)
               AS rank
      FROM c JOIN lex USING (word))
SELECT batch_start, word, cnt, score, impact, CAST(rank AS INTEGER) AS rank FROM r
WHERE rank <= {SENTIMENT_TOP}
"""


def review_stream_top_sentiment(spark: SparkSession, root: str, top: int = SENTIMENT_TOP) -> DataFrame:
    """Per hourly batch, lexicon word counts weighted by score; the ``top`` by impact."""
    _utc(spark)
    lex = _small_table(read_table(spark, root, "word_lists").where(F.col("list_name") == "sentiment")
                       .groupBy("word").agg(F.max("score").alias("score")))

    def partial(batch: DataFrame, _id: int) -> DataFrame:
        return (review_tokens(batch, "posted_at").join(lex.select("word"), "word")
                .groupBy(hour_of("posted_at").alias("batch_start"), "word")
                .agg(F.count(F.lit(1)).alias("cnt")))

    def merge(parts: DataFrame) -> DataFrame:
        c = (parts.groupBy("batch_start", "word").agg(F.sum("cnt").cast("long").alias("cnt"))
             .join(lex, "word").withColumn("impact", F.col("score") * F.col("cnt")))
        best = top_k_per_group(c, ["batch_start"], [F.col("impact").desc(), F.col("word")], top)
        return best.select("batch_start", "word", "cnt", "score", "impact", F.col("rank").cast("int"))

    return stream_job(spark, table_stream(spark, root, "reviews"), partial, merge, "top_sentiment")
