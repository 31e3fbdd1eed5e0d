"""Jobs over the follower graph (``follows``: src_id -> dst_id) and member attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.profiles import parse_profile
from quarry.operators import graph as G
from quarry.operators.topk import top_k_per_group
from quarry.session import read_table


def follow_edges(spark: SparkSession, root: str) -> DataFrame:
    """follows as (src, dst, weight)."""
    return read_table(spark, root, "follows").select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "weight")


def member_ages(spark: SparkSession, root: str) -> DataFrame:
    """(id, age, display_name) of members whose profile is valid JSON with an age."""
    m = read_table(spark, root, "members")
    return (m.select(F.col("member_id").alias("id"), "display_name",
                     parse_profile("profile")["age"].alias("age"))
            .where(F.col("age").isNotNull()))


def _unrolled_rank_sql(edges_sql: str, vertices_sql: str, rounds: int, keep_all: bool) -> str:
    """DuckDB SQL for the fixed-round rank recurrences, one CTE per round."""
    ctes = [f"e AS ({edges_sql})",
            "d AS (SELECT src, count(*) AS deg FROM e GROUP BY src)",
            "w AS (SELECT e.src, e.dst, 1.0 / d.deg AS w FROM e JOIN d USING (src))"]
    if keep_all:
        ctes.append(f"v AS ({vertices_sql})")
        ctes.append("r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM v)")
    else:
        ctes.append("r0 AS (SELECT DISTINCT src AS id, 1.0::DOUBLE AS rank FROM e)")
    for k in range(1, rounds + 1):
        contrib = (f"SELECT w.dst AS id, sum(r.rank * w.w) AS s FROM w JOIN r{k-1} r "
                   f"ON r.id = w.src GROUP BY w.dst")
        if keep_all:
            ctes.append(f"r{k} AS (SELECT v.id, 0.15 + 0.85 * coalesce(c.s, 0) AS rank "
                        f"FROM v LEFT JOIN ({contrib}) c USING (id))")
        else:
            ctes.append(f"r{k} AS (SELECT id, 0.15 + 0.85 * s AS rank FROM ({contrib}))")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT id AS member_id, rank FROM r{rounds}"


# ---------------------------------------------------------------- PageRank

FOLLOWER_PAGERANK_SQL = _unrolled_rank_sql(
    "SELECT DISTINCT src_id AS src, dst_id AS dst FROM follows WHERE src_id <> dst_id",
    "SELECT src AS id FROM e UNION SELECT dst FROM e", 10, keep_all=True)


def follower_pagerank(spark: SparkSession, root: str, iterations: int | None = 10,
                      tol: float | None = None) -> DataFrame:
    """PageRank of every member on a follow edge (duplicates and self-loops removed)."""
    edges = G.simple_directed(follow_edges(spark, root))
    ranks = G.pagerank(edges, iterations=iterations, tol=tol)
    return ranks.select(F.col("id").alias("member_id"), "rank")


FOLLOWER_LINK_RANK_SQL = _unrolled_rank_sql(
    "SELECT DISTINCT src_id AS src, dst_id AS dst FROM follows", "", 10, keep_all=False)


def follower_link_rank(spark: SparkSession, root: str, iterations: int = 10) -> DataFrame:
    edges = G.simple_directed(follow_edges(spark, root), keep_self_loops=True)
    return G.link_rank(edges, iterations).select(F.col("id").alias("member_id"), "rank")


# ---------------------------------------------------------------- components

def follower_components(spark: SparkSession, root: str) -> DataFrame:
    comp = G.connected_components(follow_edges(spark, root))
    return comp.select(F.col("id").alias("member_id"), "component")


# ---------------------------------------------------------------- triangles

FOLLOWER_TRIANGLES_SQL = """
WITH e AS (SELECT DISTINCT least(src_id, dst_id) AS a, greatest(src_id, dst_id) AS b
           FROM follows WHERE src_id <> dst_id),
v AS (SELECT a AS id FROM e UNION SELECT b FROM e),
t AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM e e1 JOIN e e2 ON e1.b = e2.a
      JOIN e e3 ON e3.a = e1.a AND e3.b = e2.b),
c AS (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t)
SELECT v.id AS member_id, count(c.id) AS triangles FROM v LEFT JOIN c USING (id) GROUP BY v.id
"""


def follower_triangles(spark: SparkSession, root: str) -> DataFrame:
    tri = G.triangle_counts(follow_edges(spark, root))
    return tri.select(F.col("id").alias("member_id"), "triangles")


# ---------------------------------------------------------------- shortest paths

def follower_shortest_paths(spark: SparkSession, root: str, source: int = 1) -> DataFrame:
    dist = G.shortest_paths(follow_edges(spark, root), source)
    return dist.select(F.col("id").alias("member_id"), "distance")


# ---------------------------------------------------------------- reachability

def follower_reachability(spark: SparkSession, root: str) -> DataFrame:
    closure = G.transitive_closure(follow_edges(spark, root))
    return closure.select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"))


# ---------------------------------------------------------------- older followers

OLDER_FOLLOWER_MEAN_AGE_SQL = """
WITH a AS (SELECT member_id AS id, json_extract(profile, '$.age')::BIGINT AS age
           FROM members WHERE json_valid(profile)),
e AS (SELECT DISTINCT src_id, dst_id FROM follows WHERE src_id <> dst_id)
SELECT e.dst_id AS member_id, count(*) AS older_followers, avg(s.age) AS mean_age
FROM e JOIN a s ON s.id = e.src_id JOIN a d ON d.id = e.dst_id
WHERE s.age IS NOT NULL AND d.age IS NOT NULL AND s.age > d.age
GROUP BY e.dst_id
"""


def older_follower_mean_age(spark: SparkSession, root: str) -> DataFrame:
    """For each member, the count and mean age of followers older than the member."""
    ages = member_ages(spark, root).select("id", "age")
    edges = G.simple_directed(follow_edges(spark, root))
    out = G.neighbor_aggregate(ages, edges, F.col("src.age") > F.col("dst.age"), F.col("src.age"),
                               {"older_followers": F.count, "mean_age": F.avg})
    return out.select(F.col("id").alias("member_id"), "older_followers", "mean_age")


# ---------------------------------------------------------------- degree histogram

FOLLOWER_DEGREE_HISTOGRAM_SQL = """
WITH e AS (SELECT DISTINCT src_id, dst_id FROM follows),
ends AS (SELECT src_id AS id FROM e UNION ALL SELECT dst_id FROM e),
d AS (SELECT id, count(*) AS degree FROM ends GROUP BY id),
m AS (SELECT member_id, coalesce(d.degree, 0) AS degree FROM members LEFT JOIN d
      ON d.id = members.member_id)
SELECT degree, count(*) AS members FROM m GROUP BY degree
"""


def follower_degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    members = read_table(spark, root, "members").select(F.col("member_id").alias("id"))
    edges = follow_edges(spark, root).select("src", "dst")
    return G.degree_histogram(G.total_degree(edges, members))


# ---------------------------------------------------------------- adjacency lists

FOLLOWER_ADJACENCY_LISTS_SQL = """
SELECT src_id, list_sort(list_distinct(list(dst_id))) AS followees,
       CAST(count(DISTINCT dst_id) AS INTEGER) AS out_degree
FROM follows GROUP BY src_id
"""


def follower_adjacency_lists(spark: SparkSession, root: str) -> DataFrame:
    adj = G.adjacency_lists(follow_edges(spark, root))
    return adj.select(F.col("src").alias("src_id"), "followees", "out_degree")


# ---------------------------------------------------------------- subgraph top rank

FOLLOWER_SUBGRAPH_TOP_RANK_SQL = (
    _unrolled_rank_sql(
        """SELECT DISTINCT f.src_id AS src, f.dst_id AS dst FROM follows f
           JOIN kept a ON a.id = f.src_id JOIN kept b ON b.id = f.dst_id
           WHERE f.src_id <> f.dst_id""",
        "SELECT id FROM kept", 10, keep_all=True)
    .replace("WITH e AS", """WITH kept AS (SELECT member_id AS id FROM members
           WHERE json_valid(profile) AND json_extract(profile, '$.age') IS NOT NULL
             AND json_type(profile, '$.age') <> 'NULL'),
e AS""", 1)
    .replace("SELECT id AS member_id, rank FROM r10", """SELECT member_id, display_name, rank,
       CAST(position AS INTEGER) AS position FROM (
  SELECT r10.id AS member_id, m.display_name, r10.rank,
         row_number() OVER (ORDER BY r10.rank DESC, r10.id) AS position
  FROM r10 JOIN members m ON m.member_id = r10.id) WHERE position <= 10""")
)


def follower_subgraph_top_rank(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """PageRank restricted to members with a known age; the ``top`` ranks with names.

    The top-k is taken with a global ordering limited to ``top`` rows, which Spark plans as
    a per-partition top-k followed by a merge of k rows per partition.
    """
    kept = member_ages(spark, root)
    ids = kept.select("id")
    edges = G.simple_directed(follow_edges(spark, root))
    sub = (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
           .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    ranks = G.pagerank(sub, vertices=ids, iterations=10)
    top_rows = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(top)
    named = top_rows.join(kept.select("id", "display_name"), "id")
    pos = F.row_number().over(Window.orderBy(F.col("rank").desc(), F.col("id").asc()))
    return named.select(F.col("id").alias("member_id"), "display_name", "rank",
                        pos.cast("int").alias("position"))


# ---------------------------------------------------------------- power iteration clustering

def follower_affinities(edges: DataFrame) -> DataFrame:
    """Symmetric affinity per unordered pair: sum of edge weights both ways (null = 1)."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"),
                    F.coalesce("weight", F.lit(1.0)).alias("weight"))
            .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def member_power_iteration_clusters(spark: SparkSession, root: str, k: int = 2,
                                    iterations: int = 15) -> DataFrame:
    """Cluster members by power iteration on the follower affinity matrix."""
    from pyspark.ml.clustering import PowerIterationClustering

    aff = follower_affinities(follow_edges(spark, root))
    pic = PowerIterationClustering(k=k, maxIter=iterations, initMode="degree",
                                   srcCol="src", dstCol="dst", weightCol="weight")
    return pic.assignClusters(aff).select(F.col("id").alias("member_id"), "cluster")


# ---------------------------------------------------------------- whom to follow

FOLLOWER_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src_id AS s, dst_id AS d FROM follows WHERE src_id <> dst_id),
c AS (SELECT a.s AS member_id, b.d AS suggested_id, count(*) AS shared
      FROM e a JOIN e b ON a.d = b.s WHERE a.s <> b.d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY shared DESC, suggested_id) AS position
      FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE s = member_id AND d = suggested_id))
SELECT member_id, CAST(position AS INTEGER) AS position, suggested_id, shared FROM r WHERE position <= 10
"""


def follower_suggestions(spark: SparkSession, root: str, most: int = 10) -> DataFrame:
    """Up to ``most`` new members for each member to follow: those whom most of the people they
    follow also follow; ties go to the lower id."""
    edges = follow_edges(spark, root).where("src <> dst").select("src", "dst").distinct()
    followed = edges.select(F.col("src").alias("via"), F.col("dst").alias("suggested_id"))
    shared = (edges.select(F.col("src").alias("member_id"), F.col("dst").alias("via")).join(followed, "via")
              .where("member_id <> suggested_id").groupBy("member_id", "suggested_id")
              .agg(F.count(F.lit(1)).alias("shared")))
    new = shared.join(edges.select(F.col("src").alias("member_id"), F.col("dst").alias("suggested_id")),
                      ["member_id", "suggested_id"], "left_anti")
    best = top_k_per_group(new, ["member_id"], [F.col("shared").desc(), F.col("suggested_id")], most,
                           rank_name="position")
    return best.select("member_id", "position", "suggested_id", "shared")
