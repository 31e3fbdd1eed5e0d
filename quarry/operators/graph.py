"""Graph algorithms on edge DataFrames ``(src, dst[, weight])``.

Every algorithm is a loop of joins and aggregations. Rounds are cut from their lineage with
``checkpoint`` into the shared checkpoint folder every few rounds, so the plan stays small
and a lost executor recomputes from the last checkpoint. Only per-round scalars (a change
count, the largest rank movement) reach the driver.

Skew: follower graphs have hot vertices with huge in-degree. Contributions to a vertex are
summed with partial aggregation (map-side combine), and no vertex's neighbourhood is ever
collected into one row or task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

log = logging.getLogger(__name__)

CHECKPOINT_EVERY = 3
RESET = 0.15
DAMPING = 0.85


def _maybe_cut(df: DataFrame, round_no: int, every: int = CHECKPOINT_EVERY) -> DataFrame:
    return cut_lineage(df) if round_no % every == 0 else df


def simple_directed(edges: DataFrame, src: str = "src", dst: str = "dst",
                    keep_self_loops: bool = False) -> DataFrame:
    """Distinct (src, dst) pairs, self-loops removed unless kept."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    if not keep_self_loops:
        e = e.where(F.col("src") != F.col("dst"))
    return e.distinct()


def vertices_of(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("id"))
            .union(edges.select(F.col("dst").alias("id"))).distinct())


# ---------------------------------------------------------------- PageRank

def pagerank(edges: DataFrame, vertices: DataFrame | None = None, iterations: int | None = 10,
             tol: float | None = None, max_iterations: int = 100) -> DataFrame:
    """Un-normalised PageRank: rank(v) = 0.15 + 0.85 * sum over in-edges of rank(u)/outdeg(u).

    ``edges`` are distinct (src, dst) pairs. Every vertex starts at 1.0; dangling mass is
    lost. Runs ``iterations`` rounds, or, with ``tol``, until no rank moves by more than
    ``tol``; raises an error if they still do after ``max_iterations``. Returns (id, rank).
    """
    if vertices is None:
        vertices = vertices_of(edges)
    vertices = vertices.select("id")
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    # Edges carry 1/outdeg and are partitioned by src once, then reused every round.
    weighted = (edges.join(out_deg, "src")
                .select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"))
                .repartition("src").cache())
    ranks = vertices.withColumn("rank", F.lit(1.0))
    limit = iterations if tol is None else max_iterations
    for i in range(1, limit + 1):
        contrib = (weighted.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("rank") * F.col("w")).alias("s")))
        new = (vertices.join(contrib, "id", "left")
               .select("id", (F.lit(RESET) + F.lit(DAMPING) * F.coalesce("s", F.lit(0.0)))
                       .alias("rank")))
        new = _maybe_cut(new, i)
        if tol is not None:
            delta = (new.join(ranks.withColumnRenamed("rank", "old"), "id")
                     .agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]) or 0.0
            ranks = new
            if delta <= tol:
                log.info("pagerank converged after %s rounds", i)
                break
        else:
            ranks = new
    else:
        if tol is not None:
            raise RuntimeError(f"ranks still move by more than {tol} after {limit} rounds")
    ranks = cut_lineage(ranks)  # the last round still reads the cached edges
    weighted.unpersist()
    return ranks


def link_rank(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """The simple link-rank: sources start at 1; each round only vertices with a rank and
    out-edges send rank/outdeg; only vertices that receive something keep a rank
    (0.15 + 0.85 * received). Returns (id, rank) after the last round."""
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = (edges.join(out_deg, "src")
                .select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"))
                .repartition("src").cache())
    ranks = out_deg.select(F.col("src").alias("id"), F.lit(1.0).alias("rank"))
    for i in range(1, iterations + 1):
        ranks = (weighted.join(ranks.withColumnRenamed("id", "src"), "src")
                 .groupBy(F.col("dst").alias("id"))
                 .agg((F.lit(RESET) + F.lit(DAMPING) * F.sum(F.col("rank") * F.col("w")))
                      .alias("rank")))
        ranks = _maybe_cut(ranks, i)
    ranks = cut_lineage(ranks)  # the last round still reads the cached edges
    weighted.unpersist()
    return ranks


# ---------------------------------------------------------------- connected components

SALTS = 64  # parts into which the edges of a hot vertex are dealt


def dealt_edges(edges: DataFrame, hot_degree: int) -> tuple[DataFrame, DataFrame | None]:
    """Both directions of all edges, stored by ``src`` and ``part``, and the hot vertices (id), if any. The edges of
    a vertex with more than ``hot_degree`` are dealt into ``SALTS`` parts, those of others have part 0."""
    both = (edges.select("src", "dst")
            .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())
    hot = cut_lineage(both.groupBy("src").count().where(F.col("count") > hot_degree).select(F.col("src").alias("id"), F.lit(True).alias("hot")))
    if hot.isEmpty():
        return both.withColumn("part", F.lit(0)).repartition("src").cache(), None
    part = F.when(F.col("hot"), F.pmod(F.xxhash64("dst"), F.lit(SALTS)).cast("int")).otherwise(0)
    return both.join(hot.withColumnRenamed("id", "src"), "src", "left").select("src", "dst", part.alias("part")).repartition("src", "part").cache(), hot


def connected_components(edges: DataFrame, max_rounds: int = 200, hot_degree: int = 100_000) -> DataFrame:
    """Weakly connected components: each vertex labelled with the smallest id it reaches
    ignoring direction. Returns (id, component).

    Each round does one min-label propagation over the edges followed by one pointer jump
    (a vertex adopts its label's label), so labels travel paths of doubling length and
    long chains settle in about log(diameter) rounds instead of one round per hop. Labels
    only decrease and always name a vertex of the same component, so the fixed point is
    the component minimum. The giant component makes its label a hot join key; adaptive
    execution splits that skewed partition. The edges of vertices with more than ``hot_degree`` are spread
    over many tasks, each of which gets a copy of the vertex's label.
    """
    und, hot = dealt_edges(edges, hot_degree)
    keys = ["src"] if hot is None else ["src", "part"]

    def copies(of: DataFrame) -> DataFrame:
        if hot is None:
            return of
        parts = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
        return of.join(hot, "id", "left").select("id", "label", F.explode(parts).alias("part"))

    labels = vertices_of(edges.select("src", "dst")).select("id", F.col("id").alias("label"))
    for i in range(1, max_rounds + 1):
        nbr = (und.join(copies(labels).withColumnRenamed("id", "src"), keys)
               .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("p")))
        prop = (labels.join(nbr, "id", "left")
                .select("id", "label", F.least("label", F.coalesce("p", "label")).alias("l1")))
        jumped = (prop.alias("a")
                  .join(prop.select(F.col("id").alias("lid"), F.col("l1").alias("l2")),
                        F.col("a.l1") == F.col("lid"))
                  .select(F.col("a.id").alias("id"), F.least("l1", "l2").alias("new"),
                          F.col("a.label").alias("old")))
        jumped = cut_lineage(jumped)
        labels = jumped.select("id", F.col("new").alias("label"))
        if jumped.where(F.col("new") != F.col("old")).limit(1).count() == 0:
            log.info("components settled after %s rounds", i)
            und.unpersist()
            return labels.withColumnRenamed("label", "component")
    und.unpersist()
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


# ---------------------------------------------------------------- triangles

def simple_undirected(edges: DataFrame) -> DataFrame:
    """Each unordered pair {u, v} with u != v once, as (src=min, dst=max)."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .distinct())


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph: (id, triangles).

    Edges are oriented from the lower-degree end to the higher-degree end (ties by id),
    which bounds every vertex's out-list by O(sqrt(E)); open two-paths u->v->w are formed by
    a join and closed by a join with the oriented edge u->w. Each triangle is found once.
    """
    und = simple_undirected(edges)
    deg = (und.select(F.col("src").alias("id")).unionAll(und.select(F.col("dst").alias("id")))
           .groupBy("id").agg(F.count(F.lit(1)).alias("d")))
    e = (und.join(deg.withColumnRenamed("id", "src").withColumnRenamed("d", "ds"), "src")
         .join(deg.withColumnRenamed("id", "dst").withColumnRenamed("d", "dd"), "dst"))
    lower_first = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    oriented = e.select(F.when(lower_first, F.col("src")).otherwise(F.col("dst")).alias("a"),
                        F.when(lower_first, F.col("dst")).otherwise(F.col("src")).alias("b"))
    oriented = cut_lineage(oriented)
    paths = (oriented.alias("x").join(oriented.alias("y"), F.col("x.b") == F.col("y.a"))
             .select(F.col("x.a").alias("u"), F.col("x.b").alias("v"), F.col("y.b").alias("w")))
    tri = paths.join(oriented.alias("z"), (F.col("u") == F.col("z.a")) & (F.col("w") == F.col("z.b")),
                     "left_semi")
    per_vertex = (tri.select(F.explode(F.array("u", "v", "w")).alias("id"))
                  .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return (deg.select("id").join(per_vertex, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))


# ---------------------------------------------------------------- shortest paths

def shortest_paths(edges: DataFrame, source: int, max_rounds: int = 10000) -> DataFrame:
    """Single-source weighted directed distances (Bellman-Ford with an active frontier).

    ``edges`` has (src, dst, weight); null weights are ignored and repeated pairs use
    their smallest weight. Returns (id, distance) for every vertex on an edge, +inf when
    unreachable."""
    e = (edges.where(F.col("weight").isNotNull())
         .groupBy("src", "dst").agg(F.min("weight").alias("w"))
         .repartition("src").cache())
    verts = vertices_of(edges.select("src", "dst"))
    dist = verts.where(F.col("id") == F.lit(source)).select("id", F.lit(0.0).alias("d"))
    dist = cut_lineage(dist)
    frontier = dist
    for i in range(1, max_rounds + 1):
        cand = (e.join(frontier.withColumnRenamed("id", "src"), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.min(F.col("d") + F.col("w")).alias("c")))
        better = (cand.join(dist, "id", "left")
                  .where(F.col("d").isNull() | (F.col("c") < F.col("d")))
                  .select("id", F.col("c").alias("d")))
        better = cut_lineage(better)
        if better.limit(1).count() == 0:
            break
        dist = (dist.join(better.withColumnRenamed("d", "nd"), "id", "full")
                .select("id", F.coalesce("nd", "d").alias("d")))
        dist = _maybe_cut(dist, i, every=4)
        frontier = better
    else:
        raise RuntimeError("shortest paths did not settle (negative cycle?)")
    e.unpersist()
    return (verts.join(dist, "id", "left")
            .select("id", F.coalesce("d", F.lit(float("inf"))).alias("distance")))


# ---------------------------------------------------------------- reachability

def transitive_closure(edges: DataFrame, max_rounds: int = 10000) -> DataFrame:
    """All (src, dst) pairs joined by a directed path of one or more edges (semi-naive)."""
    e = edges.select("src", "dst").distinct().repartition("src").cache()
    closure = cut_lineage(e)
    delta = closure
    for i in range(1, max_rounds + 1):
        step = (delta.select("src", F.col("dst").alias("mid"))
                .join(e.select(F.col("src").alias("mid"), "dst"), "mid")
                .select("src", "dst").distinct())
        new = cut_lineage(step.join(closure, ["src", "dst"], "left_anti"))
        if new.limit(1).count() == 0:
            e.unpersist()
            return closure
        closure = _maybe_cut(closure.unionAll(new), i, every=4)
        delta = new
    raise RuntimeError("closure did not settle")


# ---------------------------------------------------------------- degrees and adjacency

def total_degree(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """In + out degree over distinct pairs for each vertex in ``vertices`` (id); self-loop adds 2."""
    pairs = edges.select("src", "dst").distinct()
    ends = pairs.select(F.col("src").alias("id")).unionAll(pairs.select(F.col("dst").alias("id")))
    deg = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    return (vertices.select("id").join(deg, "id", "left")
            .select("id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))


def degree_histogram(degrees: DataFrame) -> DataFrame:
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("members"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Per src: sorted distinct dst ids and their number. The list is the result itself."""
    return (edges.groupBy("src")
            .agg(F.array_sort(F.collect_set("dst")).alias("followees"))
            .withColumn("out_degree", F.size("followees")))


# ---------------------------------------------------------------- neighbour aggregation

def neighbor_aggregate(vertices: DataFrame, edges: DataFrame, where, message, aggs) -> DataFrame:
    """Send a message along every edge whose (source, destination) attributes satisfy
    ``where`` and aggregate the messages at the destination.

    ``vertices`` has an ``id`` column plus attributes; ``where`` and ``message`` are built
    from columns ``src.<attr>`` and ``dst.<attr>``; ``aggs`` maps output names to aggregate
    functions applied to the ``msg`` column. Messages combine map-side before the shuffle,
    so a destination with millions of in-edges is not gathered in one task. Returns
    (id, *aggs) for destinations that received at least one message.
    """
    src = vertices.select(F.struct(*[F.col(c) for c in vertices.columns]).alias("src"))
    dst = vertices.select(F.struct(*[F.col(c) for c in vertices.columns]).alias("dst"))
    triplets = (edges.select(F.col("src").alias("_s"), F.col("dst").alias("_d"))
                .join(src, F.col("_s") == F.col("src.id"))
                .join(dst, F.col("_d") == F.col("dst.id")))
    sent = triplets.where(where).select(F.col("dst.id").alias("id"), message.alias("msg"))
    return sent.groupBy("id").agg(*[fn(F.col("msg")).alias(name) for name, fn in aggs.items()])
