"""Nearest neighbours of every row, without comparing all pairs and without buckets that can fill up.

Points get several signatures, each of which keeps points that are close mostly close in its order. The
candidates of a point are the points a few places before and after it in each order. Every point thus
has the same number of candidates, however dense its surroundings are, and however far away the
nearest other point is. Sets are found through their members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.topk import cumulative_sums, top_k_per_group
from quarry.session import cut_lineage

BITS = 15  # of each coordinate in a signature
BLOCK = 8192  # neighbouring rows of an order that one group holds


def projection_signatures(points: DataFrame, column: str, width: int, tables: int, seed: int = 42) -> DataFrame:
    """Signatures of Euclidean closeness (``signatures``, one for each table) of an array column with so many slots:
    the slots are projected on randomly turned axes, cut into cells from a random start, and the cells are
    numbered along a space-filling curve. The cells span the middle 98% of the values four times over;
    points beyond share the outer ones."""
    named = points.select(*[F.col(column)[i].alias(f"s{i}") for i in range(width)])
    quantiles = np.array(named.approxQuantile(named.columns, [0.01, 0.5, 0.99], 0.001))
    if not quantiles.size:
        return points.withColumn("signatures", F.array().cast("array<bigint>"))
    middle, spread = quantiles[:, 1], (quantiles[:, 2] - quantiles[:, 0]).max() or 1.0
    random = np.random.default_rng(seed)
    axes = [np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(tables)]
    starts = random.uniform(0.25, 0.75, (tables, width))
    bits = min(BITS, 62 // width)

    @F.arrow_udf("array<bigint>")
    def sign(values: pa.Array) -> pa.Array:
        x = (values.flatten().to_numpy().reshape(-1, width) - middle) / (4 * spread)
        out = np.zeros((len(x), tables), np.int64)
        for t in range(tables):
            cells = np.clip((x @ axes[t].T + starts[t]) * 2**bits, 0, 2**bits - 1).astype(np.int64)
            for bit in range(bits):  # the cells' bits in turn, so that their order keeps near points near
                for i in range(width):
                    out[:, t] |= (cells[:, i] >> bit & 1) << bit * width + i
        return pa.ListArray.from_arrays(np.arange(0, out.size + 1, tables, dtype=np.int32), out.reshape(-1))

    return points.withColumn("signatures", sign(column))


def with_near_rows(rows: DataFrame, order: list[str], within: str, keep: list[str], reach: int) -> DataFrame:
    """Add ``near``: what to ``keep`` of the rows at most ``reach`` places away in ``order`` (which must
    be total) that agree in the column ``within``, the row itself included.

    Places are numbered across the table; each block of places is a group, with copies of the rows next to it."""
    placed = cumulative_sums(rows.withColumn("_one", F.lit(1)), F.struct(within, *order), ["_one"]).withColumnRenamed("cum__one", "_place").drop("_one")
    block = lambda shift: F.floor((F.col("_place") + shift) / BLOCK)
    copies = placed.withColumn("_own", block(0)).withColumn("_block", F.explode(F.array_distinct(F.array(block(-reach), block(0), block(reach)))))
    around = Window.partitionBy("_block").orderBy("_place").rowsBetween(-reach, reach)
    near = F.collect_list(F.struct(F.col(within).alias("_within"), *keep)).over(around)
    return (copies.withColumn("near", near).where("_block = _own")
            .withColumn("near", F.filter("near", lambda x: x["_within"].eqNullSafe(F.col(within)))).select(*rows.columns, "near"))


def nearest_rows(points: DataFrame, id_col: str, slots: list[Column], k: int, tables: int = 8, reach: int = 16) -> DataFrame:
    """The k nearest other rows of every row by Euclidean distance over the slots: ``id``,
    ``neighbour``, ``distance``, ``position``. Distances are exact; the choice of neighbours is close
    to it. A row has fewer than k only if there are no more rows.

    Of rows with equal slots only the first k + 1 are searched for; the others have the first k as neighbours."""
    rows = cut_lineage(points.select(F.col(id_col).alias("id"), F.array(*[s.cast("double") for s in slots]).alias("x")))
    first = top_k_per_group(rows, ["x"], [F.col("id")], k + 1).drop("rank")
    signed = projection_signatures(first, "x", len(slots), tables)
    each = signed.select("id", "x", F.posexplode("signatures").alias("table", "signature"))
    near = with_near_rows(each, ["signature", "id"], "table", ["id", "x"], max(k, reach))
    distance = lambda y: F.sqrt(F.aggregate(F.zip_with("x", y, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, v: total + v))
    others = F.transform(F.filter("near", lambda r: r["id"] != F.col("id")), lambda r: F.struct(distance(r["x"]).alias("distance"), r["id"].alias("neighbour")))
    best = near.select("id", F.explode(F.slice(F.array_sort(others), 1, k)).alias("n")).select("id", "n.neighbour", "n.distance").distinct()
    order = Window.partitionBy("id").orderBy("distance", "neighbour")  # at most k rows from each table
    searched = best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)

    crowded = first.groupBy("x").agg(F.array_sort(F.collect_list("id")).alias("ids")).where(F.size("ids") > k)
    rest = rows.join(crowded, "x").where(~F.array_contains("ids", F.col("id")))
    return searched.union(rest.select("id", F.posexplode(F.slice("ids", 1, k)).alias("at", "neighbour")).select("id", "neighbour", F.lit(0.0), F.col("at") + 1))


def similar_sets(members: DataFrame, set_col: str, member_col: str, k: int, popular: int = 200, tables: int = 8) -> DataFrame:
    """The k most similar other sets of every set by Jaccard distance, out of the distinct rows (set,
    member): ``id``, ``neighbour``, ``shared``, ``distance``, ``position``. Only sets with a shared member are neighbours.

    An index from members to sets gives all pairs that share a member of at most ``popular`` sets. Members of
    more sets would pair too many. Of the sets that have one of them, or the same few of them by
    hashed order, the smallest are the most similar to any other, so only these are paired with the rest.
    ``shared`` counts all members, so distances are exact."""
    rows = members.select(F.col(set_col).alias("set"), F.col(member_col).alias("member")).distinct()
    often = rows.groupBy("member").count().where(F.col("count") > popular).select("member", F.lit(True).alias("often"))
    rows = rows.join(often, "member", "left")
    sets = cut_lineage(rows.groupBy("set").agg(F.count(F.lit(1)).alias("size"), F.collect_list(F.when(F.col("often"), F.col("member"))).alias("common")))
    rare = rows.where("often IS NULL").select("member", "set")
    pairs = rare.join(rare.withColumnRenamed("set", "other"), "member").where("set < other").groupBy("set", "other").agg(F.count(F.lit(1)).alias("n"))

    hashed = lambda seed: F.array_sort(F.transform("common", lambda m: F.xxhash64(F.lit(seed), m)))
    ordered = sets.where(F.size("common") > 0).select("set", "size", *[hashed(t).alias(f"h{t}") for t in range(tables)])
    groups = F.concat("h0", *[F.array(F.xxhash64(F.lit(t), F.slice(f"h{t}", 1, n))) for t in range(tables) for n in (2, 4, 8)])
    grouped = ordered.select("set", "size", F.explode(F.array_distinct(groups)).alias("group"))
    smallest = top_k_per_group(grouped, ["group"], [F.col("size"), F.col("set")], k + 1).select("group", F.col("set").alias("other"))
    alike = grouped.join(smallest, "group").where("set <> other").select(F.least("set", "other").alias("set"), F.greatest("set", "other").alias("other")).distinct()

    every = pairs.join(alike, ["set", "other"], "full").join(sets, "set").join(sets.select(F.col("set").alias("other"), F.col("size").alias("other_size"), F.col("common").alias("other_common")), "other")
    shared = (F.coalesce("n", F.lit(0)) + F.size(F.array_intersect("common", "other_common"))).cast("long")
    scored = every.withColumn("shared", shared).where("shared > 0").withColumn("distance", 1 - F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared")))
    both = F.array(F.struct(F.col("set").alias("id"), F.col("other").alias("neighbour")), F.struct(F.col("other").alias("id"), F.col("set").alias("neighbour")))
    ends = scored.select(F.explode(both).alias("e"), "shared", "distance").select("e.id", "e.neighbour", "shared", "distance")
    return top_k_per_group(ends, ["id"], [F.col("distance"), F.col("neighbour")], k, rank_name="position")
