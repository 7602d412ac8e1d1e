"""Connected groups of items that share hash buckets, without comparing all pairs of a bucket.

Used for near-duplicate search: items of one bucket are candidates, a confirmation decides which candidates
are linked, and linked items form groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arthrolink.llm.stages import Stages

SAMPLED_PASSES = 1


def components(links: DataFrame, stages: Stages) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Alternates two steps until every id hangs on its group's smallest one: each node's larger neighbours, then
    its smaller ones, are hung on the smallest neighbour.  Both steps keep groups whole, and the number of
    passes grows with the logarithm of the longest path.
    """
    edges = stages.keep("edges", links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("v != u").distinct())
    while True:
        roles = edges.select("v", F.lit(1).alias("hung"), F.lit(0).alias("held")).union(edges.select("u", F.lit(0), F.lit(1)))
        per_node = roles.groupBy("v").agg(F.sum("hung").alias("hung"), F.max("held").alias("held"))
        if per_node.where("hung > 1 or (hung = 1 and held = 1)").isEmpty():
            break
        both = edges.union(edges.select("u", "v")).toDF("x", "y")
        least = stages.keep("least", both.groupBy("x").agg(F.least(F.min("y"), F.first("x")).alias("m")))
        large = stages.keep("large", both.where("y > x").join(least, "x").select(F.col("y").alias("v"), F.col("m").alias("u")).where("v != u").distinct())
        least_small = stages.keep("least", large.groupBy("v").agg(F.min("u").alias("m")))
        hung = large.join(least_small, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).where("v != u")
        smaller = stages.keep("edges", hung.union(least_small.select("v", F.col("m").alias("u"))).distinct())
        stages.drop(edges, least, large, least_small)
        edges = smaller
    return edges.select(F.col("v").alias("id"), F.col("u").alias("component")).union(edges.select("u", "u").distinct())


def linked_groups(
    buckets: DataFrame, items: DataFrame, likely: Callable[[Column, Column], Column], confirm: Callable[[DataFrame], DataFrame], stages: Stages
) -> DataFrame:
    """(id, component) of the groups that confirmed links form; ids without a link may be left out.

    ``buckets`` has (bucket, id), each row once, and ``items`` (id, sketch).  ``likely`` rules pairs of sketches
    out, and ``confirm`` gets distinct pairs (a, b) with a < b and returns the linked ones.

    First every member is compared with its bucket's smallest id only.  Where a bucket then still holds several
    groups, the members outside its largest group are compared with some member of that group, another one in
    each bucket and pass, which joins most of them.  Those still outside are compared with all members of other
    groups.  So each pair of a bucket is either compared or known to be in one group: no link that would join
    groups is lost, and a bucket of many alike items costs few comparisons each.
    """

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.join(items.toDF("a", "sketch_a"), "a").join(items.toDF("b", "sketch_b"), "b")
        return stages.keep("links", confirm(both.where(likely(F.col("sketch_a"), F.col("sketch_b"))).select("a", "b")))

    def ordered(x: str, y: str) -> list[Column]:
        return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]

    def mixed(members: DataFrame, found: DataFrame, turn: int) -> DataFrame:
        """Members of buckets with several groups: bucket, id, component, the largest group and one id of it."""
        grouped = members.select("bucket", "id").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        some = F.min(F.struct(F.xxhash64("id", "bucket", F.lit(turn)), "id"))["id"].alias("some")
        sizes = grouped.groupBy("bucket", "component").agg(F.count("*").alias("n"), some)
        largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component", "some")).alias("largest"), F.count("*").alias("groups"))
        largest = stages.keep("largest", largest.where("groups > 1").select("bucket", F.col("largest.component").alias("largest"), "largest.some"))
        return stages.keep("mixed", grouped.join(largest, "bucket"))

    def replaced(old: DataFrame, new: DataFrame) -> DataFrame:
        stages.drop(old)
        return new

    leaders = stages.keep("leaders", buckets.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n"))
    members = stages.keep("shared", buckets.join(leaders, "bucket"))
    links = linked(members.where("leader != id").select(*ordered("leader", "id")).distinct())
    found = components(links, stages)
    for turn in range(SAMPLED_PASSES):
        members = replaced(members, mixed(members, found, turn))
        links = links.union(linked(members.where("component != largest").select(*ordered("some", "id")).distinct()))
        found = components(links, stages)

    members = replaced(members, mixed(members, found, SAMPLED_PASSES))
    own = members.groupBy("id").agg(F.collect_list("bucket").alias("own"))  # as many as an item has buckets
    members = replaced(members, stages.keep("members", members.join(own, "id").join(items, "id")))
    outside = members.where("component != largest").select("bucket", *(F.col(c).alias(f"{c}_x") for c in ("id", "component", "own", "sketch")))
    once = F.array_min(F.array_intersect("own", "own_x")) == F.col("bucket")  # a pair may share several buckets
    new = (F.col("component") != F.col("component_x")) & ((F.col("component") == F.col("largest")) | (F.col("id") < F.col("id_x")))
    across = members.join(outside, "bucket").where(new & likely(F.col("sketch"), F.col("sketch_x")) & once).select(*ordered("id", "id_x"))
    more = stages.keep("links", confirm(across.distinct()))
    stages.drop(members, leaders)
    return found if more.isEmpty() else components(links.union(more), stages)
