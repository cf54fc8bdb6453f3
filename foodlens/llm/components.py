"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from foodlens.workspace import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component): the smallest id reachable from every linked node.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) rewire the links until each component is a star around its
    smallest id.  Each step writes its table, so a lost executor costs one step at most, and
    both sides of every join are read from files, which lets adaptive execution split the rows
    of a node with very many links.  NULL ids and self-links are ignored; nodes that are in no
    link do not appear.
    """
    high, low = F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    edges = _stored(links.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(high, low)
                    .where("u > v").distinct())
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = _stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")))
        edges = _stored(both.where("v > u").join(lowest, "u")
                        .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = _stored(edges.groupBy("u").agg(F.min("v").alias("m")))
        moved = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        edges = _stored(moved.unionByName(lowest.withColumnRenamed("m", "v")).distinct())
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _stored(df: DataFrame) -> DataFrame:
    return materialize(df, "components", "links")


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"), F.sum(F.col("v").cast("decimal(38,0)"))).first()
    return tuple(row)
