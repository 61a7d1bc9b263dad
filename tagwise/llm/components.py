"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.session import scratch_tables, write_shared


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has two columns of ids; direction, repeats and self-links do not
    matter, and rows with a null are ignored.  Returns ``node, component`` for
    every id in a link to another id.

    Alternates two steps until nothing changes: every node hands its larger
    neighbors, then its smaller ones, to the smallest id it knows.  The number
    of passes grows with the logarithm of the longest chain.  A node with very
    many neighbors costs one partial minimum per input task, never a collected
    list.
    """
    a, b = links.columns
    spark = links.sparkSession
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    with scratch_tables(spark, "components") as keep:
        edges, seen = keep(edges), None
        while (now := _digest(edges)) != seen:
            seen = now
            edges = keep(_small_star(_large_star(edges)))
        roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
        return write_shared(edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots), "components")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbor of a node to the smallest id around the node."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = edges.select(F.col("v").alias("u"), F.col("u").alias("far"))
    return larger.join(least, "u").select(F.col("far").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbors to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
