"""Connected components of a link table, in Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    ``links`` has two columns of one orderable type; nulls and self-links are
    ignored.  Alternating large-star and small-star steps rewire every node to
    the smallest neighbour it knows, until nothing changes.  A step keeps at
    most one link per node and neighbour, and each is written to the shared
    checkpoint folder, so a lost executor repeats one step only.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("a"), F.col(b).alias("b"))
             .where("a <> b").select("u", "v").distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select("v", "m", "u")
        edges = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", "m")).where("u <> v").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("u"), F.col("v")).distinct()
    return edges.union(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))
