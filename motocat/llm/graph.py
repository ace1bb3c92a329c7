"""Connected components of a link table, by repeated star contraction.

A *large star* links every larger neighbour of a node to the smallest node it
knows; a *small star* does the same for the smaller neighbours.  Alternating
both shrinks any component, long chains included, to a star around its
smallest node in a logarithmic number of rounds.  Each step takes a minimum per
node, which combines before its shuffle, and joins it back, so a node with very
many links is split like any skewed join.  Every round is written to the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motocat.session import work_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("hi").alias("lo"), F.col("lo").alias("hi"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("root"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("root").alias("lo"), F.col("other").alias("hi")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = links.join(least, "hi").where("lo > root").select(F.col("root").alias("lo"), F.col("lo").alias("hi"))
    return moved.union(least.select(F.col("root").alias("lo"), "hi")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (lo long, hi long, lo < hi) that is not its component's smallest."""
    work_dir(links.sparkSession)  # names the checkpoint folder
    size = [F.count("*"), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))]
    links = links.select("lo", "hi").distinct().checkpoint()
    before = links.agg(*size).first()
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        now = links.agg(*size).first()
        if now == before:
            break
        before = now
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
