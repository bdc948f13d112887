"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pintscope.session import materialize


def _mark(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has a link.

    ``links`` has two bigint columns ``a`` and ``b``, in any order and with repeats; links of a node with
    itself and links with NULL are ignored. Returns ``node, component``. Every step joins the link table
    with one minimum per node, so no component is gathered in one task; links shrink towards one star per
    component, which takes a number of steps that grows with the logarithm of its diameter.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).distinct()
    links = materialize(links)
    before = _mark(links)
    while before[0]:
        # Large star: every larger neighbour of a node moves to the node's smallest neighbour.
        both = links.select(F.col("big").alias("node"), F.col("small").alias("other")).unionByName(
            links.select(F.col("small").alias("node"), F.col("big").alias("other"))
        )
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        large = (
            both.join(lowest, "node")
            .where("other > node")
            .select(F.col("other").alias("big"), F.least("low", "node").alias("small"))
            .distinct()
        )
        # Small star: a node and its smaller neighbours move to the smallest of them.
        lowest = large.groupBy("big").agg(F.min("small").alias("low"))
        moved = large.join(lowest, "big").where("small != low").select(F.col("small").alias("big"), F.col("low").alias("small"))
        links = materialize(moved.unionByName(lowest.withColumnRenamed("low", "small")).distinct())
        after = _mark(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    return links.select(F.col("big").alias("node"), F.col("small").alias("component")).unionByName(roots)
