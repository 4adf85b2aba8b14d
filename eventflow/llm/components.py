"""Connected components of a link table, by alternating large and small stars.

The links stay distributed.  Each round moves every node's links to the
smallest neighbour it knows, first for the larger neighbours, then for the
smaller ones; after a logarithmic number of rounds each component is a star
around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links (a > b) after one star step; both sides are stored, so hubs can be split."""
    ends = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        ends = ends.unionAll(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = ends.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = ends.join(least, "u")
    if large:
        out = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).unionAll(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b; any order, repeats allowed).

    ``root`` is the smallest node of the component.  Nodes without links do not
    appear.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = None
    while True:
        after = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("a % 1000003 + b % 999983"))).first()
        if after == before or after[0] == 0:
            break
        before = after
        links = materialize(_star(materialize(_star(links, large=True)), large=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
