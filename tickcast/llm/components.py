"""Connected components of a graph given as a table of links.

Links are contracted in rounds of joins and aggregates until every node points
at the smallest node of its component. Nothing but two numbers per round reaches
the driver, each round starts from a written table, and the number of rounds
grows with the logarithm of the longest chain, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.session import written_copy


def _towards_minimum(links: DataFrame, both_ways: bool) -> DataFrame:
    """One contraction: link the neighbours of each node to the smallest of them.

    With ``both_ways`` a node's larger neighbours move, otherwise its smaller ones.
    """
    around = links.select("a", "b")
    if both_ways:
        around = around.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = around.join(smallest, "a")
    if both_ways:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
        smallest.select("a", F.col("m").alias("b"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``links`` has columns a and b. Returns (node, component) for every node with a link to another one.

    ``component`` is the smallest node that can be reached. Links of a node to
    itself or to NULL are ignored; repeated links count once.
    """
    state = written_copy(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
        state = written_copy(_towards_minimum(_towards_minimum(state, True), False), "links")
    nodes = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionAll(state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
