"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex of ``edges`` (columns a, b), where
    ``component`` is the smallest id that can be reached.

    Alternates two steps until nothing changes: every vertex hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The graph
    shrinks to one star per component in a logarithmic number of rounds.  Each
    step is an aggregate with partial sums and a join that adaptive execution
    can split, so a vertex with very many neighbours does not hold a task up.
    Edges with a null end and loops are ignored; no edges give no rows.
    """
    edges = materialize(
        edges.where("a < b").select("a", "b").union(edges.where("b < a").select("b", "a")).distinct()
    )
    before = None
    while True:
        # larger neighbours of u learn u's smallest neighbour (or u itself)
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
        # smaller neighbours of u, and u itself, learn the smallest of them
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select(
            F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b")
        )
        edges = materialize(small.where("a < b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
    return members.union(edges.select("a", "a").distinct())
