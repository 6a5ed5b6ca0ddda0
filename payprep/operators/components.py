"""Connected components of graphs too large for one machine.

Rounds alternate two steps on edges that always point from a larger node to a
smaller one. The first links the larger neighbours of every node to the
smallest node around it, the second does the same with the smaller ones. Long
chains halve from round to round, so rounds grow with the logarithm of a
component's length. Nothing but two totals a round reaches the driver, and
nodes with very many neighbours are pre-aggregated and joined, not gathered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of an edge, with the smallest node of its component.

    ``edges`` holds (a, b) in any order; repeated edges, loops and nulls do no
    harm, though a node that only has a loop is not returned. Each round is
    written below ``folder``, which all executors must see.
    """
    spark = edges.sparkSession
    edges = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("a != b").distinct()
    seen, folder = None, f"{folder}/components-{uuid.uuid4().hex}"
    turn = 0
    while True:
        path = f"{folder}/{turn}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen, turn = now, turn + 1
        edges = _link_smaller(_link_larger(edges))
    # Every edge now leads from a node to the smallest of its component.
    smallest = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(smallest)


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("smallest")).unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("smallest")))
    smallest = both.groupBy("node").agg(F.min("smallest").alias("smallest"))
    return edges.join(smallest, edges["low"] == smallest["node"]).select("high", F.col("smallest").alias("low")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))
    neighbours = edges.join(smallest, edges["high"] == smallest["node"]).where("low != smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    return neighbours.unionByName(smallest.select(F.col("node").alias("high"), F.col("smallest").alias("low"))).distinct()
