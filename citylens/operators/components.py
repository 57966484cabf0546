"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.session import materialize


def star_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by (node, smallest node it is connected to), one for each node but the smallest."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[:len(left)], at[len(left):]
    root = np.arange(len(nodes))
    while True:
        least, new = np.minimum(root[a], root[b]), root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    own = root != np.arange(len(nodes))
    return nodes[own], nodes[root[own]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's links as stars: no more rows than it has nodes."""
    held = list(batches)
    if held:
        table = pa.Table.from_batches(held)
        a, b = star_links(table.column(0).to_numpy(), table.column(1).to_numpy())
        yield pa.RecordBatch.from_pydict({"a": a, "b": b})


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (two columns of longs).

    ``root`` is the smallest node that can be reached. Each partition first
    contracts its own links. Alternating large-star and small-star steps then
    turn every component into one star; their number grows with the logarithm
    of the graph's size, and the loop ends only when all components are stars.
    Every step is a partial minimum per node and a join, so a node with very
    many links is split among tasks. Links that hold a null and loops are
    ignored.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in edges.columns)
    current = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                          .where(a.isNotNull() & b.isNotNull() & (a != b)).mapInArrow(_contract, "a long, b long").distinct())
    while True:
        roots = current.select(F.col("b").alias("a")).distinct().withColumn("root", F.lit(1))
        unfinished = current.groupBy("a").agg(F.count("*").alias("links")).join(roots, "a", "left").where("links > 1 or root = 1")
        if unfinished.isEmpty():
            break
        current = materialize(_small_star(_large_star(current).distinct()).distinct())
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
