"""From likely pairs to groups of near duplicates.

Pairs are confirmed by their whole sets, and links become groups by distributed union-find.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import stored


def jaccard(a: Column, b: Column) -> Column:
    """Shared elements of two arrays without repeats over all their elements."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row (item, component) per linked item.

    The component is its smallest item. First every item's smaller neighbours are
    linked to the smallest of them until each item has one; then each item follows
    its neighbour's neighbour until it has reached the root.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(ordered.distinct(), "links")
    smallest = F.min("b").over(Window.partitionBy("a"))
    while True:
        marked = edges.withColumn("low", smallest)
        others = marked.where("b <> low")
        if others.isEmpty():
            break
        edges = stored(marked.select("a", F.col("low").alias("b")).union(others.select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(), "links")
    while True:
        next_up = edges.select(F.col("a").alias("b"), F.col("b").alias("up"))
        jumped = edges.join(next_up, "b", "left")
        if jumped.where("up is not null").isEmpty():
            break
        edges = stored(jumped.select("a", F.coalesce("up", "b").alias("b")), "links")
    roots = edges.select("b").distinct().select(F.col("b").alias("item"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).union(roots)


def verified(pairs: DataFrame, sets: DataFrame, least: float, alike: Callable[[Column, Column], Column] = jaccard) -> DataFrame:
    """Pairs (a, b) whose sets (item, elements) have a similarity of at least ``least``."""
    left = sets.select(F.col("item").alias("a"), F.col("elements").alias("of_a"))
    right = sets.select(F.col("item").alias("b"), F.col("elements").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").where(alike(F.col("of_a"), F.col("of_b")) >= least).select("a", "b")
