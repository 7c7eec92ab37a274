"""Connected components: of a large graph with joins, and of a small group by search."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import work_root


def _links(edges: DataFrame, one: str, two: str) -> DataFrame:
    """Distinct edges as ``node`` and the lower ``low``."""
    return (edges.select(F.greatest(one, two).alias("node"), F.least(one, two).alias("low"))
            .where("node <> low").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``low``, the least node of its component, for all nodes of edges ``a``-``b`` but the least ones.

    Each step moves every node's higher neighbours, then its lower ones, to its
    least neighbour, until all components are stars. Hubs only meet in joins
    and minima, so no task needs all neighbours of a node.
    """
    work_root(edges.sparkSession)
    links, state = _links(edges, "a", "b").checkpoint(), None
    while True:
        ways = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = ways.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
        moved = _links(ways.where("low > node").join(least, "node"), "low", "least").unionByName(
            _links(least, "node", "least")).distinct()
        below = moved.groupBy("node").agg(F.min("low").alias("least"))
        links = _links(moved.join(below, "node"), "low", "least").unionByName(
            below.select("node", F.col("least").alias("low"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now


def group_components(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each member's component; ``linked(i, others)`` tells which others ``i`` is linked with.

    Only members that are not reached yet are compared, so a well-linked group takes few steps.
    """
    first, left = np.arange(size), np.arange(size)
    while len(left) > 1:
        seed, left = left[0], left[1:]
        waiting = [seed]
        while waiting and len(left):
            hit = linked(waiting.pop(), left)
            first[left[hit]] = seed
            waiting.extend(left[hit].tolist())
            left = left[~hit]
    return first
