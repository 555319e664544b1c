"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import saved


def _toward_minimum(links: DataFrame, keep: str) -> DataFrame:
    """Link ``node``'s neighbours to the smallest of them and ``node`` itself.

    ``keep`` says which neighbours move: those above the node ("above") or, with
    the node itself, those below it ("below").
    """
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select(F.col("node"), F.least("node", "low").alias("low"))
    joined = links.join(smallest, "node")
    if keep == "above":
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("low").alias("other"))
    else:
        moved = joined.select(F.col("other").alias("node"), F.col("low").alias("other")).unionByName(
            smallest.select(F.col("node"), F.col("low").alias("other"))
        )
    return moved.where("node <> other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has long columns ``node`` and ``other`` in any direction; the result has
    ``node`` and ``root``, one row per node with at least one link to another node
    (roots themselves are left out). Rows with a null end, loops and repeated links are
    ignored; an empty input gives an empty result.

    Large-star and small-star steps alternate until nothing changes. Each step is a
    grouped minimum and a join, so a node with very many links is only ever summed in
    parts. Each pass is written to the shared checkpoint folder.
    """
    current = (
        links.where("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct()
    )
    current = saved(current, "component-links")
    seen = None
    while True:
        both_ways = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _toward_minimum(both_ways, "above")
        current = saved(_toward_minimum(large, "below"), "component-links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select("node", F.col("other").alias("root"))
        seen = state
