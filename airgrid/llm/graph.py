"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.llm.common import stored


def _to_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of every node to the least node around it.

    With ``upward``, each node passes on its larger neighbours; otherwise its
    smaller ones and itself.  The minimum is combined before the shuffle, so a
    node with very many neighbours costs no task more than its own edges.
    """
    if upward:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    if upward:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the least node it reaches.

    Alternates two rewirings until nothing changes, which takes about log(n)
    steps.  Every state is a written table, so no step depends on lost tasks.
    """
    state = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "components")
    mark = None
    while True:
        seen = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        mark = seen
        state = stored(_to_least(_to_least(state, upward=True), upward=False), "components")
