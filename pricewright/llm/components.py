"""Connected components of an undirected graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.work_tables import WorkTables


def smallest_reachable(edges: DataFrame, tables: WorkTables, name: str) -> DataFrame:
    """(doc_id, component_id) of each document in an edge (a, b): the smallest doc_id it can reach.

    Two steps alternate until nothing changes. The large-star step links each
    node's larger neighbours to its smallest one; the small-star step does so
    with its smaller neighbours and itself. Components stay as they are, and
    every round shortens the paths to the smallest node, so the number of
    rounds grows with the logarithm of the longest path.
    """
    pairs, before, round_ = edges.where("a <> b").select("a", "b").distinct(), None, 0
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(lowest, "a").select(F.col("least").alias("a"), "b").where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("b"), F.col("least").alias("a")).where("a <> b").select("a", "b").distinct()
        pairs = tables.write(f"{name}{round_}", small)
        tables.drop(f"{name}{round_ - 2}")
        state = pairs.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if state == before:
            stars = pairs.select(F.col("b").alias("doc_id"), F.col("a").alias("component_id"))
            return stars.unionByName(pairs.select(F.col("a").alias("doc_id"), F.col("a").alias("component_id")).distinct())
        before, round_ = state, round_ + 1
