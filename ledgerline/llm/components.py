"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import SharedTables


def connected_components(links: DataFrame, shared: SharedTables) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); component is one of its nodes.

    In each round every node joins the neighbour, or itself, that comes first in an order drawn anew for the round;
    joined nodes become one and links inside it vanish. Random orders leave a fixed share of the nodes on average,
    long chains included, so the rounds grow with the logarithm of the largest component.
    """
    links = shared.write(links.where("a != b").distinct(), "links-0")
    belongs = shared.write(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                           .withColumn("component", F.col("node")), "belongs-0")
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.select("a", "b").union(links.select("b", "a")).union(links.select("a", "a")) \
            .union(links.select("b", "b"))
        first = F.min(F.struct(F.xxhash64(F.lit(turn), "b").alias("order"), "b"))
        joins = shared.write(both.groupBy("a").agg(first.alias("first"))
                             .select(F.col("a").alias("old"), F.col("first.b").alias("new")), f"joins-{turn}")
        other = joins.select(F.col("old").alias("old_b"), F.col("new").alias("new_b"))
        links = shared.write(
            links.join(joins, F.col("a") == F.col("old")).join(other, F.col("b") == F.col("old_b"))
            .select(F.col("new").alias("a"), F.col("new_b").alias("b")).where("a != b").distinct(), f"links-{turn}")
        belongs = shared.write(
            belongs.join(joins, F.col("component") == F.col("old"), "left")
            .select("node", F.coalesce("new", "component").alias("component")), f"belongs-{turn}")
        shared.drop(f"links-{turn - 1}", f"belongs-{turn - 1}", f"joins-{turn}")
    return belongs
