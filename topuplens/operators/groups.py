"""Connected groups of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.staging import join_frequent, staged


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest ``group`` of its node; a node's many edges are dealt over tasks."""
    least = staged(edges.groupBy("node").agg(F.min("group").alias("least"), F.count(F.lit(1)).alias("edges")), "least")
    return join_frequent(edges, least, "node", "edges", F.xxhash64("group")).drop("edges")


def connected_groups(links: DataFrame) -> DataFrame:
    """node, group: each linked node with the smallest node it is connected to, which has no row itself.

    ``links`` has columns a and b.  Each step hangs neighbours on the smallest node nearby,
    which shortens paths until every group is a star.  Links stay in tables; only totals
    of each step reach the driver.  No links give no rows.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("group")).where(
        "node != group").distinct(), "groups")
    before = None
    while True:
        # Larger neighbours move to the smallest neighbour of their node.
        both = edges.union(edges.select(F.col("group").alias("node"), F.col("node").alias("group")))
        large = staged(_with_least(both).where("group > node").select(
            F.col("group").alias("node"), F.least("node", "least").alias("group")).distinct(), "groups")
        # Then each node and its smaller neighbours move to the smallest of these.
        small = _with_least(large)
        edges = staged(small.select("node", F.col("least").alias("group")).union(
            small.where("group > least").select(F.col("group").alias("node"), F.col("least").alias("group"))
        ).distinct(), "groups")
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "group").cast("decimal(38,0)"))).first()
        if after == before:
            return edges
        before = after


def payer_phone_groups(facts: DataFrame) -> DataFrame:
    """Phones connected by successful top-ups that one paid for the other, directly or through others.

    phone, group_id (the group's smallest phone) and phones (how many the group has).
    """
    paid = facts.where(F.col("success") & (F.col("payPhoneNo") != F.col("phoneno")))
    members = connected_groups(paid.select(F.col("payPhoneNo").alias("a"), F.col("phoneno").alias("b")))
    sizes = staged(members.groupBy("group").agg(F.count(F.lit(1)).alias("others")), "group-sizes")
    sized = join_frequent(members, sizes, "group", "others", F.xxhash64("node"))
    phones = (F.col("others") + 1).alias("phones")
    return sized.select(F.col("node").alias("phone"), F.col("group").alias("group_id"), phones).union(
        sizes.select(F.col("group"), F.col("group"), phones))
