"""Connected components of nodes linked through shared group keys.

The graph is given as memberships (node, group): two nodes are linked when they share a group. No
pair of a group is ever emitted. Every node points to a node with a smaller or equal id, at first to
itself. In each round every group takes the least pointer of its members, offers it to the members and
to the nodes they point to, and every node then follows its pointer one step further. The distance that
pointers span doubles, so the rounds grow with the logarithm of the longest chain. The rounds end
when no pointer moves; each cuts its lineage with ``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """(node, component, size) for every node of ``memberships``; component is its least node id."""
    members = (
        memberships.select(F.col(node).alias("node"), F.col(group).alias("grp")).dropna().distinct().checkpoint()
    )
    pointers = members.select("node").distinct().withColumn("to", F.col("node")).checkpoint()
    moved = True
    while moved:
        held = members.join(pointers, "node")
        least = held.groupBy("grp").agg(F.min("to").alias("least"))
        offers = held.join(least, "grp").where(F.col("least") < F.col("to"))
        offered = (
            offers.select(F.explode(F.array("node", "to")).alias("node"), "least").groupBy("node").agg(F.min("least").alias("least"))
        )
        hooked = pointers.join(offered, "node", "left").select(
            "node", F.least("to", F.coalesce("least", "to")).alias("to"), (F.col("least") < F.col("to")).alias("hooked")
        )
        further = hooked.select(F.col("node").alias("to"), F.col("to").alias("next"))
        stepped = hooked.join(further, "to").select(
            "node", F.col("next").alias("to"), (F.coalesce("hooked", F.lit(False)) | (F.col("next") < F.col("to"))).alias("moved")
        ).checkpoint()
        moved = not stepped.where("moved").isEmpty()
        pointers = stepped.drop("moved")
    sizes = pointers.groupBy("to").agg(F.count(F.lit(1)).alias("size"))
    return pointers.join(sizes, "to").select(F.col("node").alias(node), F.col("to").alias("component"), "size")
