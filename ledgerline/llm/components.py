"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``; a component is named by its smallest id.

    Each round hooks every id to its smallest neighbour, follows one more hop
    of these pointers, and replaces the ends of all links by what they point
    to. Links within a group then vanish, so each round leaves at most half
    of the ids that still have links. Rounds end when no link is left. Links
    and pointers are written to the shared folder between rounds.
    """
    left = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    found = None
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        hooks = stored(both.groupBy(F.col("a").alias("id")).agg(
            F.min("b").alias("least")).select("id", F.least("id", "least").alias("to")), "hooks")
        further = hooks.select(F.col("id").alias("to"), F.col("to").alias("next"))
        roots = stored(hooks.join(further, "to").select("id", F.col("next").alias("to")), "roots")
        ends = [roots.select(F.col("id").alias(end), F.col("to").alias(f"{end}_to")) for end in "ab"]
        if found is None:
            found = roots.select("id", F.col("to").alias("component_id"))
        else:
            moved = roots.select(F.col("id").alias("component_id"), "to")
            found = stored(found.join(moved, "component_id", "left").select(
                "id", F.coalesce("to", "component_id").alias("component_id")), "components")
        left = stored(left.join(ends[0], "a").join(ends[1], "b")
                      .select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
                      .where("a <> b").distinct(), "links")
    return found if found is not None else left.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
