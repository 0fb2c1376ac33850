"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import checkpointed


#: Links for each task; links that have become few would otherwise be spread over as many tasks, and files, as the corpus.
TASK_LINKS = 250_000


def _star(links: DataFrame, large: bool, tasks: int) -> DataFrame:
    """Moves links of each node to its smallest neighbour: those of larger neighbours, or those of smaller ones."""
    if large:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        both = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    if large:
        moved = joined.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.filter("a <> b").coalesce(tasks).distinct().coalesce(tasks)


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component, as node and component.

    ``links`` has the columns a and b.  Links are moved to ever smaller nodes
    until every component is a star, in a number of steps that grows with the
    logarithm of its size.
    """
    links = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b"), F.col("b").alias("c")).distinct().toDF("node", "component"))
        state = found
        tasks = found[0] // TASK_LINKS + 1
        links = checkpointed(_star(_star(links.coalesce(tasks), True, tasks), False, tasks))
