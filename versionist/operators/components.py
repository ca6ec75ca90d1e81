"""Connected components of a link table, as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionist.session import workspace_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows from a checkpoint in the session's shared folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(workspace_dir(df.sparkSession))
    return df.checkpoint()


def _state(links: DataFrame) -> tuple:
    """Two numbers that change whenever a link does."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(``node``, ``component``) for every node with a link; ``component`` is the smallest
    node reachable from it.

    Each round first ties the larger neighbours of every node to the smallest node around
    it, then does the same with its smaller neighbours, until every node hangs on its
    component's smallest one. The number of rounds grows with the logarithm of the longest
    chain, and links never outnumber those given. Every round is cut off by a checkpoint in
    the shared folder, so a lost executor costs at most one round. A link with a NULL end
    or from a node to itself is ignored.
    """
    x, y = F.col(a), F.col(b)
    links = checkpointed(links.where(x != y).select(F.greatest(x, y).alias("node"), F.least(x, y).alias("to")).distinct())
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("smallest"))
        large = both.where("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("smallest").alias("to")).distinct()
        smallest = large.groupBy("node").agg(F.min("to").alias("smallest"))
        small = large.join(smallest, "node")
        links = checkpointed(
            small.select(F.col("to").alias("node"), F.col("smallest").alias("to"))
            .unionByName(smallest.select("node", F.col("smallest").alias("to")))
            .where("node != to")
            .distinct()
        )
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(roots)
