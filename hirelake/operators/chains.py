"""Places of nodes on long chains, found without walking them one link at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import checkpoint_root


def chain_places(links: DataFrame, starts: DataFrame) -> DataFrame:
    """The nodes that each chain reaches from its start, with their place from 1: (chain, node, place).

    ``links`` (chain, node, next) has at most one row for each node of a chain;
    ``starts`` has (chain, node).  Every round follows links twice as long as
    the round before, so a chain of n nodes takes about log2(n) joins, and no
    chain is gathered in one task.  A chain that runs into a node of its own
    ends there: a node keeps its first place.
    """
    checkpoint_root(links.sparkSession)
    steps = links.select("chain", "node", "next").checkpoint()
    longest = steps.groupBy("chain").count().agg(F.max("count")).first()[0] or 0
    reached, length = starts.select("chain", "node", F.lit(1).cast("long").alias("place")), 1
    while length <= longest:
        ahead = reached.join(steps, ["chain", "node"]).select("chain", F.col("next").alias("node"), (F.col("place") + length).alias("place"))
        reached = reached.union(ahead).groupBy("chain", "node").agg(F.min("place").alias("place")).checkpoint()
        further = steps.select("chain", F.col("node").alias("next"), F.col("next").alias("end"))
        steps, length = steps.join(further, ["chain", "next"]).select("chain", "node", F.col("end").alias("next")).checkpoint(), 2 * length
    return reached
