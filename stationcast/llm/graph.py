"""Connected components of a link table, on DataFrames only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.sources.files import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there,
    so that later steps do not repeat its lineage and a lost executor costs nothing."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that occurs in ``links`` (columns a, b: long).

    Nodes of one component share one root, which is one of them. In each round
    every node joins the neighbour (or itself) that a round-specific hash ranks
    first, and the links are rewritten between the nodes that remain. A hash per
    round removes a constant share of the nodes whatever the ids look like, so a
    chain needs a logarithmic number of rounds too. Self-links and nulls are ignored
    except that a self-linked node is returned as its own root.
    """
    links = checkpointed(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b"))
    left = checkpointed(links.where("a <> b").distinct())
    hops = []
    while not left.isEmpty():
        rank = F.struct(F.xxhash64(F.col("b"), F.lit(len(hops))), F.col("b"))
        both = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        own = F.struct(F.xxhash64(F.col("a"), F.lit(len(hops))), F.col("a").alias("b"))
        hop = checkpointed(
            both.groupBy("a").agg(F.min(rank).alias("best"))
            .select(F.col("a").alias("node"), F.least("best", own)["b"].alias("next"))
        )
        hops.append(hop)
        left = checkpointed(
            left.join(hop.select(F.col("node").alias("a"), F.col("next").alias("na")), "a")
            .join(hop.select(F.col("node").alias("b"), F.col("next").alias("nb")), "b")
            .where("na <> nb")
            .select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b"))
            .distinct()
        )
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))

    def follow(found: DataFrame, hop: DataFrame) -> DataFrame:
        step = hop.select(F.col("node").alias("root"), "next")
        return found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))

    return reduce(follow, hops, nodes)


def parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
