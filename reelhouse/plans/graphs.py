"""The actor-movie graph: co-star networks, separation and PageRank.

Nodes are actor ids and movie ids of the cast pairs (an actor and a movie
with the same number are different nodes); each cast pair is one edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.graph import bipartite_components, bipartite_hops, bipartite_pagerank


def _edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("actor_id").alias("left"), F.col("id").alias("right"))


def costar_components(pairs: DataFrame) -> DataFrame:
    """Each actor with its network's label: the smallest actor id linked to it through shared movies."""
    comps = bipartite_components(_edges(pairs))
    return comps.select(F.col("left").alias("actor_id"), "component")


def most_prolific_actor(pairs: DataFrame):
    """The actor with the most distinct movies, ties to the smallest id (a per-task top-1)."""
    counts = pairs.groupBy("actor_id").agg(F.count(F.lit(1)).alias("movies"))
    top = counts.orderBy(F.desc("movies"), F.asc("actor_id")).limit(1).first()
    return None if top is None else top["actor_id"]


def degrees_of_separation(pairs: DataFrame) -> DataFrame:
    """Co-star distance from the most prolific actor to every actor reachable from them."""
    source = most_prolific_actor(pairs)
    if source is None:
        return pairs.sparkSession.createDataFrame([], "actor_id BIGINT, hops INT")
    hops = bipartite_hops(_edges(pairs), source)
    return hops.select(F.col("left").alias("actor_id"), "hops")


def actor_pagerank(pairs: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every actor node on the actor-movie graph (ranks of all nodes sum to 1)."""
    actors, _ = bipartite_pagerank(_edges(pairs), damping=damping)
    return actors.select(F.col("left").alias("actor_id"), "rank")
