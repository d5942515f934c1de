"""Iterative graph algorithms on a bipartite edge list, as Spark joins and aggregates.

The graph has "left" nodes (e.g. actors) and "right" nodes (e.g. movies)
and one undirected edge per (left, right) pair.  Each iteration is a join
of the edge list with per-node values followed by a grouped aggregate, so
work is spread by node id.  PageRank keeps its edges partitioned by node
and splits the edges of a node of huge degree over several partitions.
Lineage is cut every few iterations with a reliable ``checkpoint()``
into the session's shared checkpoint folder, so a lost executor costs
at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from reelhouse.session import shared_dir


def _prepare(edges: DataFrame) -> DataFrame:
    shared_dir(edges.sparkSession)
    return edges.select("left", "right").distinct().checkpoint(eager=True)


def bipartite_components(edges: DataFrame) -> DataFrame:
    """Connected components labelled by the smallest left node in each.

    ``edges`` has columns ``left`` and ``right``.  Each round moves every right
    node to its least left neighbour, its hub, and every left node to its least
    hub.  The moved edges link the same components, and the smallest left node
    of each stays where it is.  Only edges between different nodes go into the
    next round, once each, so the full edge list is shuffled in the first round
    alone.  When no edge is left, the moves are followed back to all left nodes.
    The number of rounds is at most about half the component diameter.  Returns
    ``left, component``.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("left", "right").na.drop().persist(StorageLevel.MEMORY_AND_DISK)
    held = [edges]
    moves: list[DataFrame] = []
    while not moves or not edges.isEmpty():
        hubs = edges.groupBy("right").agg(F.min("left").alias("hub"))
        linked = edges.join(hubs, "right").select("left", "hub").persist(StorageLevel.MEMORY_AND_DISK)
        moved = linked.groupBy("left").agg(F.min("hub").alias("component")).persist(StorageLevel.MEMORY_AND_DISK)
        between = linked.join(moved, "left").where("component < hub")
        # A hub is a left node as well, so it is also linked with itself.
        ends = F.explode(F.array("component", "hub")).alias("left")
        edges = between.select(ends, F.col("hub").alias("right")).distinct().checkpoint(eager=True)
        moves.append(moved)
        held.append(moved)
        linked.unpersist()
        held[0].unpersist()
    result = moves.pop()
    while moves:
        further = result.where("left > component").select(F.col("left").alias("hub"), F.col("component").alias("further"))
        nearer = moves.pop().withColumnRenamed("component", "hub").join(further, "hub", "left")
        result = nearer.select("left", F.coalesce("further", "hub").alias("component"))
    result = result.checkpoint(eager=True)
    for cached in held:
        cached.unpersist()
    return result


def bipartite_hops(edges: DataFrame, source, checkpoint_every: int = 3) -> DataFrame:
    """Least number of left-to-left steps from ``source`` to every reachable left node.

    Two left nodes are adjacent when they share a right node.  Breadth-first
    search alternates "frontier -> unvisited right nodes -> unvisited left
    nodes"; the crowded right node is expanded once, like any other, and
    no left-left adjacency list is ever built.  Each round materialises its
    new frontier once; the visited sets are checkpointed every few rounds.
    Returns ``left, hops``.
    """
    edges = _prepare(edges)
    spark = edges.sparkSession
    frontier = spark.createDataFrame([(source,)], "left BIGINT")
    visited_left = frontier.withColumn("hops", F.lit(0))
    visited_right = spark.createDataFrame([], "right BIGINT")
    held: list[DataFrame] = []
    hops = 0
    while True:
        hops += 1
        new_right = (
            edges.join(frontier, "left", "left_semi").select("right").distinct().join(visited_right, "right", "left_anti")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        new_left = (
            edges.join(new_right, "right", "left_semi").select("left").distinct().join(visited_left, "left", "left_anti")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        if new_left.count() == 0:
            break
        visited_right = visited_right.unionByName(new_right)
        visited_left = visited_left.unionByName(new_left.withColumn("hops", F.lit(hops)))
        if hops % checkpoint_every == 0:
            visited_right = visited_right.checkpoint(eager=True)
            visited_left = visited_left.checkpoint(eager=True)
            for cached in held:
                cached.unpersist()
            held = []
        held += [new_right, new_left]
        frontier = new_left
    result = visited_left.select("left", F.col("hops").cast("int").alias("hops")).checkpoint(eager=True)
    for cached in held + [new_right, new_left]:
        cached.unpersist()
    return result


def split_edges(edges: DataFrame, node: str, other: str, max_edges: int) -> DataFrame:
    """Edges with ``piece``, hash-partitioned by ``node`` and ``piece``.

    A node has one piece per ``max_edges`` edges (see ``pieces``), and its
    edges are spread over them by a hash of their other end.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    degrees = edges.groupBy(node).agg(F.count(F.lit(1)).alias("degree"))
    crowded = degrees.where(F.col("degree") > max_edges).select(node, pieces("degree", max_edges).alias("pieces"))
    piece = F.pmod(F.xxhash64(other), F.coalesce("pieces", F.lit(1)))
    return edges.join(crowded, node, "left").select(node, other, piece.alias("piece")).repartition(parts, node, "piece")


def pieces(degree: str, max_edges: int):
    """Number of pieces that the edges of a node are split into."""
    return F.ceil(F.col(degree) / max_edges)


def bipartite_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-5,
    max_iterations: int = 200,
    checkpoint_every: int = 4,
    max_edges: int = 100_000,
) -> tuple[DataFrame, DataFrame]:
    """PageRank over all nodes of the undirected bipartite graph.

    rank(v) = (1 - damping) / N + damping * sum over neighbours u of
    rank(u) / degree(u), with N the number of left plus right nodes.  Every
    node has an edge, so no rank leaks and ranks sum to 1.  One pass
    updates the right ranks from the left ones and then the left ranks
    from the new right ones (same fixed point, half the passes of a
    synchronous update, contraction ``damping ** 2`` per pass).  It stops
    when no rank moves by more than ``tolerance`` relative in a pass, which
    leaves every rank within about ``2.6 * tolerance`` of the fixed point.

    Between passes ranks are moved further than a pass alone would, by
    Chebyshev's semi-iteration: on an undirected graph the errors of a pass
    shrink by real factors between 0 and ``damping ** 2``, and steps chosen for
    that range need about a third of the passes.

    The edge list is kept in two copies, hash-partitioned by each endpoint,
    so a pass shuffles only rank shares and their partial sums, never the
    edges.  A node with more than ``max_edges`` edges is split into pieces;
    each piece gets its own copy of the node's share, so ranks stay exact.
    Returns ``(left ranks, right ranks)`` with columns ``left, rank`` and
    ``right, rank``.
    """
    edges = _prepare(edges)
    by_left = split_edges(edges, "left", "right", max_edges).persist(StorageLevel.MEMORY_AND_DISK)
    by_right = split_edges(edges, "right", "left", max_edges).persist(StorageLevel.MEMORY_AND_DISK)
    left = by_left.groupBy("left").agg(F.count(F.lit(1)).alias("degree"))
    right = by_right.groupBy("right").agg(F.count(F.lit(1)).alias("degree"))
    n = left.count() + right.count()
    if n == 0:
        empty = edges.sparkSession
        return empty.createDataFrame([], "left BIGINT, rank DOUBLE"), empty.createDataFrame([], "right BIGINT, rank DOUBLE")
    m = edges.count()
    base = (1.0 - damping) / n
    # An undirected random walk settles at degree / (2 * edges); mixed with the
    # teleport term this starts close to the damped fixed point.
    start = F.lit(base) + F.lit(damping) * F.col("degree") / F.lit(2.0 * m)
    left = left.withColumn("rank", start).withColumn("before", F.col("rank")).checkpoint(eager=True)
    right_degrees = right.checkpoint(eager=True)

    def spread(ranks: DataFrame, key: str, other: str, edge_copy: DataFrame, nodes: DataFrame) -> DataFrame:
        every_piece = F.explode(F.sequence(F.lit(0).cast("bigint"), pieces("degree", max_edges) - 1))
        share = ranks.select(key, (F.col("rank") / F.col("degree")).alias("share"), every_piece.alias("piece"))
        summed = edge_copy.join(share, [key, "piece"]).groupBy(other).agg(F.sum("share").alias("incoming"))
        return nodes.join(summed, other).withColumn("passed", F.lit(base) + F.lit(damping) * F.col("incoming")).drop("incoming")

    slowest = damping**2
    stretch, half_width = 2 / (2 - slowest), slowest / (2 - slowest)
    weight = 1.0
    kept: list[DataFrame] = []
    for i in range(1, max_iterations + 1):
        new_right = spread(left, "left", "right", by_left, right_degrees).withColumnRenamed("passed", "rank")
        new_right = new_right.persist(StorageLevel.MEMORY_AND_DISK)
        further = F.lit(stretch) * F.col("passed") + F.lit(1 - stretch) * F.col("rank")
        new_left = spread(new_right, "right", "left", by_right, left).select(
            "left", "degree", "passed",
            (F.lit(weight) * further + F.lit(1 - weight) * F.col("before")).alias("rank"),
            F.col("rank").alias("before"),
        )
        if i % checkpoint_every == 0:
            new_left = new_left.checkpoint(eager=True)
        else:
            new_left = new_left.persist(StorageLevel.MEMORY_AND_DISK)
        moved = F.abs(F.col("passed") - F.col("before")) / F.greatest("passed", F.lit(base))
        delta = new_left.agg(F.max(moved)).first()[0]
        for old in kept:
            old.unpersist()
        kept = [new_left, new_right]
        left = new_left
        weight = 1 / (1 - half_width**2 * (weight / 4 if i > 1 else 1 / 2))
        if delta is not None and delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still moved by {delta} after {max_iterations} passes; raise max_iterations")
    left_ranks = left.select("left", F.col("passed").alias("rank")).checkpoint(eager=True)
    right_ranks = new_right.select("right", "rank").checkpoint(eager=True)
    for cached in kept + [by_left, by_right]:
        cached.unpersist()
    return left_ranks, right_ranks
