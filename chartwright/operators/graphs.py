"""Graph algorithms implemented as iterative joins and aggregations. Nodes are strings.

Intermediate results are checkpointed to shared scratch storage, which truncates lineage and limits
recomputation after an executor loss to one step. A node's edges are always aggregated, never
collected into a list, so high-degree nodes are safe.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from chartwright.sources.scratch import materialize, scratch_path

_ITERATIONS_PER_CHECKPOINT = 5
_HOPS_PER_CHECKPOINT = 6
LINKS_PER_LANE = 100_000


def explode_bidirectional_edges(a: str, b: str) -> Column:
    """Expand the edge between ``a`` and ``b`` into a (``source``, ``target``) row per direction."""
    return stack(lit(2), a, b, b, a).alias("source", "target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``source``, ``target``) with its component's root node.

    In each iteration, every task runs union-find on its local edges, each node picks the smallest
    of its roots under a reseeded hash order, and the edges are contracted onto those roots. This
    is at least as effective as randomised contraction (Bögeholz, Brand and Todor, 2020), so the
    graph shrinks geometrically regardless of its diameter.
    """
    levels = []
    edges = edges.select("source", "target").distinct()
    for seed in count():
        ranked = edges.select(
            "*", *[xxhash64(endpoint, lit(seed)) for endpoint in edges.columns]
        )
        forest = materialize(
            ranked.mapInArrow(_union_find_batches, "source string, target string")
        )
        min_root = min_by("target", struct(xxhash64("target", lit(seed)), "target"))
        levels.append(
            materialize(forest.groupBy("source").agg(min_root).toDF("node", "label"))
        )
        contracted = _relabel_edges(forest, levels[-1]).filter(
            col("source") != col("target")
        )
        edges = materialize(contracted.distinct())
        if edges.isEmpty():
            return _compose_labels(levels)


def breadth_first_search(memberships: DataFrame, start: DataFrame) -> DataFrame:
    """Run a breadth-first search from the ``start`` nodes. Nodes sharing a ``group`` are adjacent.

    Returns each reachable ``node`` with its distance in ``hops`` and, as ``via``, its smallest
    predecessor on a shortest path. Traversing memberships is linear in group size, whereas
    pairwise edges would be quadratic.
    """
    spark = memberships.sparkSession
    output_dir = scratch_path(spark, "hops")
    start = start.select(
        "node", lit(0).alias("hops"), lit(None).cast("string").alias("via")
    )
    frontier = materialize(start, f"{output_dir}/depth=0")
    for depth in count(_HOPS_PER_CHECKPOINT, _HOPS_PER_CHECKPOINT):
        # All hops in a plan reuse one shuffle of the memberships by node and one by group.
        reached = frontier
        for _ in range(_HOPS_PER_CHECKPOINT):
            reached = _expand_one_hop(reached, frontier, memberships)
        is_frontier = col("hops") == depth
        observation = Observation()
        new_nodes = reached.filter(col("hops") > depth - _HOPS_PER_CHECKPOINT)
        new_nodes = new_nodes.observe(
            observation, count_if(is_frontier).alias("n_nodes")
        )
        checkpoint = materialize(new_nodes, f"{output_dir}/depth={depth}")
        if not observation.get.get("n_nodes"):
            return spark.read.schema(start.schema).parquet(output_dir).drop("depth")
        visited = frontier.union(checkpoint.filter(~is_frontier))
        frontier = checkpoint.filter(is_frontier)
        # Remove visited nodes so the search cannot revisit them.
        memberships = materialize(memberships.join(visited, "node", "left_anti"))


def _expand_one_hop(
    reached: DataFrame, frontier: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Expand one hop further from ``frontier``, using ``reached`` only once to keep plans small."""
    group_paths = (
        memberships.join(reached, "node")
        .groupBy("group")
        .agg(F.min(struct((col("hops") + 1).alias("hops"), col("node").alias("via"))))
        .toDF("group", "way")
    )
    paths = memberships.join(group_paths, "group").select("node", "way")
    paths = paths.union(frontier.select("node", struct("hops", "via")))
    return paths.groupBy("node").agg(F.min("way").alias("way")).select("node", "way.*")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run weighted PageRank for a fixed number of ``iterations``.

    ``edges`` has ``source``, ``target`` and ``weight``, and must list each edge in both directions.
    Returns ``node``, ``n_links`` and ``rank``. Iterations use numeric ids. To avoid skew, the edges
    of a high-degree node are salted (``lane``) and its rank is replicated for each salt value.
    """
    degree = F.count("*").alias("n_links")
    nodes = edges.groupBy("source").agg(degree, F.sum("weight").alias("strength"))
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()))
    ids = nodes.select("source", "id")
    uniform_rank = 1 / max(nodes.count(), 1)
    n_salts = ceil(col("n_links") / LINKS_PER_LANE)
    transitions = materialize(
        edges.join(nodes, "source")
        .join(ids.toDF("target", "target_id"), "target")
        .withColumn("lane", pmod(xxhash64("target"), n_salts))
        .select(
            "id", "lane", "target_id", (col("weight") / col("strength")).alias("share")
        )
    )
    salt = explode(sequence(lit(0), n_salts - 1))
    new_rank = (1 - damping) * uniform_rank + damping * F.sum(
        col("rank") * col("share")
    )
    ranks = nodes.select("id", "n_links", lit(uniform_rank).alias("rank"))
    for iteration in range(1, iterations + 1):
        contribs = ranks.withColumn("lane", salt).join(transitions, ["id", "lane"])
        ranks = contribs.groupBy(col("target_id").alias("id")).agg(
            degree, new_rank.alias("rank")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            ranks = materialize(ranks)
    return ids.toDF("node", "id").join(ranks, "id").drop("id")


def detect_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Label each ``node`` with its community. ``edges`` has the same format as in ``page_rank``.

    Uses parallel greedy modularity optimisation: at each level, every community points to the
    neighbour with the highest modularity gain, and communities whose pointers converge are merged.
    Stops when a level improves modularity by less than ``min_gain``. The result is deterministic.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    strength = col("strength").cast("decimal(18, 0)")
    levels, best_score = [], float("-inf")
    while True:
        nodes = materialize(_find_best_merge_partners(edges, total_weight))
        internal_weight, sum_squares = nodes.agg(
            F.sum("inside"), F.sum(strength * strength)
        ).first()
        modularity = (internal_weight or 0) / total_weight - int(
            sum_squares or 0
        ) / total_weight**2
        if modularity < best_score + min_gain:
            # Individually beneficial merges can jointly lower modularity. Always keep the first level.
            return _compose_labels(
                levels[:-1] if modularity < best_score and len(levels) > 1 else levels
            )
        best_score = modularity
        levels.append(materialize(_follow_pointers(nodes.select("node", "partner"))))
        merged = _relabel_edges(edges, levels[-1]).groupBy("source", "target")
        edges = materialize(merged.agg(F.sum("weight").alias("weight")))


def _find_best_merge_partners(edges: DataFrame, total_weight: int) -> DataFrame:
    """Find each node's highest-gain merge ``partner``, or the node itself if no gain is positive.

    Also returns its total edge weight (``strength``) and self-loop weight (``inside``).
    """
    weight = col("weight")
    is_self_loop = col("source") == col("target")
    # Rebalance to discard the aggregation's partitioning, so AQE can split skewed join partitions.
    strengths = (
        edges.groupBy("source").agg(F.sum(weight).cast("double")).hint("rebalance")
    )
    gain = weight - col("source_strength") * col("target_strength") / total_weight
    # Break ties by edge hash; breaking them by name would point a whole chain in one direction.
    edge_hash = xxhash64(least("source", "target"), greatest("source", "target"))
    best_merge = F.max(
        when((gain > 0) & ~is_self_loop, struct(gain, edge_hash, "target"))
    )
    return (
        edges.join(strengths.toDF("target", "target_strength"), "target")
        .join(strengths.toDF("source", "source_strength"), "source")
        .groupBy(col("source").alias("node"))
        .agg(
            coalesce(best_merge["target"], F.min("source")).alias("partner"),
            F.sum(weight).alias("strength"),
            F.sum(when(is_self_loop, weight)).alias("inside"),
        )
    )


def _follow_pointers(partners: DataFrame) -> DataFrame:
    """Label each node with its partner's partner. Mutual partners share the smaller label."""
    partner = col("partner")
    second_hop = col("second")
    third_hop = col("third")
    label = when(third_hop == partner, least(partner, second_hop)).otherwise(second_hop)
    return (
        partners.join(partners.toDF("partner", "second"), "partner")
        .join(partners.toDF("second", "third"), "second")
        .select("node", label.alias("label"))
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ["source", "target"]:
        labelled = edges.join(labels.toDF(endpoint, "label"), endpoint)
        edges = labelled.withColumn(endpoint, col("label")).select(edges.columns)
    return edges


def _compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Compose per-level label mappings into final labels, starting from the last, smallest level."""
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        joined = level.join(labels.toDF("label", "final_label"), "label", "left")
        labels = joined.select("node", coalesce("final_label", "label").alias("label"))
    return labels


def _union_find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find per edge batch, mapping each node to its component's minimum-rank node."""
    for batch in batches:
        sources, targets, source_ranks, target_ranks = batch.columns
        endpoints = pa.concat_arrays([sources, targets]).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate([source_ranks, target_ranks])
        rank_order = np.argsort(ranks)
        left, right = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)
        parent = np.arange(len(rank_order))
        while not np.array_equal(a := parent[left], b := parent[right]):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch({"source": nodes, "target": nodes.take(parent)})
