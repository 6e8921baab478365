"""The collaboration graph of artists who are credited together.

Songs with the same credit produce the same edges, so the input is first aggregated by credit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    monotonically_increasing_id,
    size,
    struct,
)

from chartwright.functions.credits import distinct_names
from chartwright.operators import graphs
from chartwright.operators.numbering import with_group_totals
from chartwright.operators.pairs import co_occurrences
from chartwright.schemas import SONG_KEY
from chartwright.sources.scratch import materialize

_PAIR_COLUMNS = ["name_a", "name_b"]


def song_credits(raw_history: DataFrame) -> DataFrame:
    """Return each credit's sorted distinct ``names``, with its ``n_songs`` and ``first_date``."""
    return (
        raw_history.dropna(subset=SONG_KEY)
        .groupBy("artist")
        .agg(
            count_distinct("song_title").alias("n_songs"),
            F.min("chart_date").alias("first_date"),
        )
        .select(distinct_names(col("artist")).alias("names"), "n_songs", "first_date")
    )


def collaboration_pairs(credits: DataFrame) -> DataFrame:
    """Return each pair of collaborators with their shared song count and first chart date."""
    aggregations = [
        F.sum("n_songs").alias("n_songs"),
        F.min("first_date").alias("first_date"),
    ]
    return co_occurrences(credits, "names", _PAIR_COLUMNS, *aggregations)


def collaboration_components(credits: DataFrame) -> DataFrame:
    """Assign each artist to a connected component of the collaboration graph."""
    # Linking each artist to the first in the credit gives the same components as linking all pairs.
    edges = credits.select(explode_outer("names"), get("names", 0)).toDF(
        "source", "target"
    )
    return _add_group_name_and_size(
        graphs.connected_components(edges.dropna(subset="source")), "component"
    )


def collaboration_distance(credits: DataFrame) -> DataFrame:
    """Return each artist's ``hops`` from the highest-degree artist and predecessor on that path."""
    groups = materialize(
        credits.select("names", monotonically_increasing_id().alias("group"))
    )
    members = materialize(
        groups.select(
            "group", size("names").alias("size"), explode("names").alias("node")
        )
    )
    reachable = graphs.breadth_first_search(
        members.drop("size"), _find_max_degree_node(members)
    )
    all_nodes = members.select("node").distinct().join(reachable, "node", "left")
    return all_nodes.select(col("node").alias("artist_name"), "hops", "via")


def collaboration_influence(pairs: DataFrame) -> DataFrame:
    """Compute PageRank for artists with collaborators, weighting edges by shared song count."""
    return graphs.page_rank(_build_weighted_edges(pairs)).toDF(
        "artist_name", "n_partners", "influence"
    )


def collaboration_scenes(pairs: DataFrame) -> DataFrame:
    """Assign each artist with collaborators to a ``scene`` using community detection."""
    return _add_group_name_and_size(
        graphs.detect_communities(_build_weighted_edges(pairs)), "scene"
    )


def near_identical_acts(
    credits: DataFrame, min_songs: int = 3, min_percent: int = 80
) -> DataFrame:
    """Find artist pairs whose song sets have a Jaccard similarity of at least ``min_percent``.

    Such artists must have similar song counts, so each is compared only with co-credited artists
    whose count is close enough. This size filter never drops a qualifying pair.
    """
    groups = materialize(
        credits.select("names", "n_songs", monotonically_increasing_id().alias("group"))
    )
    members = groups.select("group", "n_songs", explode("names").alias("name"))
    lineups = (
        with_group_totals(members, ["name"], F.sum("n_songs").alias("total"))
        .filter(col("total") >= min_songs)
        .groupBy("group", "n_songs")
        .agg(collect_list(struct("name", "total")).alias("lineup"))
    )
    a = col("a")
    b = col("b")
    shared_songs = col("shared_songs")
    candidates = F.filter(
        "lineup",
        lambda other: (other["name"] > a["name"])
        & (
            least(a.total, other.total) * 100
            >= greatest(a.total, other.total) * min_percent
        ),
    )
    union_size = a.total + b.total - shared_songs
    return (
        lineups.withColumn("a", explode("lineup"))
        .withColumn("b", explode(candidates))
        .groupBy(a, b)
        .agg(F.sum("n_songs").alias("shared_songs"))
        .filter(shared_songs * 100 >= union_size * min_percent)
        .select(a["name"], b["name"], shared_songs, shared_songs / union_size)
        .toDF(*_PAIR_COLUMNS, "shared_songs", "jaccard")
    )


def _find_max_degree_node(members: DataFrame) -> DataFrame:
    """Return the node with the most distinct neighbours, breaking ties by the smallest node.

    A node's neighbour count including duplicates (``n_seats``) is an upper bound on its degree.
    Compute the exact degree of the node with the highest bound first, then prune all nodes whose
    bound is below that degree.
    """

    def compute_degrees(nodes: DataFrame) -> DataFrame:
        memberships = members.join(nodes, "node", "left_semi").select("group", "node")
        neighbours = memberships.join(
            members.select("group", col("node").alias("partner")), "group"
        )
        return neighbours.groupBy("node").agg(
            (count_distinct("partner") - 1).alias("n_partners")
        )

    upper_bounds = materialize(
        members.groupBy("node").agg(F.sum(col("size") - 1).alias("n_seats"))
    )
    baseline = compute_degrees(
        upper_bounds.orderBy(desc("n_seats"), "node").limit(1)
    ).first()
    candidates = upper_bounds.filter(
        col("n_seats") >= (baseline.n_partners if baseline else 0)
    )
    return compute_degrees(candidates).orderBy(desc("n_partners"), "node").limit(1)


def _build_weighted_edges(pairs: DataFrame) -> DataFrame:
    return materialize(
        pairs.select(
            graphs.explode_bidirectional_edges(*_PAIR_COLUMNS),
            col("n_songs").alias("weight"),
        )
    )


def _add_group_name_and_size(labels: DataFrame, group_col: str) -> DataFrame:
    """Group nodes by label, name each group after its smallest node and add the group size."""
    aggregations = [
        F.min("node").alias(group_col),
        count("*").alias(f"{group_col}_size"),
    ]
    groups = with_group_totals(materialize(labels), ["label"], *aggregations)
    return groups.select(
        col("node").alias("artist_name"), group_col, f"{group_col}_size"
    )
