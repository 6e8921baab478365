"""Tests for graph algorithms and entity resolution against brute-force reference implementations."""

import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from chartwright.operators import collaborations, graphs
from chartwright.plans import artists, songs, sql
from tests.helpers import database, measure_work, collect_sorted_rows


def fold(text):
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


def fetch_sql_rows(data_dir, query_name, columns="*"):
    return (
        database(data_dir)
        .sql(f"SELECT {columns} FROM ({sql.build_statement(query_name)})")
        .fetchall()
    )


def load_collaboration_graph(data_dir):
    """Return a weighted adjacency map of the form {artist: {collaborator: shared song count}}."""
    graph = {name: {} for (name,) in fetch_sql_rows(data_dir, "song_names", "name")}
    for a, b, n_songs, _ in fetch_sql_rows(data_dir, "collaboration_pairs"):
        graph[a][b] = graph[b][a] = n_songs
    return graph


def reference_hop_counts(source, graph):
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in graph[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def reference_components(graph):
    unvisited = set(graph)
    while unvisited:
        members = set(reference_hop_counts(next(iter(unvisited)), graph))
        unvisited -= members
        yield members


def modularity(community_by_node, graph):
    internal_weight, strength = 0, Counter()
    for node, edges in graph.items():
        for neighbour, weight in edges.items():
            strength[community_by_node[node]] += weight
            internal_weight += weight * (
                community_by_node[node] == community_by_node[neighbour]
            )
    total = strength.total()
    return internal_weight / total - sum(
        (weight / total) ** 2 for weight in strength.values()
    )


def credits(spark, lineups):
    rows = [(sorted(names), 1, None) for names in lineups]
    return spark.createDataFrame(
        rows, "names array<string>, n_songs bigint, first_date date"
    )


def test_connected_components_match_reference(spark, data_dir):
    components = [
        (members, min(members))
        for members in reference_components(load_collaboration_graph(data_dir))
    ]
    expected = [
        (name, label, len(members)) for members, label in components for name in members
    ]
    assert collect_sorted_rows(
        artists.collaboration_components(spark, data_dir)
    ) == sorted(expected)


def test_connected_components_with_long_chains_across_partitions(spark, as_if_large):
    ascending = [f"a{n:04d}" for n in range(1500)]
    shuffled = Random(0).sample([f"b{n:04d}" for n in range(500)], 500)
    lineups = [*pairwise(ascending), *pairwise(shuffled), ["solo"]]
    actual = collaborations.collaboration_components(credits(spark, lineups))
    sizes = actual.groupBy("component", "component_size").count()
    assert collect_sorted_rows(sizes) == [
        ("a0000", 1500, 1500),
        ("b0000", 500, 500),
        ("solo", 1, 1),
    ]


def test_distances_match_reference_bfs(spark, data_dir):
    graph = load_collaboration_graph(data_dir)
    hops = reference_hop_counts(
        min(graph, key=lambda name: (-len(graph[name]), name)), graph
    )

    def find_predecessor(name):
        predecessors = [
            neighbour
            for neighbour in graph[name]
            if hops.get(neighbour, 0) < hops.get(name, 0)
        ]
        return min(predecessors, default=None)

    expected = [
        (name, hops.get(name), find_predecessor(name)) for name in sorted(graph)
    ]
    assert (
        collect_sorted_rows(artists.collaboration_distance(spark, data_dir)) == expected
    )


def test_chain_distances_start_from_node_with_most_distinct_neighbours(spark):
    chain = ["hub", *[f"n{n:02d}" for n in range(1, 51)]]
    lineups = [*pairwise(chain), ["hub", "x"], ["hub", "y"], *[["duo a", "duo b"]] * 9]
    with measure_work(spark) as metrics:
        distances = collaborations.collaboration_distance(
            credits(spark, lineups)
        ).collect()
    assert metrics.jobs < 3.75 * len(chain)
    actual = {row.artist_name: (row.hops, row.via) for row in distances}
    assert [actual[name] for name in chain] == list(enumerate([None, *chain[:-1]]))
    assert actual["duo a"] == (None, None)


def test_influence_matches_reference_pagerank(spark, data_dir, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_LANE", 5)
    graph = {
        name: edges
        for name, edges in load_collaboration_graph(data_dir).items()
        if edges
    }
    rank = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        rank_per_song = {name: rank[name] / sum(graph[name].values()) for name in graph}
        rank = {
            name: 0.15 / len(graph)
            + 0.85 * sum(rank_per_song[src] * weight for src, weight in edges.items())
            for name, edges in graph.items()
        }
    actual = artists.collaboration_influence(spark, data_dir).collect()
    assert {row.artist_name: row.influence for row in actual} == pytest.approx(
        rank, rel=1e-9
    )
    assert all(row.n_partners == len(graph[row.artist_name]) for row in actual)


def test_communities_have_high_modularity_and_stay_within_components(spark, sample_dir):
    graph = {
        name: edges
        for name, edges in load_collaboration_graph(sample_dir).items()
        if edges
    }
    actual = artists.collaboration_scenes(spark, sample_dir).collect()
    communities = defaultdict(set)
    for row in actual:
        communities[row.scene, row.scene_size].add(row.artist_name)
    assert sorted(row.artist_name for row in actual) == sorted(graph)
    assert all(
        label == (min(names), len(names)) for label, names in communities.items()
    )
    components = list(reference_components(graph))
    assert all(
        any(names <= members for members in components)
        for names in communities.values()
    )
    assert modularity({row.artist_name: row.scene for row in actual}, graph) >= 0.7


def test_communities_do_not_depend_on_partitioning(spark, odd_dir, request):
    expected = collect_sorted_rows(artists.collaboration_scenes(spark, odd_dir))
    request.getfixturevalue("as_if_large")
    assert collect_sorted_rows(artists.collaboration_scenes(spark, odd_dir)) == expected


def test_name_variants_match_reference(spark, data_dir):
    def is_one_edit_apart(a, b):
        if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
            return False
        prefix_len = next(
            (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        a, b = a[prefix_len:], b[prefix_len:]
        return a[1:] in (b, b[1:]) or a == b[1:]

    names = {
        name
        for (names,) in fetch_sql_rows(data_dir, "credit_split", "names")
        for name in names
    }
    normalized_names = sorted((name, fold(name)) for name in names if fold(name))
    expected = [
        (a, b, int(normalized_a != normalized_b))
        for (a, normalized_a), (b, normalized_b) in combinations(normalized_names, 2)
        if normalized_a == normalized_b or is_one_edit_apart(normalized_a, normalized_b)
    ]
    assert {distance for _, _, distance in expected} == {0, 1}
    assert (
        collect_sorted_rows(artists.artist_name_variants(spark, data_dir)) == expected
    )


def test_song_identity_clusters_match_reference(spark, data_dir):
    names_by_credit = dict(fetch_sql_rows(data_dir, "credit_split", "artist, names"))
    entries = (
        database(data_dir)
        .sql("SELECT song_title, artist FROM chart_history")
        .fetchall()
    )
    row_counts = Counter(song for song in entries if None not in song)
    blocks_by_title = defaultdict(dict)
    for song in row_counts:
        blocks_by_title[fold(song[0])][song] = set(
            map(fold, names_by_credit[song[1]])
        ) - {""}
    graph = {
        song: [other for other in block if block[song] & block[other]]
        for block in blocks_by_title.values()
        for song in block
    }
    expected = [
        (
            *song,
            *min(cluster, key=lambda member: (-row_counts[member], member)),
            len(cluster),
        )
        for cluster in reference_components(graph)
        for song in cluster
    ]
    assert collect_sorted_rows(songs.song_identity_clusters(spark, data_dir)) == sorted(
        expected
    )
