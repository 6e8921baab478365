"""Tests that near-duplicate groups match the connected components of an exact all-pairs search."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from chartwright.llm import near_duplicates, queries
from chartwright.llm.components import find_connected_components
from chartwright.llm.minhash import Banding, Shingler
from chartwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def reference_component_labels(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(texts: dict, threshold_pct: int):
    shingles = {}
    for doc_id, text in texts.items():
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {" ".join(words[i : i + 5]) for i in starts}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        if 100 * (n_shared := len(a & b))
        >= threshold_pct * (len(a) + len(b) - n_shared)
    ]
    labels = reference_component_labels(shingles, edges)
    return sorted((n, len(shingles[n]), labels[n], labels[n] == n) for n in shingles)


def apply_random_edits(text, n_edits, seed):
    rng, words = Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_edge_cases_and_threshold_pairs_match_brute_force(spark):
    words = generate_prose(24, "edge").split()
    # Sharing 17 of 20 shingles gives a Jaccard similarity of exactly 0.85; 16 of 19 is just below.
    at_threshold = [" ".join(words), " ".join(words[:21])]
    below_threshold = [" ".join(words[:0:-1]), " ".join(words[:3:-1])]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 50, 1),
        "ONE\n",
        "É",
        "é",
        "a b",
        "b a",
    ]
    texts += at_threshold + below_threshold
    docs = make_documents_df(spark, texts, clashing="id version component bucket kept")
    actual = collect_sorted_rows(find_near_duplicates(docs, SimilarityConfig(0.85)))
    assert actual == brute_force_deduplicate(dict(enumerate(texts)), 85)
    assert [kept for *_, kept in actual[-4:]] == [True, False, True, True]


def test_finds_all_edges_in_bucket_spanning_many_tiles(spark, as_if_large):
    # Variants are too dissimilar to match each other, but each has its own near-duplicate.
    variants = [
        apply_random_edits(generate_prose(150), 2 + seed % 2, seed)
        for seed in range(60)
    ]
    texts = [*variants, *(f"{text} twin" for text in variants), *[variants[7]] * 60]
    chain = generate_prose(260, "chain").split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 160, 4)]
    Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(0.85, block_shingles=3000)
    )
    assert collect_sorted_rows(result_df) == brute_force_deduplicate(
        dict(enumerate(texts)), 85
    )


@pytest.fixture
def n_paired(monkeypatch):
    """Record how many texts each search sends to tiles that compare two blocks."""
    pair_tiles = near_duplicates._pair_tiles
    row_counts = []

    def spy_pair_tiles(*args):
        tiles = pair_tiles(*args)
        row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_duplicates, "_pair_tiles", spy_pair_tiles)
    return row_counts


def make_text_with_shared_passage(n_unique_words, seed):
    """Return a shared 100-shingle passage followed by words unique to this seed."""
    return " ".join(
        [generate_prose(104), *(f"own{seed}-{n}" for n in range(n_unique_words))]
    )


def test_many_near_duplicates_skip_pairwise_comparison(spark, n_paired):
    docs = make_documents_df(
        spark, [f"{generate_prose(150)} copy{n}" for n in range(400)]
    )
    result_df = find_near_duplicates(docs, SimilarityConfig(block_shingles=3000))
    assert set(collect_sorted_rows(result_df, "component_id")) == {
        (0,)
    } and n_paired == [0]


def test_texts_sharing_only_a_passage_skip_pairwise_comparison(spark, n_paired):
    docs = make_documents_df(
        spark, [make_text_with_shared_passage(26, n) for n in range(400)]
    )
    result_df = find_near_duplicates(docs, SimilarityConfig(block_shingles=3000))
    assert result_df.filter("kept").count() == 400 and n_paired == [0]


def test_work_scales_linearly_for_texts_just_below_threshold(spark, n_paired):
    for n_texts in (200, 800):
        docs = make_documents_df(
            spark, [make_text_with_shared_passage(13, n) for n in range(n_texts)]
        )
        result_df = find_near_duplicates(docs, SimilarityConfig(block_shingles=3000))
        assert result_df.filter("kept").count() == n_texts
    assert n_paired[1] <= 5 * n_paired[0]


@pytest.mark.parametrize("own_words", [(0, 25), (12, 13)])
def test_pairwise_comparison_finds_boundary_matches_without_pivots(
    spark, monkeypatch, own_words
):
    pivot_tiles = near_duplicates._pivot_tiles
    monkeypatch.setattr(
        near_duplicates, "_pivot_tiles", lambda df: pivot_tiles(df).limit(0)
    )
    texts = [
        make_text_with_shared_passage(size, n)
        for n, size in enumerate([*[26] * 100, *own_words])
    ]
    actual = collect_sorted_rows(
        find_near_duplicates(
            make_documents_df(spark, texts), SimilarityConfig(block_shingles=3000)
        )
    )
    assert actual == brute_force_deduplicate(dict(enumerate(texts)), 80)
    assert actual[-1][2] == 100


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    a = generate_prose(80, "a")
    b = generate_prose(80, "b")
    rows = [(5, a), (2, f"{a} more"), (2, f"{a} more"), (None, b), (7, None), (8, None)]
    docs = make_documents_df(
        spark, [*rows, (9, "this"), (9, "or this")], clashing="id version kept"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(2,), (7,), (8,), (9,)]
    assert collect_sorted_rows(deduplicated_df)[0] == (
        2,
        f"{a} more",
        "clash",
        "clash",
        "clash",
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_near_duplicates(make_documents_df(spark, []))) == []


def test_report_matches_brute_force(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == brute_force_deduplicate(texts, 85)


def test_connected_components_of_path_and_star_graphs(spark):
    chain = Random(3).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 160)),
        (70, 71),
        (71, 70),
    ]
    edges_df = spark.createDataFrame([*edges, (80, 80), (81, None)], "a long, b long")
    labels = reference_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(find_connected_components(edges_df)) == sorted(
        (n, c) for n, c in labels.items() if n != c
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8])
def test_minhash_agreement_and_band_collision_rates_match_theory(similarity):
    banding = Banding.for_similarity(0.8, 5, 1e-6)
    shingler = Shingler(1)
    agreement_rates, collision_rates = [], []
    for trial in range(200):
        words = [f"{trial} {n}".encode() for n in range(100)]
        a, b = (
            banding.signature(shingler(x))
            for x in (words, words[: int(100 * similarity)])
        )
        agreement_rates.append((a == b).mean())
        collision_rates.append((banding.band_keys(a) == banding.band_keys(b)).mean())
    assert np.mean(agreement_rates) == pytest.approx(similarity, abs=0.015)
    assert np.mean(collision_rates) == pytest.approx(similarity**5, abs=0.02)
