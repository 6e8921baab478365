"""Approximate nearest neighbour search over all rows of a table, using a hierarchy of pivots.

Each level's pivots are a fixed fraction of the level below, with the full set of vectors at the
bottom. Each vector is assigned to the cell of its nearest pivot one level up, so average cell size
is independent of the number of vectors. A query descends the hierarchy by probing the cells of its
nearest pivots, for about n * log(n) comparisons in total. Nothing is broadcast or collected.

Cells whose pivots share a parent cell form a *district*. The cells that a query probes are close
together, so the query is shuffled once per district rather than once per cell.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from chartwright.models.vectors import as_matrix, find_k_nearest
from chartwright.operators.numbering import add_row_index, with_group_totals
from chartwright.sources.scratch import materialize

# Candidates (residents) are replicated across a district's tiles, so amortize that cost over
# several queries (searchers) per candidate.
_SEARCHERS_PER_RESIDENT = 4
_FEWEST_SEARCHERS = 4096
_PAIRS_PER_BATCH = 1 << 18


def nearest_neighbours(
    points: DataFrame,
    k: int,
    n_probes: int = 8,
    cell_rows: int = 128,
    tile_rows: int = 131_072,
) -> DataFrame:
    """Find ``k`` neighbours per ``id`` and ``vector``, with ``neighbour_rank`` and exact distances.

    ``points`` is scanned twice. A cell holds ``cell_rows`` candidates on average, and a task holds
    at most about ``tile_rows`` queries and ``tile_rows`` candidates at a time.
    """
    # Duplicate vectors are queried once, and no result needs more than k + 1 copies of a vector.
    copy_no = row_number().over(
        Window.partitionBy(F.hash("vector"), "vector").orderBy("id")
    )
    candidates = points.withColumn("copy_no", copy_no).filter(col("copy_no") <= k + 1)
    # Each level's pivots are the first n_pivots distinct vectors in this pseudorandom order.
    indexed = add_row_index(candidates, ["copy_no", xxhash64("vector"), "id"], "draw")
    is_first_copy = col("copy_no") == 1
    queries = indexed.filter(is_first_copy)
    # Every cell contains its pivot, so probing k + 1 cells always yields enough candidates.
    n_probes = max(n_probes, k + 1)
    root_cell = array(lit(0).cast("bigint"))
    assigned = indexed.withColumns({"cells": root_cell, "districts": root_cell})
    for n_pivots in _level_sizes(queries.count(), cell_rows, n_probes):
        hits = _search_cells(
            assigned, col("draw") < n_pivots, lit(True), n_probes, tile_rows
        )
        cells = hits.select("id", "found.other_id", "found.cell").toDF(
            "id", "cells", "districts"
        )
        assigned = materialize(indexed.join(cells, "id"))
    results = _search_cells(assigned, lit(True), is_first_copy, k + 1, tile_rows)
    neighbours = F.slice(F.filter("found", lambda hit: hit.other_id != col("id")), 1, k)
    return (
        points.join(results.join(queries, "id").select("vector", "found"), "vector")
        .select("id", posexplode(neighbours).alias("index", "hit"))
        .select(
            "id",
            (col("index") + 1).alias("neighbour_rank"),
            "hit.other_id",
            "hit.distance",
        )
    )


def _level_sizes(n_vectors: int, cell_rows: int, n_probes: int) -> list[int]:
    """Return the pivot count per level, top first. The top level is searched as a single cell."""
    n_pivots = n_vectors // cell_rows
    return (
        [*_level_sizes(n_pivots, cell_rows, n_probes), n_pivots]
        if n_pivots > n_probes
        else []
    )


def _search_cells(
    assigned: DataFrame, is_candidate: Column, is_query: Column, k: int, tile_rows: int
) -> DataFrame:
    """Return each query's ``k`` nearest candidates in its ``cells`` as ``found``, nearest first.

    A candidate belongs to the first entry of its ``cells``. To handle skew, a large district is
    split into a grid of tiles, which spreads the full search across multiple tasks.
    """
    exploded_districts = posexplode(array_distinct("districts")).alias(
        "probe", "district"
    )
    probes = assigned.select("*", exploded_districts).withColumns(
        {"lives": is_candidate & (col("probe") == 0), "searches": is_query}
    )
    n_candidates = count_if("lives")
    target_queries = greatest(
        n_candidates * _SEARCHERS_PER_RESIDENT, lit(_FEWEST_SEARCHERS)
    )
    n_rows = F.ceil(count_if("searches") / least(target_queries, lit(tile_rows)))
    probes = with_group_totals(
        probes,
        ["district"],
        greatest(n_rows, lit(1)).alias("n_rows"),
        greatest(F.ceil(n_candidates / tile_rows), lit(1)).alias("n_columns"),
    )

    def assign_tiles(role: str, hash_axis: str, replica_axis: str) -> DataFrame:
        return probes.filter(role).select(
            "district",
            pmod(xxhash64("id"), col(f"n_{hash_axis}s")).alias(hash_axis),
            explode(sequence(lit(0), col(f"n_{replica_axis}s") - 1)).alias(
                replica_axis
            ),
            lit(role == "lives").alias("is_resident"),
            "id",
            "vector",
            (F.slice("cells", 1, 1) if role == "lives" else col("cells")).alias(
                "cells"
            ),
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    tiles = assign_tiles("searches", "row", "column").unionByName(
        assign_tiles("lives", "column", "row")
    )
    tile_results = tiles.groupBy("district", "row", "column").applyInArrow(
        search,
        "id bigint, found array<struct<distance: double, other_id: bigint, cell: bigint>>",
    )
    top_k = F.slice(sort_array(flatten(collect_list("found"))), 1, k)
    return tile_results.groupBy("id").agg(top_k.alias("found"))


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Find each query's ``k`` nearest candidates in the tile, limited to the cells it probes."""
    is_candidate = tile["is_resident"].to_numpy()
    ids = tile["id"].to_numpy()
    vectors = as_matrix(tile["vector"].combine_chunks())
    cells = tile["cells"].combine_chunks()
    candidates = _rows_by_cell(cells, is_candidate)
    queries = _rows_by_cell(cells, ~is_candidate)
    top_k = np.full((len(ids), k), -1)
    distances = np.zeros((len(ids), k))
    for cell in candidates.keys() & queries.keys():
        targets = vectors[candidates[cell]]
        batch_size = ceil(_PAIRS_PER_BATCH / len(candidates[cell]))
        for start in range(0, len(queries[cell]), batch_size):
            rows = queries[cell][start : start + batch_size]
            hits, hit_dists = find_k_nearest(vectors[rows], targets, k)
            hits = np.hstack([top_k[rows], candidates[cell][hits]])
            hit_dists = np.hstack([distances[rows], hit_dists])
            order = np.lexsort([ids[hits], hit_dists, hits < 0])[:, :k]
            top_k[rows], distances[rows] = (
                np.take_along_axis(x, order, 1) for x in (hits, hit_dists)
            )
    top_k = top_k[~is_candidate]
    distances = distances[~is_candidate]
    is_valid = top_k >= 0
    assigned_cells = pc.list_element(cells, 0).to_numpy()
    matches = pa.StructArray.from_arrays(
        [distances[is_valid], ids[top_k[is_valid]], assigned_cells[top_k[is_valid]]],
        ["distance", "other_id", "cell"],
    )
    offsets = np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32)
    return pa.table(
        {"id": ids[~is_candidate], "found": pa.ListArray.from_arrays(offsets, matches)}
    )


def _rows_by_cell(cells: pa.ListArray, mask: np.ndarray) -> dict[int, np.ndarray]:
    """Map each cell id to the indices of the rows selected by ``mask`` that reference it."""
    rows = pc.list_parent_indices(cells).to_numpy()
    cell_ids = cells.flatten().to_numpy()
    rows, cell_ids = rows[mask[rows]], cell_ids[mask[rows]]
    order = np.argsort(cell_ids, kind="stable")
    distinct_cells, starts = np.unique(cell_ids[order], return_index=True)
    return dict(zip(distinct_cells.tolist(), np.split(rows[order], starts[1:])))
