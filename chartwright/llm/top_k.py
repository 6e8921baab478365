"""Exact maximum-inner-product search of a query set against a corpus of vectors.

The corpus is hash-partitioned by id into fixed-size shards, so duplicate vectors spread evenly,
and each shard is indexed with a ball tree. Queries probe the shards in rounds of increasing size.
After a round, each query's k-th best score becomes its pruning threshold for the next shards.
Neither side is broadcast or collected, and a task holds one tree and one batch of queries at a
time. Round size is capped at a small multiple of the corpus row count, so no shuffle scales with
queries times shards.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from chartwright.llm.ball_tree import NO_ID, NO_SCORE, BallTree, BlockSearch
from chartwright.llm.batches import map_groups
from chartwright.sources.scratch import materialize, scratch_path, scratch_scope
from chartwright.sources.tables import empty_table

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score long"
_ROUND_GROWTH_FACTOR = 8
_PROBES_PER_CORPUS_ROW = 2


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def top_inner_products(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_own_id: bool = True,
    values_per_shard: int = 1 << 20,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer id and an integer vector (see ``quantize``); other columns are
    ignored. A shard holds about ``values_per_shard`` components. Scores must fit in 64 bits.

    Ties go to the smaller id. A query with fewer than ``k`` candidates returns them all, and empty
    input returns no rows. Rows with a null id, vector or component are dropped. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    spark = corpus.sparkSession
    corpus, queries = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (corpus, queries)
    )
    result_path = scratch_path(spark, "neighbours")
    with scratch_scope(spark):
        n_rows, width = corpus.agg(count("*"), F.max(size("vector"))).first()
        n_shards = max(1, ceil(n_rows * (width or 1) / values_per_shard))
        sharded = corpus.withColumn("shard", pmod(xxhash64("id"), n_shards))
        build_tree = partial(_build_tree, leaf_rows=leaf_rows)
        trees = materialize(
            map_groups(
                sharded,
                "shard",
                ["id", "vector"],
                build_tree,
                "shard long, tree binary",
            )
        )
        queries = materialize(
            queries.groupBy(col("id").alias("query_id")).agg(
                F.min("vector").alias("vector")
            )
        )
        search = partial(_search_tree, k=k, exclude_own_id=exclude_own_id)
        top_k = empty_table(spark, f"{_CANDIDATES_SCHEMA}, rank int")
        max_round_size = max(
            1, _PROBES_PER_CORPUS_ROW * n_rows // max(1, queries.count())
        )
        for offsets in _plan_search_rounds(n_shards, max_round_size):
            probes = _route_queries(
                queries, top_k.filter(col("rank") == k), offsets, n_shards
            )
            inputs = trees.unionByName(probes, allowMissingColumns=True)
            candidates = map_groups(
                inputs, "shard", [isnull("tree")], search, _CANDIDATES_SCHEMA
            )
            path = result_path if offsets.stop == n_shards else None
            top_k = materialize(
                _rank_top_k(top_k.drop("rank").unionByName(candidates), k), path
            )
    return top_k


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    return vectors.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _plan_search_rounds(n_shards: int, max_size: int) -> Iterator[range]:
    """Yield each round's shard offsets, relative to a query's first shard.

    Each round produces only a small multiple of k candidates per query.
    """
    offsets = range(1)
    while offsets:
        yield offsets
        offsets = range(
            offsets.stop,
            min(offsets.stop * _ROUND_GROWTH_FACTOR, offsets.stop + max_size, n_shards),
        )


def _route_queries(
    queries: DataFrame, kth_best: DataFrame, offsets: range, n_shards: int
) -> DataFrame:
    """Route queries to their next shards. The first shard varies by query to balance load."""
    shard_offset = explode(sequence(lit(offsets.start), lit(offsets.stop - 1)))
    first_shard = pmod(xxhash64("query_id"), n_shards)
    return (
        queries.join(kth_best, "query_id", "left")
        .withColumn("step", shard_offset)
        .select(
            ((first_shard + col("step")) % n_shards).alias("shard"),
            "query_id",
            "vector",
            coalesce("score", lit(NO_SCORE)).alias("floor_score"),
            coalesce("vec_id", lit(NO_ID)).alias("floor_id"),
        )
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(score_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def _build_tree(shard: int, parts: Iterator[pa.RecordBatch], leaf_rows: int):
    table = pa.Table.from_batches(parts)
    ids, first_indices = np.unique(table["id"].to_numpy(), return_index=True)
    vectors = _to_padded_matrix(table["vector"].combine_chunks())[first_indices]
    yield [shard], [BallTree.build(ids, vectors, leaf_rows).to_bytes()]


def _search_tree(
    shard: int, parts: Iterator[pa.RecordBatch], k: int, exclude_own_id: bool
):
    """Search a shard's ball tree for each query routed to it.

    The first row holds the tree, unless the shard is empty. The remaining rows are queries.
    """
    first_batch = next(parts)
    if not first_batch["tree"][0].is_valid:
        return
    tree = BallTree.from_bytes(first_batch["tree"][0].as_py())
    for batch in filter(len, chain([first_batch.slice(1)], parts)):
        query_ids = batch["query_id"].to_numpy()
        query_indices, vec_ids, scores = BlockSearch(
            tree,
            _to_padded_matrix(batch["vector"], width=tree.vectors.shape[1]),
            query_ids if exclude_own_id else None,
            batch["floor_score"].to_numpy(),
            batch["floor_id"].to_numpy(),
            k,
        ).run()
        yield query_ids[query_indices], vec_ids, scores


def _to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix.

    Components beyond ``width`` are truncated, since they would only be multiplied by zeros.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
