"""Near-duplicate detection using MinHash LSH, with every match verified on the full shingle sets.

1. Compute a sketch of each text map-side, and deduplicate documents with identical shingle sets.
2. Group documents that share a band key into a *bucket*, whose smallest id is its *pivot*.
3. Compare each pivot with the members of its buckets in a *tile*, a bounded set of texts processed
   by one task. A tile filters by signature, verifies on the sets, and emits at most one edge per
   document.
4. A pivot with too many members is split across tiles, so some pairs are not compared. If a bucket
   still spans several components, count the shingles each member shares with other components.
   This is an upper bound on its overlap with any of them, and a second pass of tiles covers all
   pairs that the bound cannot prune. Large groups of copies, or of texts that share a passage,
   therefore take linear work without losing matches.
5. Compute connected components from the edges with the large-star/small-star algorithm.

The candidate set grows with the corpus, so the joins that attach band keys and texts to it always
use sort-merge joins rather than broadcast joins.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from chartwright.llm.batches import map_groups, map_texts, text_or_empty
from chartwright.llm.components import find_connected_components
from chartwright.llm.minhash import Banding, Shingler
from chartwright.sources.scratch import materialize, scratch_path, scratch_scope

_SKETCH_SCHEMA = "n_shingles long, fingerprint binary, buckets array<long>"
# Per-document overhead added to the shingle count, which limits the rows in a tile of short texts.
_BASE_WEIGHT = 256


class SimilarityConfig:
    """Match criteria and search parameters for near-duplicate detection.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. Two texts match if the Jaccard
    similarity of their sets of ``shingle_words``-word shingles, stored as 64-bit hashes, is at
    least ``threshold``. The false negative rate is at most ``miss_probability`` at the threshold,
    and far lower for more similar pairs. A tile holds one or two blocks of about
    ``block_shingles`` shingles each.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        band_rows: int = 5,
        miss_probability: float = 1e-6,
        block_shingles: int = 250_000,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self.block_shingles = block_shingles
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._shingler = Shingler(shingle_words)
        self._banding = Banding.for_similarity(threshold, band_rows, miss_probability)

    def sketch(self, texts: pa.StringArray) -> tuple[list, list, list]:
        """Return the size, fingerprint and band keys of each text's shingle set."""
        sets = self._shingle_sets(texts)
        return (
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            [
                self._banding.band_keys(self._banding.signature(shingles))
                for shingles in sets
            ],
        )

    def shingle(self, texts: pa.StringArray) -> tuple[list]:
        """Return each text's shingle set as signed 64-bit integers."""
        return ([shingles.view(np.int64) for shingles in self._shingle_sets(texts)],)

    def is_reached(self, intersection: Column | np.ndarray, union: Column | np.ndarray):
        """Check if the intersection and union sizes meet the Jaccard threshold, in exact arithmetic."""
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )

    def link_tile(self, tile: int, batches: Iterator[pa.RecordBatch]):
        """Yield edges between matching components in a tile, skipping already connected pairs."""
        table = pa.Table.from_batches(batches)
        sets = self._shingle_sets(table["text"])
        initial_labels = table["component"].to_numpy()
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = np.array([self._banding.signature(shingles) for shingles in sets])
        counter = _IntersectionCounter(sets)
        labels = initial_labels.copy()
        for row in range(len(sets) - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            max_overlap = np.minimum(counter.bounds[candidates], counter.bounds[row])
            candidates = candidates[
                self.is_reached(
                    max_overlap, sizes[row] + sizes[candidates] - max_overlap
                )
            ]
            agreement = (signatures[candidates] == signatures[row]).sum(axis=1)
            candidates = candidates[agreement >= self._banding.min_agreement]
            if len(candidates):
                overlap = counter.count(row, candidates)
                is_match = self.is_reached(
                    overlap, sizes[row] + sizes[candidates] - overlap
                )
                labels_to_merge = np.append(labels[candidates[is_match]], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        if (labels != initial_labels).any():
            yield initial_labels[labels != initial_labels], labels[
                labels != initial_labels
            ]

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        # Cast to bytes so that lower() and split() only act on ASCII characters.
        encoded = texts.cast(pa.binary()).to_pylist()
        return [
            _sorted_unique(self._shingler(text.lower().split())) for text in encoded
        ]


class _IntersectionCounter:
    """Computes exact one-to-many intersection sizes using dictionary-encoded shingles.

    ``bounds`` holds the number of shingles in each set that also occur in another set.
    """

    def __init__(self, sets: list[np.ndarray]):
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._sizes = np.array([len(shingles) for shingles in sets])
        offsets = np.cumsum(self._sizes) - self._sizes
        self._sets = np.split(codes, offsets[1:])
        self._n_distinct = len(distinct)
        self.bounds = np.add.reduceat(
            (np.bincount(codes) > 1)[codes], offsets, dtype=np.int64
        )

    def count(self, row: int, candidates: np.ndarray) -> np.ndarray:
        present = np.zeros(self._n_distinct, bool)
        present[self._sets[row]] = True
        hits = present[np.concatenate([self._sets[i] for i in candidates.tolist()])]
        sizes = self._sizes[candidates]
        return np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (smallest reachable id) and ``kept`` per integer id.

    A text shorter than the shingle size produces one shingle. Null texts and texts without words
    have no shingles and never match. Long texts are not truncated. Rows with the same id are
    deduplicated to the text with the smallest hash, and rows with a null id are dropped. Other
    columns are ignored, and empty input returns no rows.
    """
    groups = _assign_duplicate_groups(
        docs, similarity or SimilarityConfig(), id_col, text_col
    )
    return groups.select(col("id").alias(id_col), "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row, with all input columns, per document that ``find_near_duplicates`` keeps."""
    kept_docs = _assign_duplicate_groups(
        docs, similarity or SimilarityConfig(), id_col, text_col
    ).filter("kept")
    join_condition = (docs[id_col] == kept_docs["id"]) & (
        xxhash64(docs[text_col]) <= kept_docs["version"]
    )
    # The id is the only equi-join key, so dropDuplicates can reuse the join's partitioning.
    return docs.join(
        kept_docs.hint("merge"), join_condition, "left_semi"
    ).dropDuplicates([id_col])


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(
        col(id_col).cast("long").alias("id"),
        xxhash64(text_col).alias("version"),
        text_or_empty(text_col).alias("text"),
    ).filter(col("id").isNotNull())
    result_path = scratch_path(spark, "near-duplicates")
    with scratch_scope(spark):
        sketches = materialize(_compute_sketches(texts, similarity))
        unique_sketches = materialize(_deduplicate_by_fingerprint(sketches))
        components = _find_components(unique_sketches, texts, similarity)
        fingerprint_components = unique_sketches.join(
            components, col("id") == col("node"), "left"
        ).select("fingerprint", coalesce("component", "id").alias("component"))
        component = coalesce("component", "id")
        result = sketches.join(fingerprint_components, "fingerprint", "left").select(
            "id",
            "version",
            "n_shingles",
            component.alias("component_id"),
            (component == col("id")).alias("kept"),
        )
        return materialize(result, result_path)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches = map_texts(
        texts, "id", "text", similarity.sketch, _SKETCH_SCHEMA, carry=["version"]
    )
    sketch = struct("version", "n_shingles", "fingerprint", "buckets")
    per_id = sketches.groupBy("id").agg(min_by(sketch, "version").alias("sketch"))
    return per_id.select("id", "sketch.*")


def _deduplicate_by_fingerprint(sketches: DataFrame) -> DataFrame:
    weight = (col("n_shingles") + _BASE_WEIGHT).alias("weight")
    representative = min_by(struct("id", "version", weight, "buckets"), "id").alias(
        "first"
    )
    per_fingerprint = (
        sketches.filter("n_shingles > 0").groupBy("fingerprint").agg(representative)
    )
    return per_fingerprint.select("fingerprint", "first.*")


def _find_components(
    unique_sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster the distinct shingle sets and return the output of ``find_connected_components``."""
    members = materialize(_shared_buckets(unique_sketches))
    weights = unique_sketches.select("id", "version", "weight")
    pivot_members = materialize(members.drop("bucket").distinct().join(weights, "id"))
    # Shuffle the full corpus only once; all tiles read from the materialized candidate texts.
    join_keys = ["id", "version"]
    candidate_keys = pivot_members.select(join_keys).hint("merge")
    candidate_texts = materialize(
        texts.dropDuplicates(join_keys).join(candidate_keys, join_keys, "left_semi")
    )

    def compute_edges(tiles: DataFrame) -> DataFrame:
        assignments = tiles.select("tile", "id", "component").hint("merge")
        tile_texts = assignments.join(candidate_texts.select("id", "text"), "id")
        return map_groups(
            tile_texts,
            "tile",
            ["id"],
            similarity.link_tile,
            "node long, component long",
        )

    n_blocks = _n_blocks(F.sum("weight"), similarity).alias("n_blocks")
    pivots = materialize(pivot_members.groupBy("pivot").agg(n_blocks))
    components = find_connected_components(
        compute_edges(_pivot_tiles(pivot_members.join(pivots, "pivot")))
    )

    skewed_pivots = pivots.filter("n_blocks > 1")
    if skewed_pivots.isEmpty():
        return components
    skewed_members = (
        members.join(skewed_pivots, "pivot", "left_semi")
        .join(weights, "id")
        .join(components, col("id") == col("node"), "left")
        .withColumn("component", coalesce("component", "id"))
    )
    unresolved_members = materialize(
        _multi_component_buckets(materialize(skewed_members))
    )
    link_candidates = materialize(
        _find_link_candidates(unresolved_members, candidate_texts, similarity)
    )
    return find_connected_components(
        components.union(compute_edges(_pair_tiles(link_candidates, similarity)))
    )


def _shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of all buckets with more than one document, with each bucket's ``pivot``."""
    members = unique_sketches.select("id", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = materialize(bucket_stats.filter("size > 1").drop("size"))
    return members.join(shared_buckets.hint("merge"), "bucket")


def _pivot_tiles(followers: DataFrame) -> DataFrame:
    """Hash-partition each pivot's members into blocks, and replicate the pivot to every block."""
    hashed_block = array(pmod(xxhash64("id", "pivot"), "n_blocks"))
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    blocks = when(col("id") == col("pivot"), all_blocks).otherwise(hashed_block)
    return followers.withColumn("block", explode(blocks)).withColumns(
        {"tile": xxhash64("pivot", "block"), "component": col("id")}
    )


def _multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, flagging the highest-weight component as ``in_core``."""
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("core"),
        F.count("*").alias("n_parts"),
    )
    unresolved_members = members.join(
        materialize(buckets.filter("n_parts > 1")), "bucket"
    )
    in_core = (col("component") == col("core")).alias("in_core")
    return unresolved_members.select("bucket", "id", "component", "weight", in_core)


def _find_link_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members that could still match another component, with ``side``: core, strong or weak.

    ``n_common`` is an upper bound on a text's overlap with any text in another component. A text is
    *strong* if that overlap is enough to match a text of the same size, and *weak* if it can only
    match a smaller one. The smaller text in a matching pair is therefore never weak. Non-core texts
    that are neither cannot match and are pruned.
    """
    docs = members.groupBy("id", "component").agg(
        bool_and("in_core").alias("only_in_cores")
    )
    docs = materialize(docs.hint("merge").join(texts.select("id", "text"), "id"))

    def explode_shingles(df: DataFrame, key_col: str) -> DataFrame:
        sets = map_texts(
            df, key_col, "text", similarity.shingle, "shingles array<long>"
        )
        return sets.select(key_col, explode("shingles").alias("shingle"))

    is_common = (F.min("component") < F.max("component")).alias("is_common")
    common_shingles = (
        explode_shingles(docs, "component")
        .groupBy("shingle")
        .agg(is_common)
        .filter("is_common")
    )
    common_counts = (
        explode_shingles(docs.filter("NOT only_in_cores"), "id")
        .join(materialize(common_shingles), "shingle", "left_semi")
        .groupBy("id")
        .agg(F.count("*").alias("n_common"))
    )
    n_common = col("n_common")
    n_shingles = col("weight") - _BASE_WEIGHT
    side = (
        when(col("in_core"), "core")
        .when(similarity.is_reached(n_common, 2 * n_shingles - n_common), "strong")
        .when(similarity.is_reached(n_common, n_shingles), "weak")
    )
    classified = members.join(materialize(common_counts), "id", "left").withColumn(
        "side", side
    )
    return classified.dropna(subset="side").select(
        "bucket", "id", "component", "weight", "side"
    )


def _pair_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build two-block tiles that cover every potentially matching candidate pair in a bucket.

    A bucket's blocks are arranged in a ring: strong, weak, core. Each strong block is paired with
    every other block. Weak-weak and core-core pairs are skipped.
    """
    is_strong, is_weak, is_core = (
        col("side") == side for side in ("strong", "weak", "core")
    )

    def count_blocks(condition: Column) -> Column:
        return _n_blocks(F.sum(when(condition, col("weight")).otherwise(0)), similarity)

    buckets = members.groupBy("bucket").agg(
        count_blocks(is_strong).alias("n_strong"),
        count_blocks(is_weak).alias("n_weak"),
        count_blocks(is_core).alias("n_core"),
    )
    n_strong = col("n_strong")
    n_weak = col("n_weak")
    n_core = col("n_core")
    ring_size = n_strong + n_weak + n_core
    row_hash = xxhash64("id", "bucket")
    # The range of ring positions covering a member's own block and the blocks it skips.
    start = (
        when(is_strong, pmod(row_hash, n_strong))
        .when(is_weak, n_strong)
        .otherwise(ring_size - n_core)
    )
    width = when(is_strong, 1).when(is_weak, n_weak).otherwise(n_core)
    block = start + pmod(row_hash, width)
    paired_block = (start + col("step")) % ring_size
    block_pair = least(block, paired_block), greatest(block, paired_block)
    return (
        members.join(materialize(buckets.filter(n_core < ring_size)), "bucket")
        .withColumn("step", explode(sequence(width, ring_size - 1)))
        .withColumn("tile", xxhash64("bucket", *block_pair))
    )


def _n_blocks(weight: Column, similarity: SimilarityConfig) -> Column:
    return ceil(weight / similarity.block_shingles)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
