"""Predefined queries that each apply one operator to a full table with production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    arrays_overlap,
    btrim,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    substring_index,
    to_json,
    transform,
)

from chartwright.llm.bpe import encode_texts
from chartwright.llm.license_scan import find_licenses
from chartwright.llm.main_text import extract_main_text
from chartwright.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from chartwright.llm.packing import pack_documents, explode_sequence_pieces
from chartwright.llm.quality import evaluate_quality
from chartwright.llm.secret_scan import find_secrets, label_examples, learn_formats
from chartwright.llm.top_k import quantize, top_inner_products
from chartwright.llm.warc_reader import read_archives, valid_records
from chartwright.llm.warc_writer import page_id_of, write_archives
from chartwright.llm.word_cache import resolve_tokenizer_path
from chartwright.sources.files import HadoopPath
from chartwright.sources.scratch import materialize, scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
_ROW_GROUP_MEGABYTES = 128

NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    )
    SELECT q.vec_id AS query_id,
           row_number() OVER (
               PARTITION BY q.vec_id ORDER BY list_dot_product(q.vector, c.vector) DESC, c.vec_id
           )::INT AS rank,
           c.vec_id,
           list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
    QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning a single small file for parallelism.

    A single file of a few megabytes is usually one row group, which Spark cannot split. It is
    rewritten as several files, since processing a row costs far more here than reading it.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    hadoop_path = HadoopPath(spark, path)
    size_mb = hadoop_path.size() >> 20 if hadoop_path.is_file() else 0
    if not 1 < size_mb <= _ROW_GROUP_MEGABYTES:
        return df
    return materialize(
        df.repartition(min(size_mb, spark.sparkContext.defaultParallelism))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantized inner product."""
    vector = quantize(col("embedding"), scale=1024).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and results per document. ``base_failed`` flags short or repetitive text."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = evaluate_quality(
        docs, lang_col="lang" if "lang" in docs.columns else None
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_rules = lit(["n_words", "repeat_word_ratio"])
    return evaluated.select(
        "doc_id",
        *(col(name).cast("long") for name in count_cols),
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a five-word shingle similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(0.85)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"), carry=("url",))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the regex spans."""
    docs = read_table(spark, data_dir, "documents")
    secrets = find_secrets(docs, learn_formats(label_examples(docs)), with_names=True)

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    regex_spans = F.filter("spans", lambda span: span["kind"] != "format")
    return secrets.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(_format_spans(regex_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("spans"), "kind").alias("spans"),
        count_spans("format"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to scratch WARC files, read them back and return one row per valid record."""
    pages = read_table(spark, data_dir, "pages")
    files = write_archives(
        pages, scratch_path(spark, "warc"), captured_at=datetime.now(UTC)
    )
    return valid_records(read_archives(files)).select(
        page_id_of(col("record_id")).alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        page_id_of(col("refers_to")).alias("refers_to"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with their spans."""
    matches = col("matches")
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size(matches).cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        array_max(matches["containment"]).alias("best_containment"),
        _format_spans(matches, "license").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return packing_report(read_table(spark, data_dir, "documents"))


def packing_report(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Pack documents and return one row per piece, with a token id checksum and optional ids."""
    sequences = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        *(["ids"] if with_ids else []),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    docs = read_table(spark, data_dir, "documents")
    ids = col("ids")
    return encode_texts(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(btrim(to_json(ids), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = transform(
        spans, lambda x: concat_ws(":", x[label_field], x["start"], x["end"])
    )
    return array_join(formatted, ",")
