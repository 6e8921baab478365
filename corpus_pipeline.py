"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from chartwright.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from chartwright.llm.quality import filter_by_quality
from chartwright.llm.queries import packing_report, read_table
from chartwright.llm.secret_scan import label_examples, learn_formats, redact_secrets
from chartwright.sources.scratch import materialize, scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs, lang_col="lang" if "lang" in docs.columns else None)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Keep all texts with no words."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. No rows are dropped."""
    redacted = redact_secrets(docs, learn_formats(label_examples(docs)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences; return each chunk's position and token ids."""
    return packing_report(docs, with_ids=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    result_path = scratch_path(spark, "corpus")
    with scratch_scope(spark):
        for stage_number, (name, stage) in enumerate(STAGES, start=1):
            path = (
                result_path
                if stage_number == len(STAGES)
                else scratch_path(spark, name)
            )
            docs = materialize(stage(spark, docs, sf_dir), path)
    return docs
