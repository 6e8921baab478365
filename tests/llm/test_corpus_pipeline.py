"""Test that each pipeline stage's output feeds the next. All texts and credentials are synthetic."""

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from chartwright.llm import queries
from chartwright.llm.word_cache import resolve_tokenizer_path
from chartwright.sources.scratch import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_corpus_df(spark, texts):
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)


def test_removes_low_quality_docs_duplicates_and_secrets(spark, tmp_path):
    first_text = generate_prose(200, 1)
    second_text = generate_prose(90, 2)
    texts = [
        "too short",
        first_text,
        "spam " * 99,
        f"{first_text} again",
        first_text,
        None,
    ]
    texts.append(f"{second_text} password: hunter2hunter2")
    make_corpus_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    encode = Tokenizer.from_file(
        resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    ).encode
    packed = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    )
    assert [
        (doc_id, np.frombuffer(token_ids, "<u4").tolist())
        for doc_id, token_ids in packed
    ] == [
        (1, [*encode(first_text).ids, 2]),
        (6, [*encode(f"{second_text} password: [REDACTED]").ids, 2]),
    ]


def test_stages_handle_edge_cases_and_preserve_schema(spark):
    docs = make_corpus_df(
        spark, [*EDGE_CASE_TEXTS, f"{generate_prose(80)} token=abcdefghijklmnop"]
    )
    docs_with_nulls = spark.createDataFrame(
        [(None,) * 5, (99, generate_prose(70, 3), None, None, None)], DOCUMENTS_SCHEMA
    )
    docs = docs.union(docs_with_nulls).union(docs.filter("doc_id = 8"))
    docs = materialize(
        docs.withColumns(dict.fromkeys(["id", "kept", "ids", "a.b"], lit(1)))
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    results = [materialize(stage(spark, docs, "")) for _, stage in cleaning_stages]
    assert all(result.dtypes == docs.dtypes for result in results)
    assert [result.count() for result in results] == [4, 10, 12]
    assert results[-1].filter("NOT n_chars <=> length(text)").isEmpty()
    assert pack(spark, docs, "").filter("start = 0").count() == 12


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
