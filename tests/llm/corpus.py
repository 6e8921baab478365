"""Small synthetic corpora for tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
_FUNCTION_WORDS = "the of and to in is that it for".split()


def generate_prose(n_words: int, seed: object = 0) -> str:
    """Generate synthetic text with function words, sentences and paragraphs."""
    rng, parts = Random(str(seed)), []
    for position in range(1, n_words + 1):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if position % 4 == 0 else synthetic_word
        parts.append(
            word + (" " if position % 11 else ". " if position % 33 else ".\n")
        )
    return "".join(parts).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words  here\x1c\x85",
    "\x00 😀 é İß 中文 <|endoftext|> it's",
    "x" * 20_000,
    generate_prose(30_000, "long"),
]


def make_documents_df(spark: SparkSession, rows: list, clashing: str = "") -> DataFrame:
    """Build a three-partition DataFrame from texts or (id, text) pairs, plus ``clashing`` columns."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    docs = spark.createDataFrame(rows_with_ids, "doc_id long, text string").coalesce(3)
    return docs.withColumns(dict.fromkeys(clashing.split(), lit("clash")))
