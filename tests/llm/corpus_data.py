"""Synthetic texts and edge-case rows shared by the corpus tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    score spans lang_pred piece_ids fingerprint component_id kept bits node root doc found label
    content tile copies n_words start ids conv block message section tokens
""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "Word",
    "two  Words ",
    "12 + 34 = 46",
    "a\x00b \x01 \x1c\x85\xa0 İstanbul ÉCOLE J̌ ß",
    "配達地域の計画 😀😀 𝔘𝔫𝔦 �",
    "It's <|endoftext|>, isn't <|ENDOFTEXT|> <s>!",
    "x" * 3000,
    generate_text(0, 40_000),
]
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, start=-3),
    (100, "Same row, twice"),
    (100, "Same row, twice"),
]
EDGE_CASE_DOCS += [(None, "A row without an id"), (2**63 - 1, "The last id")]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for column name collisions."""
    conflicting_columns = {name: lit("in the way") for name in CONFLICTING_COLUMNS}
    return (
        create_df(spark, schema, rows).repartition(3).withColumns(conflicting_columns)
    )
