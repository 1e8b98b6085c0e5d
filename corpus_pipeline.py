"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the output of the previous stage. The quality and language classifiers are
trained on the tables in ``sf_dir``, which also contains the benchmark table.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from zoneplan.llm.corpus import read_job_input
from zoneplan.llm.decontamination import drop_contaminated
from zoneplan.llm.language import filter_by_language
from zoneplan.llm.pieces import encode_pieces
from zoneplan.llm.quality import drop_low_quality
from zoneplan.llm.queries import language_model, piece_model, quality_model
from zoneplan.llm.simhash import drop_near_duplicates
from zoneplan.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3.

    Null and blank texts are dropped, and long texts are scored without truncation. Duplicate rows
    are kept or dropped together. All columns pass through unchanged regardless of name, and empty
    input returns an empty DataFrame.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def filter_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents whose detected language is in ``wanted`` and set their ``lang`` column.

    ``wanted`` defaults to all languages the model was trained on. A text is dropped if it is null,
    contains no letters, or scores below 0.5 because it matches no trained language. Long texts are
    scored without truncation. Duplicate rows are kept or dropped together. All other columns pass
    through unchanged regardless of name, and empty input returns an empty DataFrame.
    """
    return filter_by_language(docs, language_model(spark, sf_dir), wanted)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest ``doc_id`` in each cluster.

    Clusters are connected components of SimHash fingerprints within a Hamming distance of 3. Null
    and blank texts form one cluster, and long texts are fingerprinted without truncation. Duplicate
    rows are reduced to one copy, and rows with a null ``doc_id`` are dropped. All columns pass
    through unchanged regardless of name, and empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5 percent of the words overlap benchmark passages.

    Null and empty texts are kept, and long texts are searched without truncation. Duplicate rows
    are kept or dropped together. All columns pass through unchanged regardless of name, and empty
    input returns an empty DataFrame.
    """
    return drop_contaminated(docs, read_job_input(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs and flag whether encoding is lossless.

    Null and empty texts produce no IDs, and long texts are encoded without truncation. Duplicate
    rows are preserved. Existing ``piece_ids``, ``n_pieces`` and ``lossless`` columns are
    overwritten, and empty input returns an empty DataFrame.
    """
    return encode_pieces(docs, piece_model()).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each output as Parquet in shared storage."""
    docs = read_job_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
