"""Queries that apply the operators to full corpus tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from zoneplan.llm.corpus import read_job_input, get_tokenizer_path
from zoneplan.llm.decontamination import measure_contamination
from zoneplan.llm.embedding_dedup import group_similar_embeddings
from zoneplan.llm.language import LanguageModel, identify_languages, train_languages
from zoneplan.llm.lexical_search import rank_documents
from zoneplan.llm.piece_model import PieceModel
from zoneplan.llm.pieces import encode_pieces
from zoneplan.llm.quality import MIN_SCORE, QualityModel, score_quality, train_quality
from zoneplan.llm.simhash import group_by_simhash
from zoneplan.llm.token_files import read_tokens, write_tokens
from zoneplan.llm.tokenizer import Tokenizer
from zoneplan.llm.toxicity import score_toxicity, train_on_documents
from zoneplan.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    learn_templates,
)
from zoneplan.sources.scratch import new_scratch_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXIC_SCORE = 0.7

# Each classifier's held-out fold, as the (divisor, remainder) of the doc_id's CRC32.
TOXICITY_FOLD = (3, 1)
QUALITY_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Gambling, adult and spam keywords. Benign pages contain them too, so they are a noisy label.
SUSPECT_WORDS = (
    "adult bets betting casino escort gambling poker porn spam viagra xxx".split()
)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 3-word shingles and group within Hamming distance 3."""
    return group_by_simhash(read_job_input(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and group at a cosine similarity threshold of 0.95."""
    return group_similar_embeddings(read_job_input(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 13-grams, and the items it matches."""
    docs, benchmark = (
        read_job_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, training on two thirds of the labels."""
    docs = read_job_input(spark, data_dir, "documents")
    is_held_out = _is_in_fold(*TOXICITY_FOLD)
    model = train_on_documents(
        docs, read_job_input(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out,
        "score",
        _predict_label(TOXIC_SCORE),
        "toxic_words",
        "spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positives in four fifths of the labels."""
    scored_df = score_quality(
        read_job_input(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_in_fold(*QUALITY_FOLD), "score", _predict_label(MIN_SCORE)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents."""
    docs = read_job_input(spark, data_dir, "documents")
    model = language_model(spark, data_dir)
    return identify_languages(docs, model).select(
        "doc_id", _is_in_fold(*LANGUAGE_FOLD), "lang_pred", "score"
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_df = encode_pieces(
        read_job_input(spark, data_dir, "documents"), piece_model()
    )
    return encoded_df.select("doc_id", "piece_ids", "n_pieces", "lossless")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    tokenizer = Tokenizer.load(get_tokenizer_path(WORD_TOKENIZER_FILE))
    tokens_dir = new_scratch_path(spark, "tokens")
    write_tokens(
        read_job_input(spark, data_dir, "documents"),
        tokens_dir,
        tokenizer,
        END_OF_DOCUMENT_ID,
    )
    tokens_df = read_tokens(spark, tokens_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    docs, benchmark = (
        read_job_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its path template.

    Pages containing a suspect word are labelled bad. The label alone does not block a page: a
    template is rejected only if at least four fifths of its pages are bad, after smoothing.
    """
    pages = read_job_input(spark, data_dir, "pages")
    has_suspect_word = col("html").rlike(rf"(?i)\b(?:{'|'.join(SUSPECT_WORDS)})\b")
    template_tree = learn_templates(pages.select("url", has_suspect_word.alias("bad")))
    return classify_urls(pages.select("page_id", "url"), template_tree, URL_RULES).drop(
        "url"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier, trusting documents labelled 1; the label 0 is never used."""
    docs = read_job_input(spark, data_dir, "documents").filter(
        ~_is_in_fold(*QUALITY_FOLD)
    )
    return train_quality(
        docs, trusted=read_job_input(spark, data_dir, "labels").filter("quality = 1")
    )


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identifier on the corpus, using the public SentencePiece vocabulary."""
    docs = read_job_input(spark, data_dir, "documents").filter(
        ~_is_in_fold(*LANGUAGE_FOLD)
    )
    return train_languages(docs, piece_model())


def piece_model() -> PieceModel:
    """Load the public SentencePiece model."""
    return PieceModel.load(get_tokenizer_path(PIECE_MODEL_FILE))


def _is_in_fold(divisor: int, remainder: int) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % divisor == remainder).alias("held_out")


def _predict_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
