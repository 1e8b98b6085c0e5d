import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import configured, create_df
from tests.compare import assert_same_rows
from tests.llm.corpus_data import create_documents_df
from zoneplan.llm.batches import rebatch_by_key
from zoneplan.llm.components import EDGES_SCHEMA, connected_components
from zoneplan.llm.corpus import read_job_input, read_table
from zoneplan.llm.fitting import SampleLimits, draw_sample
from zoneplan.llm.memo import WordCache
from zoneplan.llm.ordering import with_exclusive_prefix_sum
from zoneplan.llm.words import (
    LOWER_ALPHANUMERIC,
    split_before_spaces,
    split_words,
    find_word_offsets,
)
from zoneplan.session import ARROW_BATCH_LIMIT

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}

text_lists = st.lists(st.text("aB1 ,\n\x00é配😀"), max_size=6)


def group_words_by_text(words):
    flat_words = words.distinct.take(words.index).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(database=None, deadline=None)
@given(text_lists)
def test_word_splitting_and_offsets_match_regex(texts):
    array = pa.array(texts, pa.string())
    matches_by_text = [list(re.finditer(r"[^ ,\n\x00]+", text)) for text in texts]
    expected = [[match[0].lower() for match in matches] for matches in matches_by_text]
    assert group_words_by_text(split_words(array, LOWER_ALPHANUMERIC)) == expected
    spans = [match.span() for matches in matches_by_text for match in matches]
    assert list(zip(*find_word_offsets(array, LOWER_ALPHANUMERIC))) == spans
    assert group_words_by_text(split_before_spaces(array)) == [
        re.findall(" *[^ ]+| +", t) for t in texts
    ]


@pytest.mark.parametrize("max_words", [4, 64, 4096])
def test_word_cache_matches_uncached_results_at_any_capacity(max_words):
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    # The long words share their first and last eight bytes, so their cache slots collide.
    vocabulary = [
        "",
        *map(str, range(50)),
        *(f"the same {n} at both ends" for n in range(5)),
    ]
    cache = WordCache(encode_words, np.int32, max_words)
    rng = Random(0)
    for _ in range(50):
        words = rng.sample(vocabulary, rng.randrange(20))
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            list(w.encode()) for w in words
        ]
    assert max_words < 4096 or cache_misses.count("7") == 1


def test_rebatch_never_splits_a_key_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3], [4])
    ]
    groups = [
        group["key"].tolist() for group in rebatch_by_key(batches, "key", min_rows=2)
    ]
    assert groups == [[1, 1], [2, 2, 2, 2], [3], [4]]


def test_connected_components_of_shuffled_chain_and_star_with_max_id_hub(spark):
    chain = Random(0).sample(range(-20, 40), 60)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(2**63 - 1, leaf) for leaf in range(100, 200)] * 2
    with configured(spark, NO_COALESCE_CONF):
        roots = connected_components(
            create_df(spark, EDGES_SCHEMA, edges).repartition(4)
        ).collect()
    expected = [(node, -20) for node in range(-19, 40)]
    assert_same_rows(
        roots, expected + [(node, 100) for node in [*range(101, 200), 2**63 - 1]]
    )


def test_exclusive_prefix_sum_accumulates_across_partitions(spark):
    with configured(spark, NO_COALESCE_CONF):
        rows = with_exclusive_prefix_sum(
            spark.range(100), ["id"], col("id"), "before"
        ).collect()
    assert_same_rows(rows, [(n, sum(range(n))) for n in range(100)])


def test_sample_respects_per_label_limits_regardless_of_partitioning(spark):
    docs = create_documents_df(
        spark, [(n, f"{n:05}" * (1 if n % 2 else 20)) for n in range(1000)]
    )
    labels = docs.selectExpr(
        "doc_id", "IF(doc_id < 3, 'rare', string(doc_id % 2)) AS label"
    )
    limits = SampleLimits(texts=50, text_bytes=1000)
    sample = draw_sample(docs, labels, limits)
    sampled = sample.column("label").to_pylist()
    assert (sampled.count("rare"), sampled.count("0")) == (
        3,
        10,
    ) and 30 < sampled.count("1") <= 50
    assert sample.population == {"rare": 3, "0": 498, "1": 499}
    assert draw_sample(docs.coalesce(1), labels, limits).rows == sample.rows


def test_sample_splits_total_byte_limit_across_most_frequent_labels(spark):
    docs = create_documents_df(spark, [(n, f"{n:010}") for n in range(2005)])
    labels = docs.selectExpr(
        "doc_id", "IF(doc_id < 2000, doc_id % 20, doc_id) AS label"
    )
    sample = draw_sample(docs, labels, SampleLimits(total_bytes=600, labels=20))
    assert sample.population == dict.fromkeys(range(20), 100)
    assert sorted(sample.column("label").to_pylist()) == sorted([*range(20)] * 3)


def test_only_read_job_input_sets_arrow_batch_limit_on_external_session(
    spark, sample_dir
):
    external_session = spark.newSession()
    external_session.conf.unset(ARROW_BATCH_LIMIT)
    read_table(external_session, sample_dir, "documents")
    assert external_session.conf.get(ARROW_BATCH_LIMIT, None) is None
    read_job_input(external_session, sample_dir, "documents")
    assert (
        external_session.conf.get(ARROW_BATCH_LIMIT)
        == spark.conf.get(ARROW_BATCH_LIMIT)
        == "8388608"
    )


def test_sample_keeps_one_text_per_doc_id(spark):
    docs = create_documents_df(
        spark, [*((1, f"{n:03}") for n in range(500)), (2, None), (3, "other")]
    )
    labels = create_df(
        spark, "doc_id BIGINT, label STRING", [(1, "a"), (2, "a"), (3, "a")]
    )
    sample = draw_sample(docs, labels, SampleLimits())
    assert sorted(sample.column("text").to_pylist()) == ["", "499", "other"]
