import json
import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.builders import configured
from tests.compare import assert_same_rows
from tests.llm.corpus_data import EDGE_CASE_DOCS, create_documents_df, generate_text
from zoneplan.llm import queries, range_coder
from zoneplan.llm.corpus import read_table, get_tokenizer_path
from zoneplan.llm.range_coder import MAX_VOCABULARY, decode_ids, encode_ids
from zoneplan.llm.token_files import read_tokens, write_tokens
from zoneplan.llm.tokenizer import Tokenizer, supports_wordwise_encoding

FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\x01",
    "a",
    "The",
    "J",
    "I",
    "Σ",
    "ß",
    "7",
]
FRAGMENTS += ["̌", "̇", "̸", "=", ".", "!", "'", "'S", "'ll", "<|", "|>", "😀"]
FRAGMENTS += ["endoftext", "<|endoftext|>", "<|EndOfText|>"]
synthetic_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
text_lists = st.lists(synthetic_texts | st.text(), min_size=1)

RNG = np.random.default_rng(0)
SEQUENCES = {
    "none": ([], 10),
    "one": ([0], 1),
    "one more than a lane": (RNG.integers(3, size=513), 3),
    "the largest id": ([MAX_VOCABULARY - 1] * 5000, MAX_VOCABULARY),
    "noise": (RNG.integers(70_000, size=100_000), 70_000),
    "skewed": (RNG.zipf(1.2, 300_000) % 50_000, 50_000),
}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load(get_tokenizer_path(queries.WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library_ids(tokenizer):
    hf_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def bits_per_id(ids):
    return 8 * len(encode_ids(np.array(ids), 256)) / len(ids)


@pytest.mark.parametrize("name", SEQUENCES)
def test_range_coder_round_trip(name):
    ids, vocab_size = SEQUENCES[name]
    encoded = encode_ids(np.array(ids, np.int32), vocab_size)
    assert np.array_equal(decode_ids(encoded, len(ids), vocab_size), ids)


def test_each_context_order_compresses_patterns_lower_orders_miss():
    order1_ids, order2_ids = [0], [0, 1]
    for _ in range(100_000):
        order1_ids.append((5 * order1_ids[-1] + 1) % 256)
        order2_ids.append((order2_ids[-1] + order2_ids[-2]) % 250)
    assert 8 < bits_per_id(RNG.integers(256, size=100_000)) < 8.3
    assert 2 < bits_per_id(RNG.integers(4, size=100_000)) < 2.3
    assert bits_per_id(order1_ids) < 0.5 and bits_per_id(order2_ids) < 1


def test_carry_propagates_through_saturated_words():
    def make_output(word, overflowed=False):
        return np.array([0]), np.array([word], np.uint64), np.array([overflowed])

    outputs = [
        make_output(7),
        make_output(2**32 - 1),
        make_output(2**32 - 1),
        make_output(5, overflowed=True),
    ]
    words = range_coder._interleave(outputs, np.uint64([9]))
    assert words.astype("u4").tolist() == [8, 0, 0, 5, 0, 9]


@settings(database=None, deadline=None, max_examples=500)
@given(texts=text_lists)
def test_wordwise_encoding_matches_tokenizers_library(tokenizer, library_ids, texts):
    assert tokenizer(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, tokenizer, library_ids
):
    rows = [
        *EDGE_CASE_DOCS,
        (100, "A tie"),
        *((n, generate_text(n, n % 90)) for n in range(500, 200, -1)),
    ]
    output_dir = f"{tmp_path}/100% of tokens"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        file_stats_df = write_tokens(
            create_documents_df(spark, rows),
            output_dir,
            tokenizer,
            1,
            block_tokens=2000,
        )
    assert file_stats_df.count() > 2

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    ids = [[*library_ids(text), 1] for _, text in rows]
    lengths = list(map(len, ids))
    expected = zip(
        (row[0] for row in rows), accumulate(lengths, initial=0), lengths, ids
    )
    assert_same_rows(read_tokens(spark, output_dir), expected)
    assert_same_rows(
        file_stats_df.groupBy().sum("n_docs", "n_tokens"), [(len(rows), sum(lengths))]
    )


def test_null_id_rows_are_distributed_across_tasks(
    spark, tmp_path, tokenizer, library_ids
):
    texts = sorted(generate_text(n, 30) for n in range(200))
    docs = create_documents_df(spark, [(None, text) for text in texts])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        file_stats = write_tokens(docs, str(tmp_path), tokenizer, 1).collect()
    assert max(file.n_docs for file in file_stats) < 50
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.ids for row in stored_rows] == [
        [*library_ids(text), 1] for text in texts
    ]


def test_task_retry_recovers_from_worker_crash_mid_write(spark, tmp_path, tokenizer):
    class CrashOnceTokenizer(Tokenizer):
        def __call__(self, texts):
            if "last" in texts.to_pylist() and not TaskContext.get().attemptNumber():
                os._exit(1)
            return super().__call__(texts)

    docs = create_documents_df(spark, enumerate(["a " * 2**20, "last"]))
    write_tokens(
        docs,
        str(tmp_path),
        CrashOnceTokenizer(tokenizer.definition),
        1,
        block_tokens=1000,
    )
    assert list(
        tmp_path.glob(".[0-9a-f]*")
    ), "the first attempt did not get to open its file"
    stored_df = read_tokens(spark, str(tmp_path)).drop("ids")
    assert_same_rows(stored_df, [(0, 0, 2**20 + 1), (1, 2**20 + 1, 2)])


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  Spaces,\nand a line"
    (ids,) = Tokenizer.load(path)(pa.array([text])).to_pylist()
    assert tokenizers.Tokenizer.from_file(path).decode(ids) == text


def test_rejects_corrupt_and_incomplete_files(spark, tmp_path, tokenizer):
    docs = create_documents_df(spark, [(1, generate_text(1, 500))])
    output_dir = tmp_path / "tokens"
    write_tokens(docs, str(output_dir), tokenizer, 1)
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(output_dir), tokenizer, 1)
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))

    (file,) = output_dir.glob("*.tok")
    original = file.read_bytes()
    # Corrupt the file in two ways: flip a bit, or truncate the last byte.
    flipped = original[:200] + bytes([original[200] ^ 1]) + original[201:]
    for content, expected_error in [
        (flipped, "match its checksum"),
        (original[:-1], "no whole block"),
    ]:
        file.write_bytes(content)
        with pytest.raises(PythonException, match=expected_error):
            read_tokens(spark, str(output_dir)).collect()


def test_empty_input_round_trip(spark, tmp_path, tokenizer):
    assert (
        write_tokens(
            create_documents_df(spark, []), str(tmp_path), tokenizer, 1
        ).collect()
        == []
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_sample_document_tokens_match_reference(spark, sample_dir, library_ids):
    docs = read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    ids = [np.array([*library_ids(doc.text), 1], "<u4") for doc in docs]
    lengths = list(map(len, ids))
    offsets = accumulate(lengths, initial=0)
    checksums = map(zlib.crc32, ids)
    expected = zip((doc.doc_id for doc in docs), offsets, lengths, checksums)
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), expected)


def test_wordwise_encoding_is_used_only_when_supported(tokenizer):
    assert supports_wordwise_encoding(tokenizer.definition)
    case_preserving = json.dumps(
        json.loads(tokenizer.definition) | {"normalizer": None}
    )
    whitespace_preserving = Tokenizer.load(
        get_tokenizer_path("byte_bpe_50k.json")
    ).definition
    for definition in (case_preserving, whitespace_preserving):
        text = "Two  Words,\nthen MORE"
        hf_tokenizer = tokenizers.Tokenizer.from_str(definition)
        assert not supports_wordwise_encoding(definition)
        assert Tokenizer(definition)(pa.array([text])).to_pylist() == [
            hf_tokenizer.encode(text).ids
        ]
