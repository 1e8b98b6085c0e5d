import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows
from tests.llm.corpus_data import EDGE_CASE_DOCS, create_documents_df, generate_text
from zoneplan.llm import simhash
from zoneplan.llm.simhash import drop_near_duplicates, group_by_simhash


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_duplicate_groups(fingerprints, max_distance=3):
    """Return the expected rows for (doc_id, fingerprint) tuples using an all-pairs comparison."""
    component = {doc_id: doc_id for doc_id, _ in fingerprints}
    nodes = [(doc_id, bits) for doc_id, bits in fingerprints if doc_id is not None]
    edges = [
        (a, b)
        for a, x in nodes
        for b, y in nodes
        if (x ^ y).bit_count() <= max_distance
    ]
    while updates := {a: component[b] for a, b in edges if component[b] < component[a]}:
        component |= updates
    return [
        (
            doc_id,
            f"{bits:016x}",
            component[doc_id],
            doc_id is not None and component[doc_id] == doc_id,
        )
        for doc_id, bits in fingerprints
    ]


def test_edge_cases_and_near_duplicates_match_reference(spark):
    original = generate_text(1, 600)
    variants = [f"{original} {generate_text(n, n % 7)}" for n in range(30)]
    rows = [
        *EDGE_CASE_DOCS,
        *enumerate([*variants, original.upper(), generate_text(2, 600)], start=200),
    ]
    expected = reference_duplicate_groups(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )
    assert len({row[1] for row in expected if row[2] == 200}) > 3
    assert_same_rows(group_by_simhash(create_documents_df(spark, rows)), expected)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"tile_rows": 8},
        {"segment_bits": 8, "bands": 4},
        {"max_distance": 5, "bands": 7},
    ],
    ids=str,
)
def test_grid_join_matches_all_pairs_comparison(spark, monkeypatch, settings):
    rng = Random(0)
    fingerprints = [0, 2**64 - 1, 0x5555555555555555, 0xAAAAAAAAAAAAAAAA]
    fingerprints += [rng.getrandbits(64) for _ in range(20)]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    rows = list(zip(rng.sample(range(10_000), len(fingerprints)), fingerprints))

    monkeypatch.setattr(
        simhash,
        "_fingerprints",
        lambda texts, width: texts.cast(pa.uint64()).view(pa.int64()),
    )
    groups_df = group_by_simhash(
        create_documents_df(spark, [(doc_id, str(bits)) for doc_id, bits in rows]),
        **settings,
    )
    assert_same_rows(
        groups_df, reference_duplicate_groups(rows, settings.get("max_distance", 3))
    )


def test_fully_connected_tile_emits_only_spanning_edges():
    bits = np.arange(8).repeat(150)
    tile = pa.record_batch(
        {"tile": 0 * bits, "node": np.arange(1200), "point": bits, "bits": bits}
    )
    (edges,) = simhash._find_spanning_edges([tile], max_distance=3)
    assert edges.to_pydict() == {"node": list(range(1, 1200)), "root": [0] * 1199}


def test_band_count_increases_only_for_very_large_corpora():
    sizes = [0, 8 * 10**8, 4 * 10**10]
    assert [simhash._choose_band_count(size, 3, segment_bits=2) for size in sizes] == [
        6,
        6,
        8,
    ]


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    docs = create_documents_df(
        spark, [(5, "a b c"), (2, "A  b\nc"), (2, "A  b\nc"), (7, None), (8, " ")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, docs.filter("doc_id IN (2, 7)").distinct())


def test_different_texts_with_same_id_are_deduplicated_independently(
    spark, monkeypatch
):
    monkeypatch.setattr(
        simhash,
        "_fingerprints",
        lambda texts, width: texts.cast(pa.uint64()).view(pa.int64()),
    )
    distant_hash_a = 0xFFFF << 16
    distant_hash_b = 0xFFFF << 40
    rows = [
        (2, 0),
        (5, 1),
        (5, distant_hash_a),
        (5, distant_hash_a),
        (5, distant_hash_b),
        (9, distant_hash_a + 1),
    ]
    docs = create_documents_df(spark, [(doc_id, str(bits)) for doc_id, bits in rows])
    groups_df = group_by_simhash(docs).select("doc_id", "component_id")
    assert_same_rows(groups_df, [(2, 2), (5, 2), (5, 5), (5, 5), (5, 5), (9, 5)])
    deduplicated_df = drop_near_duplicates(docs).select("doc_id", "text")
    assert_same_rows(
        deduplicated_df, [(2, "0"), (5, str(distant_hash_a)), (5, str(distant_hash_b))]
    )


def test_removes_near_duplicates_with_same_id(spark):
    docs = create_documents_df(
        spark, [(1, "a b c"), (1, "A b c"), (1, "a  b c"), (1, "a b c")]
    )
    assert drop_near_duplicates(docs).count() == 1


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert group_by_simhash(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance < bands"):
        group_by_simhash(create_documents_df(spark, []), max_distance=6, bands=6)
