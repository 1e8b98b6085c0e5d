import pytest

from tests.builders import configured
from tests.compare import assert_same_rows
from tests.llm.corpus_data import create_documents_df
from zoneplan.llm import selection
from zoneplan.llm.batches import doc_key
from zoneplan.llm.selection import select_documents, exclude_documents
from zoneplan.sources.scratch import materialize

ROWS = [(n, f"text {n}") for n in range(2000)] + [
    (None, "no id"),
    (0, None),
    (0, None),
    (1, "x"),
]
IS_LISTED = "coalesce(doc_id % 10 = 0 OR text = 'x', true)"


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(create_documents_df(spark, ROWS), "docs")


@pytest.fixture(scope="module")
def listed(docs):
    return materialize(docs.filter(IS_LISTED).select(doc_key().alias("doc")), "listed")


@pytest.mark.parametrize(
    ("max_keys", "cells"),
    [(1000, 1 << 20), (0, 32), (0, 1)],
    ids=["short", "long", "saturated"],
)
def test_results_are_independent_of_join_strategy(
    docs, listed, monkeypatch, max_keys, cells
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", max_keys)
    monkeypatch.setattr(selection, "_CELLS", cells)
    assert_same_rows(exclude_documents(docs, listed), docs.filter(f"NOT {IS_LISTED}"))
    assert_same_rows(select_documents(docs, listed), docs.filter(IS_LISTED))


def test_shuffles_only_bloom_filter_candidates(spark, docs, listed, monkeypatch, plan):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "hashpartitioning" not in plan(exclude_documents(docs, listed))
        monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(selection, "_CELLS", 32)
        unshuffled_plan, shuffled_plan = plan(exclude_documents(docs, listed)).split(
            "SortMergeJoin"
        )
    assert "hashpartitioning" not in unshuffled_plan
    assert shuffled_plan.index("hashpartitioning") < shuffled_plan.index("LeftSemi")
    assert (
        listed.count()
        <= selection._split_by_bloom_filter(docs, listed)[1].count()
        < 1.5 * listed.count()
    )
