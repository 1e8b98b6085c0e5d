"""Chat formatting tests. All conversations are synthetic; some mimic the template's delimiters."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.corpus_data import EDGE_CASE_TEXTS, create_documents_df
from zoneplan.llm.audits import audit_conversations
from zoneplan.llm.chat import TEMPLATE_TOKENS, format_conversations, parse_windows
from zoneplan.llm.corpus import SCHEMAS
from zoneplan.sources.scratch import materialize

TURNS_SCHEMA = SCHEMAS["conversations"]
MARKUP_FRAGMENTS = [
    "### ",
    "#",
    "assistant\n",
    "</turn>",
    "</turn",
    ">\n",
    "\\",
    "\\b",
    "\\h",
    "e",
    "n",
    "😀",
]


def test_windows_keep_system_turn_and_exclude_history_from_loss(spark):
    messages = [
        "system be brief",
        "user q1",
        "assistant a1",
        "user q2",
        "assistant a 2",
    ]
    messages += ["user " + "long " * 30, "assistant a3"]
    rows = [(9, 10 * n, *message.split(" ", 1)) for n, message in enumerate(messages)]
    system, q1, a1, q2, a2, long, a3 = (
        f"### {role}\n{text}</turn>\n" for *_, role, text in rows
    )
    windows = format_conversations(
        create_documents_df(spark, rows, TURNS_SCHEMA), max_tokens=26, history_turns=2
    )

    def loss_spans(prefix, text):
        return [(len(prefix + "### assistant\n"), len(text))]

    # The turns have 7, 6, 6, 6, 7, 35 and 6 tokens.
    assert [tuple(row) for row in windows.orderBy("first_turn").collect()] == [
        (
            9,
            0,
            0,
            25,
            False,
            system + q1 + a1 + q2,
            loss_spans(system + q1, "a1"),
            None,
        ),
        (
            9,
            4,
            3,
            26,
            False,
            system + a1 + q2 + a2,
            loss_spans(system + a1 + q2, "a 2"),
            None,
        ),
        (9, 5, 1, 42, True, system + long, [], None),
        (9, 6, 1, 13, False, system + a3, loss_spans(system, "a3"), None),
    ]


@pytest.mark.parametrize("opening_role", ["system", "user"])
def test_long_conversation_preserves_system_turn_and_history_across_tasks(
    spark, opening_role
):
    roles = [opening_role, *(["user", "assistant", "system"] * 40)]
    turns_df = create_documents_df(
        spark,
        [(1, 3 * n - 50, role, f"t{n}") for n, role in enumerate(roles)],
        TURNS_SCHEMA,
    )
    max_tokens = 6 * (1 + TEMPLATE_TOKENS)
    pinned = [0] * (opening_role == "system")
    windows = format_conversations(
        turns_df, max_tokens, tokens=lit(1), section_turns=16
    )
    windows = windows.orderBy("first_turn").collect()

    first_turns = [window.first_turn for window in windows]
    for window, first, end in zip(windows, first_turns, [*first_turns[1:], len(roles)]):
        repeated = [*pinned, first - 2, first - 1] if first else []
        included = [*repeated, *range(first, end)]
        assert window.text == "".join(
            f"### {roles[n]}\nt{n}</turn>\n" for n in included
        )
        assert window.n_repeated == len(repeated) < len(included) <= 6
        loss_texts = [
            window.text[start : start + length] for start, length in window.loss_spans
        ]
        assert loss_texts == [
            f"t{n}" for n in range(first, end) if roles[n] == "assistant"
        ]


@pytest.mark.parametrize(
    ("max_tokens", "history_turns", "section_turns"),
    [(512, 2, 256), (30, 3, 4), (1, 0, 1)],
)
def test_conversations_round_trip_losslessly(
    spark, max_tokens, history_turns, section_turns
):
    rng = Random(0)
    roles = ["system", "user", "assistant", "assistant", None, "tool\n### </turn>\\n"]
    turn_numbers = [None, *range(-5, 30)]
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(roles),
            "".join(rng.choices(MARKUP_FRAGMENTS, k=n % 7)),
        )
        for conv_id in [None, *range(20)]
        for n in range(rng.randint(1, 25))
    ]
    rows += [*rows[:30], (50, 0, "system", "alone")]
    rows += [(51, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = [
            (n is None, n, role or "", text or "")
            for cid, n, role, text in rows
            if cid == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append((conv_id, len(turns), turns_hash, len(loss_text), loss_hash))

    turns_df = create_documents_df(spark, rows, TURNS_SCHEMA)
    windows = format_conversations(
        turns_df, max_tokens, history_turns, section_turns=section_turns
    )
    audit_df = audit_conversations(materialize(windows, "windows"))
    assert_same_rows(audit_df.drop("formatted_chars", "n_windows"), expected)


def reference_pack_windows(rows, max_tokens, history_turns=2):
    """Yield (conv_id, first new turn, repeated turn count, token count, text) for each window."""
    for conv_id in {row[0] for row in rows}:
        turns = [row[2:] for row in sorted(row for row in rows if row[0] == conv_id)]
        token_counts = [len(text.split()) + TEMPLATE_TOKENS for _, text in turns]
        pinned, first = [0] * (turns[0][0] == "system"), 0
        while first < len(turns):
            start = min(max(first, len(pinned)), len(turns) - 1)
            included = sorted(
                {*pinned, *range(max(start - history_turns, 0), start + 1)}
            )
            while (
                sum(token_counts[n] for n in included) > max_tokens
                and len(included) > len(pinned) + 1
            ):
                del included[len(pinned)]
            n_tokens = sum(token_counts[n] for n in included)
            while (end := included[-1] + 1) < len(turns) and n_tokens + token_counts[
                end
            ] <= max_tokens:
                included.append(end)
                n_tokens += token_counts[end]
            text = "".join("### {}\n{}</turn>\n".format(*turns[n]) for n in included)
            yield conv_id, first, included.index(first), n_tokens, text
            first = end


@pytest.mark.parametrize("max_tokens", [2000, 10**9])
def test_windowing_and_tie_breaking_match_reference_across_conversation_sizes(
    spark, max_tokens
):
    rng = Random(0)
    roles = ["system", "user", "assistant"]
    rows = [
        (
            size,
            n,
            roles[(n + size % 2) % 3],
            f"t{n} " * rng.choice([1] * 60 + [9, 700, 2100]),
        )
        for size in (1, 256, 257, 1024, 1025, 5000)
        for n in range(size)
    ]
    rows += [
        (-size, 0, rng.choice(roles), f"{n}")
        for size in (1256, 1257)
        for n in range(size)
    ]
    rows += [(None, n % 2, "user", f"{n % 2} {n}") for n in range(3000)]
    rows += [(7, 0, "system", "rules"), *[(7, 300, "assistant", "again")] * 3000]
    rows += [(7, 301, "user", "stop"), (7, 900, "user", "bye")]
    windows = materialize(
        format_conversations(
            create_documents_df(spark, rows, TURNS_SCHEMA), max_tokens
        ),
        "chats",
    )
    actual = windows.drop("over_budget", "loss_spans").collect()
    assert_same_rows(
        (row[:-1] for row in actual), reference_pack_windows(rows, max_tokens)
    )
    duplicate_turn_windows = parse_windows(windows).where("conv_id = 7").collect()
    assert (
        "".join(window.loss_text for window in duplicate_turn_windows) == "again" * 3000
    )
    # No task aggregates more than one window of a long conversation at a time.
    assert all(
        row.section == row.first_turn
        for row in actual
        if row.conv_id in (None, 7, 5000)
    )


def test_plan_has_no_python_udfs_and_empty_input_yields_no_windows(spark):
    empty_df = materialize(create_documents_df(spark, [], TURNS_SCHEMA), "turns")
    audit_df = audit_conversations(format_conversations(empty_df))
    plan = audit_df._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
    assert audit_df.collect() == []


def test_short_conversations_are_shuffled_once(spark, plan):
    turns_df = materialize(
        create_documents_df(spark, [(1, 0, "user", "hello")], TURNS_SCHEMA), "turns"
    )
    assert (
        plan(audit_conversations(format_conversations(turns_df))).count("Exchange") == 1
    )
