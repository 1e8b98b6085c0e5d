"""Format conversations as training windows with a loss mask, using only Spark SQL functions.

A turn is rendered as ``### <role>``, a newline, its text, ``</turn>`` and a newline. Delimiters are
escaped in roles and texts, which prevents turn injection and keeps the format reversible.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    length,
    lit,
    regexp_count,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
)

from zoneplan.llm.chat_sections import split_into_sections
from zoneplan.sources.scratch import materialize

TURN_START, TURN_END = "### ", "</turn>\n"
# Token overhead per turn: both delimiters, the role and two newlines.
TEMPLATE_TOKENS = 5

# Applied in order. Every backslash in the output starts an escape sequence, so it is reversible.
_TEXT_ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "\\n"))

_TOKEN_PATTERN = r"(?U)\w+|[^\w\s]"


def format_conversations(
    df: DataFrame,
    max_tokens: int = 512,
    history_turns: int = 2,
    tokens: Column | None = None,
    section_turns: int = 1024,
) -> DataFrame:
    """Pack the conversations in ``df`` (conv_id, turn, role, text) into one row per window.

    Each window is filled with whole turns up to ``max_tokens``. It starts with the conversation's
    first turn if that is a system turn, and repeats up to ``history_turns`` previous turns if they
    fit. Turns are never truncated: an oversized turn produces a window flagged over_budget.
    ``tokens`` is each row's token count and defaults to counting words and punctuation marks.
    Conversations with more than ``section_turns`` turns are distributed across tasks, which does
    not affect their windows.

    Output columns are conv_id, first_turn (zero-based position of the window's first new turn),
    n_repeated (number of turns preceding it in the window), n_tokens, over_budget, text, loss_spans
    (zero-based start and length, in code points, of each new assistant turn's text) and section
    (equal to first_turn if the conversation was distributed, otherwise null).

    Null roles and texts are treated as empty. Null turn numbers sort last, and duplicate rows count
    as separate turns. All ties are broken by role and text. Rows with a null conv_id form a single
    conversation. Extra columns are ignored, and empty input produces no windows.
    """
    if history_turns < 0 or section_turns < 1:
        raise ValueError(
            "history_turns must be at least 0, and section_turns at least 1"
        )
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    token_count = lit(None) if tokens is None else coalesce(tokens, lit(0))
    message = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        token_count.cast("bigint").alias("tokens"),
    )
    messages = df.select(struct("conv_id").alias("conv"), message.alias("message"))
    turn_counts = messages.groupBy("conv").count()
    long_convs = materialize(
        turn_counts.filter(col("count") > section_turns), "crowded-chats"
    )
    sectioned = messages.selectExpr(
        "conv", "bigint(NULL) section", "message", "string(NULL) carried"
    )
    if long_convs.isEmpty():
        # Omit section: Spark drops constant grouping keys and would then shuffle the texts twice.
        sections = _aggregate_sections(sectioned, "conv_id")
    else:
        long_df = messages.join(long_convs, "conv", "left_semi").withColumn(
            "tokens", _count_message_tokens()
        )
        short_df = sectioned.join(long_convs, "conv", "left_anti")
        sectioned = short_df.union(
            split_into_sections(long_df, max_tokens, history_turns)
        )
        sections = _aggregate_sections(sectioned, "conv_id", "section")
    return _render_windows(
        sections.withColumn("spans", _compute_window_spans(max_tokens, history_turns)),
        max_tokens,
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse and unescape each window, adding its new turns (role, text) and its loss_text."""

    def parse_turn(rendered: Column) -> Column:
        parts = split(substr(rendered, lit(len(TURN_START) + 1)), "\n", 2)
        role = _unescape(parts[0], _ROLE_ESCAPES)
        text = _unescape(parts[1], _TEXT_ESCAPES)
        return struct(role.alias("role"), text.alias("text"))

    all_turns = array_remove(split("text", TURN_END), "")
    new_turns = F.filter(all_turns, lambda _, position: position >= col("n_repeated"))
    targets = transform(
        "loss_spans", lambda span: substr("text", span.start + 1, span.length)
    )
    loss_text = _unescape(concat_ws("", targets), _TEXT_ESCAPES)
    return windows.withColumns(
        {"turns": transform(new_turns, parse_turn), "loss_text": loss_text}
    )


def _escape(text: Column, escapes: tuple) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), escapes, text)


def _unescape(text: Column, escapes: tuple) -> Column:
    return _escape(text, tuple(pair[::-1] for pair in reversed(escapes)))


def _count_message_tokens() -> Column:
    """Count message and template tokens. Done only here to avoid recounting on every pass."""
    default_count = regexp_count("message.text", lit(_TOKEN_PATTERN))
    return coalesce("message.tokens", default_count) + TEMPLATE_TOKENS


def _aggregate_sections(sectioned: DataFrame, *partition_cols: str) -> DataFrame:
    """Collect rendered turns into one row per section, with token and character prefix sums."""
    section_window = Window.partitionBy("conv_id", "section").orderBy("message")
    preceding = section_window.rowsBetween(Window.unboundedPreceding, -1)
    header = concat(
        lit(TURN_START), _escape(col("message.role"), _ROLE_ESCAPES), lit("\n")
    )
    rendered = concat(
        header, _escape(col("message.text"), _TEXT_ESCAPES), lit(TURN_END)
    )
    is_first = "coalesce(section, 0) + turn.pos = 0"
    is_system = f"carried = 'system' OR ({is_first} AND message.role = 'system')"
    turn = struct(
        (row_number().over(section_window) - 1).alias("pos"),
        coalesce(F.sum("tokens").over(preceding), lit(0)).alias("tokens_before"),
        coalesce(F.sum("chars").over(preceding), lit(0)).alias("chars_before"),
        (col("message.role") == "assistant").alias("is_target"),
        "tokens",
        "chars",
        "head_chars",
        "written",
    )
    return (
        sectioned.select("conv.conv_id", "section", "message", "carried")
        .repartition(*partition_cols)
        .withColumns(
            {
                "written": rendered,
                "head_chars": length(header),
                "tokens": _count_message_tokens(),
            }
        )
        .withColumn("chars", length("written"))
        .withColumn("turn", turn)
        .groupBy("conv_id", "section")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            count("carried").cast("int").alias("n_carried"),
            expr(f"int(count_if({is_system}))").alias("n_system"),
        )
        .withColumn("system_tokens", expr("n_system * turns[0].tokens"))
        .withColumn("turns_before", coalesce("section", lit(0)))
    )


def _compute_window_spans(max_tokens: int, history_turns: int) -> Column:
    """Compute where history (lead) and new turns (first) start for each window in a section."""

    def fits_budget(start: str) -> str:
        n_tokens = f"system_tokens + turn.tokens_before + turn.tokens - turns[{start}].tokens_before"
        return f"({start} = turn.pos OR {n_tokens} <= {max_tokens})"

    return expr(f"""aggregate(
            filter(turns, turn -> turn.pos >= greatest(n_system, n_carried)),
            slice(array(named_struct('lead', n_system, 'first', 0)), 1, int(turns_before = 0)),
            (spans, turn) -> IF(
                size(spans) > 0 AND {fits_budget("element_at(spans, -1).lead")},
                spans,
                array_append(spans, named_struct(
                    'lead', array_min(filter(
                        sequence(greatest(n_system, turn.pos - {history_turns}), turn.pos),
                        lead -> {fits_budget("lead")}
                    )),
                    'first', turn.pos
                ))
            )
        )""")


def _render_windows(sections: DataFrame, max_tokens: int) -> DataFrame:
    windows = """transform(spans, (span, n) -> named_struct(
        'first', span.first,
        'body', slice(
            turns, span.lead + 1, coalesce(get(spans, n + 1).first, size(turns)) - span.lead
        )
    ))"""
    loss_spans = f"""transform(
        filter(body, turn -> turn.is_target AND turn.pos >= first),
        turn -> named_struct(
            'start', length(opening) + turn.chars_before - body[0].chars_before + turn.head_chars,
            'length', turn.chars - turn.head_chars - {len(TURN_END)}
        )
    )"""
    n_tokens = expr(
        "aggregate(body, system_tokens, (total, turn) -> total + turn.tokens)"
    )
    return (
        sections.withColumn("opening", expr("repeat(turns[0].written, n_system)"))
        .select("*", inline(expr(windows)))
        .select(
            "conv_id",
            expr("turns_before + first - n_carried").alias("first_turn"),
            expr("IF(first = 0, 0, n_system + first - body[0].pos)").alias(
                "n_repeated"
            ),
            n_tokens.alias("n_tokens"),
            (n_tokens > max_tokens).alias("over_budget"),
            concat("opening", array_join("body.written", "")).alias("text"),
            expr(loss_spans).alias("loss_spans"),
            "section",
        )
    )
