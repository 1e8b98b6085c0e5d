"""Parallel reader for CSV files with multiline cells.

Spark reads such a file in a single task, because a task that starts mid-file cannot tell whether it
is inside quotes. However, each line's final quote state can be computed for both initial states.
Composing these transitions within each file block, and then across blocks, gives the initial state
of every block. Only multiline records need their lines collected, and no group is larger than a
block or a record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    inline,
    instr,
    lag,
    last,
    lead,
    length,
    lit,
    ltrim,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from zoneplan.sources.scratch import materialize

# A quote opens a quoted cell only as its first character; elsewhere, as in 5" zone, it is literal.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'

# Match the first and last line of a multiline cell.
OPENING_QUOTE_PATTERN = rf'\A(?:{_CELL},)*+"{_INSIDE_QUOTES}\z'
CLOSING_QUOTE_PATTERN = rf'\A{_INSIDE_QUOTES}"[ \t]*+(?:,|\z)'

# A multiline cell must end at its closing quote. A quote followed by text belongs to another cell.
_MULTILINE_CELL = rf'"{_INSIDE_QUOTES}"[ \t]*+(?![^,\r\n])'
_SINGLE_LINE_CELL = r'(?:"(?:[^"\r\n]++|"")*+"|(?!"))[^,\r\n]*+'
_VALID_RECORD = rf"\A(?:(?:{_MULTILINE_CELL}|{_SINGLE_LINE_CELL})(?:,|[\r\n]++\z))*+\z"

_BLOCK_KEYS = ["file", "block"]


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per non-header record, with file, line_no, n_lines, cells and unclosed.

    line_no is the 1-based line on which the record starts, as shown in an editor. LF, CRLF and CR
    line endings are supported and are preserved inside cells. An empty cell is null unless it is
    quoted. Blank lines between records are skipped.

    An opening quote is malformed if it is never closed, or if the next quote on a later line does
    not end a cell. It consumes only the rest of its own line, and that record is flagged as
    unclosed. The lines up to that next quote are then parsed as separate records.
    """
    # Materialize, because a rescan could split the files differently after the cluster is resized.
    lines = materialize(_read_lines(spark, paths), "sheet-lines")
    lines = lines.join(
        materialize(_compute_block_context(lines), "sheet-blocks"), _BLOCK_KEYS
    )
    lines = lines.join(
        materialize(_find_record_ends(lines), "sheet-ends"), "line", "left"
    ).withColumns(
        {
            "line_no": col("lines_before") + col("line") - col("first_line") + 1,
            "in_header": col("line").eqNullSafe(col("header")),
        }
    )
    is_single_line = col("end").isNull()
    line_record = expr("struct(line_no, 1L AS n_lines, text, in_header, opens, blank)")
    single_line = lines.filter(is_single_line).select(
        "file", array(line_record).alias("records")
    )
    multiline = lines.filter(~is_single_line).groupBy("file", "end")
    multiline = multiline.agg(sort_array(collect_list(line_record)).alias("parts"))
    records = single_line.union(
        multiline.select("file", _merge_lines_if_valid(col("parts")))
    )
    records = records.select("file", inline("records")).filter(
        "NOT in_header AND NOT blank"
    )
    return records.select(
        "file",
        "line_no",
        "n_lines",
        _parse_cells().alias("cells"),
        col("opens").alias("unclosed"),
    )


def _merge_lines_if_valid(lines: Column) -> Column:
    """Merge ``lines`` into one record if it is valid CSV; otherwise keep one record per line."""
    text = concat_ws("", lines["text"])
    false_lit = lit(False)
    merged = (
        lines[0]
        .withField("n_lines", size(lines).cast("bigint"))
        .withField("text", text)
    )
    return when(
        text.rlike(_VALID_RECORD), array(merged.withField("opens", false_lit))
    ).otherwise(lines)


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all lines with their line endings, assigning ids that increase within each block.

    A line ends inside quotes if it starts outside and ``opens``, or starts inside and ``stays``.
    """
    terminated = concat("value", lit("\n"))
    has_bare_cr = instr("value", "\r").between(1, length("value") - 1)
    split_lines = when(has_bare_cr, split(terminated, r"(?<=\r)(?!\n)")).otherwise(
        array(terminated)
    )
    lines = spark.read.text(list(paths), lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        explode(split_lines).alias("text"),
    )
    text = col("text")
    return lines.withColumns(
        {
            "line": monotonically_increasing_id(),
            "blank": ltrim(text, lit(" \t\r\n")) == "",
            "opens": text.contains('"') & text.rlike(OPENING_QUOTE_PATTERN),
            "stays": ~text.contains('"')
            | concat(lit('"'), text).rlike(OPENING_QUOTE_PATTERN),
        }
    )


def _find_record_ends(lines: DataFrame) -> DataFrame:
    """Map each line id in a multiline record to ``end``, the id of the record's last line."""
    asc_window, desc_window = (
        Window.partitionBy(_BLOCK_KEYS).orderBy(order("line")) for order in (asc, desc)
    )
    later_lines = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    # Lines between two transitions inherit the quote state in which the first one ends.
    transitions = _accumulate_quote_state(
        lines.filter("opens OR NOT stays OR line = first_line"), asc_window
    )
    ends_in_quotes = when(col("entered_inside"), col("all_stay")).otherwise(
        col("all_open")
    )
    range_end = coalesce(lead("line").over(asc_window) - 1, "last_line")
    next_closing_line = coalesce(
        F.min(_closing_line_id()).over(later_lines), "later_closer"
    )
    starts_in_quotes = coalesce(lag(ends_in_quotes).over(asc_window), "entered_inside")
    line_ranges = transitions.select(
        "line",
        when(ends_in_quotes, range_end).otherwise(col("line")).alias("through"),
        when(ends_in_quotes, next_closing_line)
        .when(starts_in_quotes, col("line"))
        .alias("end"),
    )
    return line_ranges.dropna().select(
        explode(sequence("line", "through")).alias("line"), "end"
    )


def _compute_block_context(lines: DataFrame) -> DataFrame:
    """Compute each block's line range and offset, initial quote state, header and next closing line."""
    transitions = _accumulate_quote_state(
        lines.filter("opens OR NOT stays"),
        Window.partitionBy(_BLOCK_KEYS).orderBy("line"),
    )
    block_transitions = transitions.groupBy(_BLOCK_KEYS).agg(
        max_by("all_open", "line").alias("opens"),
        max_by("all_stay", "line").alias("stays"),
    )
    blocks = lines.groupBy(_BLOCK_KEYS).agg(
        count("*").alias("n_lines"),
        F.min("line").alias("first_line"),
        F.max("line").alias("last_line"),
        F.min(when(~col("blank"), col("line"))).alias("first_text"),
        F.min(_closing_line_id()).alias("closer"),
    )
    blocks = blocks.join(block_transitions, _BLOCK_KEYS, "left").fillna(
        {"opens": False, "stays": True}
    )
    asc_window, desc_window = (
        Window.partitionBy("file").orderBy(order("block")) for order in (asc, desc)
    )
    later_blocks = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return _accumulate_quote_state(blocks, asc_window).select(
        *_BLOCK_KEYS,
        "first_line",
        "last_line",
        lag("all_open", default=False).over(asc_window).alias("entered_inside"),
        (F.sum("n_lines").over(asc_window) - col("n_lines")).alias("lines_before"),
        first("first_text", ignorenulls=True).over(asc_window).alias("header"),
        last("closer", ignorenulls=True).over(later_blocks).alias("later_closer"),
    )


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add all_open and all_stay: the cumulative effect of opens and stays through the current row.

    Each row (a line or a block) preserves the quote state, toggles it, or resets it to a fixed
    value, so only the latest reset and the number of toggles since then matter.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens, stays, flips = map(col, ("opens", "stays", "flips"))
    reset_offset = last(
        when(opens == stays, opens.cast("int") - flips), ignorenulls=True
    )

    def ends_in_quotes(initial_state: int) -> Column:
        return (
            coalesce(reset_offset.over(running_window), lit(initial_state)) + flips
        ) % 2 == 1

    with_flips = df.withColumn("flips", count_if(opens & ~stays).over(running_window))
    return with_flips.withColumns(
        {"all_open": ends_in_quotes(0), "all_stay": ends_in_quotes(1)}
    )


def _closing_line_id() -> Column:
    """Return the line's id if it would end a record when starting inside quotes, otherwise null."""
    return when(~col("stays"), col("line"))


def _parse_cells() -> Column:
    def unquote_cell(cell: Column) -> Column:
        quoted_pattern = rf'\A"({_INSIDE_QUOTES})"[ \t]*+\z'
        content = replace(regexp_extract(cell, quoted_pattern, 1), lit('""'), lit('"'))
        return when(cell.startswith('"') & cell.rlike(quoted_pattern), content).when(
            cell != "", cell
        )

    text = rtrim("text", lit("\r\n"))
    terminated = concat(text, when(col("opens"), '",').otherwise(","))
    quote_aware_split = regexp_extract_all(terminated, lit(rf"\G({_CELL}),"), 1)
    cells = when(text.contains('"'), quote_aware_split).otherwise(split(text, ","))
    return transform(cells, unquote_cell)
