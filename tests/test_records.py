import csv
import io
from random import Random

import pytest

from tests.builders import configured
from tests.compare import assert_same_rows
from zoneplan.cli import main
from zoneplan.plans.allocation import AllocationSheets
from zoneplan.sources.records import read_records
from zoneplan.sources.sheets import inspect_sheet, open_sheet

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": 256,
    "spark.sql.files.openCostInBytes": 0,
}


def reference_parse_records(text):
    """Return (start line, line count, cells) for each data record, using Python's CSV reader."""
    reader = csv.reader(io.StringIO(text, newline=""))
    records = []
    lines_read = 0
    for cells in reader:
        if cells:
            records.append((lines_read + 1, reader.line_num - lines_read, cells))
        lines_read = reader.line_num
    return records[1:]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_read_records_matches_sequential_csv_reader(spark, tmp_path, broadcast_limit):
    # Synthetic cells, many with embedded lines that look like separate records.
    rng = Random(1)
    fragments = ["a", "é配", ",", '"', '""', "\n", "\r\n", "\r", '\n1,"x",', "\n\n"]
    expected = []
    for name, line_ending in {
        "unix.csv": "\n",
        "windows.csv": "\r\n",
        "mac.csv": "\r",
    }.items():
        rows = [
            ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3)]
            for _ in range(90)
        ]
        rows[40][1] = "a cell that fills several blocks\n" * 30
        buffer = io.StringIO(newline="")
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=csv.QUOTE_ALL)
        writer.writerows(
            [[], ["a heading\non two lines", "b", "c"], *rows[:9], [], *rows[9:]]
        )
        (tmp_path / name).write_bytes(buffer.getvalue().encode("utf-8-sig"))
        expected += [
            (name, *record) for record in reference_parse_records(buffer.getvalue())
        ]
    join_conf = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with configured(spark, SMALL_PARTITIONS_CONF | join_conf):
        actual = read_records(spark, [str(tmp_path)]).collect()
    assert len(expected) == 270 and not any(row.unclosed for row in actual)
    assert sorted((row.file.rpartition("/")[2], *row[1:4]) for row in actual) == sorted(
        expected
    )


def test_multiline_file_is_split_across_tasks_and_matches_unsplit_read(spark, tmp_path):
    lines = [
        f'{n},"first\n{n},second",{cell}'
        for n in range(50)
        for cell in ('5" zone', '""', "")
    ]
    (tmp_path / "notes.csv").write_text("\n".join(["n,note,zone", *lines]))
    sheet_args = spark, str(tmp_path), "n INT, note STRING, zone STRING"
    with configured(
        spark,
        SMALL_PARTITIONS_CONF
        | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        df = open_sheet(*sheet_args, split_files=True).rows
        split_rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    partition_ids = [row.task for row in split_rows]
    assert max(map(partition_ids.count, partition_ids)) < len(lines) / 3
    assert_same_rows(open_sheet(*sheet_args).rows, [row[:3] for row in split_rows])


def test_parse_errors_report_physical_line_numbers(spark, tmp_path):
    # Synthetic sheet with deliberately malformed rows.
    lines = [
        "n,note",
        '1,"two',
        'lines"',
        "",
        "2,North, East",
        "3",
        "x,ok",
        '5,"slip, here',
    ]
    (tmp_path / "sheet.csv").write_text("\n".join([*lines, *["6,fine"] * 100]))
    with configured(spark, SMALL_PARTITIONS_CONF):
        inspected_df = inspect_sheet(spark, str(tmp_path), "n INT, note STRING")
    assert_same_rows(
        inspected_df.drop("file"),
        [
            (1, "two\nlines", 2, 2, 2, None, None),
            (2, "North", 5, 1, 3, None, "too many cells"),
            (3, None, 6, 1, 1, None, "too few cells"),
            (None, "ok", 7, 1, 2, "n", "bad cells"),
            (5, "slip, here", 8, 1, 2, None, "unclosed quote"),
            *((6, "fine", line_no, 1, 2, None, None) for line_no in range(9, 109)),
        ],
    )


def test_unclosed_quote_before_quoted_cells_drops_no_rows(spark, tmp_path):
    # Synthetic sheet, deliberately malformed: two notes lack their closing quote.
    lines = ["n,note", '1,"slip', "", *["2,fine"] * 100, '3,"a, b"', '4,"two', 'lines"']
    (tmp_path / "sheet.csv").write_text("\n".join([*lines, '5,"again', '6,5" zone']))
    sheet_args = spark, str(tmp_path), "n INT, note STRING"
    with configured(spark, SMALL_PARTITIONS_CONF):
        df = open_sheet(*sheet_args, split_files=True).rows
        inspected_df = inspect_sheet(*sheet_args)
    notes = ["slip", "fine", "a, b", "two\nlines", "again", '5" zone']
    assert_same_rows(df, [*enumerate(notes, 1), *[(2, "fine")] * 99])
    errors_df = inspected_df.dropna(subset="fault").select("line_no", "fault")
    assert_same_rows(errors_df, [(2, "unclosed quote"), (107, "unclosed quote")])


def test_allocation_sheets_keep_rows_after_unclosed_quote(spark, tmp_path):
    # Synthetic sheet with a deliberately unclosed quote in the first row.
    (tmp_path / "sheet.csv").write_text(
        "\n".join(["a,b", '1,"ALDER', *["2,ALDER"] * 99])
    )
    with configured(spark, SMALL_PARTITIONS_CONF):
        for sheet in AllocationSheets(*[str(tmp_path)] * 4).open(spark).values():
            partition_ids = sheet.rows.selectExpr("spark_partition_id()").collect()
            assert len(partition_ids) == 100 and len(set(partition_ids)) > 1


def test_check_sheets_reports_only_malformed_rows(spark, messy, tmp_path):
    # Synthetic roster; the second rider's first preference contains an unquoted comma.
    rows = [
        '1,ALDER,7,FLEET_A,North,,"ill\ntoday"',
        "2,ALDER,8,FLEET_A,North, East,South,",
    ]
    (roster_path := tmp_path / "roster.csv").write_text(
        "\r\n".join(["a,b,c,d,e,f,g", *rows])
    )
    zones_path, shifts_path = (
        messy.export_sheet(name, tmp_path) for name in ("zone_regions", "shift_history")
    )
    sheet_args = f"--roster {roster_path} --zones {zones_path} --shifts {shifts_path}"
    main(f"check-sheets {sheet_args} --out {tmp_path}".split())
    assert_same_rows(
        spark.read.csv(f"{tmp_path}/faulty_rows", header=True),
        [("roster", f"file:{roster_path}", "4", "too many cells", None)],
    )


@pytest.mark.parametrize("contents", [[""], ["\n \n", "n,note", '"n\n",note\n']])
def test_empty_and_header_only_files_return_no_rows(spark, tmp_path, contents):
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_text(content)
    assert read_records(spark, [str(tmp_path)]).collect() == []
