from datetime import date
from functools import partial
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tests.builders import (
    parse_timestamp,
    configured,
    run_with_crash_after,
    create_df,
    get_modified_times,
    stopped_at,
)
from tests.compare import assert_same_rows
from zoneplan.sources import files, schemas, tables
from zoneplan.sources.scratch import materialize, new_scratch_path, temporary_scratch
from zoneplan.sources.sheets import (
    open_sheet,
    read_sheet,
    report,
    supersede_sheet,
    write_sheet,
)
from zoneplan.sources.tables import KeyedTable, create_table, read_table, replace_table

ROWS_SCHEMA = "key STRING, part INT, value INT"


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, f"{tmp_path}/table", StructType.fromDDL(ROWS_SCHEMA), ["key"], "part"
    )
    keyed_table.create(
        create_df(
            spark,
            ROWS_SCHEMA,
            [("a", 1, 10), (None, 1, 11), ("b", 1, 12), ("c", 2, 20)],
        )
    )
    return keyed_table


# Synthetic strings covering CSV quoting and encoding edge cases.
TEXTS = [
    None,
    "",
    " a ",
    "\t",
    ",",
    '"',
    '""',
    "\\",
    '\\"',
    "a\r\nb",
    "\r",
    "\n",
    "#x",
    "null",
]
TEXTS += ["\ufeffa", "\uffff", "a\x00b", "منطقة 配達 😀" * 5000]


def test_sheet_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [
        (t, n, parse_timestamp("2024-03-10 02:30:00.000001"), n / 3, t)
        for n, t in enumerate(TEXTS)
    ]
    df = create_df(
        spark, "a STRING, n BIGINT, t TIMESTAMP_NTZ, x DOUBLE, b STRING", rows
    )
    assert_same_rows(write_sheet(df, f"{tmp_path}/sheet"), rows)


def test_read_sheet_handles_crlf_and_invalid_cells(spark, tmp_path):
    lines = [
        "Line,Market,Rider,Agency,Pref,Pref,Notes",
        '1,ALDER,7,FLEET_A,North,"East, or so",ok',
        "2,ALDER,tbc,FLEET_A,,South,",
    ]
    (tmp_path / "roster.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    assert_same_rows(
        read_sheet(spark, f"{tmp_path}/roster.csv", schemas.ROSTER),
        [
            (1, "ALDER", 7, "FLEET_A", "North", "East, or so", "ok"),
            (2, "ALDER", None, "FLEET_A", None, "South", None),
        ],
    )


def test_parses_spreadsheet_formats_and_reports_invalid_cells(spark, tmp_path, caplog):
    # Synthetic cells, some deliberately invalid.
    lines = [
        "slot,rider,start",
        "1,17.0,2024-09-08T10:00:00",
        "2, 18 ,2024-09-08 10:00",
        "3,9007199254740993.00, 2024-03-10 2:30:00.5",
        "4, ,",
        "5,#REF!,2024-09-31 10:00:00",
        "6,10.5,2024",
        "7,1.2E+15,2024-09-08T10:00:00Z",
        "8,99999999999999999999,2024-09-08",
    ]
    (tmp_path / "shifts.csv").write_text("\n".join(lines))
    sheet = open_sheet(
        spark, f"{tmp_path}/shifts.csv", "slot INT, rider BIGINT, at TIMESTAMP_NTZ"
    )
    assert_same_rows(
        sheet.rows_with_bad_cells(),
        [
            (1, 17, parse_timestamp("2024-09-08 10:00"), None),
            (2, 18, parse_timestamp("2024-09-08 10:00"), None),
            (3, 2**53 + 1, parse_timestamp("2024-03-10 02:30:00.500"), None),
            (4, None, None, None),
            *((slot, None, None, "at,rider") for slot in (5, 6, 7)),
            (8, None, parse_timestamp("2024-09-08 00:00"), "rider"),
        ],
    )
    assert sheet.report_bad_cells(f"{tmp_path}/bad") == 7
    report_df = spark.read.csv(f"{tmp_path}/bad", header=True).filter("slot = 5")
    assert_same_rows(
        report_df, [("5", "rider", "#REF!"), ("5", "at", "2024-09-31 10:00:00")]
    )
    assert "7 cells cannot be parsed" in caplog.text


def test_split_read_handles_single_line_and_multiline_files(spark, tmp_path):
    def export_csv(name, texts):
        rows = [(text, n, n) for n, text in enumerate(texts)]
        write_sheet(
            create_df(spark, ROWS_SCHEMA, rows).coalesce(1), f"{tmp_path}/{name}"
        )
        (tmp_path / "both").mkdir(exist_ok=True)
        (csv_file,) = (tmp_path / name).glob("*.csv")
        (tmp_path / "both" / f"{name} 100%.csv").write_bytes(csv_file.read_bytes())
        return rows

    single_line_rows = export_csv(
        "plain", [t for t in TEXTS[:-1] if not {"\r", "\n"} & set(t or "")] * 100
    )
    multiline_rows = export_csv("broken", TEXTS[:-1] * 100)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        df = open_sheet(spark, f"{tmp_path}/plain", ROWS_SCHEMA, split_files=True).rows
        assert df.selectExpr("spark_partition_id()").distinct().count() > 2
        assert_same_rows(
            open_sheet(spark, f"{tmp_path}/both", ROWS_SCHEMA, True).rows,
            single_line_rows + multiline_rows,
        )


@pytest.mark.parametrize("cell", ['5" zone', 'zone 5"', '"5 zone'])
def test_file_with_unbalanced_quote_is_split_without_dropping_rows(
    spark, tmp_path, cell
):
    # Synthetic export with one deliberately malformed cell.
    lines = [f'{n},"a, ""b""",{cell if n == 7 else "A1"}' for n in range(2000)]
    (tmp_path / "shifts.csv").write_text("\n".join(["n,note,zone", *lines]))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        df = open_sheet(
            spark, str(tmp_path), "n INT, note STRING, zone STRING", True
        ).rows
        assert df.selectExpr("spark_partition_id()").distinct().count() > 2
        zones = {7: cell.removeprefix('"')}
        assert_same_rows(df, [(n, 'a, "b"', zones.get(n, "A1")) for n in range(2000)])


def test_supersede_sheet_is_atomic_at_every_crash_point(spark, tmp_path):
    path = f"{tmp_path}/sheet"
    for version_df in (spark.range(1), spark.range(3)):
        supersede_sheet(version_df, path)
    for steps in (0, 1, 2):
        assert not run_with_crash_after(
            steps, partial(supersede_sheet, spark.range(5, 9), path)
        )
        assert_same_rows(read_sheet(spark, path, "id BIGINT"), spark.range(3))
    assert_same_rows(supersede_sheet(spark.range(5, 9), path), spark.range(5, 9))


def test_previous_sheet_survives_failed_rewrite_and_is_archived(spark, tmp_path):
    path = f"{tmp_path}/sheet"
    original_df = supersede_sheet(spark.range(2), path)
    with pytest.raises(Exception, match="lost on the way"):
        supersede_sheet(
            original_df.selectExpr("bigint(raise_error('lost on the way')) AS id"), path
        )
    assert_same_rows(original_df, [(0,), (1,)])
    assert_same_rows(
        supersede_sheet(original_df.selectExpr("id + 5 AS id"), path), [(5,), (6,)]
    )
    assert_same_rows(read_sheet(spark, f"{path}_earlier/*", "id BIGINT"), [(0,), (1,)])


def test_reads_zone_sheet_with_duplicate_headers(spark, messy, tmp_path):
    path = messy.export_sheet("zone_regions", str(tmp_path))
    header = next(Path(path).glob("*.csv")).read_text().splitlines()[0]
    assert header.endswith(",open_hours,close_hours,open_hours,close_hours")
    assert_same_rows(
        read_sheet(spark, path, schemas.ZONE_REGIONS), messy.table("zone_regions")
    )


def test_report_warns_only_when_non_empty(spark, tmp_path, caplog):
    assert report(create_df(spark, ROWS_SCHEMA, []), f"{tmp_path}/none", "are odd") == 0
    assert "are odd" not in caplog.text
    assert (
        report(
            create_df(spark, ROWS_SCHEMA, [("a\nb", 1, 1)]),
            f"{tmp_path}/one",
            "are odd",
        )
        == 1
    )
    assert "1 are odd" in caplog.text


def test_create_table_rejects_existing_path_and_replace_table_overwrites(
    spark, tmp_path
):
    path = f"{tmp_path}/table"
    create_table(spark.range(2), path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        create_table(spark.range(3), path)
    assert replace_table(spark.range(3), path).count() == 3


def test_upsert_matches_null_keys_and_skips_unaffected_partitions(spark, table):
    mtimes_before = get_modified_times(f"{table.path}/part=2")
    table.upsert(
        create_df(spark, ROWS_SCHEMA, [("a", 1, 0), (None, 1, None), ("d", 3, 30)])
    )
    expected = [("a", 1, 0), (None, 1, None), ("b", 1, 12), ("c", 2, 20), ("d", 3, 30)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        spark.read.parquet(table.path).select("key", "part", "value"), expected
    )
    assert get_modified_times(f"{table.path}/part=2") == mtimes_before


def test_upsert_recovers_from_crash_during_partition_swap(spark, table, monkeypatch):
    def delete_partition_and_fail(*_):
        for file in Path(table.path, "part=1").iterdir():
            file.unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tables, "replace_partitions", delete_partition_and_fail)
        table.upsert(create_df(spark, ROWS_SCHEMA, [("a", 1, 0)]))
    table.upsert(create_df(spark, ROWS_SCHEMA, [("c", 2, 21)]))
    assert_same_rows(
        table.read(), [("a", 1, 0), (None, 1, 11), ("b", 1, 12), ("c", 2, 21)]
    )


def test_unchanged_rows_are_written_once_and_survive_crash_before_move(spark, table):
    with stopped_at(files, "move"):
        table.upsert(create_df(spark, ROWS_SCHEMA, [("a", 1, 0)]))
    (staged_file,) = get_modified_times(f"{table.path}/_journal/kept")
    table.recover()
    assert Path(table.path, "part=1", staged_file.name).exists()
    assert_same_rows(
        table.read(), [("a", 1, 0), (None, 1, 11), ("b", 1, 12), ("c", 2, 20)]
    )


def test_recover_completes_upsert_with_truncated_state_file(spark, table):
    with stopped_at(files, "move"):
        table.upsert(create_df(spark, ROWS_SCHEMA, [("a", 1, 0)]))
    for _ in ("before the move", "after it"):
        files.write_note(spark, f"{table.path}/_journal/state", "")
        table.recover()
        assert_same_rows(
            table.read(), [("a", 1, 0), (None, 1, 11), ("b", 1, 12), ("c", 2, 20)]
        )


def test_upsert_is_atomic_at_every_crash_point(spark, table):
    unchanged_rows = {(None, 1, 11), ("b", 1, 12), ("c", 2, 20)}
    outcomes = []
    for steps in count():
        rows_before = set(table.read().collect())
        changes = {("a", 1, steps), ("d", 3, steps)}
        finished = run_with_crash_after(
            steps, partial(table.upsert, create_df(spark, ROWS_SCHEMA, changes))
        )
        outcomes.append(
            [rows_before, unchanged_rows | changes].index(set(table.read().collect()))
        )
        if finished:
            break
        table.recover()
    assert outcomes == [0, 0, 0, 1, 1, 1, 1, 1]


def test_rows_marked_as_new_are_written_once(spark, table):
    changes_df = create_df(
        spark, ROWS_SCHEMA, [("a", 1, None), (None, 1, 0), ("d", 1, 13), ("e", 3, 30)]
    )
    with stopped_at(tables, "replace_partitions"):
        table.upsert(changes_df, is_new=col("value") > 0)
    assert_same_rows(
        spark.read.parquet(f"{table.path}/_journal/changed").select("key"),
        [("a",), (None,)],
    )
    (staged_file,) = get_modified_times(f"{table.path}/_journal/kept/part=3")
    table.recover()
    assert Path(table.path, "part=3", staged_file.name).exists()
    assert_same_rows(table.read(), [*changes_df.collect(), ("b", 1, 12), ("c", 2, 20)])


@pytest.mark.parametrize("replaced", [[], ["a"]])
def test_inserts_are_atomic_and_not_duplicated_at_every_crash_point(
    spark, table, replaced
):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for steps in count():
            changes = {(f"d{steps}", 2, 0), (f"e{steps}", 3 + steps, 0)}
            changes |= {(key, 1, steps) for key in replaced}
            rows_before = set(table.read().collect())
            expected = {row for row in rows_before if row.key not in replaced} | changes
            upsert = partial(
                table.upsert, create_df(spark, ROWS_SCHEMA, changes), col("key") != "a"
            )
            finished, snapshot = run_with_crash_after(steps, upsert), set(
                table.read().collect()
            )
            table.recover()
            assert snapshot in (rows_before, expected)
            assert_same_rows(table.read(), snapshot)
            if finished:
                break
    assert snapshot == expected


def test_insert_only_upsert_writes_only_new_rows(spark, table, monkeypatch):
    rows_before = table.read().collect()
    written_paths = []

    def spy_write_parquet(writer, path, original_write=DataFrameWriter.parquet):
        written_paths.append(path)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    new_rows = [("d", 1, None), (None, 3, 30)]
    table.upsert(create_df(spark, ROWS_SCHEMA, new_rows), is_new=lit(True))
    assert written_paths == [f"{table.path}/_journal/changed"]
    assert_same_rows(table.read(), rows_before + new_rows)


def test_insert_ignores_rows_staged_by_aborted_upsert(spark, table):
    rows_before = table.read().collect()
    with stopped_at(KeyedTable, "_enter"):
        table.upsert(
            create_df(spark, ROWS_SCHEMA, [("a", 1, 0), ("d", 3, 0)]),
            is_new=col("key") == "d",
        )
    table.upsert(create_df(spark, ROWS_SCHEMA, [("e", 4, 40)]), is_new=lit(True))
    assert_same_rows(table.read(), [*rows_before, ("e", 4, 40)])


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("kind", "part", "other"),
    [
        ("BIGINT", -(2**62), 1 - 2**62),
        ("DATE", date(2024, 3, 10), date(2024, 3, 11)),
        ("STRING", "a=b/c: 5%20+", "a=b/c: 5 +"),
    ],
)
def test_upsert_with_is_new_does_not_scan_changes_for_partitions(
    spark, tmp_path, monkeypatch, ansi, kind, part, other
):
    schema = f"key STRING, part {kind}, value INT"
    keyed_table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["key"], "part"
    )
    unchanged_rows = [("b", part, 1), ("c", other, 2)]
    changes = [(None, part, None), ("d", other, 3)]
    keyed_table.create(create_df(spark, schema, [(None, part, 0), *unchanged_rows]))
    monkeypatch.delattr(KeyedTable, "_partitions_of")
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        keyed_table.upsert(create_df(spark, schema, changes), is_new=col("key") == "d")
    assert_same_rows(keyed_table.read(), unchanged_rows + changes)


def test_table_exists_only_after_create_completes(spark, tmp_path, monkeypatch):
    keyed_table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(ROWS_SCHEMA), ["key"], "part"
    )
    df = create_df(spark, ROWS_SCHEMA, [("a", 1, 10), ("c", 2, 20)])
    original_write = tables.replace_partitions

    def write_one_partition_and_fail(df, *args):
        original_write(df.filter("part = 1"), *args)
        raise ConnectionError

    assert not keyed_table.exists()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tables, "replace_partitions", write_one_partition_and_fail)
        keyed_table.create(df)
    assert not keyed_table.exists()
    keyed_table.create(df)
    assert_same_rows(keyed_table.read(), df)
    with pytest.raises(FileExistsError):
        keyed_table.create(df)


def test_upsert_rejects_null_partition_value_and_leaves_table_unchanged(spark, table):
    table.upsert(create_df(spark, ROWS_SCHEMA, [("a", 1, 0)]))
    rows_before = table.read().collect()
    with pytest.raises(ValueError, match="have no part"):
        table.upsert(create_df(spark, ROWS_SCHEMA, [("b", 1, 5), ("x", None, 0)]))
    table.recover()
    assert_same_rows(table.read(), rows_before)


def test_temporary_scratch_removes_its_own_data_only(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(1), "test"))
    with temporary_scratch(spark):
        inner_file = get_first_input_file(materialize(spark.range(1), "test"))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def create_fake_cluster_session(conf):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    session = create_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "x").startswith("hdfs:///shared/zoneplan/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(create_fake_cluster_session({}), "x")


def test_replace_table_is_atomic_at_every_crash_point(spark, tmp_path):
    path, snapshots = f"{tmp_path}/numbers", []
    create_table(spark.range(3), path)
    for steps in count():
        finished = run_with_crash_after(
            steps, partial(replace_table, spark.range(5, 9), path)
        )
        snapshots.append(sorted(row.id for row in read_table(spark, path).collect()))
        if finished:
            break
    assert snapshots == [[0, 1, 2]] * 4 + [[5, 6, 7, 8]] and files.is_complete(
        spark, path
    )


def test_partition_can_be_replaced_from_itself_after_failed_write(spark, tmp_path):
    for part in (1, 2):
        partition_df = replace_table(spark.range(2), path := f"{tmp_path}/part={part}")
    with pytest.raises(Exception, match="lost on the way"):
        replace_table(
            partition_df.selectExpr(
                "IF(id < 1, id, raise_error('lost on the way')) id"
            ),
            path,
        )
    replace_table(partition_df.selectExpr("id + 10 AS id"), path)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), [(0, 1), (1, 1), (10, 2), (11, 2)]
    )
