"""Tests for ARC parsing and WARC conversion. All archives, addresses and pages are synthetic."""

import gzip
import io
import zlib
from hashlib import sha1

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import substring_index

from tests.compare import assert_same_rows
from zoneplan.llm.arc import ArchiveError, read_arc
from zoneplan.llm.audits import audit_captures
from zoneplan.llm.warc import convert_arc, read_warc, require_no_lost_records
from zoneplan.llm.warc_records import convert_arc_record

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
PAGE = b"<p>" + b"x" * 997


def make_arc_record(
    version, url, content, date="19961104142103", content_type="text/html"
):
    v2_fields = " 200 0cc175b9c0f1b6a831c399e269772661 - 209 test.arc" * (version == 2)
    header = f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(content)}\n"
    return header.encode("latin-1") + content + b"\n"


def make_arc_archive(version, *captures):
    version_block = make_arc_record(
        version, "filedesc://test.arc", b"%d 0 Test Crawl\nURL and so on\n" % version
    )
    return [
        version_block,
        *(make_arc_record(version, *capture) for capture in captures),
    ]


def parse(*records):
    return list(read_arc(io.BytesIO(b"".join(records))))


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "old archives").mkdir()
    return tmp_path / "old archives", tmp_path / "new"


@pytest.mark.parametrize("version", [1, 2])
def test_parses_irregular_headers_and_header_like_content(version):
    header_like_content = b"\n\n" + make_arc_record(
        version, "http://example.org/inside", b"\xff\x00"
    )
    records = make_arc_archive(
        version,
        (
            "http://example.org/a b é",
            header_like_content,
            "199611041421",
            "text/html; charset=x",
        ),
        ("dns:example.org", b"", "19961104142103123", "no-type"),
    )
    version_block, first, second = parse(*records)
    assert (version_block.version, first.offset) == (version, len(records[0]))
    assert first[2:4] == ("http://example.org/a b é", "192.0.2.7")
    assert (first.content_type, first.content) == (
        "text/html; charset=x",
        header_like_content,
    )
    assert [f"{record.date:%F %T %Z}" for record in (first, second)] == [
        "1996-11-04 14:21:00 UTC",
        "1996-11-04 14:21:03 UTC",
    ]
    assert (
        convert_arc_record(first, "test.arc").fields["WARC-Target-URI"]
        == "http://example.org/a%20b%20%E9"
    )
    assert "Content-Type" not in convert_arc_record(second, "test.arc").fields


def test_parses_concatenated_archives_with_different_versions():
    capture = ("http://example.org/", b"text")
    records = parse(*make_arc_archive(2, capture), *make_arc_archive(1, capture))
    assert [record.version for record in records] == [2, 2, 1, 1]
    assert {record.content_type for record in records} == {"text/html"}


@pytest.mark.parametrize(
    ("records", "complaint"),
    [
        (make_arc_archive(3), "no version block"),
        (make_arc_archive(1, ("http://a/", b"x"))[1:], "no version block"),
        (
            [*make_arc_archive(2), make_arc_record(1, "http://a/", b"x")],
            "no version 2 header",
        ),
        ([*make_arc_archive(1), b"stray line\n"], "declares no length"),
        (
            [
                *make_arc_archive(1),
                b"http://a/ 0 19961104142103 - 999999999999999\nshort",
            ],
            "but has 5",
        ),
        (make_arc_archive(1, ("http://a/", b"x", "19961399000000")), "is no date"),
    ],
)
def test_malformed_archives_raise_descriptive_errors(records, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        parse(*records)


def test_converts_capture_to_expected_warc_record():
    _, capture = parse(*make_arc_archive(1, ("http://example.org/", HTTP_HEADERS)))
    converted = convert_arc_record(capture, "test.arc")
    record_id = converted.fields["WARC-Record-ID"]
    assert (
        record_id != convert_arc_record(capture, "other.arc").fields["WARC-Record-ID"]
    )
    header, block = converted.to_bytes().split(b"\r\n\r\n", 1)
    assert block == HTTP_HEADERS + b"\r\n\r\n"
    assert [
        line for line in header.decode().split("\r\n") if "Block-Digest" not in line
    ] == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <urn:uuid:{record_id[10:46]}>",
        "WARC-Date: 1996-11-04T14:21:03Z",
        "WARC-Target-URI: http://example.org/",
        "WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        "WARC-IP-Address: 192.0.2.7",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(HTTP_HEADERS)}",
    ]


def test_deduplicates_payloads_across_files_without_losing_captures(spark, folders):
    arc_dir, warc_dir = folders
    large_payload = bytes(range(256)) * 20_000
    payloads = [
        PAGE,
        PAGE[1:],
        b"",
        large_payload,
        PAGE,
        PAGE[1:],
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        PAGE,
    ]
    captures = [
        (f"http://example.org/{n}", HTTP_HEADERS + payload)
        for n, payload in enumerate(payloads)
    ]
    (arc_dir / "a.arc").write_bytes(
        b"".join(make_arc_archive(1, *captures[:4], captures[0], ("dns:a", PAGE)))
    )
    (arc_dir / "b.arc.gz").write_bytes(
        b"".join(map(gzip.compress, make_arc_archive(2, *captures[4:])))
    )
    (arc_dir / "notes.txt").write_text("not an archive")
    capture_id = substring_index("url", "/", -1).try_cast("int")

    report_df = convert_arc(spark, str(arc_dir), str(warc_dir), precedence=-capture_id)
    assert_same_rows(report_df.drop("source", "path"), [(7, 2, None), (6, 1, None)])
    records_df = read_warc(spark, str(warc_dir))
    expected_revisits = {0: ("revisit", 8), 4: ("revisit", 8)}
    expected = [
        (
            n,
            len(payload),
            sha1(payload).hexdigest(),
            *expected_revisits.get(n, ("response", None)),
        )
        for n, payload in [*enumerate(payloads), (0, PAGE)]
    ]
    assert_same_rows(audit_captures(records_df, capture_id), expected)
    rows = records_df.selectExpr("*", "unix_seconds(date) AS seconds").collect()
    assert len({row.record_id for row in rows}) == 13
    assert {row.seconds for row in rows} == {847117263}
    revisits = {
        (row.payload, row.payload_digest)
        for row in rows
        if row.record_type == "revisit"
    }
    assert revisits == {(b"", sha1(PAGE).hexdigest())}
    assert [row.payload for row in rows if row.record_type == "resource"] == [PAGE]


def test_conversion_is_deterministic_and_keeps_earliest_capture_as_original(
    spark, folders
):
    arc_dir, warc_dir = folders
    captures = [
        (f"http://example.org/{year}", HTTP_HEADERS + PAGE, f"{year}0101")
        for year in (1999, 1997)
    ]
    (arc_dir / "a.arc").write_bytes(b"".join(make_arc_archive(1, *captures)))
    for run in ("first", "second"):
        convert_arc(spark, str(arc_dir), f"{warc_dir}/{run}")
    first, second = (
        (warc_dir / run / "a.arc.warc.gz").read_bytes() for run in ("first", "second")
    )
    assert first == second
    assert zlib.decompressobj(31).decompress(first).count(b"WARC/1.1\r\n") == 1
    responses_df = read_warc(spark, f"{warc_dir}/first").filter(
        "record_type = 'response'"
    )
    assert_same_rows(responses_df.select("url"), [("http://example.org/1997",)])

    # Deliberately corrupted after conversion.
    (warc_dir / "edited.warc").write_bytes(
        gzip.decompress(first).replace(b"<p>", b"<b>")
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_warc(spark, f"{warc_dir}/edited.warc").collect()


def test_truncated_files_are_partially_converted_and_reported(spark, folders):
    arc_dir, warc_dir = folders
    records = make_arc_archive(
        1, *((f"http://example.org/{n}", HTTP_HEADERS + PAGE) for n in (1, 2))
    )
    # Deliberately truncated.
    (arc_dir / "cut.arc").write_bytes(b"".join(records)[:-100])
    (arc_dir / "cut.arc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-20])
    report_rows = convert_arc(spark, str(arc_dir), str(warc_dir)).collect()
    assert [(row.n_records, bool(row.damage)) for row in report_rows] == [(2, True)] * 2


def test_skips_and_reports_only_records_with_invalid_dates(spark, folders):
    arc_dir, warc_dir = folders
    captures = [
        (f"http://example.org/{n}", HTTP_HEADERS, f"1996{n:02}01")
        for n in (1, 13, 2, 14, 3)
    ]
    (arc_dir / "a.arc").write_bytes(b"".join(make_arc_archive(1, *captures)))
    with pytest.raises(
        ArchiveError, match=r"a.arc: 19961301000000 is no date \(fault 1 of 2\)"
    ):
        require_no_lost_records(convert_arc(spark, str(arc_dir), str(warc_dir)))
    responses_df = read_warc(spark, str(warc_dir)).filter("record_type = 'response'")
    assert_same_rows(
        responses_df.select("url"), [capture[:1] for capture in captures[::2]]
    )
    assert not (warc_dir / "_SUCCESS").exists()


def test_round_trips_same_named_files_in_subdirectories_and_long_urls(spark, folders):
    arc_dir, warc_dir = folders
    urls = ["http://example.org/" + "x" * 2**21, "http://example.org/after"]
    for directory in (
        arc_dir,
        arc_dir / "year=1996",
        arc_dir / "year=1997",
        arc_dir / "plain" / "deeper",
    ):
        directory.mkdir(parents=True, exist_ok=True)
        (directory / "crawl.arc").write_bytes(
            b"".join(make_arc_archive(2, *((url, HTTP_HEADERS) for url in urls)))
        )
    require_no_lost_records(convert_arc(spark, str(arc_dir), str(warc_dir)))
    responses = (
        read_warc(spark, str(warc_dir)).filter("record_type = 'response'").collect()
    )
    assert sorted(row.url for row in responses) == sorted(urls * 4)
    assert (
        len({row.record_id for row in responses}) == 8
        and (warc_dir / "_SUCCESS").exists()
    )


def test_empty_input_directory_yields_no_rows(spark, folders):
    arc_dir, warc_dir = map(str, folders)
    assert (
        convert_arc(spark, arc_dir, warc_dir).collect()
        == read_warc(spark, warc_dir).collect()
        == []
    )
