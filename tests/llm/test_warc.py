"""Test ARC parsing and WARC conversion. All archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import os

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from gradfree.llm.arc import ArcFile
from gradfree.llm.warc import (
    convert_arc_files,
    http_header,
    load_archives,
    read_warc_records,
)
from gradfree.session import local_table

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old \r\n\r\n"
# Only the enclosing record's declared length distinguishes this payload from a real record.
FAKE_HEADER_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\r\n\nhttp://decoy.test/ 0 19990101000000 text/html 3\nabc\n\xff"
)


def record(version, url, date, block, media_type="text/html"):
    v2_fields = "200 - - 0 old.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {media_type} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version):
    return record(
        version, "filedesc://old.arc", "19960923142103", b"%d 0 test\nURL\n" % version
    )


def archives(spark, rows):
    df = local_table(spark, rows, "path string, content binary")
    return df.withColumns(dict.fromkeys(["archive", "revisits", "offset"], lit("mine")))


def test_headers_are_parsed_using_declared_version():
    v1_content = make_filedesc_record(1) + record(
        1, "http://a.test/with space", "199611041421", FAKE_HEADER_PAYLOAD
    )
    v2_content = make_filedesc_record(2) + record(
        2, "http://b.test/", "20010203040506", b""
    )
    arc_file = ArcFile(
        v1_content
        + v2_content
        + (wrong_version_record := record(1, "http://c.test/", "20010203040506", b""))
    )
    assert [
        (r.url, r.date.isoformat(), r.block)
        for r in arc_file
        if r.url.startswith("http")
    ] == [
        ("http://a.test/with space", "1996-11-04T14:21:00+00:00", FAKE_HEADER_PAYLOAD),
        ("http://b.test/", "2001-02-03T04:05:06+00:00", b""),
    ]
    assert arc_file.unreadable_bytes == len(wrong_version_record) - 1


@pytest.mark.parametrize(
    "damage",
    [
        b"\0junk\n",
        b"http://a.test/ 0 19991301000000 text/html 1\nx\n",
        b"http://a.test/ 0 19990101000000 text/html 2\ntoo long\n",
        b"http://a.test/ 0 19990101000000 text/html 99999\ntoo short\n",
    ],
)
def test_parser_skips_corrupt_records(damage):
    arc_file = ArcFile(
        make_filedesc_record(1)
        + damage
        + record(1, "http://b.test/", "20010203040506", b"fine")
    )
    assert [r.block for r in arc_file][1:] == [b"fine"]
    assert arc_file.unreadable_bytes == len(damage)


def test_arc_to_warc_round_trip(spark, tmp_path):
    large_payload = b"long " * 300_000
    v1_records = [
        make_filedesc_record(1),
        record(
            1,
            "http://a.test/late copy",
            "19990101000000",
            HTTP_HEADER + FAKE_HEADER_PAYLOAD,
        ),
        record(
            1, "ftp://a.test/file", "19990101000000", FAKE_HEADER_PAYLOAD, "no-type"
        ),
        record(1, "http://a.test/long", "19990101000000", HTTP_HEADER + large_payload),
    ]
    v2_records = [
        make_filedesc_record(2),
        record(
            2,
            "http://b.test/first",
            "19980101000000",
            HTTP_HEADER + FAKE_HEADER_PAYLOAD,
        ),
        record(2, "http://b.test/empty", "19980101000000", HTTP_HEADER),
        record(2, "http://b.test/also-empty", "19980101000000", HTTP_HEADER),
    ]
    compressed = b"".join(map(gzip.compress, v2_records))
    rows = [
        ("in/old.arc", b"".join(v1_records)),
        *[("new.arc.gz", compressed)] * 2,
        (None, None),
    ]
    reports = convert_arc_files(
        archives(spark, [*rows, ("cut", compressed[:20])]),
        str(tmp_path / "out"),
        min_revisit_bytes=1,
    )
    assert sorted(reports.drop("warc_path", "unreadable_bytes").collect()) == [
        ("", 0, 0, True),
        ("cut", 0, 0, False),
        ("in/old.arc", 4, 1, True),
        ("new.arc.gz", 4, 0, True),
    ]
    assert [file.name[-8:] for file in (tmp_path / "out").iterdir()] == [".warc.gz"] * 4

    records = read_warc_records(load_archives(spark, str(tmp_path / "out")))
    records = records.withColumn("server", http_header("server")).collect()
    assert len({row.record_id for row in records}) == len(records) == 8
    by_url = {row.url: row for row in records if row.record_type != "warcinfo"}
    assert {
        url: (row.record_type, row.payload, row.server) for url, row in by_url.items()
    } == {
        "http://a.test/late%20copy": ("revisit", b"", "old"),
        "ftp://a.test/file": ("resource", FAKE_HEADER_PAYLOAD, None),
        "http://a.test/long": ("response", large_payload, "old"),
        "http://b.test/first": ("response", FAKE_HEADER_PAYLOAD, "old"),
        "http://b.test/empty": ("response", b"", "old"),
        "http://b.test/also-empty": ("response", b"", "old"),
    }
    revisit = by_url["http://a.test/late%20copy"]
    original = by_url["http://b.test/first"]
    digest = (
        "sha1:" + base64.b32encode(hashlib.sha1(FAKE_HEADER_PAYLOAD).digest()).decode()
    )
    assert revisit.payload_digest == original.payload_digest == digest
    assert (revisit.refers_to, revisit.date) == (
        original.record_id,
        "1999-01-01T00:00:00Z",
    )

    (warc_path,) = (tmp_path / "out").glob("old-*")
    corrupted = gzip.decompress(warc_path.read_bytes()).replace(b"long ", b"lung ", 1)
    with pytest.raises(PythonException, match="is damaged"):
        read_warc_records(archives(spark, [("altered", corrupted)])).collect()


def test_relative_output_dir_follows_spark_path_resolution(spark, tmp_path):
    output_dir = os.path.relpath(tmp_path / "out 100%")
    (report,) = convert_arc_files(
        archives(spark, [("a.arc", make_filedesc_record(1))]), output_dir
    ).collect()
    assert [f"file:{file}" for file in (tmp_path / "out 100%").iterdir()] == [
        report.warc_path
    ]


def test_empty_input_writes_no_files_and_existing_output_dir_is_rejected(
    spark, tmp_path
):
    assert convert_arc_files(archives(spark, []), str(tmp_path / "out")).collect() == []
    assert (
        read_warc_records(load_archives(spark, str(tmp_path / "out"))).collect() == []
    )
    with pytest.raises(FileExistsError):
        convert_arc_files(archives(spark, []), str(tmp_path / "out"))
