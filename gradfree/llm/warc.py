"""Convert legacy ARC files to WARC 1.1 and read WARC files.

Archives are rows of ``path`` and ``content``, as produced by Spark's ``binaryFile`` source. Each
task holds one archive in memory at a time, typically 100 MB. Payload deduplication shuffles only
the record digests; the task that writes a file looks up that file's revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradfree.functions.batches import Batches, map_batches
from gradfree.llm.arc import DESCRIPTION_SCHEME, ArcFile, ArcRecord, decompress_archive
from gradfree.llm.joins import join_summaries
from gradfree.llm.workspace import open_file_system, materialize, workspace
from gradfree.sources.files import ManagedFolder, qualify_path

# Defined by the WARC standard: the record version line and the duplicate-payload revisit profile.
_VERSION_LINE = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_RECORDS_SCHEMA = (
    "path string, offset bigint, record_id string, record_type string, url string, date string, "
    "http_head string, payload_bytes bigint, payload_digest string, refers_to string"
)
_REPORTS_SCHEMA = (
    "path string, warc_path string, n_records bigint, n_revisits bigint, unreadable_bytes bigint, "
    "unpacked_whole boolean"
)

Headers = dict[str, str]


def convert_arc_files(
    archives: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    compress_level: int = 1,
) -> DataFrame:
    """Convert each ARC file to a ``.warc.gz`` file in a new folder, gzipping each record separately.

    The file description becomes a ``warcinfo`` record, an HTTP or DNS capture a ``response``, and
    anything else a ``resource``. Response payloads of at least ``min_revisit_bytes`` are
    deduplicated: the response with the lowest ``precedence`` keeps the payload, and the others
    become ``revisit`` records that refer to it. ``precedence`` is an expression over the columns of
    :func:`read_warc_records` and defaults to the date.

    File names and record ids are deterministic and writes are atomic, so task retries are
    idempotent. Rows with the same path and content count as one archive, a null path is treated as
    empty, and null content has no records. Corrupt byte ranges are skipped and reported. An empty
    input produces an empty folder and no rows.

    Returns one row per archive with ``path``, ``warc_path``, ``n_records``, ``n_revisits``,
    ``unreadable_bytes`` and ``unpacked_whole`` (whether it was fully decompressed).
    """
    spark = archives.sparkSession
    folder = qualify_path(spark, ManagedFolder(spark, output_dir).path)
    path = coalesce("path", lit(""))
    archives = archives.select(
        path.alias("path"), "content", xxhash64(path, "content").alias("archive")
    )

    def extract_metadata(archive: dict) -> Iterator[dict]:
        for record in ArcFile(archive["content"]):
            headers = _warc_headers(record, archive["archive"])
            yield archive | _record_to_row(record.offset, headers, record.block)

    def write_archive(archive: dict) -> Iterator[dict]:
        archive_revisits = {
            name: value.as_py()
            for name, value in revisits.get(archive["archive"]).items()
        }
        yield _write_warc_file(archive | archive_revisits, folder, compress_level)

    with workspace(spark, "archives") as ws:
        records = ws.store(
            _map_archives(
                archives, extract_metadata, _RECORDS_SCHEMA + ", archive bigint"
            )
        )
        n_archives = records.agg(approx_count_distinct("archive")).first()[0]
        revisits_by_archive = _find_revisits(records, precedence, min_revisit_bytes)
        revisits = ws.lookup(revisits_by_archive, "archive", n_archives)
        return materialize(
            _map_archives(archives, write_archive, _REPORTS_SCHEMA).distinct(),
            "warc-files",
        )


def load_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively load the files in a folder as rows of ``path`` and ``content``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(folder).select("path", "content")


def read_warc_records(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Parse WARC files into one row per record. Fails on a corrupt file or block digest mismatch.

    The columns are ``path``, ``offset``, ``record_id``, ``record_type``, ``url``, ``date``,
    ``http_head``, ``payload_bytes`` (the size stored in the record, so 0 for a revisit),
    ``payload_digest``, ``refers_to`` (a ``record_id``) and, if ``with_payload`` is set, ``payload``.
    """

    def read_archive(archive: dict) -> Iterator[dict]:
        for offset, headers, block in _parse_warc_file(
            archive["path"], archive["content"]
        ):
            yield archive | _record_to_row(offset, headers, block)

    schema = _RECORDS_SCHEMA + ", payload binary" * with_payload
    return _map_archives(archives.select("path", "content"), read_archive, schema)


def http_header(name: str) -> Column:
    """Extract a header value from the ``http_head`` column, or null if it is missing or empty."""
    value = regexp_extract(
        "http_head", rf"(?im)^{re.escape(name)}:[ \t]*(.*?)[ \t]*$", 1
    )
    return nullif(value, lit(""))


def _map_archives(
    archives: DataFrame, map_fn: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_idx in range(len(batch)):
                rows = iter(map_fn(*batch.slice(row_idx, 1).to_pylist()))
                while chunk := list(islice(rows, 1024)):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(archives, process_batches, schema)


def _find_revisits(
    records: DataFrame, precedence: Column | None, min_bytes: int
) -> DataFrame:
    """Return each archive's duplicate-payload records, paired with the originals they refer to."""
    responses = records.where(
        (col("record_type") == "response") & (col("payload_bytes") >= min_bytes)
    )
    rank = (col("date") if precedence is None else precedence).alias("rank")
    originals = responses.groupBy("payload_digest").agg(
        F.min(struct(rank, "record_id", "url", "date")).alias("original"),
        count("*").alias("n"),
    )
    duplicates = join_summaries(
        responses, originals.where(col("n") > 1), "payload_digest"
    )
    return (
        duplicates.where(col("record_id") != col("original.record_id"))
        .groupBy("archive")
        .agg(collect_set(struct("offset", "original")).alias("revisits"))
    )


def _write_warc_file(archive: dict, folder: str, compress_level: int) -> dict:
    originals = {
        revisit["offset"]: revisit["original"]
        for revisit in archive.get("revisits", ())
    }
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", archive["path"].rpartition("/")[2])
    suffix = f"{archive['archive'] % 2**64:016x}.warc.gz"
    file_name = "-".join([*re.findall("[A-Za-z0-9]+", stem[-200:]), suffix])
    arc_file = ArcFile(archive["content"])
    n_records = 0

    file_system, directory = open_file_system(folder)
    temp_path = f"{directory}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for n_records, record in enumerate(arc_file, 1):
            headers, block = _warc_headers(record, archive["archive"]), record.block
            if headers["WARC-Type"] == "warcinfo":
                headers["WARC-Filename"] = file_name
            elif record.offset in originals:
                headers |= _revisit_headers(originals[record.offset])
                block = block[: _payload_start(headers["Content-Type"], block)]
            stream.write(
                gzip.compress(
                    _serialise_record(headers, block), compress_level, mtime=0
                )
            )
    file_system.move(temp_path, f"{directory}/{file_name}")
    return {
        "path": archive["path"],
        "warc_path": f"{folder}/{file_name}",
        "n_records": n_records,
        "n_revisits": len(originals),
        "unreadable_bytes": arc_file.unreadable_bytes,
        "unpacked_whole": arc_file.unpacked_whole,
    }


def _warc_headers(record: ArcRecord, archive_id: int) -> Headers:
    """Build the WARC headers for an ARC record, including its type, id, date and payload digest."""
    if record.url.startswith(DESCRIPTION_SCHEME):
        record_type = "warcinfo"
        media_type = record.media_type
    elif record.block.startswith(b"HTTP/"):
        record_type = "response"
        media_type = _HTTP_RESPONSE
    else:
        record_type = "response" if record.url.startswith("dns:") else "resource"
        media_type = (
            record.media_type
            if "/" in record.media_type
            else "application/octet-stream"
        )
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive_id}#{record.offset}').urn}>",
        "WARC-Date": record.date.isoformat().replace("+00:00", "Z"),
        "Content-Type": media_type,
    }
    if record_type != "warcinfo":
        payload = record.block[_payload_start(media_type, record.block) :]
        headers["WARC-Target-URI"] = record.url.replace(" ", "%20").replace("\r", "%0D")
        headers["WARC-Payload-Digest"] = _sha1_digest(payload)
        if record.ip not in ("-", "0", "0.0.0.0"):
            headers["WARC-IP-Address"] = record.ip
    return headers


def _revisit_headers(original: Mapping[str, str]) -> Headers:
    return {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }


def _serialise_record(headers: Headers, block: bytes) -> bytes:
    fields = headers | {
        "WARC-Block-Digest": _sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [_VERSION_LINE, *(f"{name}: {value}" for name, value in fields.items())]
    return b"\r\n\r\n".join(["\r\n".join(lines).encode(), block, b""])


def _parse_warc_file(
    path: str, content: bytes | None
) -> Iterator[tuple[int, Headers, bytes]]:
    data, is_complete = decompress_archive(content)
    if not is_complete:
        raise ValueError(f"{path} is not a whole gzip file")
    offset = 0
    while offset < len(data):
        separator = _BLANK_LINE.search(data, offset)
        if separator is None or not data.startswith(b"WARC/", offset):
            raise ValueError(f"no WARC record at byte {offset} of {path}")
        header_text = data[offset : separator.start()].decode(errors="replace")
        fields = (line.partition(":") for line in header_text.split("\n")[1:])
        headers = {name.lower(): value.strip() for name, _, value in fields}
        end = separator.end() + int(headers["content-length"])
        block = data[separator.end() : end]
        digest = headers.get("warc-block-digest", "")
        if (
            data[end : end + 4] != b"\r\n\r\n"
            or digest[:5] == "sha1:"
            and digest != _sha1_digest(block)
        ):
            raise ValueError(f"the record at byte {offset} of {path} is damaged")
        yield offset, headers, block
        offset = end + 4


def _record_to_row(offset: int, headers: Headers, block: bytes) -> dict:
    fields = {name.lower(): value for name, value in headers.items()}
    payload_start = _payload_start(fields.get("content-type", ""), block)
    return {
        "offset": offset,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "http_head": block[:payload_start].decode("latin-1"),
        "payload_bytes": len(block) - payload_start,
        "payload_digest": fields.get("warc-payload-digest"),
        "refers_to": fields.get("warc-refers-to"),
        "payload": block[payload_start:],
    }


def _payload_start(media_type: str, block: bytes) -> int:
    """Return the payload offset: after the first blank line for HTTP messages, otherwise 0."""
    if not media_type.startswith("application/http"):
        return 0
    separator = _BLANK_LINE.search(block)
    return separator.end() if separator else len(block)


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
