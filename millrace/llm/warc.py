"""Convert legacy ARC archives to WARC, deduplicating payloads.

Payloads are never shuffled. The first pass lists the captures with their digests, Spark selects
the original capture of each payload, and the second pass rewrites each file, merging in the
revisit records. Files are streamed one record at a time.
"""

import gzip
import hashlib
import posixpath
import re
from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.llm.archive_formats import (
    ArcReader,
    digest_as_hex,
    parse_header_fields,
    split_http,
    build_warc_record,
    iter_warc_records,
)
from millrace.llm.files import create_file, get_num_file_partitions
from millrace.operators.skew import lookup
from millrace.storage import Folder, materialize, scratch_folder

_MAX_BATCH_ROWS = 2000
_MAX_BATCH_PAYLOAD_BYTES = 16 << 20
_COMPRESSION_LEVEL = 4
_RECORD_SCHEMA = """path string, record_id string, record_type string, url string, date timestamp,
    http_headers map<string, string>, payload_bytes long, payload_digest string"""
_CONVERSION_SCHEMA = (
    "path string, arc_path string, records long, revisits long, damaged boolean"
)


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of each non-empty file in a folder or glob, without reading the files."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def list_captures(arc_files: DataFrame) -> DataFrame:
    """Return one row per record of the ARC files in the ``path`` column, excluding payloads."""

    def read_captures(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            for capture in ArcReader(file["path"]):
                metadata_fields = (
                    "offset",
                    "truncated",
                    "record_id",
                    "record_type",
                    "url",
                    "date",
                )
                yield file | {
                    **{name: getattr(capture, name) for name in metadata_fields},
                    "http_headers": parse_header_fields(capture.head),
                    "payload_bytes": len(capture.payload),
                    "payload_digest": hashlib.sha1(capture.payload).hexdigest(),
                }

    return _map_rows(
        _repartition_paths(arc_files),
        read_captures,
        f"{_RECORD_SCHEMA}, offset long, truncated boolean",
    )


def convert_to_warc(
    arc_files: DataFrame,
    folder: Folder,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
) -> DataFrame:
    """Write a gzipped WARC file to ``folder`` for each ARC file in the ``path`` column.

    The ARC file header becomes a warcinfo record, HTTP responses become response records, and
    everything else becomes a resource record. Record ids are derived from path and offset, so
    retries produce byte-identical output.

    Non-truncated responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated across all files: the one with the highest ``precedence`` keeps the payload, and
    the others become revisit records that refer to it. ``precedence`` is an expression over the
    columns of :func:`list_captures`; the default prefers the earliest capture. Nulls rank lowest,
    and ties go to the greatest path and offset.

    Returns one row per file: ``path``, ``arc_path``, ``records``, ``revisits`` and ``damaged``,
    which is true if part of the ARC file couldn't be read. Null paths and other columns are
    ignored, paths are deduplicated, and empty input produces empty output.
    """
    folder_uri = folder.uri
    rank = -F.unix_micros("date") if precedence is None else precedence

    def convert_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for path, file_rows in groupby(rows, itemgetter("path")):
            yield _convert_file(
                path, (row for row in file_rows if row["original"]), folder_uri
            )

    with scratch_folder(arc_files.sparkSession) as scratch:
        files = materialize(arc_files.select("path").dropna().distinct(), scratch)
        capture = F.struct(
            rank.alias("rank"), "path", "offset", "record_id", "url", "date"
        )
        dedup_candidates = materialize(
            list_captures(files)
            .where("record_type = 'response' AND NOT truncated")
            .where(F.col("payload_bytes") >= min_revisit_bytes)
            .select("payload_digest", capture.alias("capture")),
            scratch,
        )
        originals = (
            dedup_candidates.groupBy("payload_digest")
            .agg(F.max("capture").alias("original"), F.count("*").alias("captures"))
            .where("captures > 1")
        )
        revisits = (
            lookup(
                dedup_candidates,
                materialize(originals, scratch),
                "payload_digest",
                "inner",
            )
            .where("capture.record_id <> original.record_id")
            .select("capture.path", "capture.offset", "original")
        )
        work_items = files.unionByName(revisits, allowMissingColumns=True)
        sorted_items = work_items.repartition(
            get_num_file_partitions(files), "path"
        ).sortWithinPartitions("path", "offset")
        return materialize(
            _map_rows(sorted_items, convert_partition, _CONVERSION_SCHEMA)
        )


def read_warc(warc_files: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the WARC files in the ``path`` column, one row per record. Corrupt files fail the job.

    ``payload_digest`` is the hex SHA-1 of the full payload. For revisit records, ``refers_to`` is
    the ``record_id`` of the original, and ``payload`` and ``payload_bytes`` are null.
    """

    def read_records(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            for fields, block in iter_warc_records(file["path"]):
                row = file | _record_to_row(fields, block)
                yield row if with_payloads else row | {"payload": None}

    schema = f"{_RECORD_SCHEMA}, refers_to string" + ", payload binary" * with_payloads
    return _map_rows(_repartition_paths(warc_files), read_records, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the row each revisit refers to, or null for other records.

    ``records`` is scanned multiple times, so materialize it first.
    """
    records = records.drop("original")
    originals = records.selectExpr("record_id AS refers_to", "struct(*) AS original")
    revisits = lookup(records.where("refers_to IS NOT NULL"), originals, "refers_to")
    return records.where("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def _convert_file(path: str, revisits: Iterator[dict], folder_uri: str) -> dict:
    """Convert one ARC file to WARC. ``revisits`` must be sorted by offset."""
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", posixpath.basename(path))
    output_path = (
        f"{folder_uri}/{stem}-{hashlib.sha1(path.encode()).hexdigest()[:16]}.warc.gz"
    )
    report = {"path": output_path, "arc_path": path, "records": 0, "revisits": 0}
    reader = ArcReader(path)
    next_revisit = next(revisits, None)
    with create_file(output_path) as stream:
        for capture in reader:
            original = None
            if next_revisit and next_revisit["offset"] == capture.offset:
                original, next_revisit = next_revisit["original"], next(revisits, None)
                report["revisits"] += 1
            stream.write(
                gzip.compress(
                    build_warc_record(capture, original), _COMPRESSION_LEVEL, mtime=0
                )
            )
            report["records"] += 1
    return report | {"damaged": reader.damaged}


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    header_bytes, payload = split_http(block) if is_http else (b"", block)
    row = {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": datetime.fromisoformat(fields["warc-date"]),
        "http_headers": parse_header_fields(header_bytes),
    }
    if row["record_type"] == "revisit":
        return row | {
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest_as_hex(fields.get("warc-payload-digest", "")),
        }
    digest = hashlib.sha1(payload).hexdigest()
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _repartition_paths(files: DataFrame) -> DataFrame:
    paths = files.select("path").dropna()
    return paths.repartition(get_num_file_partitions(paths))


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, emitting batches of bounded size."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffered_bytes += len(row.get("payload") or b"")
            if (
                len(buffer) == _MAX_BATCH_ROWS
                or buffered_bytes >= _MAX_BATCH_PAYLOAD_BYTES
            ):
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)
