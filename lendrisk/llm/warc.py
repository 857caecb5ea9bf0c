"""Read and write WARC archives, uncompressed or with one gzip member per record. The reader tolerates corrupt data."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import batched, chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

RECORD_SCHEMA = "replica string, archive string, offset bigint, length bigint, digest binary, intact boolean, uri string"

_RECORD_ARROW_TYPES = (
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.binary(),
    pa.bool_(),
    pa.string(),
)
_RECORDS_PER_BATCH = 10_000
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HEADER_END = re.compile(_BLANK_LINE)
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")
_FIELD = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r\n]*)")
_MAX_HEADER_BYTES = 2**20
_CHUNK_BYTES = 2**13
_BUFFER_BYTES = 2**23
# Leaves and inner nodes of a Merkle tree are hashed with different prefixes, as in RFC 6962.
_LEAF_PREFIX = b"\x00"


class Record(NamedTuple):
    """A byte range of a file: a valid record, or the corrupt bytes between records (``intact`` is false)."""

    offset: int
    length: int
    digest: bytes
    intact: bool
    uri: str | None


def build_resource_record(
    uri: str | None, body: bytes, date: str, *, compressed: bool = True
) -> bytes:
    """Serialize an HTML page as a deterministic WARC record. Concatenate records to form an archive."""
    target_uri = re.sub(r"[\r\n]", "", uri or "about:blank")
    checksum = base64.b32encode(hashlib.sha1(body).digest()).decode()
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {checksum}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target_uri}",
        f"WARC-Block-Digest: sha1:{checksum}",
        "Content-Type: text/html",
        f"Content-Length: {len(body)}",
    )
    record = b"".join(("\r\n".join(header).encode(), _BLANK_LINE, body, _BLANK_LINE))
    return zlib.compress(record, 1, wbits=31) if compressed else record


def read_replicas(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Load each replica's WARC files as ``replica``, ``archive`` (the file name), ``location`` and ``content``.

    Spark opens a file only if ``content`` is selected.
    """

    def read_replica(replica: str) -> DataFrame:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.{warc,warc.gz}")
            .load(paths[replica])
        )
        name = col("_metadata.file_name")
        location = col("_metadata.file_path")
        return files.select(lit(replica), name, location, "content").toDF(
            "replica", "archive", "location", "content"
        )

    return reduce(DataFrame.union, map(read_replica, paths))


def hash_records(archives: DataFrame, *, streamed: bool = False) -> DataFrame:
    """Return one ``RECORD_SCHEMA`` row per record or corrupt range. Tasks hash the files they read, one at a time.

    With ``streamed``, tasks read from ``location`` through a small buffer instead of loading all of ``content``. Files
    can then be of any size, but must be on a filesystem PyArrow supports: a mounted disk, HDFS, S3, GCS or Azure.
    """
    source, open_file = (
        ("location", _open_location) if streamed else ("content", io.BytesIO)
    )

    def iter_records(batch: pa.RecordBatch) -> Iterator[tuple]:
        for replica, archive, value in zip(
            batch["replica"].to_pylist(), batch["archive"].to_pylist(), batch[source]
        ):
            with open_file(value.as_py()) if value.is_valid else io.BytesIO() as file:
                yield from (
                    (replica, archive, *record) for record in split_records(file)
                )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            chain.from_iterable(map(iter_records, batches)), _RECORDS_PER_BATCH
        ):
            columns = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(zip(*rows), _RECORD_ARROW_TYPES)
            ]
            yield pa.record_batch(
                columns, names=["replica", "archive", *Record._fields]
            )

    return archives.select("replica", "archive", source).mapInArrow(
        scan_partition, RECORD_SCHEMA
    )


def split_records(file: BinaryIO) -> Iterator[Record]:
    """Yield contiguous byte ranges covering the file. An empty file yields one empty range marked as not intact."""
    size = file.seek(0, io.SEEK_END)

    def build_record(start: int, end: int, fields: dict[bytes, bytes] | None) -> Record:
        digest = _digest(
            "sha256", chain([_LEAF_PREFIX], _iter_chunks(file, start, end))
        )
        uri = (fields or {}).get(b"warc-target-uri")
        return Record(
            start,
            end - start,
            digest,
            fields is not None,
            uri.decode(errors="replace") if uri else None,
        )

    previous_end = position = 0
    while (start := _find_marker(file, _RECORD_START, position, size)) is not None:
        read_record = (
            _read_plain_record
            if _read_range(file, start, start + 4) == b"WARC"
            else _read_gzip_member
        )
        if (parsed := read_record(file, start, size)) is None:
            position = start + 1
            continue
        if previous_end < start:
            yield build_record(previous_end, start, None)
        yield build_record(start, *parsed)
        previous_end = position = parsed[0]
    if previous_end < size or not size:
        yield build_record(previous_end, size, None)


def _open_location(location: str) -> BinaryIO:
    filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def _read_range(file: BinaryIO, start: int, end: int) -> bytes:
    file.seek(start)
    return file.read(end - start)


def _iter_chunks(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    for position in range(start, end, _CHUNK_BYTES):
        yield _read_range(file, position, min(position + _CHUNK_BYTES, end))


def _find_marker(
    file: BinaryIO, marker: re.Pattern[bytes], start: int, end: int
) -> int | None:
    """Return the offset of the first marker in a byte range. Chunks overlap to catch markers that span a boundary."""
    for position in range(start, end, _CHUNK_BYTES):
        if match := marker.search(
            _read_range(
                file, position, min(position + _CHUNK_BYTES + _MAX_MARKER_BYTES, end)
            )
        ):
            return position + match.start()
    return None


def _digest(algorithm: str, chunks: Iterator[bytes]) -> bytes:
    hasher = hashlib.new(algorithm)
    for chunk in chunks:
        hasher.update(chunk)
    return hasher.digest()


def _fields(header: bytes) -> dict[bytes, bytes] | None:
    """Parse the header fields. Return None unless this is a WARC header with a valid Content-Length."""
    fields = {name.lower(): value.strip() for name, value in _FIELD.findall(header)}
    has_length = re.fullmatch(rb"[0-9]{1,18}", fields.get(b"content-length", b""))
    return fields if has_length and header.startswith(b"WARC/") else None


def _read_plain_record(
    file: BinaryIO, start: int, size: int
) -> tuple[int, dict[bytes, bytes]] | None:
    """Return an uncompressed record's end offset and fields if it is complete and matches its block digest, if any."""
    header_end = _find_marker(
        file, _HEADER_END, start, min(start + _MAX_HEADER_BYTES, size)
    )
    if (
        header_end is None
        or (fields := _fields(_read_range(file, start, header_end))) is None
    ):
        return None
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields[b"content-length"])
    end = block_end + len(_BLANK_LINE)
    if end > size or _read_range(file, block_end, end) != _BLANK_LINE:
        return None
    algorithm, _, expected = (
        fields.get(b"warc-block-digest", b"").lower().rstrip(b"=").partition(b":")
    )
    if algorithm in (b"md5", b"sha1", b"sha256"):
        actual = _digest(algorithm.decode(), _iter_chunks(file, block_start, block_end))
        if expected not in (
            actual.hex().encode(),
            base64.b32encode(actual).lower().rstrip(b"="),
        ):
            return None
    return end, fields


def _read_gzip_member(
    file: BinaryIO, start: int, size: int
) -> tuple[int, dict[bytes, bytes]] | None:
    """Return a gzip member's end offset and fields if its CRC is valid. Only the start of the record is buffered."""
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    position = start
    for chunk in _iter_chunks(file, start, size):
        position += len(chunk)
        try:
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
        if decompressor.eof:
            fields = _fields(prefix[: max(prefix.find(_BLANK_LINE), 0)])
            return fields and (position - len(decompressor.unused_data), fields)
    return None
