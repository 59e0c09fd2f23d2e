"""Write web pages as WARC files (ISO 28500) and scan possibly corrupt archives for records."""

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from hashlib import algorithms_guaranteed, new, sha256
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.files import resolve_filesystem, resolve_empty_folder

_VERSION_START = b"WARC/1."
_GZIP_START = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Read sizes in bytes, for reading a record and for searching for the next one, respectively.
_RECORD_STEP, _SEARCH_STEP = 1 << 13, 1 << 16

_HEADER_FIELD_PATTERN = re.compile(
    rb"\r\n(content-length|warc-record-id|warc-target-uri|warc-block-digest):[ \t]*([^\r]*)",
    re.I,
)


def _record(url: Column, html: Column, page_id: Column, date: datetime) -> Column:
    block = F.coalesce(html.cast("binary"), F.lit(b""))
    record_hash = F.md5(
        F.concat(F.concat_ws("\n", page_id, url, F.lit("")).cast("binary"), block)
    )
    urn = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": urn,
        "WARC-Date": F.lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.nvl(
            F.regexp_replace(url, r"\p{Cntrl}", ""), F.lit("about:blank")
        ),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = (F.concat(F.lit(f"{field}: "), value) for field, value in fields.items())
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE))


def _write_file(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    # Readers skip underscore-prefixed files, so a failed task attempt exposes no partial archive.
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    num_records = 0
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for batch in chain([first_batch], batches):
            num_records += batch.num_rows
            for record in batch.column(0):
                file.write(
                    zlib.compress(record.as_buffer(), zlib.Z_BEST_SPEED, _GZIP_WBITS)
                )
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [num_records]})


def write_warc(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> int:
    """Write each row to an empty folder as a gzipped resource record and return the record count.

    Writes one file per non-empty partition, without a shuffle. Null HTML is treated as empty, a
    null URL becomes `about:blank`, and control characters are stripped from URLs. Record ids are
    derived from the page id, URL and content, so duplicate rows produce identical records. `date`
    defaults to the current time.
    """
    folder = resolve_empty_folder(pages.sparkSession, folder)
    page_id_str = F.col(page_id).cast("string")
    record = _record(F.col(url), F.col(html), page_id_str, date or datetime.now(UTC))
    records_df = pages.select(record.alias("record"))
    counts_df = records_df.mapInArrow(
        lambda batches: _write_file(folder, batches), "records long"
    )
    return counts_df.agg(F.sum("records")).first()[0] or 0


class WarcSpan(NamedTuple):
    """A byte range holding one record or unreadable data. `digest` hashes the bytes as stored.

    `state` is `intact`, `altered` (the record does not match its block digest) or `unreadable`.
    """

    offset: int
    length: int
    digest: bytes
    state: str
    record_id: str | None = None
    uri: str | None = None


def _fields(header: bytes) -> dict[bytes, bytes]:
    return {
        name.lower(): value.strip()
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }


def _parse_record_length(prefix: bytes) -> int | None:
    """Return the uncompressed record length, or None without a full header and Content-Length."""
    header, separator, _ = prefix.partition(_BLANK_LINE)
    content_length = _fields(header).get(b"content-length", b"")
    if not (separator and content_length.isdigit()):
        return None
    return len(header) + int(content_length[:20]) + 2 * len(_BLANK_LINE)


def _read_gzip_record(
    file: BinaryIO, prefix: bytes, opens_file: bool
) -> tuple[bytes, bytes] | None:
    """Return the raw and decompressed bytes of the gzip member at `prefix`, if it is one record."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = [prefix]
    decompressed = bytearray()
    length = None
    with suppress(zlib.error):
        while chunks[-1]:
            decompressed += decompressor.decompress(chunks[-1])
            length = length or _parse_record_length(bytes(decompressed))
            if length and decompressed.startswith(_VERSION_START, length):
                if opens_file:
                    raise ValueError(
                        "An archive is gzipped as a whole; gzip it record by record"
                    )
                break
            if decompressor.eof:
                return b"".join(chunks)[
                    : -len(decompressor.unused_data) or None
                ], bytes(decompressed)
            if not _VERSION_START.startswith(decompressed[: len(_VERSION_START)]):
                break
            chunks.append(file.read(_RECORD_STEP))
    return None


def _read_plain_record(
    file: BinaryIO, offset: int, file_size: int
) -> tuple[bytes, bytes] | None:
    file.seek(offset)
    prefix = file.read(_RECORD_STEP)
    # A header can be arbitrarily long, but never contains a null byte.
    while (
        _BLANK_LINE not in prefix
        and b"\0" not in prefix
        and (chunk := file.read(len(prefix)))
    ):
        prefix += chunk
    if not (length := _parse_record_length(prefix)):
        return None
    end = offset + length
    file.seek(min(end, file_size) - len(_BLANK_LINE))
    if end > file_size or file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    file.seek(offset)
    return (file.read(end - offset),) * 2


def _digest_matches(block: bytes, labelled_digest: bytes) -> bool:
    """Verify a block against a hex or base32 digest. Unsupported algorithms always pass."""
    algorithm, _, expected = (
        labelled_digest.decode(errors="replace").lower().partition(":")
    )
    if algorithm not in algorithms_guaranteed or algorithm.startswith("shake"):
        return True
    digest = new(algorithm, block).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        b32encode(digest).decode().lower().rstrip("="),
    )


def _read_record_at(file: BinaryIO, offset: int, file_size: int) -> WarcSpan | None:
    file.seek(offset)
    prefix, record = file.read(_RECORD_STEP), None
    if prefix.startswith(_GZIP_START):
        record = _read_gzip_record(file, prefix, opens_file=offset == 0)
    elif prefix.startswith(_VERSION_START):
        record = _read_plain_record(file, offset, file_size)
    if record is None or not record[1].startswith(_VERSION_START):
        return None
    raw, decompressed = record
    header, _, body = decompressed.partition(_BLANK_LINE)
    fields = _fields(header)
    is_intact = _digest_matches(
        body.removesuffix(_BLANK_LINE), fields.get(b"warc-block-digest", b"")
    )
    identifiers = (fields.get(name) for name in (b"warc-record-id", b"warc-target-uri"))
    return WarcSpan(
        offset,
        len(raw),
        sha256(raw).digest(),
        "intact" if is_intact else "altered",
        *(value.decode(errors="replace") if value else None for value in identifiers),
    )


def _find_next_record(file: BinaryIO, start: int, stop: int, file_size: int) -> int:
    """Return the offset of the first record starting in `[start, stop)`, or `stop` if none does."""
    magic_pattern = re.compile(
        re.escape(_GZIP_START) + b"|" + re.escape(_VERSION_START)
    )
    for position in range(start, stop, _SEARCH_STEP):
        file.seek(position)
        for match in magic_pattern.finditer(
            file.read(_SEARCH_STEP + len(_VERSION_START) - 1)
        ):
            offset = position + match.start()
            if offset < stop and _read_record_at(file, offset, file_size):
                return offset
    return stop


def _read_unreadable_span(file: BinaryIO, offset: int, file_size: int) -> WarcSpan:
    end = _find_next_record(file, offset + 1, file_size, file_size)
    hasher = sha256()
    file.seek(offset)
    for position in range(offset, end, _SEARCH_STEP):
        hasher.update(file.read(min(_SEARCH_STEP, end - position)))
    return WarcSpan(offset, end - offset, hasher.digest(), "unreadable")


def scan_records(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> Iterator[WarcSpan]:
    """Yield each record starting in `[start, stop)` and any unreadable span that follows it.

    Records may be uncompressed or individually gzipped. However a file is split into ranges, the
    resulting spans cover every byte. A file gzipped as a single stream has no record offsets to
    locate corruption with, so it raises `ValueError` at its second record.
    """
    offset = start and _find_next_record(file, start, stop, file_size)
    if offset >= stop:
        return
    while offset < file_size:
        record = _read_record_at(file, offset, file_size)
        if record and offset >= stop:
            return
        span = record or _read_unreadable_span(file, offset, file_size)
        yield span
        offset += span.length
