"""Test WARC reading, writing and replica audits. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import shutil
from itertools import accumulate

import pytest

from gridcast.llm import fixity
from gridcast.llm.warc import scan_records, write_warc
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_df


def make_record(record_number: int, block: bytes | None = None) -> bytes:
    block = generate_text(200, record_number).encode() if block is None else block
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        f"WARC/1.0\r\nWARC-Record-ID: <urn:test:{record_number}>\r\nWARC-Block-Digest: sha1:{digest}\r\n"
        f"content-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


UNCOMPRESSED_RECORDS = [make_record(record_number) for record_number in range(300)]
GZIPPED_RECORDS = [gzip.compress(record, mtime=0) for record in UNCOMPRESSED_RECORDS]


def offsets(records: list[bytes]) -> list[int]:
    return list(accumulate(map(len, records), initial=0))


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 4]) + data[offset + 1 :]


def scan_spans(data: bytes, split_size: int) -> list:
    ranges = (
        (start, min(start + split_size, len(data)))
        for start in range(0, len(data), split_size)
    )
    return [
        span
        for bounds in ranges
        for span in scan_records(io.BytesIO(data), len(data), *bounds)
    ]


@pytest.mark.parametrize(
    "records",
    [UNCOMPRESSED_RECORDS[:12], GZIPPED_RECORDS[:12]],
    ids=["plain", "gzipped"],
)
def test_spans_of_corrupt_file_do_not_depend_on_split_size(records):
    starts = offsets(records)
    data = (
        b"junk" + flip_bit(flip_bit(b"".join(records), starts[3]), starts[7] - 30)[:-9]
    )
    full_scan = scan_spans(data, len(data))
    assert [span.offset for span in full_scan] == [
        0,
        *(4 + start for start in starts[:-1]),
    ]
    assert sum(span.length for span in full_scan) == len(data)
    assert [i for i, span in enumerate(full_scan) if span.state != "intact"] == [
        0,
        4,
        7,
        12,
    ]
    for split_size in (97, 1000, starts[3] + 4, starts[4] + 4):
        assert scan_spans(data, split_size) == full_scan


@pytest.mark.parametrize("store", [bytes, gzip.compress], ids=["plain", "gzipped"])
def test_long_header_is_read_completely(store):
    long_header_record = UNCOMPRESSED_RECORDS[1].replace(
        b"\r\n", b"\r\nX-Note: " + b"n" * 70_000 + b"\r\n", 1
    )
    data = b"".join(
        map(
            store,
            [UNCOMPRESSED_RECORDS[0], long_header_record, UNCOMPRESSED_RECORDS[2]],
        )
    )
    assert [span.state for span in scan_spans(data, 1000)] == ["intact"] * 3


def test_whole_file_gzip_is_rejected_before_full_decompression():
    file = io.BytesIO(data := gzip.compress(b"".join(UNCOMPRESSED_RECORDS)))
    with pytest.raises(ValueError, match="gzipped as a whole"):
        list(scan_records(file, len(data), 0, len(data)))
    assert file.tell() < len(data) / 5


def test_write_warc_writes_one_intact_record_per_row(spark, tmp_path):
    html = [
        None,
        "",
        "<p>é\r\n\r\nWARC/1.1\r\n</p>",
        "twice",
        "twice",
        generate_text(60_000, 1),
    ]
    urls = [
        None,
        "http://a.example/\r\nContent-Length: 1",
        "",
        "u",
        "u",
        "http://b.example/",
    ]
    pages_df = make_df(
        spark, page_id=[None, 1, 2, 3, 3, 4], url=urls, html=html
    ).repartition(2)
    assert write_warc(with_conflicting_columns(pages_df), str(tmp_path)) == 6
    files = [path.read_bytes() for path in tmp_path.glob("*.warc.gz")]
    spans = [(data, span) for data in files for span in scan_spans(data, len(data))]
    records = [
        gzip.decompress(data[span.offset :][: span.length]) for data, span in spans
    ]
    assert {span.state for _, span in spans} == {"intact"}
    assert len({span.record_id for _, span in spans}) == 5
    blocks = [record.split(b"\r\n\r\n", 1)[1][:-4].decode() for record in records]
    assert sorted(blocks) == sorted(page or "" for page in html)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


@pytest.fixture
def replicas(tmp_path):
    folders = {name: tmp_path / f"replica {name}" for name in "abc"}
    (folders["a"] / "day 1").mkdir(parents=True)
    (folders["a"] / "plain.warc").write_bytes(b"".join(UNCOMPRESSED_RECORDS))
    (folders["a"] / "day 1/packed.warc.gz").write_bytes(b"".join(GZIPPED_RECORDS))
    for i in range(4):
        (folders["a"] / f"small{i}.warc").write_bytes(UNCOMPRESSED_RECORDS[i])
    shutil.copytree(folders["a"], folders["b"])
    shutil.copytree(
        folders["a"], folders["c"], ignore=shutil.ignore_patterns("small0.warc")
    )
    return folders


def select_folder_paths(folders: dict, names: str) -> dict[str, str]:
    return {name: str(folders[name]) for name in names}


def test_identical_replicas_have_equal_merkle_roots_and_no_findings(spark, replicas):
    trees = fixity.build_merkle_trees(spark, select_folder_paths(replicas, "ab"))
    assert trees.roots["a"] == trees.roots["b"] is not None
    assert fixity.locate_corruption(trees).count() == 0


def test_corruption_is_located_via_mismatched_merkle_branches(spark, replicas):
    uncompressed_offsets = offsets(UNCOMPRESSED_RECORDS)
    gzipped_offsets = offsets(GZIPPED_RECORDS)
    tampered_records = [
        *UNCOMPRESSED_RECORDS[:11],
        make_record(11, generate_text(200, 11).upper().encode()),
        *UNCOMPRESSED_RECORDS[12:],
    ]
    (replicas["a"] / "plain.warc").write_bytes(
        flip_bit(b"".join(UNCOMPRESSED_RECORDS), uncompressed_offsets[11] - 20)
    )
    (replicas["b"] / "plain.warc").write_bytes(b"".join(tampered_records))
    (replicas["b"] / "small1.warc").write_bytes(
        UNCOMPRESSED_RECORDS[1] + b"trailing junk"
    )
    (replicas["c"] / "day 1/packed.warc.gz").write_bytes(
        b"".join(GZIPPED_RECORDS)[: gzipped_offsets[299] - 5]
    )
    (replicas["a"] / "small0.warc").write_bytes(make_record(0, b"another page"))

    trees = fixity.build_merkle_trees(
        spark, select_folder_paths(replicas, "abc"), split_bytes=50_000, fan_out_bits=2
    )
    findings = fixity.locate_corruption(trees).collect()
    assert {(*row[:4], row.repair_from) for row in findings} == {
        ("a", "plain.warc", uncompressed_offsets[10], "altered", "b"),
        ("b", "plain.warc", uncompressed_offsets[11], "altered", "a"),
        ("b", "small1.warc", len(UNCOMPRESSED_RECORDS[1]), "unreadable", None),
        ("c", "day 1/packed.warc.gz", gzipped_offsets[298], "unreadable", "a"),
        ("c", "day 1/packed.warc.gz", gzipped_offsets[299], "missing", "a"),
        ("a", "small0.warc", 0, "disputed", None),
        ("b", "small0.warc", 0, "disputed", None),
        ("c", "small0.warc", 0, "missing", None),
    }
    (missing_record,) = (row for row in findings if row.offset == gzipped_offsets[299])
    assert (missing_record.record_id, missing_record.length) == (
        "<urn:test:299>",
        len(GZIPPED_RECORDS[299]),
    )
    assert fixity.find_suspect_spans(trees).count() < trees.levels[0].nodes.count() / 3


def test_shifted_records_are_not_reported_missing_from_intact_replicas(spark, tmp_path):
    first, second, third = UNCOMPRESSED_RECORDS[:3]
    short_record = make_record(1, b"another page")
    junk = b"stray bytes"
    intact_and_corrupt_versions = {
        "lost": ([first, second, third], [first, third]),
        "forged": ([first, second, third], [first, short_record, third]),
        "junk": ([first, second], [first, junk, second]),
        "swapped": ([first, second, third], [second, first, third]),
        "twice": ([first, second, first], [first, second]),
    }
    folders = {name: tmp_path / name for name in "abc"}
    for name, folder in folders.items():
        folder.mkdir()
        for file_stem, versions in intact_and_corrupt_versions.items():
            (folder / f"{file_stem}.warc").write_bytes(b"".join(versions[name == "a"]))

    findings = fixity.audit_replicas(
        spark, select_folder_paths(folders, "abc")
    ).collect()
    assert {row.replica for row in findings} == {"a"}
    assert sorted(
        (row.file, row.offset, row.problem, row.repair_from) for row in findings
    ) == [
        ("forged.warc", len(first), "altered", "b"),
        ("forged.warc", len(first + short_record), "moved", None),
        ("junk.warc", len(first), "unreadable", None),
        ("junk.warc", len(first + junk), "moved", None),
        ("lost.warc", len(first), "missing", "b"),
        ("lost.warc", len(first), "moved", None),
        ("swapped.warc", 0, "moved", None),
        ("swapped.warc", len(second), "moved", None),
        ("twice.warc", len(first + second), "missing", "b"),
    ]


def test_audit_handles_empty_and_missing_replicas(spark, tmp_path):
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    assert write_warc(pages_df, str(tmp_path)) == 0
    folders = {"empty": str(tmp_path), "absent": str(tmp_path / "absent")}
    assert fixity.audit_replicas(spark, folders).count() == 0
    with pytest.raises(ValueError, match="two replicas"):
        fixity.audit_replicas(spark, {"alone": str(tmp_path)})
