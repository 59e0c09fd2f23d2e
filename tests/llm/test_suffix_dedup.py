"""Test external suffix sorting and substring deduplication against brute force on synthetic text."""

import os
import random
import tracemalloc
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.llm.induced_sort import iter_sorted_suffixes
from gridcast.llm.jobs import cut_repeated_passages
from gridcast.llm.spill import Spill, SpillQueue
from gridcast.llm.suffix_dedup import PartitionSettings, remove_repeats
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_rows,
    read_stored_rows,
)

BYTE_RUNS = st.tuples(
    st.sampled_from([b"\x00", b"a", b"ab", b"ba", b"\xff"]), st.integers(1, 8)
)
REPETITIVE_BYTES = st.lists(BYTE_RUNS, max_size=12).map(
    lambda runs: b"".join(pattern * n for pattern, n in runs) * 2
)


@settings(deadline=None, max_examples=150)
@given(
    st.binary() | REPETITIVE_BYTES,
    st.sampled_from([3, 16, 1000]),
    st.sampled_from([1, 5, 300]),
)
def test_suffix_order_and_lcp_match_naive_sort(
    tmp_path_factory, data, batch_size, max_lcp
):
    with Spill(f"file:{tmp_path_factory.getbasetemp()}", batch_size) as spill:
        batches = list(
            iter_sorted_suffixes(np.frombuffer(data, np.uint8), spill, max_lcp)
        )
    suffixes = sorted((data[start:] for start in range(len(data))), reverse=True)
    expected = [
        (
            len(data) - len(suffix),
            min(max_lcp, len(os.path.commonprefix([previous, suffix]))),
        )
        for previous, suffix in zip([b"", *suffixes], suffixes)
    ]
    assert [
        pair for batch in batches for pair in zip(batch.position, batch.common)
    ] == expected


def test_queue_spills_to_disk_and_preserves_insertion_order(tmp_path):
    numbers = np.arange(1000)
    with Spill(f"file:{tmp_path}", batch_tuples=4) as spill:
        queue = SpillQueue(spill)
        for chunk in np.split(numbers, 100):
            queue.push_each(chunk % 2, (chunk,))
        assert len(list(tmp_path.glob("*/*"))) > 10
        assert [n for (batch,) in queue.pop(0) for n in batch] == list(numbers[::2])
        assert [n for (batch,) in queue.pop(1, backwards=True) for n in batch] == list(
            numbers[::-2]
        )
        assert not list(tmp_path.glob("*/*"))
    assert not list(tmp_path.iterdir())


def test_sort_peak_memory_is_below_suffix_array_size(tmp_path):
    data = np.frombuffer((generate_text(60_000, 1) * 2).encode(), np.uint8)
    with Spill(f"file:{tmp_path}", batch_tuples=4096) as spill:
        tracemalloc.start()
        suffix_count = sum(
            len(batch.position) for batch in iter_sorted_suffixes(data, spill, 50)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert suffix_count == len(data)
    assert peak_bytes < 5 * len(data)


def make_reference_deduplicator(rows: list[dict], length: int = 50):
    """Return a function that computes a row's removed spans and remaining bytes.

    The function looks up each `length`-byte window in an index of the lowest doc_id containing it.
    """

    def get_windows(row: dict) -> list[bytes]:
        data = (
            (row.get("text") or "").encode() if row.get("doc_id") is not None else b""
        )
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    min_doc_id_by_window = {}
    for row in rows:
        for window in get_windows(row):
            min_doc_id_by_window[window] = min(
                row["doc_id"], min_doc_id_by_window.get(window, row["doc_id"])
            )

    def deduplicate(row: dict) -> tuple[list, bytes]:
        data = np.frombuffer((row["text"] or "").encode(), np.uint8)
        is_removed = np.zeros(len(data), bool)
        for start, window in enumerate(get_windows(row)):
            if min_doc_id_by_window[window] < row["doc_id"]:
                is_removed[start : start + length] = True
        return np.flatnonzero(np.diff(np.pad(is_removed, 1))).reshape(
            -1, 2
        ).tolist(), bytes(data[~is_removed])

    return deduplicate


def assert_matches_reference(
    spark,
    rows: list[dict],
    length: int = 50,
    partition_settings: PartitionSettings = PartitionSettings(),
) -> list:
    result = collect_rows(
        remove_repeats(make_documents_df(spark, rows), length, partition_settings)
    )
    deduplicate = make_reference_deduplicator(rows, length)
    assert len(result) == len(rows)
    for row in result:
        assert (
            [list(span.values()) for span in row["removed"]],
            row["kept"],
        ) == deduplicate(row)
    return result


def make_overlapping_rows() -> list[dict]:
    """Build rows with exact duplicates, near duplicates and excerpts near the minimum match length.

    Every third derived document also ends with a shared boilerplate passage.
    """
    rng = random.Random(3)
    boilerplate = generate_text(30, 0)
    texts = [
        generate_text(80, seed, lang) for seed in range(1, 9) for lang in ("en", "ru")
    ]
    for seed in range(100, 190):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.choice([24, 25, 26, 49, 50, 51, 400])]
        near_duplicate = source[:start] + "#" + source[start + 1 :]
        text = rng.choice(
            [
                source,
                near_duplicate,
                generate_text(9, seed) + excerpt + generate_text(9, -seed),
            ]
        )
        texts.append(text + boilerplate * (seed % 3 == 0))
    texts += ["=" * 1500, "-" + "=" * 60, "ab" * 40, "ba" * 900]
    doc_ids = rng.sample(range(-50, 500), len(texts))
    return [{"doc_id": doc_id, "text": text} for doc_id, text in zip(doc_ids, texts)]


@pytest.mark.parametrize(
    "length, layout",
    [
        (50, PartitionSettings()),
        (50, PartitionSettings(block_bytes=4000, shard_bytes=4000, batch_tuples=200)),
        (50, PartitionSettings(hot_bytes=2000, batch_tuples=5000)),
        (7, PartitionSettings()),
    ],
)
def test_matches_brute_force_regardless_of_partitioning(spark, length, layout):
    result = assert_matches_reference(spark, make_overlapping_rows(), length, layout)
    assert sum(bool(row["removed"] and row["kept"]) for row in result) > 20


def test_removes_only_full_length_matches_with_earlier_documents(spark):
    text = "".join(map(chr, range(33, 127)))
    texts = [
        text[:49],
        text[49:],
        text * 2,
        "(" + text[20:69] + ")",
        "<" + text[20:70] + ">",
    ]
    result = assert_matches_reference(
        spark,
        [{"doc_id": doc_id, "text": doc_text} for doc_id, doc_text in enumerate(texts)],
    )
    assert [(row["doc_id"], row["kept"]) for row in result if row["removed"]] == [
        (4, b"<>")
    ]


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    max_id_duplicates = [
        row | {"doc_id": 2**63 - 1} for row in rows if len(row["text"] or "") < 5000
    ]
    longest_text = max((row["text"] or "" for row in rows), key=len)
    result = assert_matches_reference(
        spark, [*rows, *max_id_duplicates, {"doc_id": -1, "text": longest_text[-9000:]}]
    )
    assert_conflicting_columns_preserved(result)
    assert assert_matches_reference(spark, []) == []


def test_handles_long_texts_with_short_period(spark):
    texts = ["x" * 1_000_000, "ab" * 500_000, "<" + "x" * 999_999, "ba" * 400_000 + ">"]
    docs_df = make_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    )
    sizes_df = remove_repeats(docs_df).select(
        "doc_id", F.size("removed"), F.length("kept")
    )
    assert sorted(sizes_df.collect()) == [
        (0, 0, 1_000_000),
        (1, 0, 1_000_000),
        (2, 1, 1),
        (3, 1, 1),
    ]


def test_overwrites_existing_output_columns(spark):
    docs_df = make_documents_df(spark, [{"doc_id": 1, "text": generate_text(20, 1)}])
    docs_df = docs_df.withColumns({"removed": F.lit(1), "kept": F.lit(2)})
    (row,) = collect_rows(remove_repeats(docs_df))
    assert (list(row), row["removed"], row["kept"]) == (
        docs_df.columns,
        [],
        generate_text(20, 1).encode(),
    )


def test_dedup_job_matches_reference(spark, small_tables):
    rows = read_stored_rows(small_tables, "documents")
    deduplicate = make_reference_deduplicator(rows)

    def build_expected_row(row: dict) -> tuple:
        spans, kept_bytes = deduplicate(row)
        num_bytes = len((row["text"] or "").encode())
        return (
            row["doc_id"],
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )

    result = cut_repeated_passages(spark, small_tables).collect()
    assert sorted(map(tuple, result)) == sorted(map(build_expected_row, rows))
    assert any(row.n_removed for row in result)
