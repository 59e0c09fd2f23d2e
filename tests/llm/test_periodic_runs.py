"""Test Lyndon arrays and periodic runs against brute-force references. All text is synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.llm.lyndon import lyndon_array
from gridcast.llm.periodic_runs import collapse_runs, get_most_repeated_run
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_rows,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_runs_brute_force(
    words: list[str], min_words: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Return (start, length, period) for every run by checking each period at each position."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = word_ids[period:] == word_ids[:-period]
        if np.count_nonzero(matches) >= period * (min_repeats - 1):
            starts, ends = np.flatnonzero(np.diff(np.pad(matches, 1))).reshape(-1, 2).T
            is_long_enough = ends + period - starts >= max(
                min_words, min_repeats * period
            )
            for start, end in zip(
                starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
            ):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_collapse_runs(words: list[str], runs: list[tuple]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def assert_matches_reference(spark, rows: list[dict], **limits) -> list[dict]:
    result = collect_rows(collapse_runs(make_documents_df(spark, rows), **limits))
    assert len(result) == len(rows)
    for row in result:
        words = split_words(row["text"])
        expected_runs = find_runs_brute_force(words, **limits)
        assert [tuple(run.values()) for run in row["runs"]] == expected_runs
        assert row["collapsed"] == reference_collapse_runs(words, expected_runs)
    return result


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(1, 3) | st.integers(1, 30), max_size=40), max_size=5)
)
def test_lyndon_array_matches_brute_force(sequences):
    def is_lyndon(word: list[int]) -> bool:
        return all(word < word[i:] for i in range(1, len(word)))

    symbols = np.array(
        [symbol for sequence in sequences for symbol in [0, *sequence]], np.int64
    )
    bounds = np.cumsum([0, *(len(sequence) + 1 for sequence in sequences)])
    expected_lengths = [
        max(
            length
            for length in range(1, len(sequence) - start + 1)
            if is_lyndon(sequence[start : start + length])
        )
        for sequence in sequences
        for start in range(len(sequence))
    ]
    assert lyndon_array(symbols, bounds)[symbols > 0].tolist() == expected_lengths


def generate_repetitive_texts() -> list[str]:
    rng, texts = random.Random(7), []
    for _ in range(200):
        words = []
        for _ in range(rng.randint(1, 5)):
            pattern = words[-rng.randint(1, 30) :] + rng.choices(
                "abc", k=rng.randint(1, 4)
            )
            words += (pattern * rng.randint(1, 7))[: rng.randint(1, 120)]
        texts.append(" ".join(words))
    fibonacci, previous = "ab", "a"
    while len(fibonacci) < 900:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    return texts + [
        " ".join(text)
        for text in (fibonacci, thue_morse, "a" * 500, ("a" * 90 + "b") * 4)
    ]


@pytest.mark.parametrize("limits", [{}, {"min_words": 2, "min_repeats": 2}])
def test_finds_nested_and_overlapping_runs(spark, limits):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(generate_repetitive_texts())
    ]
    assert (
        sum(
            len(row["runs"]) > 1
            for row in assert_matches_reference(spark, rows, **limits)
        )
        > 20
    )


def test_runs_respect_thresholds_and_document_boundaries(spark):
    nine_words = "a b c d e f g h i "
    texts = [
        "x " * 23,
        "x",
        "x\t" * 24,
        (nine_words * 3)[:-2],
        "y " + nine_words * 3 + "\n z",
    ]
    result = assert_matches_reference(
        spark, [{"doc_id": 1, "text": text} for text in texts]
    )
    assert sorted(row["collapsed"] for row in result if row["runs"]) == [
        "x",
        f"y {nine_words}z",
    ]


def test_handles_edge_case_rows(spark):
    repetitive_row = {
        "doc_id": 1,
        "text": generate_text(300, 1) + generate_text(700, 2) * 5,
    }
    assert_conflicting_columns_preserved(
        assert_matches_reference(
            spark, [*make_edge_case_rows(), repetitive_row, repetitive_row]
        )
    )
    assert_matches_reference(spark, [{"doc_id": 1, "text": None}])
    assert assert_matches_reference(spark, []) == []


def test_overwrites_existing_output_columns(spark):
    docs_df = make_documents_df(spark, [{"text": "a  b"}])
    docs_df = docs_df.withColumns({"runs": F.lit(1), "collapsed": F.lit(2)})
    (row,) = collect_rows(collapse_runs(docs_df))
    assert (list(row), row["runs"], row["collapsed"]) == (docs_df.columns, [], "a b")


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    texts = ["a b " * 12 + "c d e " * 13 + "f g " * 13, "nothing"]
    docs_df = make_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    )
    top_runs_df = (
        collapse_runs(docs_df)
        .orderBy("doc_id")
        .select(get_most_repeated_run(F.col("runs")))
    )
    assert [top_run for (top_run,) in top_runs_df.collect()] == [(24, 39, 3), None]
