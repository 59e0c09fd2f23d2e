"""Test per-document text signals and per-host removal of frequent lines."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridcast.llm import jobs
from gridcast.llm.line_frequency import LineFrequencyLimits, remove_frequent_lines
from gridcast.llm.text_signals import compute_text_signals
from gridcast.workspace import materialise
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_rows,
)
from tests.support import assert_same_rows, run_reference_sql


def reference_signals(text: str) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeated_starts for offset in range(8)}
        ),
    }


def test_text_signals_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b# ", "a\n", "\n"]
    texts = [
        "".join(rng.choices(fragments, [9, 3, 1, 1], k=count)) for count in range(90)
    ]
    texts += ["w " * 8, "w " * 9, "w " * 50_000, "ab c 3 4 5 6 7 8 a bc 3 4 5 6 7 8"]
    docs = make_documents_df(
        spark,
        [*({"doc_id": 1, "text": text} for text in texts), *make_edge_case_rows()],
    )
    for row in collect_rows(
        docs.select("text", compute_text_signals(F.col("text")).alias("signals"))
    ):
        assert row["signals"] == reference_signals(row["text"] or "")


def test_removes_frequent_lines_and_flags_depleted_documents(spark, stored_plans):
    def make_body(seed: int) -> str:
        return generate_text(30, seed).replace("\n", " ")

    footers = ["Page 1 of 9", "  PAGE 22  of\t9\r", "page 3 of 10"]
    large_host_texts = [
        make_body(doc_id) + "\nMenu" * (doc_id < 13) for doc_id in range(10, 40)
    ]
    cases = [
        *(
            (
                doc_id,
                "a",
                f"{make_body(doc_id)}\n\n{footers[doc_id]}",
                f"{make_body(doc_id)}\n",
                False,
            )
            for doc_id in range(3)
        ),
        (3, "a", "Page 4 of 9\nshort\nPage 5 of 9", "short", True),
        (3, "a", "Page 4 of 9\nshort\nPage 5 of 9", "short", True),
        (None, "a", "Page 6 of 9", "", True),
        # Repeats within a document and duplicate rows count once, so this host's document frequency is only two.
        *[(4, "b", "Page 1 of 9\nPage 2 of 9", "Page 1 of 9\nPage 2 of 9", False)] * 2,
        (5, "b", "Page 1 of 9", "Page 1 of 9", False),
        *(
            (doc_id, None, f"Menu\n{make_body(doc_id)}", make_body(doc_id), False)
            for doc_id in range(6, 10)
        ),
        # Three documents are below the max_share threshold for this host.
        *(
            (doc_id, "big", text, text, False)
            for doc_id, text in enumerate(large_host_texts, 10)
        ),
        *(
            (row["doc_id"], row["source"], row["text"], row["text"], False)
            for row in make_edge_case_rows()
        ),
    ]
    docs = make_documents_df(
        spark, [dict(zip(("doc_id", "source", "text"), case)) for case in cases]
    )
    limits = LineFrequencyLimits(max_documents=2, max_share=0.2)
    rows = collect_rows(materialise(remove_frequent_lines(docs, limits)))
    assert_conflicting_columns_preserved(rows)
    compared_columns = ("doc_id", "source", "text", "clean_text", "depleted")
    assert Counter(tuple(map(row.get, compared_columns)) for row in rows) == Counter(
        cases
    )
    assert {row["n_removed_lines"] for row in rows if row["doc_id"] == 3} == {2}
    assert not any(re.search("Python|Pandas|InArrow", plan) for plan in stored_plans)


def test_frequency_threshold_is_not_relaxed_for_skewed_host(spark, tmp_path):
    def make_line(seed: int) -> str:
        return generate_text(25, seed).replace("\n", " ")

    texts = (
        [make_line(0)] * 6
        + [make_line(1)] * 5
        + [make_line(seed) for seed in range(11, 3000)]
    )
    hosts = ["big"] * 1000 + [f"small {i % 20}" for i in range(2000)]
    docs = pa.table({"doc_id": range(3000), "text": texts, "source": hosts})
    pq.write_table(docs, tmp_path / "documents.parquet")
    screened = jobs.screen_documents(spark, str(tmp_path)).toArrow()
    kept_by_modified_doc = {
        row["doc_id"]: row["kept"]
        for row in screened.to_pylist()
        if row["n_removed_lines"]
    }
    assert kept_by_modified_doc == dict.fromkeys(range(6), False)
    assert_same_rows(screened, run_reference_sql(str(tmp_path), "screen_documents"))


def test_remove_frequent_lines_matches_brute_force(spark):
    def normalise_line(line: str) -> str:
        return " ".join(re.sub("[0-9]+", "0", line.lower()).split())

    rng = random.Random(2)
    line_pool = [
        "",
        *(
            generate_text(rng.choice([1, 3, 9]), seed).replace("\n", " ")
            for seed in range(90)
        ),
    ]

    def sample_line() -> str:
        base_line = rng.choice(line_pool)
        return rng.choice(
            [
                base_line,
                base_line.upper(),
                f" {base_line}\t",
                f"{base_line}{rng.randrange(99)}",
            ]
        )

    texts = [
        "\n".join(sample_line() for _ in range(rng.randint(1, 6))) for _ in range(200)
    ]
    rows = [
        {"doc_id": doc_id, "source": rng.choice("aab"), "text": text}
        for doc_id, text in enumerate(texts)
    ]
    doc_frequency = Counter(
        (row["source"], line)
        for row in rows
        for line in set(map(normalise_line, row["text"].split("\n")))
    )
    actual = collect_rows(remove_frequent_lines(make_documents_df(spark, rows)))
    for row in actual:
        lines = row["text"].split("\n")
        kept_lines = [
            line
            for line in lines
            if not normalise_line(line)
            or doc_frequency[row["source"], normalise_line(line)] <= 3
        ]
        chars_before, chars_after = (
            len("".join(map(normalise_line, doc_lines)))
            for doc_lines in (lines, kept_lines)
        )
        assert row["clean_text"] == "\n".join(kept_lines)
        assert row["depleted"] == (
            kept_lines != lines and chars_after < max(40, 0.3 * chars_before)
        )
    assert {row["depleted"] for row in actual if row["n_removed_lines"]} == {
        True,
        False,
    }


def test_remove_frequent_lines_handles_empty_input(spark):
    assert remove_frequent_lines(make_documents_df(spark, [])).count() == 0


def test_screening_job_matches_reference_sql(spark, small_tables):
    screened = jobs.screen_documents(spark, small_tables).toArrow()
    assert_same_rows(screened, run_reference_sql(small_tables, "screen_documents"))
