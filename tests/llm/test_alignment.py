"""Test token alignment against a byte-by-byte reference on full encodings of synthetic texts."""

from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridcast.llm.alignment import (
    PAIR_TYPE,
    Aligner,
    align_tokens,
    count_links,
    get_linked_token_indices,
    with_link_support,
)
from gridcast.llm.jobs import align_tokenizers
from gridcast.llm.tokenizing import packed, vocabulary_path
from gridcast.llm.vocabularies import load_byte_level, load_sentencepiece
from gridcast.workspace import materialise
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_rows,
    read_stored_rows,
)

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"


@cache
def vocabularies():
    return load_byte_level(vocabulary_path(A_FILE)), load_sentencepiece(
        vocabulary_path(B_FILE)
    )


@cache
def libraries():
    a = Tokenizer.from_file(vocabulary_path(A_FILE))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=vocabulary_path(B_FILE))


@cache
def forgetful_aligner() -> Aligner:
    return Aligner(*vocabularies(), remembered=20)


@cache
def walked(text: str | None) -> dict:
    """Compute reference ids, links and groups by mapping each byte to its token on both sides."""
    a, b = libraries()
    if not text or "▁" in text:
        return {"a": [], "b": [], "links": [], "pairs": [], "groups": []}
    encoded = a.encode(" " + text, add_special_tokens=False)
    ids_b = b.encode(text)
    pieces = [
        "?" if b.is_byte(id_b) else b.id_to_piece(id_b).replace("▁", " ")
        for id_b in ids_b
    ]
    byte_to_a = [i for i, token in enumerate(encoded.tokens) for _ in token]
    byte_to_b = [i for i, piece in enumerate(pieces) for _ in piece.encode()]
    ids_a = encoded.ids
    links = list(dict.fromkeys(zip(byte_to_a, byte_to_b, strict=True)))
    groups = []
    for prev_link, link in zip([(-1, -1), *links], links):
        if prev_link[0] != link[0] and prev_link[1] != link[1]:
            groups.append([])
        groups[-1].append(link)
    serialised_groups = [
        "|".join(
            ",".join(str(ids[i]) for i, _ in groupby(indices))
            for ids, indices in zip((ids_a, ids_b), zip(*group))
        )
        for group in groups
    ]
    pairs = [(ids_a[index_a], ids_b[index_b]) for index_a, index_b in links]
    return {
        "a": ids_a,
        "b": ids_b,
        "links": links,
        "pairs": pairs,
        "groups": serialised_groups,
    }


def assert_aligned(text: str | None, row: dict) -> None:
    expected = walked(text)
    assert (row["ids_a"], row["ids_b"]) == (
        packed(expected["a"]),
        packed(expected["b"]),
    )
    assert (
        list(zip(*get_linked_token_indices(np.frombuffer(row["steps"], np.uint8))))
        == expected["links"]
    )
    assert row["groups"] == ";".join(expected["groups"])
    pairs = np.frombuffer(row["pairs"], PAIR_TYPE).tolist()
    assert {(a, b): count for a, b, count in pairs} == Counter(expected["pairs"])
    assert all(
        row[f"n_{name}"] == len(expected[name])
        for name in ("a", "b", "groups", "links")
    )


def compute_link_support(texts: list[str | None]) -> dict:
    """Map each text to its number of best links and the sum of its links' corpus-wide counts."""
    counts = Counter(pair for text in texts for pair in walked(text)["pairs"])
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return {
        text: (
            sum(counts[pair] == max_counts[pair[1]] for pair in walked(text)["pairs"]),
            sum(counts[pair] for pair in walked(text)["pairs"]),
        )
        for text in texts
    }


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r.,'aet1é漢🏁▁\u00a0", "the", "  ", "<s>", "<0x41>", "'ll"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(EDGE_CASE_FRAGMENTS, max_size=30).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_cached_windows_match_full_text_alignment(texts):
    aligner = forgetful_aligner()
    prefixed_texts = pa.array([text and " " + text for text in texts])
    for text, row in zip(texts, aligner(prefixed_texts).tolist()):
        assert_aligned(text, row)
    assert len(aligner.memo) <= 20


def test_each_window_is_computed_once(monkeypatch):
    aligner = Aligner(*vocabularies())
    window_counts = []
    original_method = aligner._work_out

    def spy(a, b):
        window_counts.append(len(a.bounds) - 1)
        return original_method(a, b)

    monkeypatch.setattr(aligner, "_work_out", spy)
    aligner(pa.array([" wet lap wet lap", " lap"]))
    aligner(pa.array([" dry lap wet"]))
    assert window_counts == [2, 1]


def test_edge_case_rows_with_full_partial_or_no_broadcast(spark):
    extra = [
        {"doc_id": 1, "text": "a ▁ mark"},
        {"doc_id": 2, "text": generate_text(200, 1, "ru")},
    ]
    rows = [*make_edge_case_rows(), *extra]
    docs = make_documents_df(spark, rows).withColumns(
        {"groups": F.lit(1), "n_best": F.lit("mine")}
    )
    aligned = materialise(align_tokens(docs, *vocabularies()))
    counts = count_links(aligned)
    expected = compute_link_support([row["text"] for row in rows])
    for broadcast_limit in (1_000_000, 50, 0):
        result = collect_rows(with_link_support(aligned, counts, broadcast_limit))
        assert len(result) == len(rows)
        assert_conflicting_columns_preserved(result)
        for row in result:
            assert_aligned(row["text"], row)
            assert (row["n_best"], row["count_sum"]) == expected[row["text"]]


def test_tied_links_are_all_marked_best(spark):
    aligned = align_tokens(make_documents_df(spark, [{"text": "что"}]), *vocabularies())
    link_counts = collect_rows(count_links(aligned))
    assert len({row["id_b"] for row in link_counts}) == 1 < len(link_counts)
    assert all(row["is_best"] for row in link_counts)


def test_empty_input_returns_no_rows(spark):
    aligned = align_tokens(make_documents_df(spark, []), *vocabularies())
    assert collect_rows(with_link_support(aligned, count_links(aligned))) == []


def test_align_tokenizers_job_matches_reference(spark, small_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_stored_rows(small_tables, "documents")
    }
    support = compute_link_support(list(texts.values()))
    result = align_tokenizers(spark, small_tables)

    def build_expected_row(doc_id: int, text: str) -> tuple:
        reference = walked(text)
        digest = (
            sha256(";".join(reference["groups"]).encode()).hexdigest()
            if reference["groups"]
            else ""
        )
        sizes = (len(reference[name]) for name in ("a", "b", "groups", "links"))
        return doc_id, *sizes, *support[text], digest

    assert sorted(result.collect()) == [
        build_expected_row(*item) for item in sorted(texts.items())
    ]


@pytest.mark.parametrize("side", [0, 1])
def test_vocabularies_cover_every_byte(side):
    assert {bytes([byte]) for byte in range(256)} <= set(
        vocabularies()[side].tokens.tolist()
    )
