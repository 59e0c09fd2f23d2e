"""Test byte-pair encoding, token files and sequence packing against tiktoken and tokenizers."""

import hashlib
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from gridcast.llm import batches, bpe, jobs, tokenizing
from gridcast.llm.packing import assemble_sequences, pack
from gridcast.llm.perfect_hash import PerfectHashMap
from gridcast.llm.token_files import read_token_files, write_token_files
from gridcast.llm.tokenizing import ID_TYPE, load_encoder, packed, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_rows,
    read_stored_rows,
)
from tests.support import configured

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

EDGE_CASE_TEXT_LISTS = st.lists(
    st.text(" \n\t\r\x0b\x1c\x85\xa0 \u3000\u0301.,'!aaestlZé漢Σ1٣🏁", max_size=25),
    max_size=6,
)

get_encoder = cache(
    lambda name, end_id=None: load_encoder(vocabulary_path(name), end_id)
)
ranks = cache(lambda: bpe.load_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken")))
get_project_encoder = cache(lambda: bpe.build_text_encoder(ranks()))


@cache
def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def rank_library(pattern: str = bpe.SPLIT_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks(), special_tokens={}
    )


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpacked(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, ID_TYPE).tolist()


def encode_texts(encoder, texts: list) -> list[list[int]]:
    return [
        unpacked(packed_ids)
        for packed_ids in encoder(pa.array(texts, pa.string())).to_pylist()
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode_texts(get_encoder(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_small_batches_and_full_cache_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(batches, "RUN_BYTES", 100)
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 10)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(50, seed) for seed in range(20)),
        "",
        None,
    ]
    expected = [[*reference_token_ids(BYTE_LEVEL, text), 1] for text in texts]
    assert encode_texts(get_encoder(BYTE_LEVEL, 1), texts) == expected


def test_falls_back_to_full_text_encoding_when_tokens_span_words(tmp_path):
    vocabulary = {
        token: token_id for token_id, token in enumerate(["e", " ", "o", "e ", "e o"])
    }
    Tokenizer(models.BPE(vocabulary, [("e", " "), ("e ", "o")])).save(
        str(tmp_path / "t.json")
    )
    assert encode_texts(load_encoder(str(tmp_path / "t.json")), ["e o o"]) == [
        [4, 1, 2]
    ]


def test_perfect_hash_is_minimal_and_returns_none_for_unknown_keys():
    hash_map = PerfectHashMap(ranks())
    assert sorted(hash_map.keys) == sorted(ranks())
    assert all(hash_map.get(token) == rank for token, rank in ranks().items())
    assert all(hash_map.get(b"\xff\xfe%d" % i) is None for i in range(2000))
    assert PerfectHashMap({}).get(b"") is None


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_bpe_matches_tiktoken(texts):
    assert encode_texts(get_project_encoder(), texts) == list(
        map(rank_library().encode_ordinary, texts)
    )


def test_equal_rank_pairs_merge_left_to_right():
    assert bpe.merge_bytes(b"aaaaa", {b"a": 0, b"aa": 1}.get) == [1, 1, 0]


def test_custom_split_pattern_is_applied_to_full_text():
    pattern = r"[^\n]+|\n"
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = list(map(rank_library(pattern).encode_ordinary, texts))
    assert encode_texts(bpe.build_text_encoder(ranks(), pattern), texts) == expected


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.build_text_encoder({b"a": 0})


def test_encode_decode_round_trips_edge_case_rows(spark):
    rows = collect_rows(
        bpe.decode(
            bpe.encode(make_documents_df(spark, make_edge_case_rows()), ranks()),
            ranks(),
        )
    )
    assert len(rows) == len(make_edge_case_rows())
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert unpacked(row["ids"]) == rank_library().encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert (
        collect_rows(
            bpe.decode(bpe.encode(make_documents_df(spark, []), ranks()), ranks())
        )
        == []
    )


def test_decode_rejects_unknown_token_id(spark):
    ids_df = spark.range(1).select(F.lit(packed([1])).alias("ids"))
    with pytest.raises(Exception, match="not in the vocabulary"):
        bpe.decode(ids_df, {b"a": 0, b"c": 2}).collect()


def test_round_trip_job(spark, small_tables):
    digests_by_doc_id = {
        row["doc_id"]: row
        for row in collect_rows(jobs.round_trip_tokens(spark, small_tables))
    }
    for doc in read_stored_rows(small_tables, "documents"):
        token_ids, row = (
            rank_library().encode_ordinary(doc["text"]),
            digests_by_doc_id[doc["doc_id"]],
        )
        assert row["n_tokens"] == len(token_ids)
        assert row["ids_sha256"] == hashlib.sha256(packed(token_ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()


def test_token_files_contain_all_rows_in_doc_id_order(spark, tmp_path):
    rows = [
        *({"doc_id": 40 - i, "text": generate_text(i, i)} for i in range(60)),
        *make_edge_case_rows(),
    ]
    output_dir = tmp_path / "odd name %20"
    manifest = write_token_files(
        make_documents_df(spark, rows), str(output_dir), get_encoder(WORD_LEVEL, 2)
    )
    (output_dir / "shard-000000-lost.tokens").write_bytes(
        b"left by an attempt that died"
    )
    stored_rows = collect_rows(
        read_token_files(spark, str(output_dir)).orderBy("start")
    )

    expected = [
        (row["doc_id"], packed([*reference_token_ids(WORD_LEVEL, row["text"]), 2]))
        for row in rows
    ]
    assert Counter((row["doc_id"], row["ids"]) for row in stored_rows) == Counter(
        expected
    )
    doc_ids = [row["doc_id"] for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    starts = list(accumulate((row["n_tokens"] for row in stored_rows), initial=0))
    assert [*(row["start"] for row in stored_rows), manifest["tokens"]] == starts

    all_token_ids = unpacked(b"".join(row["ids"] for row in stored_rows))
    assert len(manifest["shards"]) > 1
    for shard in manifest["shards"]:
        tokens = np.memmap(output_dir / f"{shard['name']}.tokens", "<u2", "r")
        offsets = np.memmap(output_dir / f"{shard['name']}.offsets", "<u8", "r")
        assert (
            tokens.tolist()
            == all_token_ids[shard["base"] : shard["base"] + shard["tokens"]]
        )
        assert set((shard["base"] + offsets).tolist()) <= set(starts)


def test_large_partition_is_split_into_bounded_shards(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [{"doc_id": i or None, "text": "a b c d"} for i in range(13)]
    )
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with configured(spark, single_partition_conf):
        encoder = get_encoder(WORD_LEVEL, 2)
        manifest = write_token_files(docs_df, str(tmp_path), encoder, shard_tokens=20)
    assert [shard["tokens"] for shard in manifest["shards"]] == [20, 20, 20, 5]
    stored_rows = (
        read_token_files(spark, str(tmp_path)).select("doc_id", "start").collect()
    )
    assert stored_rows == [(i or None, 5 * i) for i in range(13)]


def test_large_token_ids_are_stored_as_uint32(spark, tmp_path):
    docs_df = make_documents_df(spark, [{"doc_id": 1, "text": "a"}])
    manifest = write_token_files(
        docs_df, str(tmp_path), get_encoder(BYTE_LEVEL, 70_000)
    )
    (row,) = collect_rows(read_token_files(spark, str(tmp_path)))
    assert (manifest["token_type"], unpacked(row["ids"])[-1]) == ("<u4", 70_000)


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    args = make_documents_df(spark, []), str(tmp_path), get_encoder(WORD_LEVEL, 2)
    assert write_token_files(*args)["shards"] == []
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_token_file_job(spark, small_tables):
    expected, start = [], 0
    for doc in sorted(
        read_stored_rows(small_tables, "documents"), key=lambda doc: doc["doc_id"]
    ):
        token_ids = [*reference_token_ids(WORD_LEVEL, doc["text"]), 2]
        expected.append(
            (doc["doc_id"], start, len(token_ids), zlib.crc32(packed(token_ids)))
        )
        start += len(token_ids)
    assert sorted(jobs.export_token_files(spark, small_tables).collect()) == expected


def unpack_documents(segments: list[dict], sequence_length: int) -> list[tuple]:
    """Assert that the segments fill the sequences without gaps, and reassemble the documents."""
    position, documents = 0, []
    for segment in sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    ):
        assert divmod(position, sequence_length) == (
            segment["sequence_id"],
            segment["offset"],
        )
        assert 0 < segment["length"] <= sequence_length - segment["offset"]
        doc_id, packed_ids = (
            documents.pop() if segment["start"] else (segment["doc_id"], b"")
        )
        assert (doc_id, len(packed_ids)) == (segment["doc_id"], 4 * segment["start"])
        documents.append((doc_id, packed_ids + segment["ids"]))
        position += segment["length"]
    return documents


def test_each_token_is_packed_into_exactly_one_segment(spark):
    rows = [
        *({"doc_id": i, "text": generate_text(3 * i, i)} for i in range(40)),
        *make_edge_case_rows(),
    ]
    segments_df = pack(
        make_documents_df(spark, rows), get_encoder(BYTE_LEVEL, 1), sequence_length=100
    )
    documents = unpack_documents(collect_rows(segments_df), 100)
    expected = [
        (row["doc_id"], packed([*reference_token_ids(BYTE_LEVEL, row["text"]), 1]))
        for row in rows
    ]
    assert Counter(documents) == Counter(expected)

    sequences = collect_rows(
        assemble_sequences(segments_df, 0, 100).orderBy("sequence_id")
    )
    unpadded_ids = b"".join(row["ids"][: 4 * row["n_tokens"]] for row in sequences)
    assert unpadded_ids == b"".join(packed_ids for _, packed_ids in documents)
    for row in sequences:
        assert (
            sum(boundary["length"] for boundary in row["boundaries"]) == row["n_tokens"]
        )


@pytest.mark.parametrize("text, length", [("a a", 6), ("a a a", 4), ("a a a a a", 6)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, text, length):
    segments_df = pack(
        make_documents_df(spark, [{"doc_id": 1, "text": text}]),
        get_encoder(BYTE_LEVEL, 1),
        6,
    )
    (sequence,) = collect_rows(
        assemble_sequences(segments_df, pad_id=7, sequence_length=6)
    )
    assert (
        unpacked(sequence["ids"])
        == [*reference_token_ids(BYTE_LEVEL, text), 1, 7, 7, 7][:length]
    )


@pytest.mark.parametrize("rows", [[], [{"doc_id": 1, "text": ""}]])
def test_pack_returns_no_segments_for_input_without_tokens(spark, rows):
    assert pack(make_documents_df(spark, rows), get_encoder(BYTE_LEVEL)).count() == 0


def test_packing_job(spark, small_tables):
    docs = read_stored_rows(small_tables, "documents")
    tokens_by_doc_id = {
        doc["doc_id"]: [*reference_token_ids(BYTE_LEVEL, doc["text"]), 1]
        for doc in docs
    }
    segments = collect_rows(jobs.pack_documents(spark, small_tables))
    for segment in segments:
        token_ids = tokens_by_doc_id[segment["doc_id"]]
        segment["ids"] = packed(
            token_ids[segment["start"] : segment["start"] + segment["length"]]
        )
        assert (segment["ids_crc32"], segment["doc_tokens"]) == (
            zlib.crc32(segment["ids"]),
            len(token_ids),
        )
    assert dict(unpack_documents(segments, 2048)) == {
        doc_id: packed(token_ids) for doc_id, token_ids in tokens_by_doc_id.items()
    }
