"""Test the corpus pipeline stages. All documents and PII are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.llm.jobs import load_packing_encoder
from gridcast.workspace import materialise
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_rows,
    read_stored_rows,
)
from tests.llm.test_tokens import unpack_documents

CLEAN_TEXTS = {i: generate_text(40 + 15 * i, i) for i in range(40)}
LOW_QUALITY_TEXTS = {
    100 + i: " ### ".join(generate_text(80, 100 + i).split()) for i in range(8)
}
FOREIGN, COPY, PERSONAL = 200, 201, 202
EMAIL_ADDRESS = "jo.doe@mail.example.com"


@pytest.fixture(scope="module")
def labels(tmp_path_factory) -> str:
    labels_dir = tmp_path_factory.mktemp("labels")
    label_columns = {
        "doc_id": [*range(30), *range(100, 106)],
        "quality": [1] * 30 + [0] * 6,
    }
    pq.write_table(pa.table(label_columns), labels_dir / "labels.parquet")
    return str(labels_dir)


def run_all_stages(spark, docs_df, labels_dir: str) -> list[list[dict]]:
    stage_outputs, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise(stage(spark, docs_df, labels_dir))
        stage_outputs.append(collect_rows(docs_df))
    return stage_outputs


def test_each_stage_processes_previous_stage_output(spark, labels):
    greek_text = generate_text(200, 200).translate(
        str.maketrans("theronaindglyw", "τηερονιαμδγλυω")
    )
    texts = {
        **CLEAN_TEXTS,
        **LOW_QUALITY_TEXTS,
        COPY: CLEAN_TEXTS[39] + " ",
        PERSONAL: f"{generate_text(300, 202)} {EMAIL_ADDRESS}",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en"} for doc_id, text in texts.items()
    ]
    docs_df = make_documents_df(
        spark, [*rows, {"doc_id": FOREIGN, "text": greek_text}, *make_edge_case_rows()]
    )
    *filter_outputs, redacted_rows, segments = run_all_stages(
        spark, docs_df.withColumn("n_chars", F.length("text").cast("long")), labels
    )

    high_quality_ids, known_language_ids, deduplicated_ids = (
        {row["doc_id"] for row in stage_rows} & {*texts, FOREIGN}
        for stage_rows in filter_outputs
    )
    assert high_quality_ids == {*CLEAN_TEXTS, FOREIGN, COPY, PERSONAL}
    assert (
        high_quality_ids - known_language_ids,
        known_language_ids - deduplicated_ids,
    ) == ({FOREIGN}, {COPY})
    assert [row["doc_id"] for row in filter_outputs[-1]].count(1050) == 1

    assert_conflicting_columns_preserved(redacted_rows)
    assert len(redacted_rows) == len(filter_outputs[-1])
    assert all(
        EMAIL_ADDRESS not in row["text"] and row["n_chars"] == len(row["text"])
        for row in redacted_rows
    )
    assert all(
        row["text"] == CLEAN_TEXTS.get(row["doc_id"], row["text"])
        for row in redacted_rows
    )

    encoder = corpus_pipeline.load_packing_encoder()
    expected = [
        (row["doc_id"], encoder(pa.array([row["text"]]))[0].as_py())
        for row in redacted_rows
    ]
    assert sorted(unpack_documents(segments, 2048), key=str) == sorted(
        expected, key=str
    )


def test_all_stages_handle_empty_input(spark, labels):
    assert run_all_stages(spark, make_documents_df(spark, []), labels) == [[]] * 5


def test_pipeline_keeps_high_quality_and_drops_low_quality_documents(
    spark, small_tables
):
    packed_ids = {
        row["doc_id"] for row in collect_rows(corpus_pipeline.run(spark, small_tables))
    }
    label_rows = read_stored_rows(small_tables, "labels")
    low_quality_ids, high_quality_ids = (
        {row["doc_id"] for row in label_rows if row["quality"] == label}
        for label in (0, 1)
    )
    assert not low_quality_ids & packed_ids and len(
        high_quality_ids & packed_ids
    ) >= 0.85 * len(high_quality_ids)


def test_word_cache_size_does_not_affect_token_ids():
    encoder = load_packing_encoder()
    small_cache_encoder = encoder.remembering(10)
    for row in make_edge_case_rows():
        texts = pa.array([row["text"]], pa.string())
        assert small_cache_encoder(texts) == encoder(texts)
    assert len(small_cache_encoder._known) < len(encoder._known) / 10
