"""Test language identification and the quality classifier against reference implementations and held-out rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcast.llm import jobs, language, quality
from gridcast.llm.language import fit_language_models, identify_language
from gridcast.llm.quality import fit_quality_model, score_quality, statistics
from gridcast.workspace import materialise
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_rows,
    read_stored_rows,
)
from tests.support import make_df

LANGUAGE_TRAINING_DOCS = [
    {"doc_id": seed, "text": generate_text(80, seed, lang), "lang": lang}
    for seed, lang in enumerate(list(SYLLABLES) * 4)
]


def get_byte_contexts(text: str, order: int):
    """Yield each byte of the text with its preceding contexts, longest first."""
    data = b"\xff" * order + text.encode()
    for i in range(order, len(data)):
        yield data[i], [data[i - length : i] for length in range(order, -1, -1)]


def reference_code_length(lang: str, text: str, order: int) -> float:
    context_counts = defaultdict(Counter)
    for training_text in (
        doc["text"] for doc in LANGUAGE_TRAINING_DOCS if doc["lang"] == lang
    ):
        for byte, contexts in get_byte_contexts(training_text, order):
            for context in contexts:
                context_counts[context][byte] += 1
    bits = 0.0
    for byte, contexts in get_byte_contexts(text, order):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    incomplete_rows = [
        {"doc_id": 90, "text": "no language"},
        {"doc_id": 91, "lang": "no text"},
    ]
    return fit_language_models(
        make_documents_df(spark, LANGUAGE_TRAINING_DOCS + incomplete_rows)
    )


def test_code_lengths_match_reference_implementation(spark, models, monkeypatch):
    monkeypatch.setattr(language, "RUN_BYTES", 64)
    texts = [
        generate_text(30, 99, "fr"),
        "th",
        "e",
        "zq 漢字 " + generate_text(5, 98, "ru"),
        generate_text(9, 97) + "é",
    ]
    docs = make_documents_df(spark, [{"doc_id": 1, "text": text} for text in texts])
    assert sorted(models) == sorted(SYLLABLES)
    for row in collect_rows(identify_language(docs, models)):
        bits = {
            lang: reference_code_length(lang, row["text"], language.CONTEXT_ORDER)
            for lang in models
        }
        min_bits = min(bits.values())
        assert row["lang_pred"] == min(bits, key=bits.get)
        assert row["bits_per_byte"] == pytest.approx(
            min_bits / len(row["text"].encode())
        )
        assert row["score"] == pytest.approx(
            1 / sum(2 ** (min_bits - lang_bits) for lang_bits in bits.values())
        )


def test_model_too_large_to_broadcast_is_complete_and_normalised(spark):
    stored_models = fit_language_models(
        make_documents_df(spark, LANGUAGE_TRAINING_DOCS), order=2, max_grams=300
    )
    assert sorted(stored_models) == sorted(SYLLABLES)
    for lang, tree in stored_models.items():
        expected = Counter(
            int.from_bytes(b"\x01" + context + bytes([byte]))
            for doc in LANGUAGE_TRAINING_DOCS
            if doc["lang"] == lang
            for byte, contexts in get_byte_contexts(doc["text"], 2)
            for context in contexts
        )
        actual = tree.statistics()
        assert dict(zip(actual["gram"], actual["count"])) == expected
        for context in (b"th", b"ea", b"\xd1\x81", b"zz", b"\xff\xff"):
            grams = int.from_bytes(b"\x01" + context + b"\x00") + np.arange(256)
            assert np.exp2(-tree.bits(grams)).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_grams", [0, 1000])
def test_broadcast_limit_does_not_change_predictions(
    spark, tmp_path, monkeypatch, max_grams
):
    def collect_predictions(models) -> list[dict]:
        rows = collect_rows(
            identify_language(
                make_documents_df(
                    spark, LANGUAGE_TRAINING_DOCS + make_edge_case_rows()
                ),
                models,
            )
        )
        return sorted(rows, key=lambda row: repr((row["doc_id"], row["text"])))

    monkeypatch.setattr(language, "SHARD_GRAMS", 2000)
    training_df = make_documents_df(
        spark, [*LANGUAGE_TRAINING_DOCS, {"doc_id": 90, "text": "one", "lang": "stray"}]
    )
    fitted_models = fit_language_models(training_df, max_grams=max_grams)
    model_dir = str(tmp_path / "languages")
    language.save_language_models(spark, fitted_models, model_dir)
    stored_models = (
        language.load_language_models(spark, model_dir, max_grams)
        if max_grams
        else fitted_models
    )
    for row, expected in zip(
        collect_predictions(stored_models),
        collect_predictions(fit_language_models(training_df)),
        strict=True,
    ):
        for metric in ("score", "bits_per_byte"):
            assert row.pop(metric) == pytest.approx(expected.pop(metric), abs=1e-9)
        assert row == expected
    assert bool(max_grams) <= stored_models.head()[1][:, 1:].size <= max_grams


def test_stored_models_drop_same_rows_as_broadcast_models_without_shuffling_texts(
    spark,
):
    unknown_language_rows = [
        {"doc_id": doc_id, "text": "漢字かな" * 20}
        for doc_id in (1050, None, *range(30))
    ]
    training_df, docs = make_documents_df(
        spark, LANGUAGE_TRAINING_DOCS
    ), make_documents_df(
        spark, LANGUAGE_TRAINING_DOCS + make_edge_case_rows() + unknown_language_rows
    )
    docs = materialise(
        docs.withColumns({"score": F.lit("mine"), "accepted": F.lit("mine")})
    )
    joined_df, broadcast_df = (
        language.drop_unknown_languages(
            docs, fit_language_models(training_df, max_grams=limit)
        )
        for limit in (1000, language.MAX_GRAMS)
    )
    rows = sorted(collect_rows(joined_df), key=repr)
    assert (
        rows == sorted(collect_rows(broadcast_df), key=repr)
        and joined_df.columns == docs.columns
    )
    assert_conflicting_columns_preserved(rows)
    assert {row["score"] for row in rows} == {"mine"}
    assert [row["doc_id"] for row in rows].count(1050) == 3
    assert (
        "hashpartitioning"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_ngrams_outside_head_are_aggregated_per_text_before_join():
    texts = pa.array(
        [language._START_PADDING + text for text in (b"ab" * 500, b"", b"b")]
    )
    result = language._compute_head_code_lengths(
        np.zeros(1, np.int64), np.zeros((1, 1)), 0, texts
    )
    tail_grams_per_text = result.field("rest").to_pylist()
    counts = [
        {entry["gram"] % 256: entry["times"] for entry in tail_grams}
        for tail_grams in tail_grams_per_text
    ]
    assert counts == [{ord("a"): 500, ord("b"): 500}, {}, {ord("b"): 1}]


def test_stored_models_handle_empty_input(spark):
    stored_models = fit_language_models(
        make_documents_df(spark, LANGUAGE_TRAINING_DOCS), order=1, max_grams=100
    )
    assert (
        collect_rows(identify_language(make_documents_df(spark, []), stored_models))
        == []
    )


def test_identify_language_handles_edge_case_rows(spark, models):
    unknown_language_rows = {"doc_id": 1, "text": "漢字かな" * 20}, {
        "doc_id": 2,
        "text": "12 + 34 = 46!",
    }
    rows = collect_rows(
        identify_language(
            make_documents_df(spark, [*make_edge_case_rows(), *unknown_language_rows]),
            models,
        )
    )
    assert len(rows) == len(make_edge_case_rows()) + 2
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        if not any(map(str.isalpha, row["text"] or "")):
            assert (row["lang_pred"], row["score"], row["accepted"]) == (
                "und",
                0,
                False,
            )
        elif row["doc_id"] == 1:
            assert row["lang_pred"] in models and not row["accepted"]
        elif len(row["text"].split()) >= 40:
            assert (row["lang_pred"], row["accepted"]) == ("en", True)


def test_language_ties_are_broken_by_name(spark, models):
    identical_models = {"b": models["en"], "a": models["en"]}
    (row,) = collect_rows(
        identify_language(
            make_documents_df(spark, LANGUAGE_TRAINING_DOCS[:1]), identical_models
        )
    )
    assert (row["lang_pred"], row["score"]) == ("a", 0.5)


def test_language_identification_handles_empty_input_and_no_models(spark, models):
    assert fit_language_models(make_documents_df(spark, [])) == {}
    assert identify_language(make_documents_df(spark, []), models).count() == 0
    (row,) = collect_rows(
        identify_language(make_documents_df(spark, LANGUAGE_TRAINING_DOCS[:1]), {})
    )
    assert (row["lang_pred"], row["accepted"]) == ("und", True)


def test_language_accuracy_on_held_out_rows(spark, small_tables):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_stored_rows(small_tables, "documents")
    }
    rows = collect_rows(jobs.predict_languages(spark, small_tables))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert (
        len(rows) == len(labels)
        and len(is_correct) > 30
        and np.mean(is_correct) >= 0.97
    )


def test_text_statistics_match_hand_computed_values():
    row, null_row, empty_row = statistics(pa.array(["Go go go go go! $é.\n", None, ""]))
    ratios = [1 / 114, 1 / 114, 1 / 114, 1 / 114, 2 / 26, 0 / 26]
    assert row == pytest.approx(
        [math.log(26), math.log(114 / 26), *np.arcsin(np.sqrt(ratios))]
    )
    assert (null_row == empty_row).all()
    repeated_trigrams = statistics(pa.array(["a b c a b c", "a b c"]))[:, -1]
    assert np.sin(repeated_trigrams) ** 2 == pytest.approx([1 / 26, 0])


def spoiled(seed: int) -> str:
    words = generate_text(60 + seed, seed).split()
    return [" ### ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 30)][
        seed % 3
    ]


QUALITY_EXAMPLES = [(generate_text(30 + 5 * seed, seed), 1) for seed in range(40)]
QUALITY_EXAMPLES += [(spoiled(seed), 0) for seed in range(15)]


@pytest.fixture(scope="module")
def graded(spark):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, (text, _) in enumerate(QUALITY_EXAMPLES)
    ]
    return make_documents_df(spark, rows + make_edge_case_rows())


def test_quality_scores_match_regularised_discriminant_analysis(spark, graded):
    labels = np.array([label for _, label in QUALITY_EXAMPLES])
    ids = [*range(len(QUALITY_EXAMPLES)), 0, 1003, 1004, None]
    model = fit_quality_model(
        graded, make_df(spark, doc_id=ids, quality=[*labels.tolist(), 1, None, 7, 0])
    )
    rows = collect_rows(score_quality(graded, model))
    assert len(rows) == len(QUALITY_EXAMPLES) + len(make_edge_case_rows())
    assert_conflicting_columns_preserved(rows)

    training_features = statistics(pa.array([text for text, _ in QUALITY_EXAMPLES]))
    features = statistics(pa.array([row["text"] for row in rows]))
    features_by_class = [training_features[labels == label] for label in (0, 1)]
    pooled_covariance = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
    ) / len(training_features)
    log_scores = []
    for samples in features_by_class:
        covariance = (1 - quality.POOLING) * np.cov(
            samples.T, bias=True
        ) + quality.POOLING * pooled_covariance
        covariance += quality.RIDGE * np.eye(len(covariance))
        centred = features - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        log_scores.append(
            math.log(len(samples)) - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    assert [row["score"] for row in rows] == pytest.approx(
        np.exp(log_scores[1] - np.logaddexp(*log_scores))
    )

    unseen_features = statistics(
        pa.array([generate_text(90, 500), *map(spoiled, (51, 52, 53))])
    )
    assert (model.probability_of_good(unseen_features) >= 0.5).tolist() == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("label, score", [(1, 1.0), (0, 0.0), (5, 0.5)])
def test_class_without_examples_is_never_predicted(spark, graded, label, score):
    model = fit_quality_model(
        graded.filter("doc_id < 3"), make_df(spark, doc_id=[0], quality=[label])
    )
    assert model.probability_of_good(statistics(pa.array(["any text"]))).tolist() == [
        score
    ]


def test_score_quality_handles_empty_input(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), make_df(spark, doc_id=[0], quality=[1])
    )
    assert score_quality(make_documents_df(spark, []), model).count() == 0


def test_quality_accuracy_on_held_out_rows(spark, small_tables):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_stored_rows(small_tables, "labels")
    }
    rows = collect_rows(jobs.classify_quality(spark, small_tables))
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        len(rows) == len(read_stored_rows(small_tables, "documents"))
        and len(held_out_rows) > 20
    )
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        >= 0.95
    )
