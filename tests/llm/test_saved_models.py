"""Test that fitted models return the same scores after a save/load round trip."""

import numpy as np
import pytest

from gridcast.llm.language import (
    ContextTree,
    load_language_models,
    save_language_models,
)
from gridcast.llm.quality import (
    STATISTICS,
    ClassDensity,
    QualityModel,
    load_quality_model,
    save_quality_model,
)


def build_context_tree(text: bytes, order: int) -> ContextTree:
    ngrams = [
        int.from_bytes(b"\x01" + text[start : start + length])
        for length in range(1, order + 2)
        for start in range(len(text) - length + 1)
    ]
    return ContextTree(*np.unique(ngrams, return_counts=True), order)


@pytest.mark.parametrize(
    "texts", [{"en": b"the other theme", "fr": "été à côté".encode()}, {}]
)
def test_language_models_round_trip(spark, tmp_path, texts):
    models = {
        language: build_context_tree(text, order=2) for language, text in texts.items()
    }
    save_language_models(spark, models, str(tmp_path / "languages"))
    loaded_models = load_language_models(spark, str(tmp_path / "languages"))
    query_ngrams = np.array(
        [int.from_bytes(b"\x01" + ngram.encode()) for ngram in ("the", "té", "zzz")]
    )
    assert loaded_models.keys() == models.keys()
    for language, tree in models.items():
        assert np.array_equal(
            loaded_models[language].bits(query_ngrams), tree.bits(query_ngrams)
        )


@pytest.mark.parametrize("classes", [2, 1])
def test_quality_model_round_trip(spark, tmp_path, classes):
    features = np.random.default_rng(1).normal(size=(60, len(STATISTICS)))
    poor_density, good_density = (
        ClassDensity.of(30, samples.mean(0), np.cov(samples.T))
        for samples in np.split(features, 2)
    )
    model = QualityModel(poor_density, good_density if classes == 2 else None)
    model_path = str(tmp_path / "q.json")
    save_quality_model(spark, model, model_path)
    scores = load_quality_model(spark, model_path).probability_of_good(features)
    assert scores == pytest.approx(model.probability_of_good(features), rel=1e-12)
    with pytest.raises(FileExistsError):
        save_quality_model(spark, model, model_path)
