"""Tests that registry versions are published atomically and are immutable."""

from functools import partial
from pathlib import Path

import pytest

from gridcast.ml.linear import LinearModel
from gridcast.ml.store import load_model, save_model
from gridcast.sources import filesystem
from gridcast.sources.registry import Registry
from gridcast.workspace import run_concurrently


@pytest.fixture
def registry(spark, tmp_path) -> Registry:
    return Registry(spark, tmp_path, "note")


def publish(registry: Registry, text: str):
    draft_dir = registry.draft()
    for relative_path in ("text.json", "more/inner.json"):
        filesystem.write_json(registry.spark, f"{draft_dir}/{relative_path}", text)
    return registry.publish(draft_dir, about=text)


def read_version_text(registry: Registry, version_number: int | None = None) -> str:
    return filesystem.read_json(
        registry.spark, registry.get(version_number).path("text.json")
    )


def test_latest_version_is_default_and_earlier_versions_are_retained(registry):
    assert [publish(registry, text).number for text in "abc"] == [0, 1, 2]
    assert [read_version_text(registry, number) for number in (None, 0, 1)] == [
        "c",
        "a",
        "b",
    ]
    assert [version.details["about"] for version in registry.versions()] == [
        "a",
        "b",
        "c",
    ]


def test_missing_versions_raise_descriptive_errors(registry):
    with pytest.raises(
        FileNotFoundError, match="No note is saved .* no version has been"
    ):
        registry.get()
    with pytest.raises(FileNotFoundError, match="Nothing has been written"):
        registry.publish(registry.draft())
    publish(registry, "a")
    for number in (-1, 1):
        with pytest.raises(
            FileNotFoundError, match=f"has versions 0 to 0, not {number}"
        ):
            registry.get(number)


def test_concurrent_publishers_get_unique_version_numbers(spark, registry):
    versions = run_concurrently(
        spark, *(partial(publish, registry, str(n)) for n in range(16))
    )
    assert sorted(version.number for version in versions) == list(range(16))
    assert [
        read_version_text(registry, version.number) for version in versions
    ] == list(map(str, range(16)))


def test_restore_republishes_existing_files_as_new_version(registry):
    original = publish(registry, "good")
    publish(registry, "bad")
    restored = registry.restore(0)
    assert (restored.number, restored.folder, read_version_text(registry)) == (
        2,
        original.folder,
        "good",
    )
    assert restored.details == {"about": "good", "restores": 0}


def test_version_with_missing_parts_is_reported_and_rejected(registry):
    publish(registry, "whole")
    corrupted = publish(registry, "damaged")
    Path(corrupted.path("more/inner.json")).write_text("")
    Path(corrupted.path("text.json")).unlink()
    assert list(map(registry.missing_parts, registry.versions())) == [
        [],
        ["more", "text.json"],
    ]
    with pytest.raises(FileNotFoundError, match="has lost more, text.json"):
        registry.get()
    assert read_version_text(registry, 0) == "whole"


def test_failed_save_preserves_previous_model(spark, tmp_path):
    def simulate_outage(draft_dir: str) -> None:
        raise ConnectionError("planned outage")

    old_model = LinearModel(1.0, [2.0])
    new_model = LinearModel(3.0, [4.0])
    save_model(spark, tmp_path, old_model)
    with pytest.raises(ConnectionError):
        save_model(spark, tmp_path, new_model, simulate_outage)
    assert load_model(spark, tmp_path) == old_model
    assert save_model(spark, tmp_path, new_model).number == 1
    assert (load_model(spark, tmp_path), load_model(spark, tmp_path, 0)) == (
        new_model,
        old_model,
    )
