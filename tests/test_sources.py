"""Tests for CSV I/O, schemas, table loading and scratch storage. Edge-case strings are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gridcast import workspace
from gridcast.jobs import matrices
from gridcast.sources.csv_files import load_catalog, read_csv, read_matrix, write_csv
from gridcast.sources.filesystem import ScratchFolder
from gridcast.sources.sample import generate_sample_tables
from gridcast.sources.schemas import SCHEMAS, TableSchema
from gridcast.sources.tables import TableLoader
from gridcast.workspace import run_concurrently, materialise, scratch_scope
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    values,
    write_tables,
)

EDGE_CASE_TEXTS = [
    *(
        "plain",
        " padded ",
        "\ttab",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\",
        '\\"',
        "#hash",
        "\\n",
    ),
    *(
        "one\ntwo",
        "cr\r",
        "\rcr",
        "crlf\r\nend",
        "\n",
        "é🏁Ж",
        "\x00nul",
        " \\N",
        "x" * 70_000,
    ),
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "", "\\N", None]
    write_csv(
        make_df(spark, first=texts, id=range(len(texts)), last=texts),
        str(tmp_path / "t"),
    )
    schema = TableSchema({"first": "string", "id": "bigint", "last": "string"})
    loaded_df = read_csv(spark, str(tmp_path / "t"), schema)
    assert (
        values(loaded_df, "first")
        == values(loaded_df, "last")
        == [*EDGE_CASE_TEXTS, None, None, None]
    )


def test_csv_columns_are_matched_by_header_name(spark, tmp_path):
    content = (
        b'alt,lat,circuitRef,extra,circuitId,name\r\n"\\N","","park",x,7,"A, B"\r\n'
    )
    (tmp_path / "circuits.csv").write_bytes(content)
    circuit = TableLoader(spark, tmp_path)["circuits"].first()
    assert circuit[:3] == (7, "park", "A, B")
    assert (circuit.alt, circuit.lat, circuit.length, circuit.type) == (
        None,
        None,
        5e3,
        "unknown",
    )


def test_large_csv_is_split_into_multiple_partitions(spark, tmp_path):
    lines = (
        f'{driver_id},"Jo, ""J""",Doe {driver_id},\\N' for driver_id in range(20_000)
    )
    header = "driverId,forename,surname,nationality"
    (tmp_path / "drivers.csv").write_text("\n".join([header, *lines]))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        split_df, multiline_df = (
            TableLoader(spark, tmp_path, multiline)["drivers"]
            for multiline in (None, True)
        )
        assert split_df.rdd.getNumPartitions() > 5 > multiline_df.rdd.getNumPartitions()
        assert_same_rows(split_df.toArrow(), multiline_df.toArrow())


def test_missing_and_empty_files_load_as_empty_tables_with_schema(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    catalog = {
        "races": str(tmp_path / "absent.csv"),
        "drivers": str(tmp_path / "empty.csv"),
    }
    for name, df in load_catalog(spark, catalog).items():
        assert (dict(df.dtypes), df.count()) == (SCHEMAS[name].types, 0)


def test_read_matrix_uses_last_column_as_target(spark, tmp_path):
    (tmp_path / "matrix.csv").write_text("a,b,y\n1,2.5,3\n")
    df, feature_cols, target_col = read_matrix(spark, str(tmp_path / "matrix.csv"))
    assert (tuple(df.first()), feature_cols, target_col) == (
        (1.0, 2.5, 3.0),
        ["a", "b"],
        "y",
    )


def test_feature_matrix_uses_defaults_without_weather_and_circuits(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    source = write_tables(
        tmp_path, qualifying=tables["qualifying"][:40], races=tables["races"]
    )
    features_df = matrices.build_feature_matrix(spark, source).select(
        "is_raining", "circuit_length", "circuit_type", "altitude"
    )
    assert set(map(tuple, features_df.collect())) == {(0, 5000.0, "unknown", None)}


def test_feature_matrix_raises_without_qualifying_entries(spark, tmp_path):
    with pytest.raises(ValueError, match="no qualifying entries"):
        matrices.build_feature_matrix(
            spark, write_tables(tmp_path, qualifying=[], races=[])
        )


def test_diagnostics_handle_empty_matrix(spark, tmp_path):
    source = write_tables(tmp_path, qualifying=[], races=[])
    column_stats = matrices.matrix_diagnostics(spark, source).collect()
    assert [stats[2:] for stats in column_stats] == [(0, *[None] * 7)] * 39


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_storage_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_storage_dir(materialise(spark.range(3)))
    with scratch_scope():
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_storage_dir(materialise(spark.range(3)))
        )
    assert outer_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not scoped_dir.exists()


def test_job_retains_only_scratch_tables_referenced_by_result(
    spark, awkward, monkeypatch
):
    created_dirs = []

    class ScratchFolderSpy(ScratchFolder):
        def __init__(self, spark, location):
            super().__init__(spark, location)
            created_dirs.append(Path(location))

    monkeypatch.setattr(workspace, "ScratchFolder", ScratchFolderSpy)
    result_df = matrices.prepare_lap_time_matrix(spark, awkward)
    input_dirs = {Path(urlparse(file).path).parent for file in result_df.inputFiles()}
    assert {path for path in created_dirs if path.exists()} == input_dirs and len(
        input_dirs
    ) < len(created_dirs)
    assert result_df.count() > 0


def test_sample_data_has_expected_proportions(spark):
    tables = generate_sample_tables(spark, seasons=20, circuits=50, drivers=20)
    q1_count, q2_count, q3_count = (
        tables["qualifying"].agg(*map(F.count, ("q1", "q2", "q3"))).first()
    )
    assert q1_count == 20_000
    assert (q2_count / q1_count, q3_count / q2_count) == pytest.approx(
        (0.8, 0.7), abs=0.02
    )
    assert tables["race_weather"].filter("race_prcp <> '0.0'").count() == pytest.approx(
        200, abs=50
    )
