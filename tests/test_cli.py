"""End-to-end CLI tests, from sample data generation to job output."""

import json

import pytest

from gridcast.catalogue import JOBS
from gridcast.cli import build_parser, main
from gridcast.sources.schemas import SCHEMAS


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_job_runs_on_sample_data(spark, tmp_path, capsys):
    main(
        [
            "write_sample_tables",
            "--output",
            str(tmp_path / "in"),
            "--drivers",
            "6",
            "--show",
            "0",
        ]
    )
    main(
        [
            "asof_driver_form",
            "--source",
            str(tmp_path / "in"),
            "--save",
            str(tmp_path / "form"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "form")).count() == 3 * 5 * 6
    assert "driver_recent_avg" in capsys.readouterr().out


def test_csv_import_uses_catalog_table_names(spark, tmp_path):
    (tmp_path / "weather.csv").write_text(
        "circuitId,raceId,race_prcp,quali_prcp\n1,18,0.4,\\N\n"
    )
    catalog = json.dumps({"race_weather": str(tmp_path / "weather.csv")})
    main(
        [
            "import_csv_tables",
            "--catalog",
            catalog,
            "--output",
            str(tmp_path),
            "--show",
            "0",
        ]
    )
    row = spark.read.parquet(str(tmp_path / "race_weather.parquet")).first()
    assert (row.race_id, row.race_prcp, row.quali_prcp) == (18, "0.4", None)


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["session_windows", "--source", str(tmp_path)])
    assert "neither races.parquet nor races.csv" in capsys.readouterr().err


def test_inline_requests_are_converted_to_table_schema(spark):
    request_rows = [{"request_id": 1, "circuit_name": "park", "race_prcp": 2.5}]
    request = SCHEMAS["prediction_requests"].from_rows(spark, request_rows).first()
    assert (request.request_id, request.race_prcp, request.driver_names) == (
        1,
        "2.5",
        None,
    )
