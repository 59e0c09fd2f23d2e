"""Tests that name resolution jobs do not broadcast the name table, which would collect it on the driver."""

from itertools import takewhile

from gridcast.jobs import requests
from tests.support import recorded_writes, get_file_scans


def assert_names_are_joined_before_any_broadcast(*dfs) -> None:
    """Assert no broadcast precedes the join, even though the files are small enough to auto-broadcast."""
    matching_dfs = [
        df for df in dfs if any("drivers.parquet" in file for file in df.inputFiles())
    ]
    scans = [
        scan
        for df in matching_dfs
        for scan in get_file_scans(df)
        if "drivers.parquet" in scan.location
    ]
    assert scans
    for scan in scans:
        nodes_before_join = takewhile(
            lambda name: name != "SortMergeJoinExec", scan.feeds
        )
        assert "BroadcastExchangeExec" not in nodes_before_join


def test_resolve_driver_names_does_not_broadcast_names_or_substrings(spark, awkward):
    assert_names_are_joined_before_any_broadcast(
        requests.resolve_driver_names(spark, awkward)
    )


def test_candidates_do_not_broadcast_names_or_substrings(spark, awkward):
    assert_names_are_joined_before_any_broadcast(
        requests.request_candidates(spark, awkward)
    )


def test_track_appearances_do_not_broadcast_names_or_substrings(spark, awkward):
    with recorded_writes() as written_dfs:
        requests.requested_track_appearances(spark, awkward)
    assert_names_are_joined_before_any_broadcast(*written_dfs)


def get_downstream_joins(table: str, *dfs) -> list[list[str]]:
    """Return the join nodes downstream of each table scan, nearest first, omitting scans with none."""
    matching_dfs = [df for df in dfs if any(table in file for file in df.inputFiles())]
    scans = [
        scan
        for df in matching_dfs
        for scan in get_file_scans(df)
        if table in scan.location
    ]
    joins_per_scan = [
        [name for name in scan.feeds if name.endswith("JoinExec")] for scan in scans
    ]
    return list(filter(None, joins_per_scan))


def test_candidates_do_not_broadcast_lineups_or_circuits(spark, awkward):
    joins_per_scan = get_downstream_joins(
        "prediction_requests", requests.request_candidates(spark, awkward)
    )
    assert {joins[-1] for joins in joins_per_scan} == {"SortMergeJoinExec"}


def test_track_appearances_do_not_broadcast_races_or_pairs_above_row_limit(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("gridcast.operators.joins.MAX_BROADCAST_ROWS", 0, raising=False)
    with recorded_writes() as written_dfs:
        result_df = requests.requested_track_appearances(spark, awkward)
    joins_per_scan = get_downstream_joins("races.parquet", result_df, *written_dfs)
    assert {name for joins in joins_per_scan for name in joins[:2]} == {
        "SortMergeJoinExec"
    }
