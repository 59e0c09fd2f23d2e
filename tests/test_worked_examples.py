"""Check job outputs against hand-calculated values for a small synthetic championship."""

from datetime import date
from statistics import correlation

import pytest

from gridcast.catalogue import JOBS
from gridcast.settings import FeatureThresholds
from tests.support import write_tables

# Race n is held on 1 March of 2010 + n. Drivers 1 and 2 are teammates; driver 3 has no teammate.
CIRCUITS = [0, 1, 1, 1, 0, 1, 1, 1]
POSITIONS = {1: [3, 1, 2, 6, 1, 1, 4, 4], 2: [2, 3, 1, 2, 2, 2, 1, 1], 3: [1, 2, 3, 1]}
RACE_RAIN = {1: "2.5", 3: "0.02"}


@pytest.fixture(scope="module")
def row(spark, tmp_path_factory):
    """Return a function that runs a job and returns the single row matching a condition as a dict."""
    races = [
        {
            "race_id": n,
            "circuit_id": circuit_id,
            "year": 2010 + n,
            "date": date(2010 + n, 3, 1),
        }
        for n, circuit_id in enumerate(CIRCUITS)
    ]
    entries = [
        {
            "qualify_id": 10 * race_id + driver_id,
            "race_id": race_id,
            "driver_id": driver_id,
            "constructor_id": driver_id // 3,
            "position": position,
            "q1": f"1:{20 + position}.000",
            "q3": "1:19.000" if position <= 2 else None,
        }
        for driver_id, positions in POSITIONS.items()
        for race_id, position in enumerate(positions)
    ]
    weather_reports = [
        {
            "report_id": n,
            "race_id": n,
            "circuit_id": circuit_id,
            "race_prcp": RACE_RAIN.get(n, "0"),
        }
        for n, circuit_id in enumerate(CIRCUITS)
    ]
    data_dir = tmp_path_factory.mktemp("worked")
    source = write_tables(
        data_dir, races=races, qualifying=entries, race_weather=weather_reports
    )

    def get_single_row(job_name: str, condition: str, **options) -> dict:
        (matched_row,) = (
            JOBS[job_name](spark, source, **options).filter(condition).collect()
        )
        return matched_row.asDict()

    return get_single_row


def assert_row_contains(row: dict, **expected) -> None:
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_general_history_excludes_current_circuit(row):
    # Excluding circuit 0, driver 1's positions are 1, 2, 6, 1, 4, 4.
    assert_row_contains(
        row("driver_general_history", "driver_id = 1 AND circuit_id = 0"),
        total_races=6,
        general_avg_position=3,
        general_best_position=1,
        recent_form_position=17 / 5,
        recent_form_trend=0.2,
        consistency_score=1 / 3,
        q3_reach_rate=3 / 6,
        top_five_rate=5 / 6,
        pole_rate=2 / 6,
    )


def test_teammate_comparison_pairs_drivers_in_same_team(row):
    second_driver = row("teammate_comparison", "race_id = 3 AND driver_id = 2")
    assert_row_contains(second_driver, teammate_gap=-4, beats_teammate=True)
    assert not row("teammate_comparison", "race_id = 3 AND driver_id = 3")[
        "has_teammate_data"
    ]


def test_driver_vs_field_metrics(row):
    # The two races at circuit 0 have positions 3, 2, 1 and 1, 2; driver 1's are 3 and 1.
    assert_row_contains(
        row("driver_vs_field_by_circuit", "driver_id = 1 AND circuit_id = 0"),
        position_vs_field=2 - (2 + 1.5) / 2,
        percentile_rank=100 * 2 / 5,
        outperformance_rate=1 / 2,
    )


def test_asof_driver_form_uses_only_prior_races(row):
    # Before race 6, driver 1's positions are 3, 1, 2, 6, 1, 1; the second and fourth races were wet.
    assert_row_contains(
        row("asof_driver_form", "qualify_id = 61"),
        driver_avg_position=14 / 6,
        driver_circuit_avg=10 / 4,
        driver_wet_avg=7 / 2,
        driver_dry_avg=7 / 4,
        driver_recent_avg=11 / 5,
    )


def test_feature_matrix_applies_custom_thresholds(row):
    thresholds = FeatureThresholds(
        min_circuit_entries=7,
        min_general_entries=2,
        recent_entries=1,
        wet_threshold_mm=0.05,
    )
    default_row = row("build_feature_matrix", "qualify_id = 31")
    custom_row = row("build_feature_matrix", "qualify_id = 31", rules=thresholds)
    expected = {
        "has_circuit_history": (True, False),
        "circuit_races_count": (6, None),
        "has_general_history": (False, True),
        "recent_form_position": (None, 1),
        "is_raining": (1, 0),
    }
    assert {
        name: (default_row[name], custom_row[name]) for name in expected
    } == expected


def test_circuit_history(row):
    # At circuit 1, driver 1's positions are 1, 2, 6, 1, 4, 4. Each Q1 time is 80 + position seconds.
    assert_row_contains(
        row("driver_circuit_history", "driver_id = 1 AND circuit_id = 1"),
        circuit_races_count=6,
        circuit_avg_position=3,
        circuit_best_position=1,
        circuit_avg_q1_time=83,
        circuit_avg_q2_time=None,
        circuit_avg_q3_time=79,
        circuit_recent_form=17 / 5,
        circuit_improvement_trend=8 / 17.5,
    )


def test_teammate_gaps(row):
    # The mean positions are 22/8 and 14/8. Only driver 1's three poles beat driver 2's mean.
    gaps = row("team_driver_gaps", "driver_id = 1")
    assert_row_contains(
        gaps, entries=8, other_entries=8, teammate_gap_sec=1, beat_teammate_rate=3 / 8
    )
    assert_row_contains(
        row("driver_teammate_profile", "driver_id = 2"),
        teams=1,
        beat_teammate_rate=7 / 8,
    )


def test_advanced_form_features(row):
    # Before race 7, driver 1's positions are 3, 1, 2, 6, 1, 1, 4; the second and fourth races were wet.
    assert_row_contains(
        row("advanced_form_features", "qualify_id = 71"),
        driver_performance_trend=0,
        driver_constructor_interaction=18 / 7 * 36 / 16,
        weighted_recent_performance=0.6 * 14 / 5 + 0.4 * 9 / 3,
        wet_dry_performance_ratio=3.5 / (11 / 5 + 1),
        qualifying_time_variance=0,
    )


def test_qualifying_coverage(row):
    coverage = row("qualifying_coverage", "scope = 'train'")
    positions = [
        position
        for driver_positions in POSITIONS.values()
        for position in driver_positions
    ]
    best_times = [79 if position <= 2 else 80 + position for position in positions]
    assert_row_contains(
        coverage, entries=20, first_year=2010, last_year=2017, n_races=8, n_circuits=2
    )
    assert_row_contains(
        coverage, n_drivers=3, time_position_corr=correlation(best_times, positions)
    )


def test_unseen_id_falls_back_to_first_entry_code(spark, tmp_path):
    entries = [
        {
            "qualify_id": qualify_id,
            "race_id": 1,
            "driver_id": driver_id,
            "constructor_id": 5,
        }
        for qualify_id, driver_id in enumerate([30, 10, 10, 20, 99])
    ]
    race = {"race_id": 1, "circuit_id": 7, "year": 2020, "date": date(2020, 3, 1)}
    weather_report = {"report_id": 1, "race_id": 1}
    source = write_tables(
        tmp_path, qualifying=entries, races=[race], race_weather=[weather_report]
    )
    encoded_rows = sorted(JOBS["encode_ids_unseen_fallback"](spark, source).collect())
    assert [record.driver_code for record in encoded_rows] == [2, 0, 0, 1, 2]
    assert encoded_rows[-1] == (4, True, 2, 0, 0, 1)
