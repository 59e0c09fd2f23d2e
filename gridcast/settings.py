"""Domain constants shared across modules."""

from dataclasses import dataclass

STAGES = ("q1", "q2", "q3")
SESSIONS = ("race", "quali", "fp1", "fp2", "fp3", "sprint")

# Chronological sort key for entries. Entries for unknown races have a null date and sort first.
CHRONOLOGY = ("date", "race_id", "qualify_id")

# Window size for recent form, and the minimum number of entries for a general history.
RECENT_ENTRIES = 5
MIN_GENERAL_ENTRIES = 5

# Millimetres of rain above which a session counts as wet.
WET_THRESHOLD_MM = 0.01

FIRST_MODELLED_YEAR = 2000
PREDICTION_YEAR = 2025

SEED = 42
FOLDS = 5
TEST_PERCENT = 20
TARGET_R2 = 0.9


@dataclass(frozen=True)
class FeatureThresholds:
    """Thresholds for the lap-time features.

    `min_circuit_entries` and `min_general_entries` are the entries required to use a per-circuit
    or general history. `recent_entries` is the window size for general recent form.
    """

    min_circuit_entries: int = 1
    min_general_entries: int = MIN_GENERAL_ENTRIES
    recent_entries: int = RECENT_ENTRIES
    wet_threshold_mm: float = WET_THRESHOLD_MM
