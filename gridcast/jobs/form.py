"""Jobs that compute point-in-time driver form features for each entry."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.jobs.weather import build_session_weather
from gridcast.operators.grouping import Grouping
from gridcast.plans import changes, form
from gridcast.plans.entries import best_time_entries, with_race
from gridcast.plans.form import ADVANCED_FEATURES, FORM_FEATURES, FORM_INPUTS
from gridcast.plans.history import with_prior_season_stats
from gridcast.sources.output import JobOutput
from gridcast.sources.stored_table import StoredTable
from gridcast.sources.tables import TableLoader
from gridcast.workspace import materialise, tidy


def get_entries_with_weather(tables: TableLoader) -> DataFrame:
    """Return the entries used by the position model: those from races with weather data."""
    return form.build_position_dataset(
        tables["qualifying"], tables["races"], tables["race_weather"]
    )


def by_driver(tables: TableLoader) -> Grouping:
    return Grouping.of(tables["qualifying"], "driver_id")


def build_season_records(tables: TableLoader, *extra_columns: str) -> DataFrame:
    """Return entries that have a best time, with the driver's prior-season stats at the circuit."""
    entries = with_race(best_time_entries(tables["qualifying"]), tables["races"])
    columns = (
        "qualify_id",
        "driver_id",
        "circuit_id",
        "year",
        "best_time",
        *extra_columns,
    )
    return with_prior_season_stats(entries.select(*columns), by_driver(tables))


def asof_driver_form(spark: SparkSession, source: str) -> DataFrame:
    """Compute the driver's overall, circuit, wet, dry and recent form before each entry's date.

    Same-day entries are excluded to prevent target leakage from the race being predicted.
    """
    tables = TableLoader(spark, source)
    return form.with_form(
        get_entries_with_weather(tables).select(*FORM_INPUTS), by_driver(tables)
    )


def advanced_form_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute form features plus trend, team interaction, blended form, wet ratio and time variance."""
    tables = TableLoader(spark, source)
    entries = form.with_time_variance(get_entries_with_weather(tables))
    input_df = entries.select(*FORM_INPUTS, "qualifying_time_variance")
    return form.with_advanced_form(input_df, by_driver(tables)).select(
        "qualify_id", "driver_id", "position", *FORM_FEATURES, *ADVANCED_FEATURES
    )


def track_history_prior_years(spark: SparkSession, source: str) -> DataFrame:
    """Return each entry with its driver's mean and best time at that circuit in prior seasons."""
    return build_season_records(TableLoader(spark, source))


def driver_form_from_hourly_rain(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the race weather table from hourly readings, then use it to compute wet and dry form."""
    tables = TableLoader(spark, source)
    job_output = JobOutput(spark, output)
    build_session_weather(spark, source, job_output.folder)
    race_weather = TableLoader(spark, job_output.folder)["race_weather"]
    entries = form.build_position_dataset(
        tables["qualifying"], tables["races"], race_weather
    )
    return form.with_form(entries.select(*FORM_INPUTS), by_driver(tables))


@tidy
def refresh_driver_form(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update stored driver form with new races, late corrections and withdrawals.

    The first run stores the form keyed by driver, along with `entry_drivers`, an index of every
    driver each entry has been assigned to. Each run then reads only the driver histories, and
    upserts only the rows, that its change feed can affect.
    """
    tables = TableLoader(spark, source)
    job_output = JobOutput(spark, output)
    form_table = StoredTable(
        spark, job_output.path("driver_form"), changes.DRIVER_ENTRY
    )
    entry_index = StoredTable(
        spark, job_output.path("entry_drivers"), changes.DRIVER_ENTRY[::-1]
    )
    if not form_table.exists():
        form_table.create(
            materialise(changes.unchanged(asof_driver_form(spark, source)))
        )
    entry_index.create(form_table.read().select(*entry_index.key))

    latest_changes = materialise(changes.winning_changes(tables["qualifying_feed"]))
    incoming_keys = latest_changes.select(*entry_index.key)
    existing_keys = entry_index.rows_for(latest_changes.select("qualify_id"))
    # The index is append-only and written before the form, so an interrupted run loses no mappings.
    entry_index.merge(incoming_keys.subtract(existing_keys))
    driver_histories = materialise(
        form_table.rows_for(
            materialise(incoming_keys.union(existing_keys).select("driver_id"))
        )
    )
    updates = changes.form_updates(
        driver_histories, latest_changes, tables["races"], tables["race_weather"]
    )
    form_table.merge(materialise(updates))
    return changes.live(form_table.read()).select(*form.FORM_COLUMNS)
