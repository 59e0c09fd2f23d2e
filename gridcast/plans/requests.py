"""Resolve free-text forecast requests into drivers, circuits and weather flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import flag
from gridcast.functions.text import full_name, is_blank, split_list, strip
from gridcast.functions.weather import session_flags
from gridcast.operators.joins import lookup
from gridcast.operators.matching import resolve_names
from gridcast.operators.ordering import NumberedRows, number_rows


def deduplicate_requests(requests: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per request. Duplicates are exact, so comparing `columns` is sufficient."""
    return requests.select("request_id", *columns).distinct()


def driver_names(drivers: DataFrame) -> DataFrame:
    name = full_name(F.col("forename"), F.col("surname"))
    return drivers.select("driver_id", name.alias("full_name"))


def weather_flags(requests: DataFrame) -> DataFrame:
    """Return the model's weather flags for each request. Any expected rain counts as wet."""
    is_raining = flag(strip(F.col("raining")).isin("y", "Y")).alias("is_raining")
    return deduplicate_requests(requests, *session_flags(0.0), is_raining)


def extract_circuit_inputs(requests: DataFrame) -> DataFrame:
    """Return each request's circuit input (`typed`) and search term (`sought`, null if blank)."""
    circuit_inputs = deduplicate_requests(
        requests, strip(F.col("circuit_name")).alias("typed")
    )
    return circuit_inputs.withColumn("sought", F.nullif("typed", F.lit("")))


def extract_driver_inputs(requests: DataFrame) -> DataFrame:
    """Explode each request's driver list into names (`typed`) with a 1-based index (`slot`)."""
    driver_lists = deduplicate_requests(
        requests.filter(~is_blank(F.col("driver_names"))), "driver_names"
    )
    return driver_lists.select(
        "request_id",
        F.posexplode(split_list(F.col("driver_names"))).alias("slot", "typed"),
    ).withColumn("slot", F.col("slot") + 1)


def resolve_circuits(requests: DataFrame, circuits: DataFrame) -> DataFrame:
    """Resolve each request's `typed` circuit to an id and match kind. Blank inputs never match."""
    circuit_inputs = extract_circuit_inputs(requests)
    return resolve_names(
        circuit_inputs, "sought", circuits, "circuit_ref", "circuit_id"
    ).drop("sought")


def resolve_drivers(requests: DataFrame, drivers: DataFrame) -> DataFrame:
    """Resolve each `typed` driver to an id and match kind, with one row per request and `slot`."""
    driver_inputs = extract_driver_inputs(requests)
    return resolve_names(
        driver_inputs, "typed", driver_names(drivers), "full_name", "driver_id"
    )


def current_field(
    qualifying: DataFrame, races: DataFrame | None = None
) -> NumberedRows:
    """Return the drivers in the latest race that has entries, numbered by id in `slot`.

    `races` can be omitted if the entries are already enriched.
    """
    if races is None:
        races_with_entries = qualifying.filter(F.isnotnull("date"))
    else:
        race_ids = qualifying.select("race_id").distinct()
        races_with_entries = races.join(race_ids.hint("merge"), "race_id", "left_semi")
    latest_race = (
        races_with_entries.orderBy(F.desc("date"), F.desc("race_id"))
        .select("race_id")
        .first()
    )
    is_latest_race = (
        F.col("race_id") == latest_race.race_id if latest_race else F.lit(False)
    )
    drivers = qualifying.filter(is_latest_race).select("driver_id").distinct()
    numbered, count = number_rows(drivers, ["driver_id"], "slot")
    return NumberedRows(numbered.withColumn("slot", F.col("slot").cast("int")), count)


def cross_join_field(df: DataFrame, field: NumberedRows) -> DataFrame:
    """Repeat each row for every driver in the field, adding `slot` and `driver_id`."""
    slots = F.when(F.lit(field.count > 0), F.sequence(F.lit(1), F.lit(field.count)))
    return lookup(df.withColumn("slot", F.explode(slots)), field.rows, ["slot"])


def build_candidates(
    requests: DataFrame,
    circuit_matches: DataFrame,
    driver_matches: DataFrame,
    field: NumberedRows,
) -> DataFrame:
    """Build the driver-circuit pairs to score from `resolve_circuits` and `resolve_drivers` output.

    Requests with no driver names default to the current field and are flagged with `is_default`.
    """
    default_requests = deduplicate_requests(
        requests.filter(is_blank(F.col("driver_names")))
    )
    request_drivers = (
        driver_matches.filter(F.isnotnull("driver_id"))
        .select("request_id", "slot", "driver_id", F.lit(False).alias("is_default"))
        .unionByName(
            cross_join_field(default_requests, field).withColumn(
                "is_default", F.lit(True)
            )
        )
    )
    request_circuits = circuit_matches.filter(F.isnotnull("circuit_id")).select(
        "request_id", "circuit_id"
    )
    # Hint a sort-merge join: Spark's size estimates miss the fan-out from requests to drivers,
    # so it might broadcast either side.
    return lookup(
        request_drivers, request_circuits.hint("merge"), ["request_id"], "inner"
    ).select("request_id", "slot", "circuit_id", "driver_id", "is_default")


def unmatched_names(circuit_matches: DataFrame, driver_matches: DataFrame) -> DataFrame:
    """Return the circuit and driver inputs that could not be resolved."""
    all_matches = circuit_matches.withColumn("kind", F.lit("circuit")).unionByName(
        driver_matches.withColumn("kind", F.lit("driver")), allowMissingColumns=True
    )
    return all_matches.filter(F.col("match_kind") == "none").select(
        "request_id", "kind", "slot", "typed"
    )
