"""Backfill the entries table from an archive directory of CSV files, each with its own header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.text import to_integer
from gridcast.operators.joins import lookup
from gridcast.plans import changes, deliveries
from gridcast.plans.entries import ENRICHED_COLUMNS, with_race
from gridcast.sources.schemas import SCHEMAS


def check_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add each file's `header`, validation `status` and a `file_id` parsed from its name."""
    header_lines_df = lines_df.filter(F.col("line_no") == 1).select("file", "line")
    stem = F.substring_index(F.substring_index("file", "/", -1), ".", 1)
    files_with_id_df = files_df.join(header_lines_df, "file", "left").withColumn(
        "file_id", to_integer(stem)
    )
    return deliveries.with_header(
        files_with_id_df, F.col("line"), F.isnull("line")
    ).drop("line")


def parse_lines(lines_df: DataFrame, checked_files_df: DataFrame) -> DataFrame:
    """Parse lines as `deliveries.parse_lines` does, joining each to its file's header layout."""
    layouts_df = deliveries.get_file_layouts(checked_files_df, "file", "file_id")
    data_lines_df = lookup(
        lines_df.filter(F.col("line_no") > 1), layouts_df, ["file"], "inner"
    )
    return deliveries.parse_typed_lines(data_lines_df, "file", "file_id", "line_no")


def latest_archived_entries(lines_df: DataFrame) -> DataFrame:
    """Keep the latest accepted line per id, with the accepted line count as `archive_lines`.

    Lines are ordered by `file_id` (nulls first), then file path, then line number.
    """
    value_columns = [
        name
        for name in (*SCHEMAS["qualifying"].types, "file_id")
        if name != "qualify_id"
    ]
    latest = F.max_by(F.struct(*value_columns), F.struct("file_id", "file", "line_no"))
    return (
        lines_df.filter("accepted")
        .groupBy("qualify_id")
        .agg(latest.alias("latest"), F.count("*").alias("archive_lines"))
        .select("qualify_id", "latest.*", "archive_lines")
    )


def build_upserts(
    existing_df: DataFrame, archived_df: DataFrame, races_df: DataFrame
) -> DataFrame:
    """Build the rows to upsert, given the target table's existing rows for the archived ids.

    Entries missing from the table are inserted and flagged `is_new`. Existing entries, including
    withdrawn ones, keep their values and are updated only if `archive_lines` has changed.
    """
    inserts_df = with_race(
        archived_df.join(existing_df, "qualify_id", "left_anti"), races_df
    )
    inserts_df = changes.as_first_stored(
        inserts_df.select(*ENRICHED_COLUMNS, "file_id", "archive_lines")
    )
    existing_count = (
        F.col("archive_lines")
        if "archive_lines" in existing_df.columns
        else F.lit(None)
    )
    line_counts_df = archived_df.select(
        "qualify_id", F.col("archive_lines").alias("lines")
    )
    updates_df = (
        existing_df.join(line_counts_df, "qualify_id")
        .filter(~F.col("lines").eqNullSafe(existing_count))
        .withColumns({"archive_lines": F.col("lines"), "is_new": F.lit(False)})
        .drop("lines")
    )
    return inserts_df.withColumn("is_new", F.lit(True)).unionByName(
        updates_df, allowMissingColumns=True
    )
