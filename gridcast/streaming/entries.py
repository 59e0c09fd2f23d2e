"""Streaming jobs that incrementally update qualifying entries and driver form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.plans import changes, deliveries, running_form
from gridcast.plans.entries import timed_entries, with_race
from gridcast.sources.output import JobOutput
from gridcast.sources.schemas import SCHEMAS
from gridcast.sources.stored_table import StoredTable
from gridcast.sources.tables import TableLoader
from gridcast.streaming.runner import empty_table, run_available
from gridcast.workspace import materialise

_LINE_KEY_SCHEMA = "file_id bigint, line_no int"
_FILE_RECORD_SCHEMA = (
    "file_id bigint, file_name string, status string, missing_columns string, "
    "accepted_lines bigint, refused_lines bigint"
)


def stream_ingest_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each incoming file exactly once and record its status in an audit table.

    Appends to the stored tables `entries`, `refused_lines` and `files`.
    """
    out = JobOutput(spark, output)
    entries_table = empty_table(
        out, "entries", f"{_LINE_KEY_SCHEMA}, {SCHEMAS['qualifying'].ddl}"
    )
    rejected_table = empty_table(out, "refused_lines", _LINE_KEY_SCHEMA)
    audit_table = empty_table(out, "files", _FILE_RECORD_SCHEMA)

    def process_batch(batch: DataFrame) -> dict[StoredTable, DataFrame]:
        checked_files = deliveries.check_headers(batch)
        lines = materialise(deliveries.parse_lines(checked_files))
        return {
            entries_table: deliveries.accepted_entries(lines),
            rejected_table: deliveries.rejected_lines(lines),
            audit_table: deliveries.summarise_files(checked_files, lines),
        }

    file_stream = TableLoader(spark, source).stream("qualifying_files", files_per_batch)
    run_available(file_stream, out, "files", process_batch)
    audit_df = audit_table.read()
    rejection_counts = audit_df.agg(
        F.count_if(F.col("status") != "ok").alias("refused_files"),
        F.coalesce(F.sum("refused_lines"), F.lit(0)).alias("refused_lines"),
    )
    out.report("ingest", **rejection_counts.first().asDict())
    return audit_df.select("file_id", "status", "accepted_lines", "refused_lines")


def stream_qualifying_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply the change data capture (CDC) feed to the stored qualifying entries.

    The state store holds the latest change for every entry seen in the feed, including deletes.
    Stale and duplicate changes are discarded there, so a micro-batch never reads the target table.
    """
    tables = TableLoader(spark, source)
    out = JobOutput(spark, output)
    target = StoredTable(spark, out.path("qualifying"), ["qualify_id"])
    target.create(changes.unchanged(tables["qualifying"]))
    latest_changes = changes.winning_changes(
        tables.stream("qualifying_feed", files_per_batch)
    )
    run_available(
        latest_changes, out, "qualifying", lambda batch: {target: batch}, "update"
    )
    return changes.live(target.read()).select(
        *SCHEMAS["qualifying"].types, F.col("change_id").alias("last_change_id")
    )


def stream_driver_form(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each driver's current form from entries that may arrive out of order."""
    tables = TableLoader(spark, source)
    out = JobOutput(spark, output)
    target = empty_table(out, "driver_form", running_form.SUMMARY_SCHEMA, ["driver_id"])

    def process_batch(batch: DataFrame) -> dict[StoredTable, DataFrame]:
        entries = materialise(with_race(batch, tables["races"], ["date"], "inner"))
        batch_summaries = running_form.summarise_drivers(entries)
        return {
            target: running_form.merge_summaries(
                batch_summaries, target.rows_for(entries)
            )
        }

    timed_stream = timed_entries(tables.stream("qualifying", files_per_batch))
    entry_stream = timed_stream.select("qualify_id", "race_id", "driver_id", "position")
    run_available(entry_stream, out, "driver_form", process_batch)
    return running_form.current_form(target.read())
