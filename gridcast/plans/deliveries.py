"""Parse incoming CSV files of entries, stored one file per row, using column expressions.

Spark's CSV reader is unsuitable here: it applies one schema to all files, whereas each file has its
own header, and it does not report the file and line number of a malformed record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.text import (
    CSV_FIELD_PATTERN,
    matches,
    null_if_marker,
    to_integer,
)
from gridcast.sources.schemas import SCHEMAS

# Required CSV header names, mapped to their target columns.
REQUIRED_HEADERS = {
    "qualifyId": "qualify_id",
    "raceId": "race_id",
    "driverId": "driver_id",
    "constructorId": "constructor_id",
    "number": "number",
    "position": "position",
    "q1": "q1",
    "q2": "q2",
    "q3": "q3",
}

_COLUMN_TYPES = SCHEMAS["qualifying"].types


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def with_header(files_df: DataFrame, first_line: Column, is_empty: Column) -> DataFrame:
    """Add each file's parsed `header`, `missing_columns` and validation `status`."""
    raw_names = F.split(F.coalesce(first_line, F.lit("")), ",")
    header = F.transform(
        raw_names, lambda name: F.regexp_replace(name, r'(?s)\A"(.*)"\z', "$1")
    )
    missing_columns = F.array_join(
        F.array_except(F.lit(list(REQUIRED_HEADERS)), "header"), ","
    )
    status = F.when(is_empty, "empty").when(F.col("missing_columns") != "", "rejected")
    return (
        files_df.withColumn("header", header)
        .withColumn("missing_columns", missing_columns)
        .withColumn("status", status.otherwise("ok"))
    )


def check_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's `header`, `body` lines, `missing_columns`, `status` and `data_lines`."""
    content = F.coalesce("content", F.lit(""))
    lines = F.col("_lines")
    return (
        with_header(
            files_df.withColumn("_lines", F.split(content, r"\r?\n")),
            lines[0],
            content == "",
        )
        .withColumn("body", F.slice(lines, 2, F.size(lines)))
        .withColumn("data_lines", F.size(F.array_remove("body", "")).cast("bigint"))
        .drop("_lines")
    )


def get_file_layouts(
    checked_files_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return each valid file's field count (`width`) and required column positions (`places`)."""
    positions = F.array(
        *(F.array_position("header", name).cast("int") for name in REQUIRED_HEADERS)
    )
    valid_files_df = checked_files_df.filter(F.col("status") == "ok")
    return valid_files_df.select(
        *passthrough_columns, F.size("header").alias("width"), positions.alias("places")
    )


def parse_lines(checked_files_df: DataFrame) -> DataFrame:
    """Apply `parse_typed_lines` to files with a valid header, keyed by `file_id` and `line_no`."""
    lines_df = get_file_layouts(checked_files_df, "file_id", "body").select(
        "file_id", "width", "places", F.posexplode("body").alias("index", "line")
    )
    return parse_typed_lines(
        lines_df.withColumn("line_no", F.col("index") + 2), "file_id", "line_no"
    )


def parse_typed_lines(lines_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each non-empty `line` into typed columns using its file's layout.

    A line is `accepted` if its quoting is valid, its field count matches the header, its ids are
    integers, and its number and position are integers or missing. Rejected lines have null values.
    """
    line = F.col("line")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = matches(
        line, f"(?:{CSV_FIELD_PATTERN})(?:,(?:{CSV_FIELD_PATTERN}))*+"
    )
    fields_df = lines_df.filter(line != "").withColumn(
        "fields", F.when(has_valid_quoting, fields)
    )
    raw_values_df = fields_df.withColumns(
        {
            column: _unquote(F.try_element_at("fields", F.col("places")[index]))
            for index, column in enumerate(REQUIRED_HEADERS.values())
        }
    )

    is_valid = F.size("fields") == F.col("width")
    typed_columns = {}
    for column, dtype in _COLUMN_TYPES.items():
        text = null_if_marker(F.col(column))
        typed_columns[f"_{column}"] = (
            text if dtype == "string" else to_integer(F.col(column), dtype)
        )
        if dtype == "bigint":
            is_valid &= F.isnotnull(f"_{column}")
        elif dtype == "int":
            is_valid &= F.isnotnull(f"_{column}") | text.isNull()

    accepted = F.col("accepted")
    return (
        raw_values_df.withColumns(typed_columns)
        .withColumn("accepted", F.coalesce(is_valid, F.lit(False)))
        .select(
            *passthrough_columns,
            accepted,
            *(
                F.when(accepted, F.col(f"_{column}")).alias(column)
                for column in _COLUMN_TYPES
            ),
        )
    )


def accepted_entries(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("accepted").drop("accepted")


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~F.col("accepted")).select("file_id", "line_no")


def summarise_files(checked_files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each file's status and its accepted and rejected line counts."""
    counts_df = lines_df.groupBy("file_id").agg(
        F.count_if("accepted").alias("accepted_lines"),
        F.count_if(~F.col("accepted")).alias("refused_lines"),
    )
    files_df = checked_files_df.select(
        "file_id", "file_name", "status", "missing_columns"
    )
    return files_df.join(counts_df, "file_id", "left").fillna(
        0, ["accepted_lines", "refused_lines"]
    )
