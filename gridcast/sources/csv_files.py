"""Read and write CSV files that have a header row and use \\N as the null marker."""

import csv
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.text import NULL_MARKER, null_if_marker
from gridcast.operators.joins import union_all
from gridcast.sources import filesystem
from gridcast.sources.schemas import SCHEMAS, TableSchema
from gridcast.sources.text_lines import has_odd_quotes, read_records
from gridcast.workspace import run_concurrently, materialise

_CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": NULL_MARKER}
_CSV_PARSE_OPTIONS = {
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": NULL_MARKER,
    "mode": "FAILFAST",
}

# Maximum file layouts per query plan; above this, they are materialised in batches.
MAX_LAYOUTS_PER_PLAN = 64


class _FileGroup(NamedTuple):
    """Files that share a layout. `files` holds their path hashes, or None for all files."""

    header: str
    spans_lines: bool
    example: str
    files: list[int] | None


def write_csv(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite `location` with CSV output, preserving whitespace, quotes and line breaks."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        partitionOverwriteMode="static",
    )
    writer.partitionBy(list(partition_by)).csv(location)


def read_header(spark: SparkSession, location: str) -> list[str]:
    return spark.read.options(**_CSV_OPTIONS).csv(location).columns


def to_snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def _file_filter(path_hashes: Iterable[int] | None) -> Column:
    """Build a predicate that Spark pushes down to file listing, so other files are never opened."""
    if path_hashes is None:
        return F.lit(True)
    in_list = ", ".join(f"{path_hash}L" for path_hash in path_hashes)
    return (
        F.expr(f"xxhash64(_metadata.file_path) IN ({in_list})")
        if in_list
        else F.lit(False)
    )


def _group_files_by_layout(
    spark: SparkSession, location: str, multiline: bool | None
) -> list[_FileGroup]:
    """Group files by header and by whether they contain multiline values, in a single scan."""
    lines = spark.read.text(location)
    line = F.col("value")
    is_non_blank = F.trim(line) != ""
    if multiline is not None and filesystem.is_file(spark, location):
        header_row = lines.filter(is_non_blank).first()
        return (
            [_FileGroup(header_row.value, multiline, location, None)]
            if header_row
            else []
        )

    is_first_block = F.col("_metadata.file_block_start") == 0
    file_layouts = (
        lines.select(
            F.col("_metadata.file_path").alias("file"),
            F.when(
                is_first_block & is_non_blank, F.monotonically_increasing_id()
            ).alias("place"),
            F.when(is_first_block, F.xxhash64(line)).alias("header"),
            (has_odd_quotes(line) if multiline is None else F.lit(multiline)).alias(
                "spans_lines"
            ),
        )
        .groupBy("file")
        .agg(
            # Aggregate the line's hash, because min_by on a string would force a sort of all lines.
            F.min_by("header", "place").alias("header"),
            F.bool_or("spans_lines").alias("spans_lines"),
        )
    )
    layouts = (
        file_layouts.dropna()
        .groupBy("header", "spans_lines")
        .agg(
            F.min("file").alias("example"),
            F.collect_list(F.xxhash64("file")).alias("files"),
        )
        .collect()
    )

    def build_group(
        header_hash: int, spans_lines: bool, example_path: str, path_hashes: list[int]
    ) -> _FileGroup:
        example_lines = lines.filter(F.col("_metadata.file_path") == example_path)
        header = example_lines.filter(F.xxhash64(line) == header_hash).first().value
        return _FileGroup(
            header, spans_lines, example_path, path_hashes if len(layouts) > 1 else None
        )

    return run_concurrently(
        spark, *(partial(build_group, *layout) for layout in layouts)
    )


def _resolve_file_schema(header: str, schema: TableSchema) -> TableSchema:
    """Derive a file's schema from its header. For duplicate names, the first column is used."""
    types = {}
    for index, raw_name in enumerate(next(csv.reader([header]))):
        name = raw_name if raw_name in schema.types else to_snake_case(raw_name)
        is_declared = name in schema.types and name not in types
        types |= (
            {name: schema.types[name]} if is_declared else {f"_other_{index}": "string"}
        )
    return TableSchema(types)


def _read_file_group(
    spark: SparkSession,
    location: str,
    schema: TableSchema,
    group: _FileGroup,
    split_files: bool,
) -> DataFrame:
    file_schema = _resolve_file_schema(group.header, schema)
    reader = spark.read.options(
        **_CSV_PARSE_OPTIONS, header=True, multiLine=group.spans_lines
    )
    native_df = reader.csv(location, file_schema.ddl)
    conformed_df = schema.conform(
        native_df.filter(_file_filter(group.files)), group.example
    )
    # Only Spark's native reader discovers partition columns from directory names.
    if not (split_files and group.spans_lines) or len(native_df.columns) > len(
        file_schema.types
    ):
        return conformed_df

    records = read_records(spark, location, _file_filter(group.files))
    parsed_df = records.rows.select(
        F.inline(F.array(F.from_csv("record", file_schema.ddl, _CSV_PARSE_OPTIONS)))
    )
    unsplit_hashes = [
        path_hash
        for (path_hash,) in records.undivided.select(F.xxhash64("file")).collect()
    ]
    return schema.conform(
        parsed_df.union(native_df.filter(_file_filter(unsplit_hashes))), group.example
    )


def read_csv(
    spark: SparkSession,
    location: str,
    schema: TableSchema,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file or directory, resolving each file's columns from its own header.

    Headers may use `raceId` or `race_id`, list columns in any order and include extra columns.
    A missing required column, or a value that does not match its declared type, fails the job.

    Files are split across tasks even if they contain multiline values, unless they also have
    quotes inside unquoted values. `multiline` overrides auto-detection: False assumes there are
    no multiline values, and True reads each file in a single task.
    """
    groups = _group_files_by_layout(spark, location, multiline)
    dfs = [
        _read_file_group(spark, location, schema, group, not multiline)
        for group in groups
    ]
    while len(dfs) > MAX_LAYOUTS_PER_PLAN:
        materialised_df = materialise(union_all(dfs[:MAX_LAYOUTS_PER_PLAN]))
        dfs = [*dfs[MAX_LAYOUTS_PER_PLAN:], materialised_df]
    combined_df = union_all(dfs or [schema.empty(spark)])
    string_cols = [name for name, dtype in schema.types.items() if dtype == "string"]
    return combined_df.withColumns(
        {name: null_if_marker(F.col(name)) for name in string_cols}
    )


def read_matrix(spark: SparkSession, location: str) -> tuple[DataFrame, list[str], str]:
    """Read a numeric matrix whose last column is the target; return (df, feature names, target).

    Column order is significant, so a file with a mismatched header fails the job.
    """
    columns = read_header(spark, location) if filesystem.exists(spark, location) else []
    if len(columns) < 2:
        raise FileNotFoundError(f"No matrix of features and a target at {location}")
    schema = TableSchema(dict.fromkeys(columns, "double"))
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
    return reader.csv(location, schema.ddl), columns[:-1], columns[-1]


def load_catalog(
    spark: SparkSession,
    catalog: Mapping[str, str],
    schemas: Mapping[str, TableSchema] = SCHEMAS,
    multiline: bool | None = None,
) -> dict[str, DataFrame]:
    """Load each catalog table. A missing path yields an empty DataFrame with the declared schema."""

    def load_table(name: str, location: str) -> DataFrame:
        if not filesystem.exists(spark, location):
            return schemas[name].empty(spark)
        return read_csv(spark, location, schemas[name], multiline)

    loaders = (partial(load_table, *entry) for entry in catalog.items())
    return dict(zip(catalog, run_concurrently(spark, *loaders)))
