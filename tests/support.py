"""Test helpers for writing small tables, running reference SQL and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from gridcast.definitions import build_sql
from gridcast.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table. Columns missing from a row are null."""
    for name, rows in tables.items():
        fields = [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in SCHEMAS[name].types.items()
        ]
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), part_path)
    return str(folder)


def run_duckdb_query(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def run_reference_sql(folder: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL against the tables in `folder`."""
    return run_duckdb_query(folder, build_sql(job_name))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by non-float columns first, so rounding errors cannot reorder them."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*sorted_table.to_pydict().values()))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            cells = zip(actual.column_names, actual_row, expected_row)
            mismatches = {
                name: (left, right)
                for name, left, right in cells
                if not _values_match(left, right)
            }
            assert not mismatches, f"{mismatches} in {actual_row}"


def read_report(output_dir: Path, name: str) -> dict:
    return json.loads((Path(output_dir) / "reports" / f"{name}.json").read_text())


def r2_score(actual, predicted) -> float:
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)


@contextmanager
def started(steps: Mapping[object, Callable]) -> Iterator[dict[object, Future]]:
    """Submit steps to a thread pool and yield their futures for tests to wait on.

    Small Spark jobs are mostly idle between stages, so running them concurrently saves time.
    """
    pool = ThreadPoolExecutor(4)
    try:
        yield {key: pool.submit(step) for key, step in steps.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def make_df(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from per-column values, treating None as null."""
    return spark.createDataFrame(pa.table(columns))


def values(df: DataFrame, column: str, order_by: str = "id") -> list:
    return df.toArrow().sort_by(order_by)[column].to_pylist()


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _iter_plan_nodes(df: DataFrame) -> Iterator[tuple]:
    """Execute `df` and yield each node of its final physical plan with its ancestors' names."""

    def walk(node, ancestors: tuple[str, ...]) -> Iterator[tuple]:
        name = node.getClass().getSimpleName()
        yield node, ancestors
        if name == "AdaptiveSparkPlanExec":
            children = [node.executedPlan()]
        elif name.endswith("QueryStageExec"):
            children = [node.plan()]
        else:
            children = [
                node.children().apply(index) for index in range(node.children().size())
            ]
        for child in children:
            yield from walk(child, (name, *ancestors))

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan(), ())


class FileScan(NamedTuple):
    """A file scan's location, output row count and downstream operators (nearest first)."""

    location: str
    rows: int
    feeds: tuple[str, ...]


def get_file_scans(df: DataFrame) -> list[FileScan]:
    return [
        FileScan(
            node.relation().location().rootPaths().mkString(" "),
            node.metrics().apply("numOutputRows").value(),
            ancestors,
        )
        for node, ancestors in _iter_plan_nodes(df)
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ]


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Record the DataFrames written to Parquet inside the `with` block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_write)
        yield written_dfs


def get_input_files(dfs: Iterable[DataFrame], path_substring: str) -> set[str]:
    return {file for df in dfs for file in df.inputFiles() if path_substring in file}
