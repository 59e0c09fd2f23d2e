"""Read lines and quoted records from text files, tracking line order across input splits.

Spark reads a large file as byte-range splits, and a task cannot know how many lines precede its
split or whether it starts inside quotes. Each chunk of a split's lines is therefore aggregated
first, and a prefix sum over the few resulting rows per file gives each chunk its line offset and
quote state.
"""

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.text import is_csv_record
from gridcast.operators.joins import lookup, union_all
from gridcast.sources.filesystem import get_total_size
from gridcast.workspace import materialise

# Target number of bytes sorted per task, and maximum number of lines per chunk.
TASK_BYTES = 64 << 20
LINES_PER_CHUNK = 16_384

# Spark's open cost adds megabytes per file, so coalesce small files into tasks of this actual size.
_MIN_BYTES_PER_TASK = 8 << 20

_CHUNK_KEYS = ["file", "range_start", "stretch"]

# Sort overhead per line, excluding its text and file path.
_LINE_OVERHEAD_BYTES = 128

_BYTE_ORDER_MARK = "\ufeff"


def has_odd_quotes(line: Column) -> Column:
    """Return whether a line has an odd number of double quotes, which toggles the quote state."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List every `file` at a location, including empty ones, in `_metadata.file_path` format."""
    paths = [
        file.replace(":///", ":/", 1) for file in spark.read.text(location).inputFiles()
    ]
    return spark.createDataFrame(pa.table({"file": pa.array(paths, pa.string())}))


def _read_lines_with_positions(
    spark: SparkSession, location: str, chosen: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the LF-delimited lines with line numbers and prefix sums, plus per-chunk stats."""
    text = F.col("text")
    raw_lines = (
        spark.read.text(location, lineSep="\n")
        .filter(chosen)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("range_start"),
            "_metadata.file_size",
            F.col("value").alias("text"),
        )
    )
    tasks_by_size = math.ceil(get_total_size(spark, location) / _MIN_BYTES_PER_TASK)
    coalesced = raw_lines.coalesce(
        max(2 * spark.sparkContext.defaultParallelism, tasks_by_size)
    )
    # Split boundaries depend on the cluster size, so materialise the lines to keep them stable.
    lines = materialise(coalesced.withColumn("place", F.monotonically_increasing_id()))
    lines = lines.withColumn("stretch", F.expr(f"place div {LINES_PER_CHUNK}"))
    by_file = Window.partitionBy("file")
    preceding = by_file.orderBy("range_start", "stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    count = F.count("*")
    size = F.sum(F.octet_length(text) + 1)
    chunk_stats = lines.groupBy(*_CHUNK_KEYS).agg(
        (F.zeroifnull(F.sum(count).over(preceding)) + 1 - F.min("place")).alias(
            "shift"
        ),
        F.zeroifnull(F.sum(F.count_if(has_odd_quotes(text))).over(preceding)).alias(
            "odd_before"
        ),
        F.sum(count).over(by_file).alias("file_lines"),
        (F.max("file_size") - F.sum(size).over(by_file)).alias("unread_bytes"),
        (size + count * (F.octet_length("file") + _LINE_OVERHEAD_BYTES)).alias(
            "sorted_bytes"
        ),
    )
    chunk_stats = materialise(chunk_stats)
    joined = lookup(lines, chunk_stats.drop("sorted_bytes"), _CHUNK_KEYS)
    return joined.withColumn("line_no", F.col("place") + F.col("shift")), chunk_stats


def _repartition_by_chunk(lines: DataFrame, chunk_stats: DataFrame) -> DataFrame:
    """Repartition by chunk, scaling with data size instead of the session's shuffle partitions."""
    num_chunks, size = chunk_stats.agg(
        F.count("*"), F.zeroifnull(F.sum("sorted_bytes"))
    ).first()
    tasks = max(
        lines.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TASK_BYTES)
    )
    return lines.repartition(max(1, min(num_chunks, tasks)), *_CHUNK_KEYS)


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read every `line` with its `file` and 1-based `line_no`. Lines end in LF or CRLF.

    Spark's reader drops the byte order mark (BOM) and does not report whether the last line was
    terminated. For an uncompressed file, both are inferred from the file size, so its lines are
    returned exactly as written.
    """
    text = F.col("text")
    unread = F.col("unread_bytes")
    bom_size = len(_BYTE_ORDER_MARK.encode())
    is_unterminated = (F.col("line_no") == F.col("file_lines")) & unread.isin(
        -1, bom_size - 1
    )
    has_bom = (F.col("line_no") == 1) & unread.isin(bom_size, bom_size - 1)
    line = F.concat(
        F.when(has_bom, _BYTE_ORDER_MARK).otherwise(""),
        F.when(is_unterminated, text).otherwise(_strip_carriage_return(text)),
    )
    lines, _ = _read_lines_with_positions(spark, location, chosen=F.lit(True))
    return lines.select("file", "line_no", line.alias("line"))


class RecordSplitResult(NamedTuple):
    """Each non-header `record` of the files that could be split, and each `file` that could not."""

    rows: DataFrame
    undivided: DataFrame


def read_records(
    spark: SparkSession, location: str, chosen: Column
) -> RecordSplitResult:
    """Read the non-blank, possibly multiline CSV records of the files matching `chosen`.

    Lines with an odd number of quotes alternately open and close a record. This only holds when
    quotes enclose whole values, so each line is validated before any lines are concatenated. A
    stray quote therefore never merges the rest of its file into one record.
    """
    text = F.col("text")
    is_odd = F.col("odd")
    odd_count = F.col("odd_lines")
    by_chunk = Window.partitionBy(*_CHUNK_KEYS).orderBy("place")
    cumulative = by_chunk.rowsBetween(Window.unboundedPreceding, 0)
    ends_quoted = odd_count % 2 == 1
    starts_quoted = ends_quoted != is_odd
    line = _strip_carriage_return(text)
    balanced_line = F.concat_ws(
        "", F.when(starts_quoted, '"'), line, F.when(ends_quoted, '"')
    )
    is_single_line = ~is_odd & ~ends_quoted
    lines = materialise(
        _repartition_by_chunk(*_read_lines_with_positions(spark, location, chosen))
        .withColumn("odd", has_odd_quotes(text))
        .withColumn(
            "odd_lines", F.col("odd_before") + F.count_if(is_odd).over(cumulative)
        )
        .filter(~is_single_line | (F.trim(line) != ""))
        .select(
            *("file", "line_no", text, is_odd),
            F.when(~is_single_line, F.shiftright(odd_count + 1, 1)).alias("part_of"),
            (
                is_single_line & ~line.contains("\r") | is_csv_record(balanced_line)
            ).alias("sound"),
        )
    )
    is_valid = (F.bool_and("sound") & (F.count_if(is_odd) % 2 == 0)).alias("trusted")
    files = materialise(
        lines.groupBy("file").agg(is_valid, F.min("line_no").alias("header_line"))
    )

    lines = lookup(lines, files.filter("trusted"), ["file"], "inner")
    ordered = F.sort_array(F.collect_list(F.struct("line_no", text)))
    multiline_records = (
        lines.filter(F.isnotnull("part_of"))
        .groupBy("file", "header_line", "part_of")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(ordered["text"], "\n").alias("text"),
        )
    )
    records = union_all([lines.filter(F.isnull("part_of")), multiline_records])
    body = records.filter(F.col("line_no") > F.col("header_line")).select(
        line.alias("record")
    )
    return RecordSplitResult(body, files.filter(~F.col("trusted")).select("file"))
