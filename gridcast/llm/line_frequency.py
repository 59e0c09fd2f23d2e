"""Remove boilerplate lines (menus, footers, notices) that repeat across a host's documents.

Uses only built-in Spark functions. Lines are shuffled as 64-bit hashes and documents are flagged
from counts, so no text is shuffled unless the caller selects the cleaned text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.columns import let, get_unused_column_names
from gridcast.llm.skew import skew_aware_lookup
from gridcast.workspace import materialise, tidy


@dataclass(frozen=True)
class LineFrequencyLimits:
    """Thresholds for removing frequent lines and flagging depleted documents.

    A line is removed if it occurs in more than both `max_documents` and `max_share` of its host's
    documents. The share threshold is capped at `ceiling` documents, so it stops growing with the
    host: by default, a line found in six documents is removed regardless of host size.

    A document with removed lines is depleted if it retains fewer than `min_characters`, or less
    than `min_share`, of its normalised characters.
    """

    max_documents: int = 3
    max_share: float = 0.01
    min_characters: int = 40
    min_share: float = 0.3
    ceiling: int = 5


def normalise(line: Column) -> Column:
    """Lowercase the line, replace each number with 0, and collapse and trim whitespace."""
    masked_line = F.regexp_replace(F.lower(line), "[0-9]+", "0")
    return F.trim(
        F.regexp_replace(
            masked_line, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<! ))", " "
        )
    )


def _explode_and_hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with `key` as a hash of the host and normalised line."""
    lines = F.transform(F.split("text", "\n"), normalise)
    return (
        docs.select("doc_id", "host", "content", lines.alias("lines"))
        .withColumn("doc_characters", F.length(F.concat_ws("", "lines")))
        .select("*", F.posexplode_outer("lines").alias("number", "line"))
        .filter(F.col("line") != "")
        .withColumns(
            {"key": F.xxhash64("host", "line"), "characters": F.length("line")}
        )
        .drop("lines", "line")
    )


def _find_frequent_lines(
    docs: DataFrame, lines_df: DataFrame, limits: LineFrequencyLimits
) -> DataFrame:
    doc_count = F.count_distinct(F.coalesce("doc_id", "anonymous"))
    host_counts_df = materialise(
        docs.withColumn("anonymous", F.when(F.isnull("doc_id"), F.col("content")))
        .groupBy(F.col("host").alias("key"))
        .agg(doc_count.alias("value"))
        .withColumn("weight", F.col("value"))
    )
    candidates_df = (
        lines_df.withColumnRenamed("content", "anonymous")
        .groupBy("key", "host")
        .agg(doc_count.alias("weight"))
        .filter(F.col("weight") > limits.max_documents)
    )
    share_threshold = F.least(
        limits.max_share * F.col("host_documents"), F.lit(limits.ceiling)
    )
    return materialise(
        skew_aware_lookup(
            candidates_df, F.col("host"), host_counts_df, "host_documents", F.col("key")
        )
        .filter(F.col("weight") > share_threshold)
        .select("key", "weight", F.lit(True).alias("value"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda i: F.get(lines, i)), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


@tidy
def remove_frequent_lines(
    docs: DataFrame,
    limits: LineFrequencyLimits = LineFrequencyLimits(),
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Add `clean_text`, `n_removed_lines` and `depleted` to every row.

    Documents are identified by id, or by text if the id is null, so duplicate rows and lines
    repeated within a document count once. Rows with a null host are treated as one host. Blank
    lines are preserved. Null or empty text is returned unchanged and is not flagged as depleted.
    """
    numeric_id = F.col(doc_id).cast("long")
    host_hash = F.xxhash64(F.isnull(host), host)
    content_hash = F.xxhash64(host_hash, text)
    keyed_df = docs.select(numeric_id, host_hash, content_hash, text).toDF(
        "doc_id", "host", "content", "text"
    )
    lines_df = materialise(_explode_and_hash_lines(keyed_df))
    frequent_lines_df = _find_frequent_lines(keyed_df, lines_df, limits)
    remaining_chars = F.max("doc_characters") - F.sum("characters")
    min_chars = F.greatest(
        limits.min_share * F.max("doc_characters"), F.lit(limits.min_characters)
    )
    removals_df = materialise(
        skew_aware_lookup(
            lines_df,
            F.col("key"),
            frequent_lines_df,
            "frequent",
            F.struct("doc_id", "content"),
        )
        .filter("frequent")
        .select("doc_id", "content", "doc_characters", "number", "characters")
        .distinct()
        .groupBy("doc_id", "content")
        .agg(
            F.collect_list("number").alias("numbers"),
            (remaining_chars < min_chars).alias("depleted"),
        )
    )
    temp_cols = get_unused_column_names(
        docs, "doc_id", "content", "numbers", "depleted", "own_content"
    )
    removal_id, removal_hash, line_numbers, depleted, doc_hash = map(F.col, temp_cols)
    join_condition = numeric_id.eqNullSafe(removal_id) & (doc_hash == removal_hash)
    return (
        docs.withColumn(temp_cols[-1], content_hash)
        .join(removals_df.toDF(*temp_cols[:-1]), join_condition, "left")
        .withColumns(
            {
                "clean_text": _remove_lines(F.col(text), line_numbers),
                "n_removed_lines": F.coalesce(
                    F.array_size(line_numbers), F.lit(0)
                ).cast("long"),
                "depleted": F.coalesce(depleted, F.lit(False)),
            }
        )
        .drop(*temp_cols)
    )
