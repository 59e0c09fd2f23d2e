"""Match free-text names against a reference table using only equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.joins import lookup

# Length of the prefix (anchor) used as the join key between search terms and positions in a name.
_ANCHOR_CHARS = 3


def _find_substring_matches(terms_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return the lowest full-match and substring-match ids for each `_folded` term in a name.

    Comparing every term with every name would require a cross join. Instead, each position in a
    name looks up the lengths of the terms sharing its prefix and extracts one substring per
    length. The cost per name therefore depends on its length, not on the number of terms.
    """
    term, name = F.col("_folded"), F.col("name")
    term_lengths_df = terms_df.groupBy(
        F.left(term, F.lit(_ANCHOR_CHARS)).alias("anchor")
    ).agg(F.collect_set(F.length(term)).alias("lengths"))
    start = F.col("start")
    remaining = F.length(name) - F.col("start") + 1
    # Short terms act as their own anchor; the empty term is only checked at the first position.
    anchor_lengths = F.sequence(
        F.least(start - 1, F.lit(1)), F.least(remaining, F.lit(_ANCHOR_CHARS))
    )
    start_positions = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    anchors_df = (
        names_df.withColumn("start", F.explode(start_positions))
        .withColumn("anchor_length", F.explode(anchor_lengths))
        .select(
            "id",
            name,
            start,
            F.substr(name, start, F.col("anchor_length")).alias("anchor"),
        )
    )
    length = F.col("length")
    # Use an outer join so Spark cannot broadcast the anchors: its size estimate does not account
    # for the rows added by exploding the names.
    substrings_df = (
        lookup(anchors_df, term_lengths_df, ["anchor"])
        .withColumn("length", F.explode_outer("lengths"))
        .filter(length <= remaining)
        .select(
            F.substr(name, start, length).alias("_folded"),
            F.when(length == F.length(name), F.col("id")).alias("whole_id"),
            "id",
        )
    )
    return substrings_df.groupBy(term).agg(
        F.min("whole_id").alias("_case_id"), F.min("id").alias("_partial_id")
    )


def best_match_columns(id_column: str) -> list[Column]:
    """Return the `match_kind` and id columns for the highest-priority tier with a match."""
    tiers = {"exact": "_exact_id", "case": "_case_id", "partial": "_partial_id"}
    tier_labels = (
        F.when(F.isnotnull(match_id), tier) for tier, match_id in tiers.items()
    )
    match_kind = F.coalesce(*tier_labels, F.lit("none"))
    return [
        match_kind.alias("match_kind"),
        F.coalesce(*tiers.values()).alias(id_column),
    ]


def resolve_names(
    df: DataFrame,
    query_column: str,
    reference_df: DataFrame,
    name_column: str,
    id_column: str,
) -> DataFrame:
    """Add `match_kind` and the id of the reference record that matches each row's query text.

    Tiers are tried in order: `exact`, `case` (case-insensitive), then `partial` (case-insensitive
    substring). Unmatched rows get `none`. Ties within a tier resolve to the lowest id.
    """
    exact_df = reference_df.groupBy(F.col(name_column).alias(query_column)).agg(
        F.min(id_column).alias("_exact_id")
    )
    names_df = exact_df.select(
        F.lower(query_column).alias("name"), F.col("_exact_id").alias("id")
    )
    # Force sort-merge joins. Spark estimates both tables from the compressed reference files and
    # would broadcast them, but the names are far larger in memory, and their substrings more so.
    queries_df = lookup(df, exact_df.hint("merge"), [query_column]).withColumn(
        "_folded", F.lower(query_column)
    )
    substring_matches_df = _find_substring_matches(
        queries_df.filter(F.isnull("_exact_id")), names_df
    )
    matches_df = lookup(queries_df, substring_matches_df.hint("merge"), ["_folded"])
    return matches_df.select(*df.columns, *best_match_columns(id_column))
