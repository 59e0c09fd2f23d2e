"""Tests for the generic operators against NumPy and plain Python reference implementations."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcast.operators import encoding, ordering, profiling, splits, summaries
from gridcast.operators.grouping import Grouping
from gridcast.operators.joins import lookup
from gridcast.operators.matching import resolve_names
from gridcast.operators.scaling import Scaler, align_columns
from gridcast.operators.selection import column_quantiles
from tests.support import make_df, values


@pytest.fixture(scope="module")
def events():
    """Events sorted by (time, id), with tied times, nullable values and about half the rows on key 0."""
    rng = random.Random(5)
    return [
        {
            "id": event_id,
            "key": rng.choice([0, rng.randrange(1, 30)]),
            "time": event_id // 25,
            "value": rng.choice([None, *range(9)]),
        }
        for event_id in range(400)
    ]


@pytest.fixture(scope="module")
def rows(spark, events):
    return spark.createDataFrame(
        pa.Table.from_pylist(random.Random(1).sample(events, len(events)))
    )


def get_events_with_same_key(event, events):
    return [other for other in events if other["key"] == event["key"]]


def get_non_null_values(events):
    return [event["value"] for event in events if event["value"] is not None]


def test_number_rows(rows):
    numbered_df, count = ordering.number_rows(rows, [F.desc("id")], "number")
    assert (count, values(numbered_df, "number")) == (400, list(range(400, 0, -1)))


def test_number_rows_handles_empty_input(rows):
    numbered_df, count = ordering.number_rows(rows.filter("id < 0"), ["id"], "number")
    assert (count, numbered_df.count()) == (0, 0)


@pytest.mark.parametrize("block_rows", [2, 7])
def test_lag_columns_cross_block_boundaries(rows, events, block_rows):
    def get_earlier_ids(event):
        return [
            other["id"]
            for other in get_events_with_same_key(event, events)
            if other["id"] < event["id"]
        ]

    lagged_df = ordering.with_lag_columns(
        rows, ["key"], ["id"], "id", ["one", "two"], block_rows
    )
    for offset, name in enumerate(["one", "two"], 1):
        expected = [[None, None, *get_earlier_ids(event)][-offset] for event in events]
        assert values(lagged_df, name) == expected


def test_only_keys_exceeding_average_partition_size_are_hot(rows):
    assert list(Grouping.of(rows, "key").hot) == [0]
    assert not Grouping.of(rows, "time").hot
    assert not Grouping.of(rows.filter("id < 40"), "key").hot


@pytest.mark.parametrize(
    "hot", [{}, {0: 4}, dict.fromkeys(range(99), 2)], ids=["none", "one", "all"]
)
def test_group_operations_are_independent_of_hot_keys(rows, events, hot):
    def add_group_columns(df, groups):
        key_cols, order_cols = ["key"], ["time", "id"]
        df = groups.attach(df, key_cols, {"size": F.count("*")})
        df = groups.number(df, key_cols, order_cols, "number", {"last": F.max("id")})
        df = groups.previous(df, key_cols, order_cols, "value", ["previous"])
        df = groups.earlier(df, key_cols, "time", {"sum": (F.sum, F.col("value"))})
        return groups.recent_mean(df, key_cols, order_cols, "value", 3, "recent")

    def build_expected_row(event):
        group = get_events_with_same_key(event, events)
        index = group.index(event)
        prior_events = [other for other in group if other["time"] < event["time"]]
        return event | {
            "size": len(group),
            "number": index + 1,
            "last": group[-1]["id"],
            "previous": group[index - 1]["value"] if index else None,
            "sum": (
                sum(get_non_null_values(prior_events))
                if get_non_null_values(prior_events)
                else None
            ),
            "recent": (
                np.mean(get_non_null_values(prior_events[-3:]))
                if get_non_null_values(prior_events[-3:])
                else None
            ),
        }

    result = (
        Grouping("key", hot)
        .apply(rows, add_group_columns)
        .toArrow()
        .sort_by("id")
        .to_pylist()
    )
    assert result == [build_expected_row(event) for event in events]


def test_salted_lookup_does_not_drop_or_duplicate_rows(spark, rows, events):
    lookup_df = make_df(
        spark, key=[0, 0, 3], value=[None, 1, 1], name=["none", "one", "three"]
    )
    joined_df = Grouping("key", {0: 5}).lookup(rows, lookup_df, ["key", "value"], "id")
    expected_names = {(0, None): "none", (0, 1): "one", (3, 1): "three"}
    assert values(joined_df, "name") == [
        expected_names.get((event["key"], event["value"])) for event in events
    ]


def test_lookup_rejects_mismatched_join_key_types(rows):
    with pytest.raises(TypeError, match="key"):
        lookup(rows, rows.select(F.col("key").cast("int")), ["key"])


def test_column_quantiles_are_exact_on_extreme_distributions(spark):
    rng, num_rows = np.random.default_rng(3), 100_001
    columns = {
        "wide": rng.standard_cauchy(num_rows) * 1e200,
        "narrow": 1e9 + rng.random(num_rows) * 1e-3,
        "spiked": np.where(
            rng.random(num_rows) < 0.6, 87.5, 87.5 + rng.normal(0, 1e-9, num_rows)
        ),
        "tiny": rng.random(num_rows) ** 40,
        "flag": rng.integers(0, 2, num_rows),
    }
    quantiles = column_quantiles(make_df(spark, **columns), list(columns), 7)
    for name, column_values in columns.items():
        expected = np.quantile(column_values, np.arange(8) / 7)
        assert quantiles[name] == pytest.approx(expected, rel=1e-12, abs=0)


def test_column_quantiles_ignore_null_and_non_finite_values(spark):
    df = make_df(
        spark, some=[1.0, None, 4.0, math.nan, math.inf], none=[math.nan, *[None] * 4]
    )
    assert column_quantiles(df, df.columns, 2) == {
        "some": [1.0, 2.5, 4.0],
        "none": None,
    }


def test_resolve_names_matches_brute_force(spark):
    rng = random.Random(2)

    def make_random_strings(count, length_limit):
        return [
            "".join(rng.choices("abAé %🏁", k=rng.randrange(length_limit)))
            for _ in range(count)
        ]

    names, queries = make_random_strings(150, 12), [*make_random_strings(400, 7), None]
    queries += names[:20] + [name.upper() for name in names[20:40]]

    def find_expected_match(query):
        match_rules = {
            "exact": lambda name: name == query,
            "case": lambda name: name.lower() == query.lower(),
            "partial": lambda name: query.lower() in name.lower(),
        }
        matches = (
            (match_kind, index)
            for match_kind, is_match in match_rules.items()
            for index, name in enumerate(names)
            if query is not None and is_match(name)
        )
        return next(matches, ("none", None))

    lookup_df = make_df(spark, number=range(len(names)), name=names)
    queries_df = make_df(spark, id=range(len(queries)), typed=queries)
    resolved = (
        resolve_names(queries_df, "typed", lookup_df, "name", "number")
        .orderBy("id")
        .collect()
    )
    assert [(row.match_kind, row.number) for row in resolved] == [
        find_expected_match(query) for query in queries
    ]


def test_codes_are_dense_and_sorted_by_code_point(spark):
    df = make_df(spark, id=range(5), kind=["street", "Street", "é", "street", "road"])
    codes = encoding.fit_codes(df.filter("id < 4"), ["kind"])
    assert values(encoding.encode(df, codes, {"kind": "code"}), "code") == [
        1,
        0,
        2,
        1,
        None,
    ]


def test_codes_are_refitted_only_for_columns_with_unseen_values(spark):
    old_codes = encoding.fit_codes(make_df(spark, a=[5, 7], b=[5, 7]), ["a", "b"])
    new_codes = encoding.fit_codes(make_df(spark, a=[7, 7], b=[7, 9]), ["a", "b"])
    assert sorted(map(tuple, encoding.refit_codes(old_codes, new_codes).collect())) == [
        ("a", 5, 0, 0, False),
        ("a", 7, 1, 1, False),
        ("b", 5, 0, None, True),
        ("b", 7, 1, 0, True),
        ("b", 9, None, 1, True),
    ]


def test_scaler_imputes_then_standardises(spark):
    all_nulls = pa.nulls(5, pa.float64())
    df = make_df(
        spark,
        id=range(5),
        x=[1.0, 2.0, 3.0, 10.0, None],
        same=[0.1] * 5,
        empty=all_nulls,
    )
    scaled_df = Scaler.fit(df, ["x", "same", "empty"]).transform(df)
    imputed = np.array([1, 2, 3, 10, 2.5])
    assert values(scaled_df, "x") == pytest.approx(
        (imputed - imputed.mean()) / imputed.std()
    )
    assert values(scaled_df, "same") == values(scaled_df, "empty") == [0.0] * 5


def test_align_columns_adds_missing_columns_and_fills_nulls(spark):
    df = make_df(spark, flag=[True], extra=[1], gap=pa.nulls(1, pa.int32()))
    aligned_df = df.select(
        align_columns(df, ["gap", "kind", "flag", "absent"], {"kind": "other"})
    )
    assert aligned_df.first().asDict() == {
        "gap": 0.0,
        "kind": "other",
        "flag": 1.0,
        "absent": 0.0,
    }


@pytest.mark.parametrize(
    "count, folds",
    [(1, [None]), (4, [0, 1, 2, None]), (10, [0, 0, 1, 1, 2, 2, 3, 4, None, None])],
)
def test_ordered_split(spark, count, folds):
    assert values(splits.split_in_order(spark.range(count), ["id"]), "fold") == folds


def test_random_split_is_balanced_and_independent_of_partitioning(spark):
    num_rows = 20_000
    folds = values(splits.split_at_random(spark.range(num_rows), "id"), "fold")
    assert (
        values(
            splits.split_at_random(spark.range(num_rows).repartition(13), "id"), "fold"
        )
        == folds
    )
    assert (
        values(splits.split_at_random(spark.range(num_rows), "id", seed=7), "fold")
        != folds
    )
    for fold, fraction in {None: 0.2, **dict.fromkeys(range(5), 0.16)}.items():
        assert abs(folds.count(fold) - fraction * num_rows) <= 2 * math.sqrt(num_rows)


def test_correlation_is_null_for_constants_and_single_rows(spark):
    df = make_df(spark, x=[1.0, 2.0, 4.0], same=[0.1] * 3, lone=[None, 1.0, None])
    stats_by_pair = {
        (a, b): stats
        for a, b, *stats in summaries.correlations(df, df.columns).collect()
    }
    assert len(stats_by_pair) == 9
    assert stats_by_pair["x", "x"] == [3, pytest.approx(1)]
    assert (stats_by_pair["same", "x"], stats_by_pair["x", "lone"]) == (
        [3, None],
        [1, None],
    )


def test_profiling_and_summaries_handle_empty_input(rows):
    empty_df = rows.filter("id < 0")
    assert tuple(profiling.summarise_completeness(empty_df).first()) == (
        "empty",
        0,
        0,
        None,
        None,
    )
    assert (
        values(profiling.profile_columns(empty_df), "row_count", "ordinal") == [0] * 4
    )
    assert tuple(summaries.describe(empty_df, ["id"]).first()) == (
        "id",
        0,
        0,
        *[None] * 7,
    )
    assert tuple(summaries.describe_median_filled(empty_df, ["id"]).first()) == (
        "id",
        0,
        *[None] * 5,
    )
