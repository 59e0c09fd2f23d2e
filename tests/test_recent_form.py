"""Tests that recent form is the same whether computed by unrolled expressions or array aggregates."""

import pytest
from pyspark.sql import functions as F

from gridcast.functions.numbers import array_mean, array_slope
from gridcast.operators.grouping import Grouping
from gridcast.plans import history
from gridcast.plans.entries import clean_entries
from gridcast.sources.tables import TableLoader
from tests.support import make_df


@pytest.mark.parametrize("count", [5, 12, 40])
def test_recent_form_matches_array_mean_and_slope(spark, count):
    position_arrays = [
        None,
        [],
        [None],
        [7],
        [3, None, 8],
        [None, 2, 2],
        [2**31 - 1] * 5,
        [9, 1, 4, None, 6],
    ]
    recent_col = F.col("recent")
    df = make_df(spark, recent=position_arrays).select(
        F.array(*history._recent_form(count)),
        F.array(array_mean(recent_col), array_slope(recent_col)),
    )
    actual, expected = zip(*df.collect())
    assert actual == expected


def test_pair_histories_plan_has_no_array_aggregate(spark, small_tables):
    tables = TableLoader(spark, small_tables)
    entries_df = clean_entries(tables["qualifying"], tables["races"]).rows
    histories_df = history.pair_histories(entries_df, Grouping("driver_id"))
    assert (
        '.ArrayAggregate"'
        not in histories_df._jdf.queryExecution().optimizedPlan().toJSON()
    )
