"""Tests for the physical plan properties that let jobs scale to large or skewed input."""

import re

import pytest
from pyspark.sql import functions as F
from gridcast.operators.grouping import Grouping
from gridcast.operators.joins import lookup
from gridcast.operators.ordering import first_per_group
from gridcast.plans import form, history, rivals
from gridcast.plans.entries import STAGE_TIMES
from tests.support import configured

DISABLE_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def entries(spark):
    """Skewed entries in which one driver, one race and one circuit each have about a third of the rows."""

    def make_skewed_key(name, hot_key_weight):
        bucket = F.pmod(F.xxhash64("id", F.lit(name)), F.lit(3 * hot_key_weight))
        return F.greatest(bucket - hot_key_weight, F.lit(0)).alias(name)

    base_df = spark.range(60_000).select(
        F.col("id").alias("qualify_id"),
        make_skewed_key("driver_id", 500),
        make_skewed_key("race_id", 500),
        make_skewed_key("constructor_id", 5),
        make_skewed_key("circuit_id", 10),
        (F.col("id") % 20 + 1).cast("int").alias("position"),
        (F.col("id") % 2).cast("int").alias("is_raining"),
    )
    time_cols = dict.fromkeys(STAGE_TIMES, F.col("position") + 80.0)
    date_col = F.date_from_unix_date(F.col("race_id").cast("int"))
    return base_df.withColumns(
        {"date": date_col, "q3_set": F.col("position") <= 10, **time_cols}
    )


@pytest.mark.parametrize(
    "plan, key",
    [
        (form.with_form, "driver_id"),
        (history.pair_histories, "driver_id"),
        (rivals.with_teammate, "race_id"),
    ],
)
def test_grouping_without_hot_keys_shuffles_once(entries, plan, key):
    assert get_executed_plan(plan(entries, Grouping(key))).count("Exchange") == 1


@pytest.mark.parametrize(
    "plan, key", [(form.with_form, "driver_id"), (rivals.with_teammate, "race_id")]
)
def test_hot_key_is_spread_across_partitions(entries, plan, key):
    def get_max_partition_fraction(grouping):
        table = (
            plan(entries, grouping).withColumn("task", F.spark_partition_id()).toArrow()
        )
        return table["task"].to_pandas().value_counts(normalize=True).max()

    assert get_max_partition_fraction(Grouping(key)) > 1 / 3
    assert get_max_partition_fraction(Grouping.of(entries, key)) < 1 / 5


def test_lookup_between_aggregates_allows_aqe_skew_join(spark, entries):
    aggressive_skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    first_ids_df = entries.groupBy("driver_id").agg(F.min("qualify_id").alias("first"))

    def get_final_plan(joined_df):
        totals_df = joined_df.groupBy("driver_id").agg(
            F.sum(F.col("qualify_id") - F.col("first"))
        )
        totals_df.collect()
        return get_executed_plan(totals_df)

    with configured(spark, DISABLE_BROADCAST_CONF | aggressive_skew_join_conf):
        assert "skew=true" not in get_final_plan(
            entries.join(first_ids_df, "driver_id", "left")
        )
        assert "skew=true" in get_final_plan(
            lookup(entries, first_ids_df, ["driver_id"])
        )


def test_first_per_group_applies_limit_before_shuffle(entries):
    plan = get_executed_plan(first_per_group(entries, ["driver_id"], ["qualify_id"], 5))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
