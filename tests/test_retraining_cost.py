"""Tests for retraining cost: entries should be parsed once and stored features scored in place."""

from gridcast.plans.features import Record
from gridcast.sources.tables import TableLoader


def test_record_build_reads_raw_entries_once(spark, small_tables):
    tables = TableLoader(spark, small_tables)
    rows_read = spark.sparkContext.accumulator(0)
    raw_df = tables["qualifying"]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    Record.build(raw_df.mapInArrow(count_rows, raw_df.schema), tables["races"])
    assert rows_read.value == raw_df.count()
