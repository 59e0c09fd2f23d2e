"""Test the size of the Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from gridcast.llm.batches import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_batches

TEXT_BYTES = 100_000


def collect_batch_sizes(session) -> list[int]:
    def measure_sizes(batches):
        return (
            pa.record_batch({"size": [batch.num_rows * TEXT_BYTES]})
            for batch in batches
        )

    texts = session.range(0, 200, numPartitions=1).select(
        F.repeat(F.lit("x"), TEXT_BYTES)
    )
    return [
        row.size
        for row in map_batches(measure_sizes, texts.toDF("text"), "size long").collect()
    ]


def test_long_texts_are_batched_by_size_without_data_loss(spark):
    sizes = collect_batch_sizes(spark.newSession())
    assert sum(sizes) == 200 * TEXT_BYTES and max(sizes) <= BATCH_BYTES + TEXT_BYTES


def test_session_config_overrides_default_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "64m")
    assert collect_batch_sizes(session) == [200 * TEXT_BYTES]
