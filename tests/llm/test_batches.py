from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.functions import col, rpad

from spotgrid.llm.batches import BATCH_BYTES_CONFIG_KEY, SLICE_BYTES, use_small_batches
from tests.builders import session_settings

TEXT_BYTES = 10_000


def test_limits_arrow_batch_size_without_dropping_rows(spark):
    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    use_small_batches(spark)
    texts_df = spark.range(1000, numPartitions=1).select(
        rpad(col("id").cast("string"), TEXT_BYTES, "x")
    )
    batch_sizes = [row.n for row in texts_df.mapInArrow(count_rows, "n long").collect()]
    assert (
        sum(batch_sizes) == 1000 and max(batch_sizes) <= SLICE_BYTES // TEXT_BYTES + 1
    )


def test_preserves_user_configured_batch_size(spark):
    with session_settings(spark, {BATCH_BYTES_CONFIG_KEY: "16m"}):
        configured_size = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
        use_small_batches(spark)
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == configured_size
