"""Run a streaming query over all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available(
    stream: DataFrame, checkpoint_path: str, process_batch: Callable[[DataFrame], None]
) -> None:
    """Call ``process_batch`` on each micro-batch not yet committed to the checkpoint, then stop.

    An interrupted batch is replayed on restart, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()
