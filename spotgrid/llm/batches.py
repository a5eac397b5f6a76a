"""Run vectorised Python functions over Arrow batches, sliced to bound per-task memory usage."""

from collections.abc import Callable, Iterator
from itertools import islice, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64
_RECORDS_PER_BATCH = 256

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def use_small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``SLICE_BYTES`` unless it is already configured.

    Default-sized batches are buffered off-heap and again in each Python worker, costing about 100 MB per
    executor core. The setting is read at execution time, so it cannot be restored here.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``func`` to slices of about ``slice_bytes``, never splitting a text.

    Each task gets its own copy of ``func``, so it can safely cache state across slices.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(
                func,
                slice_by_weight(
                    texts, pc.binary_length(texts).to_numpy() + _ROW_BYTES, slice_bytes
                ),
            )
            release_memory()

    return arrow_udf(process_batches, return_type)


def release_memory() -> None:
    """Release unused memory to the OS. Reused Python workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_weight(rows: Rows, weights: np.ndarray, limit: int) -> Iterator[Rows]:
    """Yield consecutive slices of ``rows``, each with a total weight below ``limit`` excluding its first row."""
    return (
        rows[start:end]
        for start, end in pairwise(_find_run_boundaries(np.cumsum(weights) // limit))
        if end > start
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by the integer ``key`` into tables of about ``target_rows``, never splitting a group."""
    remainder = None
    for batch in batches:
        table = (
            pa.table(batch)
            if remainder is None
            else pa.concat_tables([remainder, pa.table(batch)])
        )
        group_starts = _find_run_boundaries(table[key].to_numpy())[:-1]
        split_offsets = group_starts[
            _find_run_boundaries(group_starts // target_rows)[:-1]
        ]
        for start, end in pairwise(split_offsets):
            yield table[start:end]
        remainder = table[split_offsets[-1] :]
    if remainder is not None:
        yield remainder


def map_records(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform`` as dictionaries, materialising only a small batch at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_RECORDS_PER_BATCH)
        )
        results = transform(record for chunk in chunks for record in chunk.to_pylist())
        while output_records := list(islice(results, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_records, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array with one list per pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)]
