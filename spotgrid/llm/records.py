"""Store token sequences as length-delimited binary records, with an offset index for random access.

Record layout (little-endian)::

    uint64 length | uint32 masked CRC-32 of the length | ids, ``length`` bytes | uint32 masked CRC-32 of the ids

A dataset is a directory with the record files in ``data`` and two Parquet tables: ``index`` has one row
per record and ``shards`` has one per file. Every task attempt writes to a unique file name, and only
files that Spark commits to the index are read, so executor loss and speculative execution do not affect
readers. ``shards`` is written last and marks the dataset as complete.
"""

import math
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, xxhash64

from spotgrid.files import StoragePath
from spotgrid.llm.batches import SLICE_BYTES, slice_by_weight, list_array, make_text_udf
from spotgrid.llm.corpus import MAX_DOC_ID, sanitised_text
from spotgrid.llm.texts import Texts, lengths_to_offsets
from spotgrid.llm.tokenization import HuggingFaceTokenizer
from spotgrid.plans.lookup import Lookup
from spotgrid.settings import get_shuffle_partitions

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_FRAME_OVERHEAD_BYTES = _LENGTH_BYTES + 2 * _CHECKSUM_BYTES
# Masking a CRC (rotating it and adding this constant) keeps it reliable on data with embedded CRCs.
_MASK_DELTA = 0xA282EAD8
_INDEX_SCHEMA = "doc_id long, shard long, file string, offset long, n_tokens long, tokens_before long"


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer: HuggingFaceTokenizer,
    end_id: int,
    n_shards: int | None = None,
) -> None:
    """Write one record per row of ``docs`` to the new directory ``path``: the token ids followed by ``end_id``.

    Records are sorted by ``doc_id`` within and across shards, nulls last. Rows with the same id share
    a shard and are ordered by payload bytes, and duplicate rows are all written. Null text is treated as
    empty. Token ids take two bytes if the vocabulary fits, otherwise four. At most ``n_shards`` files are
    written, by default one per shuffle partition. ``path`` must be accessible to PyArrow.
    """
    spark = docs.sparkSession
    root = StoragePath(spark, path)
    if root.exists():
        raise FileExistsError(path)
    (root / "data").make_folder()
    id_bytes = 2 if max(tokenizer.n_ids - 1, end_id) < 2**16 else 4

    def serialize(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        token_offsets = ids.offsets.to_numpy().astype(np.int64)
        ids_with_eos = np.insert(
            ids.values.to_numpy().astype(f"<u{id_bytes}"), token_offsets[1:], end_id
        )
        byte_offsets = (token_offsets + np.arange(len(token_offsets))) * id_bytes
        return (
            Texts(ids_with_eos.tobytes(), byte_offsets)
            .cut(byte_offsets)
            .cast(pa.binary())
        )

    docs = docs.select(col("doc_id").cast("long"), "text")
    docs = docs.withColumn("place", coalesce("doc_id", lit(MAX_DOC_ID)).cast("double"))
    splits = [
        -math.inf,
        *_compute_shard_boundaries(docs, n_shards or get_shuffle_partitions(spark)),
        math.inf,
    ]
    records = Bucketizer(splits=splits, inputCol="place", outputCol="shard").transform(
        docs
    )
    records = records.select(
        "doc_id",
        col("shard").cast("int"),
        make_text_udf(serialize, "binary")(sanitised_text()).alias("payload"),
    )
    sorted_records = records.repartitionById(
        len(splits) - 1, "shard"
    ).sortWithinPartitions(asc_nulls_last("doc_id"), "payload")
    index = sorted_records.mapInArrow(
        partial(_write_shard, (root / "data").uri(), id_bytes), _INDEX_SCHEMA
    )
    index.write.parquet(f"{path}/index")

    size_aggs = count("*").alias("n_records"), F.sum("n_tokens").alias("n_ids")
    shards = _read_index(spark, path).groupBy("shard").agg(*size_aggs)
    first_token = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shards.withColumns(
        {"first_token": first_token, "id_bytes": lit(id_bytes)}
    ).write.parquet(f"{path}/shards")


def read_token_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers, regardless of stored width.
    With ``shuffle_seed``, rows are returned in an order determined only by the seed. The index is shuffled
    rather than the data, and each record is then fetched by offset. A corrupt record fails the read.
    """
    shards = Lookup(
        spark.read.parquet(f"{path}/shards").select("shard", "first_token", "id_bytes")
    )
    index = shards.join(_read_index(spark, path), ["shard"])
    index = index.withColumn("start", col("first_token") + col("tokens_before"))
    n_partitions = (shards.table.agg(F.max("shard")).first()[0] or 0) + 1
    if shuffle_seed is None:
        index = index.repartitionById(
            n_partitions, col("shard").cast("int")
        ).sortWithinPartitions("start")
    else:
        sort_keys = [xxhash64(lit(shuffle_seed), "start"), col("start")]
        index = index.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    fetch = partial(_fetch_records, StoragePath(spark, f"{path}/data").uri())
    entries = index.select("doc_id", "start", "file", "offset", "n_tokens", "id_bytes")
    return entries.mapInArrow(
        fetch, "doc_id long, start long, n_tokens long, ids array<int>, ids_crc32 long"
    )


def encode_record(payload: bytes) -> bytes:
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        part + masked_crc(part).to_bytes(_CHECKSUM_BYTES, "little")
        for part in (length, payload)
    )


def decode_record(record: bytes) -> bytes:
    """Validate a complete record's length and checksums, and return its payload."""
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if encode_record(payload) != record:
        raise ValueError("A record's length or checksum is wrong.")
    return payload


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def _compute_shard_boundaries(docs: DataFrame, n_shards: int) -> list[float]:
    """Compute ``doc_id`` quantiles up front, since range partitioning would rerun the tokenizer to sample them."""
    quantiles = docs.approxQuantile(
        "place", [shard / n_shards for shard in range(1, n_shards)], 0.1 / n_shards
    )
    return sorted(set(quantiles)) or [2.0 * MAX_DOC_ID]


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + unquote(uri.removeprefix("file:")).lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shard(
    data_uri: str, id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records to a new file and yield their index rows."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, data_dir = _resolve_file_system(data_uri)
    file_name = f"shard-{first_batch['shard'][0].as_py():06}-{uuid.uuid4().hex}.rec"
    n_tokens_written = 0
    with fs.open_output_stream(
        f"{data_dir}/{file_name}", buffer_size=SLICE_BYTES
    ) as file:
        for batch in chain([first_batch], batches):
            payloads = Texts.of(batch["payload"])
            byte_offsets = (
                file.tell()
                + payloads.offsets[:-1]
                + _FRAME_OVERHEAD_BYTES * np.arange(len(batch))
            )
            for start, end in pairwise(payloads.offsets):
                file.write(encode_record(payloads.raw[start:end]))
            token_offsets = n_tokens_written + payloads.offsets // id_bytes
            n_tokens_written = token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"].cast(pa.int64()),
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": byte_offsets,
                    "n_tokens": np.diff(token_offsets),
                    "tokens_before": token_offsets[:-1],
                }
            )


def _fetch_records(
    data_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, data_dir = _resolve_file_system(data_uri)
    for batch in batches:
        for entries in slice_by_weight(
            batch, 4 * batch["n_tokens"].to_numpy(), SLICE_BYTES
        ):
            sequences = []
            for file_name, file_entries in groupby(
                entries.to_pylist(), itemgetter("file")
            ):
                with fs.open_input_file(f"{data_dir}/{file_name}") as file:
                    for entry in file_entries:
                        record = file.read_at(
                            entry["n_tokens"] * entry["id_bytes"]
                            + _FRAME_OVERHEAD_BYTES,
                            entry["offset"],
                        )
                        sequences.append(
                            np.frombuffer(
                                decode_record(record), f"<u{entry['id_bytes']}"
                            )
                        )
            n_tokens = np.array([len(ids) for ids in sequences])
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"],
                    "start": entries["start"],
                    "n_tokens": n_tokens,
                    "ids": list_array(
                        lengths_to_offsets(n_tokens),
                        np.concatenate(sequences).astype(np.int32),
                    ),
                    "ids_crc32": [zlib.crc32(ids.astype("<u4")) for ids in sequences],
                }
            )
