import json
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from spotgrid.llm.queries import BYTE_BPE, WORD_BPE, token_records
from spotgrid.llm.records import (
    encode_record,
    masked_crc,
    read_token_records,
    decode_record,
    write_token_records,
)
from spotgrid.llm.tokenization import HuggingFaceTokenizer, tokenizer_path
from tests.builders import read_records
from tests.comparison import assert_rows, collect_rows
from tests.llm.builders import make_edge_case_texts, documents, mixed_texts

DOCS = [
    (-(2**62), "first"),
    *enumerate(make_edge_case_texts()),
    (50, "twice"),
    (50, "twice"),
    (2**62, "a"),
    (None, "last"),
]


@pytest.fixture(scope="module")
def tokenizer() -> HuggingFaceTokenizer:
    return HuggingFaceTokenizer(tokenizer_path(WORD_BPE))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(WORD_BPE))


@pytest.fixture(scope="module")
def dataset(spark, tokenizer, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("records") / "token ids"
    write_token_records(documents(spark, DOCS), str(output_dir), tokenizer, end_id=1)
    return output_dir


def expected_rows(
    reference_tokenizer: Tokenizer, docs: list[tuple], end_id: int = 1
) -> list[tuple]:
    sequences = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in docs
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (doc[0], offset, len(ids), ids, zlib.crc32(np.array(ids, "<u4")))
        for doc, offset, ids in zip(docs, offsets, sequences)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(mixed_texts, min_size=1, max_size=4))
def test_piece_cache_preserves_token_ids(tokenizer, library, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    ids = HuggingFaceTokenizer(str(path)).encode(pa.array(["Yes, no."]))
    assert ids.to_pylist() == [Tokenizer.from_file(str(path)).encode("Yes, no.").ids]


def test_detects_corruption_in_any_record_byte():
    record = encode_record(b"123456789")
    assert decode_record(record) == b"123456789" and masked_crc(b"") == 0xA282EAD8
    for offset in range(len(record)):
        with pytest.raises(ValueError):
            decode_record(
                record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
            )


def test_raw_shards_contain_records_sorted_by_doc_id(dataset, library):
    shard_paths = sorted((dataset / "data").glob("*.rec"))
    data = b"".join(path.read_bytes() for path in shard_paths)
    records = []
    while data:
        (length,) = struct.unpack_from("<Q", data)
        records.append(
            np.frombuffer(decode_record(data[: length + 16]), "<u2").tolist()
        )
        data = data[length + 16 :]
    assert len(shard_paths) > 1 and records == [
        row[3] for row in expected_rows(library, DOCS)
    ]


def test_shuffled_reads_are_complete_and_deterministic_per_seed(
    spark, dataset, library
):
    unshuffled, seed1, seed1_rerun, seed2 = (
        collect_rows(read_token_records(spark, str(dataset), seed))
        for seed in (None, 1, 1, 2)
    )
    assert unshuffled == expected_rows(library, DOCS)
    assert seed1 == seed1_rerun and unshuffled != seed1 != seed2
    assert_rows(seed1, unshuffled)


def test_reader_supports_32_bit_ids_ignores_orphan_shards_and_detects_corruption(
    spark, tokenizer, library, tmp_path
):
    output_dir = tmp_path / "wide"
    docs = [(1, "some words")]
    write_token_records(
        documents(spark, docs), str(output_dir), tokenizer, end_id=70_000
    )
    (path,) = (output_dir / "data").glob("*.rec")
    # Simulate two corrupt files: an orphan shard from a failed task, then a truncated committed shard.
    path.with_name("shard-000000-lost.rec").write_bytes(path.read_bytes()[:9])
    assert_rows(
        read_token_records(spark, str(output_dir)), expected_rows(library, docs, 70_000)
    )
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksum"):
        read_token_records(spark, str(output_dir)).collect()


def test_writer_accepts_empty_input_and_rejects_existing_directory(
    spark, tokenizer, tmp_path
):
    args = documents(spark, []), str(tmp_path / "none"), tokenizer, 1
    write_token_records(*args)
    assert_rows(read_token_records(spark, str(tmp_path / "none")), [])
    with pytest.raises(FileExistsError):
        write_token_records(*args)


def test_query_matches_reference_on_sample_data(spark, small_dir, library):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_records(small_dir, "documents")
    )
    assert_rows(
        token_records(spark, small_dir),
        [(*row[:3], row[4]) for row in expected_rows(library, docs)],
    )
