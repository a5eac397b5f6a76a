import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from spotgrid.llm.bpe import BacktrackingEncoder, BpeCodec, encode_documents
from spotgrid.llm.queries import BYTE_BPE, WORD_BPE, bpe_round_trip
from spotgrid.llm.tokenization import PieceCache, tokenizer_path
from tests.builders import make_df, read_records
from tests.comparison import assert_rows, collect_rows
from tests.llm.builders import (
    make_edge_case_texts,
    documents,
    mixed_texts,
    generate_words,
)


@pytest.fixture(scope="module")
def codec() -> BpeCodec:
    return BpeCodec(tokenizer_path(BYTE_BPE))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(BYTE_BPE))


def expected_row(
    reference_tokenizer: Tokenizer, doc_id: int | None, text: str | None
) -> tuple:
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    decoded = reference_tokenizer.decode(ids, skip_special_tokens=False).encode()
    return (
        doc_id,
        len(ids),
        hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
        hashlib.sha256(decoded).hexdigest(),
    )


def apply_merges_sequentially(word: str, merges: list[tuple]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_backtracking_matches_sequential_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = BacktrackingEncoder(["a", "b"], merges)
    for _ in range(60):
        word = "".join(rng.choices("ab", k=rng.randint(1, 25)))
        assert [
            tokens[token_id] for token_id in encoder.encode(word)
        ] == apply_merges_sequentially(word, merges)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(mixed_texts, min_size=1, max_size=4))
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    ids = PieceCache(codec.encode_pieces).encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.offset_table.decode(ids) == texts


def test_cache_overflow_preserves_token_ids(codec, library):
    cache = PieceCache(codec.encode_pieces, max_bytes=1)
    for text in ("one two", "two three two"):
        assert cache.encode(pa.array([text])).to_pylist() == [library.encode(text).ids]


def test_compatibility_table_collisions_preserve_token_ids(monkeypatch, library):
    monkeypatch.setattr("spotgrid.llm.bpe._PAIR_SLOTS", 3)
    words = generate_words(random.Random(4), 500, n_syllables=8)
    assert BpeCodec(tokenizer_path(BYTE_BPE)).encode_pieces(words) == [
        library.encode(word).ids for word in words
    ]


def test_encodes_edge_cases_and_empty_input(spark, codec, library):
    docs = [
        *enumerate([*make_edge_case_texts(), "=" * 3001, "ab" * 50_000]),
        (None, "a"),
        (None, "a"),
    ]
    assert_rows(
        encode_documents(documents(spark, docs), codec).drop("ids"),
        [expected_row(library, *d) for d in docs],
    )
    assert_rows(encode_documents(documents(spark, []), codec), [])


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(spark, codec, library):
    rng = random.Random(9)
    sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(20)] for _ in range(50)
    ]
    ids_df = make_df(
        spark, [(ids,) for ids in [*sequences, None, [None, -1, 64]]], "ids ARRAY<INT>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences] + [
        "",
        "a",
    ]
    assert [
        text for (text,) in collect_rows(ids_df.select(codec.decode(col("ids"))))
    ] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec(tokenizer_path(WORD_BPE))


def test_query_matches_reference_on_sample_data(spark, small_dir, library):
    expected = [
        expected_row(library, doc["doc_id"], doc["text"])
        for doc in read_records(small_dir, "documents")
    ]
    assert_rows(bpe_round_trip(spark, small_dir), expected)
