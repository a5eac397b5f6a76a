"""Exact byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair re-encodes to the
same two tokens. The encoder therefore does not replay merges: it greedily selects the longest token
compatible with the previous one and backtracks when there is none. Dead-end positions are never
revisited, so encoding time is linear in the text length.
"""

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from spotgrid.llm.batches import struct_array, make_text_udf
from spotgrid.llm.corpus import sanitised_text
from spotgrid.llm.texts import Texts, lengths_to_offsets
from spotgrid.llm.tokenization import PieceCache

_N_BYTES = 256
# Number of slots in the pair compatibility cache (a prime). Each slot takes eight bytes.
_PAIR_SLOTS = 1_048_573
_SLICE_BYTES = 1024 * 1024
# Bytes that map to their own code point in a byte-level vocabulary. The rest are remapped starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE = chr(_N_BYTES + ord(" "))
# Fast path: most pieces are a single ASCII word and need no pre-tokenization.
_ASCII_WORD = re.compile(" ?[A-Za-z]+")
_UNSUPPORTED_MODEL_OPTIONS = [
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
]
_UNSUPPORTED_TOKEN_OPTIONS = ["single_word", "lstrip", "rstrip"]


def encode_documents(docs: DataFrame, codec: "BpeCodec") -> DataFrame:
    """Return ``doc_id``, token ``ids`` and checksums for every row, including duplicates and null document ids.

    ``ids_sha256`` hashes the ``n_tokens`` ids as little-endian 32-bit integers. ``decoded_sha256`` hashes
    the decoded UTF-8 text for round-trip verification. Null text is treated as empty and produces no
    tokens. Special-token strings in the text are encoded as the corresponding token.
    """
    decode = codec.offset_table.decode

    def add_checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            values, offsets = (
                ids.values.to_numpy().astype("<u4"),
                ids.offsets.to_numpy(),
            )
            yield struct_array(
                ids=ids,
                n_tokens=np.diff(offsets).astype(np.int64),
                ids_sha256=[
                    hashlib.sha256(values[start:end]).hexdigest()
                    for start, end in pairwise(offsets)
                ],
                decoded_sha256=[
                    hashlib.sha256(text.encode()).hexdigest() for text in decode(ids)
                ],
            )

    checksum_udf = arrow_udf(
        add_checksums,
        "struct<ids: array<int>, n_tokens: long, ids_sha256: string, decoded_sha256: string>",
    )
    return docs.select(
        "doc_id", checksum_udf(codec.encode(sanitised_text())).alias("tokens")
    ).select("doc_id", "tokens.*")


class BpeCodec:
    """Byte-level BPE codec loaded from a ``tokenizers`` JSON file. Only that library's pre-tokenizer is used."""

    def __init__(self, path: str):
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_definition(definition)
        non_printable_bytes = sorted(set(range(_N_BYTES)) - set(_PRINTABLE_BYTES))
        byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            enumerate(non_printable_bytes, _N_BYTES)
        )
        model = definition["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._encoder = BacktrackingEncoder(list(map(chr, byte_decoder)), merges)
        self._ids = [model["vocab"][token] for token in self._encoder.tokens]
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        added_by_length = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, added_by_length)) or '(?!)'})"
        )

        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in model["vocab"].items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self.offset_table = OffsetTable(id_to_bytes)

    def encode(self, text: Column) -> Column:
        """Encode a non-null text column into token ids."""
        return make_text_udf(
            PieceCache(self.encode_pieces).encode, "array<int>", _SLICE_BYTES
        )(text)

    def decode(self, ids: Column) -> Column:
        """Decode ``ids`` into text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        decode = self.offset_table.decode

        def decode_lists(id_lists: pa.Array) -> pa.Array:
            return pa.array(decode(id_lists), pa.string())

        return arrow_udf(decode_lists, "string")(ids)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        encode_word = self._encoder.encode
        encoded_pieces = []
        for piece in pieces:
            ids = []
            for segment in self._added_pattern.split(piece):
                if segment in self._added:
                    ids.append(self._added[segment])
                elif _ASCII_WORD.fullmatch(segment):
                    ids += [
                        self._ids[rank]
                        for rank in encode_word(segment.replace(" ", _SPACE))
                    ]
                else:
                    ids += [
                        self._ids[rank]
                        for word, _ in pre_tokenize(segment)
                        for rank in encode_word(word)
                    ]
            encoded_pieces.append(ids)
        return encoded_pieces


class OffsetTable:
    """All token bytes in one buffer, ending with an empty sentinel token. Decode-only tasks need no other state."""

    def __init__(self, id_to_bytes: dict[int, bytes]):
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._tokens = Texts(
            b"".join(tokens), lengths_to_offsets([len(token) for token in tokens])
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        vocab = self._tokens.cut(self._tokens.offsets)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = Texts.of(
            vocab.take(np.where((ids < 0) | (ids >= len(vocab)), len(vocab) - 1, ids))
        )
        text_offsets = token_bytes.offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        return [
            token_bytes.raw[start:end].decode(errors="replace")
            for start, end in pairwise(text_offsets)
        ]


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_supported = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        and not any(
            token[option]
            for token in definition["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    )
    if not is_supported:
        raise ValueError("Only plain byte-level BPE without a normalizer is supported.")


class BacktrackingEncoder:
    """BPE encoder for single words. ``tokens`` is indexed by rank: the alphabet first, then merges in order."""

    def __init__(self, alphabet: list[str], merges: list[tuple[str, str]]):
        self.tokens = [*alphabet, *(left + right for left, right in merges)]
        token_to_rank = {token: rank for rank, token in enumerate(self.tokens)}
        self._parts = [None] * len(alphabet) + [
            (token_to_rank[left], token_to_rank[right]) for left, right in merges
        ]
        self._merged = {pair: rank for rank, pair in enumerate(self._parts) if pair}
        if len(token_to_rank) < len(self.tokens) or any(
            max(pair) > rank for pair, rank in self._merged.items()
        ):
            raise ValueError("Each merge must make a new token from earlier ones.")

        # Exclude unreachable tokens: those whose own text encodes to a different token sequence.
        self._usable = {token: token_to_rank[token] for token in alphabet}
        for rank, (left, right) in enumerate(merges, len(alphabet)):
            if (
                left in self._usable
                and right in self._usable
                and self._stay_apart(*self._parts[rank], rank)
            ):
                self._usable[left + right] = rank
        self._lengths = [len(token) for token in self.tokens]
        self._next_shorter = [
            self._longest_proper_prefix(token) for token in self.tokens
        ]

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word into token ranks."""
        # Scanning the reversed word yields the tokens that start at each position, longest first.
        longest_matches = dict(reversed(list(self._automaton.iter(word[::-1]))))
        ranks, dead_ends, remaining = [], set(), len(word)
        candidate = longest_matches[remaining - 1]
        while True:
            next_remaining = remaining - self._lengths[candidate]
            if next_remaining not in dead_ends and (
                not ranks or self._are_compatible(ranks[-1], candidate)
            ):
                ranks.append(candidate)
                if not next_remaining:
                    return ranks
                remaining = next_remaining
                candidate = longest_matches[next_remaining - 1]
                continue
            while self._next_shorter[candidate] is None:
                dead_ends.add(remaining)
                candidate = ranks.pop()
                remaining += self._lengths[candidate]
            candidate = self._next_shorter[candidate]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self._usable.items():
            automaton.add_word(token[::-1], rank)
        automaton.make_automaton()
        return automaton

    def _longest_proper_prefix(self, token: str) -> int | None:
        prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
        return next(
            (self._usable[prefix] for prefix in prefixes if prefix in self._usable),
            None,
        )

    @cached_property
    def _compatibility(self) -> array:
        """Direct-mapped cache. Each slot holds its most recent pair key, with the result in the lowest bit."""
        return array("q", [-1]) * _PAIR_SLOTS

    def _are_compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent, computing and storing the result on a cache miss."""
        cache = self._compatibility
        pair_key = left * len(self.tokens) + right
        entry = cache[pair_key % _PAIR_SLOTS]
        if entry >> 1 != pair_key:
            entry = cache[pair_key % _PAIR_SLOTS] = pair_key << 1 | self._stay_apart(
                left, right, len(self.tokens)
            )
        return entry & 1 == 1

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge below ``rank_limit`` crosses the token boundary by undoing merges in reverse order."""
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if self._parts[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so one crossing the boundary would take precedence.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False
