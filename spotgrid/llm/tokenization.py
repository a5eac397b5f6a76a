"""Encode texts as token ids, with a cache so each distinct word is encoded once per Python worker."""

import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain, product
from pathlib import Path
from struct import pack
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from spotgrid.llm.batches import list_array, make_text_udf
from spotgrid.llm.texts import Texts, lengths_to_offsets, build_byte_class_table

CACHE_BYTES = 56 * 1024 * 1024
_ENTRY_BYTES = 150
_PIECES_PER_CALL = 500
_LETTER, _MARK, _VISIBLE, _SPACE = 1, 2, 3, 4
_BYTE_CLASSES = build_byte_class_table("[A-Za-z]", r'[.,;:!?"()#$%&*]', "[!-~]", " ")
_PROBE_TEXTS = [
    "Word",
    "naïve",
    "it's",
    "2025",
    "語",
    ", ",
    ".",
    '!"',
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u0301",
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """Splits texts into pieces at token boundaries and caches the token ids of each piece.

    Texts are split before a space adjacent to visible ASCII, and between a letter and a punctuation mark.
    When the cache exceeds ``max_bytes``, it evicts the newest entries and keeps the older half, which
    holds the common words. With an active Spark session, the cache is a broadcast variable, so each
    Python worker reuses its own copy across tasks. Losing a worker only affects performance.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], list[list[int]]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        empty_cache = SimpleNamespace(ids={}, n_bytes=0)
        spark = SparkSession.getActiveSession()
        self._memory = (
            spark.sparkContext.broadcast(empty_cache)
            if spark
            else SimpleNamespace(value=empty_cache)
        )

    def encode(self, batch: pa.Array) -> pa.ListArray:
        texts = Texts.of(batch)
        boundaries = _find_piece_boundaries(texts)
        pieces = texts.cut(boundaries).dictionary_encode()
        packed_ids = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = Texts.of(pa.array(packed_ids, pa.large_binary()).take(pieces.indices))
        return list_array(
            ids.offsets[np.searchsorted(boundaries, texts.offsets)] // 4,
            np.frombuffer(ids.raw, "<i4"),
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        cache = self._memory.value
        cached_ids = cache.ids
        if cache.n_bytes > self._max_bytes:
            while cache.n_bytes > self._max_bytes // 2:
                cache.n_bytes -= _ENTRY_BYTES + sum(map(len, cached_ids.popitem()))
        misses = [piece for piece in pieces if piece not in cached_ids]
        for chunk in (
            misses[start : start + _PIECES_PER_CALL]
            for start in range(0, len(misses), _PIECES_PER_CALL)
        ):
            packed = [
                pack(f"<{len(ids)}i", *ids)
                for ids in self._encode_pieces([piece.decode() for piece in chunk])
            ]
            cached_ids.update(zip(chunk, packed))
            cache.n_bytes += _ENTRY_BYTES * len(chunk) + sum(
                map(len, chain(chunk, packed))
            )
        return list(map(cached_ids.get, pieces))


def _find_piece_boundaries(texts: Texts) -> np.ndarray:
    byte_classes = texts.classify(_BYTE_CLASSES)
    is_visible = np.r_[False, (byte_classes > 0) & (byte_classes <= _VISIBLE), False]
    is_boundary = np.r_[
        (byte_classes == _SPACE) & (is_visible[:-2] | is_visible[2:]), True
    ]
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _MARK)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class HuggingFaceTokenizer:
    """Loads a ``tokenizers`` file and encodes without adding special tokens, truncating or padding.

    The file is read on the driver and serialised with the tasks. The piece cache is used only if it
    produces the same ids as whole-text encoding on a set of probe texts; otherwise whole texts are
    encoded. ``cache_bytes`` is the cache's memory budget per Python worker.
    """

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.name = Path(path).stem
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            "".join(parts)
            for parts in product(
                _PROBE_TEXTS, _PROBE_TEXTS + added_tokens, _PROBE_TEXTS
            )
        ]
        self._cache = PieceCache(self._encode_each, cache_bytes)
        self._by_piece = self._cache.encode(
            pa.array(probes)
        ).to_pylist() == self._encode_each(probes)

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_piece:
            return self._cache.encode(texts)
        ids = self._encode_each(texts.to_pylist())
        return list_array(
            lengths_to_offsets([len(text_ids) for text_ids in ids]),
            np.fromiter(chain.from_iterable(ids), np.int32),
        )

    def count(self, text: Column) -> Column:
        """Count the tokens in ``text``, which must not be null."""
        return make_text_udf(
            lambda texts: pc.list_value_length(self.encode(texts)).cast(pa.int64()),
            "long",
        )(text)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
