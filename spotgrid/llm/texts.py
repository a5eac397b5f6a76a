"""Store a batch of texts in one UTF-8 buffer for vectorised word splitting."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_byte_class_table(*patterns: str) -> bytes:
    """Build a table mapping each byte to the 1-based index of the first matching pattern, or 0 if none match."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.fullmatch(pattern, chr(byte))
            ),
            0,
        )
        for byte in range(256)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given lengths, plus the final end offset."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of words in a buffer. Spans ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1


@dataclass(frozen=True)
class Texts:
    """A batch of texts in a contiguous buffer. Text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary array with no nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(self.raw.lower(), self.offsets)

    def classify(self, class_table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(class_table), np.uint8)

    def words(self, class_table: bytes) -> WordSpans:
        """Return the spans of maximal runs of bytes in the same class, excluding class 0."""
        byte_classes = self.classify(class_table)
        is_boundary = np.zeros(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] > 0)
        starts = boundaries[word_runs]
        return WordSpans(
            starts, boundaries[word_runs + 1], np.searchsorted(starts, self.offsets)
        )

    def cut(self, boundaries: np.ndarray) -> pa.Array:
        """Return zero-copy slices of the buffer between consecutive ``boundaries``."""
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)

    def spell(self, words: WordSpans) -> pa.Array:
        """Return the bytes of each word."""
        boundaries = np.r_[
            np.column_stack([words.starts, words.ends]).ravel(), len(self.raw)
        ]
        return self.cut(boundaries).take(np.arange(0, len(boundaries) - 1, 2))

    def pack(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to the first eight bytes of each range into one integer."""
        uint64_view = np.ndarray(
            len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,)
        )
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        lengths = words.ends - words.starts
        hashes = mix64(self.pack(words.starts, lengths)) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_blocks)
        block_offsets = 8 * concat_ranges(1, n_blocks)
        blocks = mix64(
            self.pack(
                words.starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            )
        )
        np.add.at(hashes, word_indices, mix64(blocks + block_offsets.astype(np.uint64)))
        return mix64(hashes)

    def code_points(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte ``positions`` in the buffer to code point offsets within the texts at ``text_indices``."""
        continuations = np.flatnonzero(
            (np.frombuffer(self.raw, np.uint8) & 0xC0) == 0x80
        )
        text_starts = self.offsets[text_indices]
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - n_continuations
