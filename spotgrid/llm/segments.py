"""Find all maximal scoring segments in texts, using a lexicon of token scores."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spotgrid.llm.batches import list_array, struct_array
from spotgrid.llm.corpus import WORD_PATTERN
from spotgrid.llm.texts import Texts, build_byte_class_table

SEGMENTS_SCHEMA = "struct<n_words: long, segments: array<struct<start: long, end: long, score: double>>>"
# A stem is a fixed-length prefix of a longer word, followed by a marker that cannot occur in a word.
STEM_LENGTH, STEM_MARK = 5, "-"
_WORD_BYTES = build_byte_class_table(WORD_PATTERN)


class _CandidateSegment(NamedTuple):
    first: int
    last: int
    before: float
    after: float
    # Index of the nearest preceding candidate that starts at a lower cumulative score.
    lower: int


def find_maximal_segments(
    positions: list[int], scores: list[float], default_score: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and total score of every maximal segment, in linear time.

    Tokens at the ascending ``positions`` have the positive ``scores``; tokens between them get ``default_score``.
    """
    candidates: list[_CandidateSegment] = []
    for position, score in zip(positions, scores):
        start_sum = (
            candidates[-1].after + (position - candidates[-1].last - 1) * default_score
            if candidates
            else 0.0
        )
        first = position
        end_sum = start_sum + score
        lower_index = len(candidates) - 1
        while True:
            while lower_index >= 0 and candidates[lower_index].before >= start_sum:
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].after >= end_sum:
                break
            merged = candidates[lower_index]
            del candidates[lower_index:]
            first = merged.first
            start_sum = merged.before
            lower_index = merged.lower
        candidates.append(
            _CandidateSegment(first, position, start_sum, end_sum, lower_index)
        )
    return [
        (segment.first, segment.last, segment.after - segment.before)
        for segment in candidates
    ]


@dataclass(frozen=True)
class Lexicon:
    """Lower-case words and stems with their positive ``scores``. ``other`` is the out-of-vocabulary score."""

    terms: pa.Array
    scores: np.ndarray
    other: float

    def scan(self, batch: pa.Array) -> pa.Array:
        """Return a ``SEGMENTS_SCHEMA`` struct per text. Consecutive repeats of a word count as a single hit."""
        texts = Texts.of(batch).lower()
        words = texts.words(_WORD_BYTES)
        encoded = texts.spell(words).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        scores = self._score_words(encoded.dictionary.cast(pa.string()))[word_ids]
        hits = np.flatnonzero(scores > 0)
        hits = hits[
            (word_ids[hits] != word_ids[hits - 1]) | np.isin(hits, words.bounds)
        ]

        maximal_segments = [
            segment
            for start, end in pairwise(np.unique(np.searchsorted(hits, words.bounds)))
            for segment in find_maximal_segments(
                hits[start:end].tolist(), scores[hits[start:end]].tolist(), self.other
            )
        ]
        first, last, total = np.array(maximal_segments).reshape(-1, 3).T
        first = first.astype(np.int64)
        last = last.astype(np.int64)
        start, end = texts.code_points(
            words.text_of(first), np.array([words.starts[first], words.ends[last]])
        )
        segments = struct_array(start=start, end=end, score=total)
        return struct_array(
            n_words=words.counts,
            segments=list_array(np.searchsorted(first, words.bounds), segments),
        )

    def _score_words(self, words: pa.Array) -> np.ndarray:
        """Return the greater of each word's score and half its stem's score, so stems cover unseen word forms."""
        words = pc.utf8_lower(words)
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), STEM_MARK, ""
        )
        term_indices = (
            pc.index_in(pa.concat_arrays([words, stems]), self.terms)
            .fill_null(-1)
            .to_numpy()
        )
        word_scores, stem_scores = np.r_[self.scores, 0.0][term_indices].reshape(2, -1)
        return np.maximum(
            word_scores,
            stem_scores / 2 * (pc.utf8_length(words).to_numpy() > STEM_LENGTH),
        )
