"""Tests for secret scanning. All credentials are fake and generated from random characters."""

import hashlib
import random
import re
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from spotgrid.llm.crf import OUTSIDE, TAGS, LinearChainCrf, compute_marginals
from tests.llm.builders import documents

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def brute_force(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def score_all_paths(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    def score_path(path: tuple) -> float:
        transition_score = sum(
            transitions[tag_pair] for tag_pair in pairwise([OUTSIDE, *path, OUTSIDE])
        )
        return transition_score + emissions[np.arange(len(path)), path].sum()

    return {path: score_path(path) for path in product(TAGS, repeat=len(emissions))}


@pytest.mark.parametrize("seed", range(20))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    bounds = np.array([0, 1, 6, 10])
    emissions = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    emissions[:, OUTSIDE] += rng.choice([0, 0, 9], 10)
    best_tags = []
    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        scores = score_all_paths(emissions[start:end], transitions)
        best_tags += max(scores, key=scores.get)
        normalizer = np.exp(list(scores.values())).sum()
        for path, score in scores.items():
            marginals[np.arange(start, end), path] += np.exp(score) / normalizer
            np.add.at(
                transition_counts,
                ([OUTSIDE, *path], [*path, OUTSIDE]),
                np.exp(score) / normalizer,
            )
    assert (
        LinearChainCrf(emissions, transitions)
        .decode(np.arange(10)[None], bounds)
        .tolist()
        == best_tags
    )
    assert all(
        map(
            np.allclose,
            compute_marginals(emissions, transitions, bounds),
            (marginals, transition_counts),
        )
    )
