import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spotgrid.llm import near_duplicates, queries
from spotgrid.llm.minhash import MinHashScheme
from spotgrid.llm.near_duplicates import cluster_near_duplicates, remove_near_duplicates
from tests.builders import read_records
from tests.comparison import assert_rows
from tests.llm.builders import (
    make_edge_case_texts,
    documents,
    generate_words,
    add_extra_columns,
)


def extract_shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force(docs: list[tuple], shingle_size: int = 5) -> list[tuple]:
    shingle_sets = [extract_shingles(text, shingle_size) for _, text in docs]
    inverted_index = {}
    components = [{i} for i in range(len(docs))]
    for i, shingles in enumerate(shingle_sets):
        for j, n_shared in Counter(
            j for shingle in shingles for j in inverted_index.get(shingle, [])
        ).items():
            if (
                100 * n_shared >= 80 * (len(shingles) + len(shingle_sets[j]) - n_shared)
                and i not in components[j]
            ):
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
        for shingle in shingles:
            inverted_index.setdefault(shingle, []).append(i)
    min_ids = [
        min({docs[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def test_cluster_and_chain_larger_than_block_size_stay_connected(spark):
    rng = random.Random(2)
    base_words = generate_words(rng, 150)
    chain = [generate_words(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        " ".join(words)
        for words in chain
        + [apply_random_edits(rng, base_words, rng.randint(1, 5)) for _ in range(120)]
    ]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    expected = brute_force(docs)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 120
    assert_rows(
        cluster_near_duplicates(documents(spark, docs), block_nodes=3), expected
    )


def test_edge_case_rows_and_similarity_exactly_at_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [
        *make_edge_case_texts(),
        *make_edge_case_texts(),
        "ONE",
        "one two",
        "one  Two\n",
        "É",
        "é",
    ]
    texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    docs = list(enumerate(texts, -3))
    docs += [
        docs[3],
        docs[-2],
        (None, "one"),
        (None, "nameless"),
        (docs[-1][0], "another text"),
    ]
    expected = brute_force(docs)
    assert_rows(cluster_near_duplicates(documents(spark, docs)), expected)
    deduplicated_docs = {doc for doc, row in zip(docs, expected) if row[-1]}
    assert_rows(
        remove_near_duplicates(documents(spark, docs)),
        add_extra_columns(list(deduplicated_docs)),
    )


@pytest.fixture
def n_tile_rows(monkeypatch) -> list[int]:
    """Record the tile row count of each verification pass: first within blocks, then across components."""
    original_verified_links = near_duplicates._verified_links
    row_counts = []

    def verified_links_spy(*args):
        row_counts.append(args[-1].count())
        return original_verified_links(*args)

    monkeypatch.setattr(near_duplicates, "_verified_links", verified_links_spy)
    return row_counts


def test_documents_sharing_only_boilerplate_are_not_paired(spark, n_tile_rows):
    boilerplate = " ".join(generate_words(random.Random(3), 75))
    docs = [
        (i, boilerplate + "".join(f" own{i}-{j}" for j in range(20)))
        for i in range(300)
    ]
    assert cluster_near_duplicates(documents(spark, docs), block_nodes=2).filter(
        "kept"
    ).count() == len(docs)
    assert n_tile_rows[0] > 0 and n_tile_rows[1] == 0


def test_large_near_duplicate_cluster_scales_linearly(spark, tiny_limits, n_tile_rows):
    text = " ".join(generate_words(random.Random(3), 100))
    docs = [(i, f"{text} ending{min(i, 400)}") for i in range(600)]
    clusters_df = cluster_near_duplicates(documents(spark, docs), block_nodes=16)
    assert_rows(clusters_df.groupBy("component_id").count(), [(0, 600)])
    assert n_tile_rows[0] < 3 * len(docs) and n_tile_rows[1] == 0


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    scheme = MinHashScheme(shingle_words=1)
    n_pairs = 400
    left = np.arange(n_pairs) * 2

    def count_retained_pairs(n_shared: int) -> int:
        texts = [
            " ".join(f"{pair}-{i}" for i in range(size))
            for pair in range(n_pairs)
            for size in (100, n_shared)
        ]
        return len(
            scheme.survivors(
                scheme.sketch(pa.array(texts)).field("signature"), left, left + 1
            )[0]
        )

    assert (count_retained_pairs(80), count_retained_pairs(45)) == (n_pairs, 0)


def test_cutoffs_are_smallest_counts_where_posterior_reaches_error_budget():
    scheme = MinHashScheme(miss_probability=1e-3)
    grid = np.linspace(0.8, 1, 20001)

    def mass_above_threshold(m: int, n: int) -> float:
        return np.trapezoid(
            (n + 1) * float(math.comb(n, m)) * grid**m * (1 - grid) ** (n - m), grid
        )

    assert (1 - 0.8**5) ** scheme.n_bands <= 5e-4
    for batch, cutoff in enumerate(scheme.min_agreements, 1):
        error_budget = 5e-4 / scheme.n_batches
        assert (
            mass_above_threshold(cutoff - 1, 32 * batch)
            < error_budget
            <= mass_above_threshold(cutoff, 32 * batch)
        )


def test_empty_input(spark):
    assert_rows(cluster_near_duplicates(documents(spark, [])), [])


def test_query_matches_brute_force_on_sample_data(spark, medium_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_records(medium_dir, "documents")
    ]
    assert_rows(queries.near_duplicates(spark, medium_dir), brute_force(docs, 4))
