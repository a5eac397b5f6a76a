import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotgrid.llm.decontamination import detect_contamination, remove_contaminated
from spotgrid.llm.queries import benchmark_contamination
from spotgrid.llm.suffix_array import SuffixArray
from tests.builders import make_df, read_records
from tests.comparison import assert_rows, collect_rows
from tests.llm.builders import make_edge_case_texts, documents, add_extra_columns

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force(
    docs: list[tuple], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        size = min(ngram_size, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + size], set()).add(
                item_id
            )
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
                bool(hit_positions),
            )
        )
    return rows


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, -1]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@pytest.mark.parametrize(
    "block_bytes", [10**6, 150], ids=["one_block", "several_blocks"]
)
def test_repetitive_and_edge_case_rows_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    items = [(i, " ".join(rng.choices("abÇ", k=rng.randint(3, 14)))) for i in range(12)]
    items += [
        items[0],
        (0, "ab ab"),
        (None, "One"),
        (20, None),
        (21, "?!"),
        (22, "😀😀, 語"),
        (23, items[1][1]),
    ]
    docs = list(
        enumerate(
            [
                *make_edge_case_texts(),
                *("-".join(rng.choices("aBÇz", k=25)) for _ in range(60)),
            ]
        )
    )
    docs += [docs[-1], (None, docs[-2][1]), (docs[-1][0], "clean")]
    args = documents(spark, docs), make_df(spark, items, ITEMS_SCHEMA), 5, block_bytes

    expected = brute_force(docs, items, 5)
    assert_rows(detect_contamination(*args).drop("matches"), expected)
    assert_rows(
        remove_contaminated(*args),
        add_extra_columns([doc for doc, row in zip(docs, expected) if not row[-1]]),
    )


def test_longest_matches_report_document_and_item_offsets(spark):
    item_words = [f"w{i}" for i in range(3000)]
    docs = [
        (
            1,
            " ".join(
                ["x", *item_words[5:30], "y", *item_words[100:109], "z", *item_words]
            ),
        )
    ]
    result_df = detect_contamination(
        documents(spark, docs),
        make_df(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA),
    )
    assert collect_rows(result_df.selectExpr("inline(matches)")) == [
        (1, 25, "7", 5),
        (37, 3000, "7", 0),
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = (
        documents(spark, [(1, "a b"), (2, "c d")])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert_rows(
        detect_contamination(
            docs_df, make_df(spark, [(1, "b c")], ITEMS_SCHEMA)
        ).select("n_hit"),
        [(0,), (0,)],
    )


def test_empty_inputs(spark):
    assert_rows(
        detect_contamination(
            documents(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ),
        [],
    )
    assert_rows(
        detect_contamination(
            documents(spark, [(1, "a")]), make_df(spark, [], ITEMS_SCHEMA)
        ),
        [(1, 1, 0, [], False, [])],
    )


def test_query_matches_brute_force_on_sample_data(spark, medium_dir):
    docs, items = (
        [tuple(row.values())[:2] for row in read_records(medium_dir, t)]
        for t in ("documents", "benchmark")
    )
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, ids, is_contaminated in brute_force(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        benchmark_contamination(spark, medium_dir).drop("longest_match", "matches"),
        expected,
    )
