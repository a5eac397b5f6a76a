"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotgrid.llm.queries import toxicity_scores
from spotgrid.llm.segments import find_maximal_segments
from spotgrid.llm.toxicity import fit_toxicity
from tests.builders import make_df, read_records
from tests.comparison import assert_rows, collect_rows
from tests.llm.builders import (
    make_edge_case_texts,
    documents,
    generate_words,
    add_extra_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["blorf", "zúnk", "grib"]


def brute_force(scores: list[float], start: int = 0) -> list[tuple]:
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [
        (sum(scores[i:j]), i - j, i, j)
        for j in range(len(scores) + 1)
        for i in range(j)
    ]
    total, _, i, j = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *brute_force(scores[:i], start),
        (start + i, start + j - 1, total),
        *brute_force(scores[j:], start + j),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng, docs = random.Random(7), []
    for doc_id in range(400):
        words = generate_words(rng, 60) + (
            rng.choices(INSULTS, k=4) if doc_id % 5 == 0 else []
        )
        docs.append((doc_id, " ".join(rng.sample(words, len(words)))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(402)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    return fit_toxicity(
        documents(spark, [*docs, docs[0], (401, None), (None, "x")]),
        make_df(spark, labels, LABELS_SCHEMA),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([-1.0, -1.0, -1.0, 1.0, 2.0, 3.0]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[position] for position in positions], -1.0
    ) == brute_force(scores)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    filler = " ".join(generate_words(random.Random(8), 30_000))
    text = f"😀 {filler} Blorf, ZÚNK on grib! {filler} grib blorf zúnk"
    ((score, passages),) = collect_rows(
        model.score(documents(spark, [(1, text)])).select("score", "passages")
    )
    assert [text[passage["start"] : passage["end"]] for passage in passages] == [
        "Blorf, ZÚNK on grib",
        "grib blorf zúnk",
    ]
    assert score > 0.5 and all(passage["p_value"] < 0.05 for passage in passages)


def test_edge_case_rows_are_not_toxic_and_pass_through_unchanged(spark, model):
    clean_rows = [*enumerate(make_edge_case_texts()), (None, "an"), (None, "an")]
    docs = documents(spark, [*clean_rows, (99, "blorf grib an zúnk")])
    assert_rows(
        model.score(docs).select("doc_id", "toxic"),
        [(99, True), *((doc_id, False) for doc_id, _ in clean_rows)],
    )
    assert_rows(model.remove_toxic(docs), add_extra_columns(clean_rows))
    assert_rows(model.score(documents(spark, [])), [])


def test_model_trained_without_labels_flags_nothing(spark):
    docs = documents(spark, [(1, "blorf grib zúnk")])
    assert_rows(
        fit_toxicity(docs, make_df(spark, [], LABELS_SCHEMA))
        .score(docs)
        .select("toxic"),
        [(False,)],
    )


def test_toxicity_scores_have_high_auc_on_held_out_documents(spark, medium_dir):
    scores = dict(
        collect_rows(
            toxicity_scores(spark, medium_dir)
            .filter("held_out")
            .select("doc_id", "score")
        )
    )
    labels = [
        label
        for label in read_records(medium_dir, "labels")
        if label["doc_id"] in scores
    ]
    clean_scores, toxic_scores = (
        np.array([scores[row["doc_id"]] for row in labels if row["toxic"] == is_toxic])
        for is_toxic in (0, 1)
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2 > 0.85
