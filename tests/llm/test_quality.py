import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from spotgrid.llm.quality import (
    BAD,
    GOOD,
    fit_label_model,
    score_quality,
    text_statistics,
)
from spotgrid.llm.queries import quality_verdicts
from tests.builders import make_df, read_records
from tests.comparison import assert_rows, collect_rows
from tests.llm.builders import make_edge_case_texts, documents

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeat > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_edge_case_statistics_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["a", "b ", "#", "<😀 ", " ", "\n"], k=rng.randrange(80)))
        for _ in range(150)
    ]
    half_repeated = " ".join([*map(str, range(25)), *["x"] * 25])
    docs = [
        *enumerate(
            [*make_edge_case_texts(), *texts, half_repeated, half_repeated + " x"]
        ),
        (None, "a"),
        (None, "a"),
    ]
    assert_rows(
        score_quality(documents(spark, docs)).select(*BASE_COLUMNS),
        [brute_force(*doc) for doc in docs],
    )


def test_label_model_recovers_accuracies_and_tolerates_noisy_rule(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.85, 0.9, 0.6])
    true_labels = np.where(rng.random(5000) < 0.7, GOOD, BAD)[:, None]
    votes = np.where(rng.random((5000, 5)) < accuracies, true_labels, -true_labels) * (
        rng.random((5000, 5)) < 0.8
    )
    votes_df = make_df(
        spark,
        list(zip(true_labels.ravel().tolist(), votes.tolist())),
        "truth INT, votes ARRAY<INT>",
    )
    model = fit_label_model(votes_df, 5)
    assert np.allclose(
        [model.good_share, *model.accuracies()], [0.7, *accuracies], atol=0.03
    )

    n_correct = votes_df.where(
        (model.posterior(col("votes")) >= 0.5) == (col("truth") == GOOD)
    ).count()
    n_correct_if_all_must_pass = (
        (votes != BAD).all(axis=1) == (true_labels.ravel() == GOOD)
    ).sum()
    assert n_correct > 0.94 * 5000 > 0.75 * 5000 > n_correct_if_all_must_pass


def test_statistics_plan_has_no_python_udf_or_shuffle(spark):
    docs_df = spark.range(3).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    plan = text_statistics(docs_df)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1


def test_empty_input(spark):
    assert_rows(score_quality(documents(spark, [])), [])


def test_query_agrees_with_held_out_labels(spark, medium_dir):
    verdicts_df = quality_verdicts(spark, medium_dir)
    docs = read_records(medium_dir, "documents")
    assert_rows(
        verdicts_df.select(*BASE_COLUMNS),
        [brute_force(doc["doc_id"], doc["text"]) for doc in docs],
    )
    assert verdicts_df.where("base_failed AND kept").isEmpty()

    predictions = dict(
        collect_rows(verdicts_df.where("NOT base_failed").select("doc_id", "kept"))
    )
    labels = [
        label
        for label in read_records(medium_dir, "labels")
        if label["doc_id"] in predictions
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predictions[label["doc_id"]] == quality
                    for label in labels
                    if label["quality"] == quality
                ]
            )
            > 0.95
        )
