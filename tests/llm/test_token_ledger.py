import random

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spotgrid.files import StoragePath
from spotgrid.llm.queries import BYTE_BPE
from spotgrid.llm.token_ledger import TokenLedger, count_tokens, build_tombstones
from spotgrid.llm.tokenization import HuggingFaceTokenizer, tokenizer_path
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.builders import make_edge_case_texts, documents

CHANGES_SCHEMA = (
    "doc_id BIGINT, source STRING, lang STRING, tokenizer STRING, n_tokens BIGINT"
)


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    return TokenLedger(spark, str(tmp_path / "ledger"))


def recompute_totals(latest_by_key: dict[tuple, tuple]) -> list[tuple]:
    counts_by_group = {}
    for _, *group_key, n_tokens in latest_by_key.values():
        if n_tokens is not None:
            counts_by_group.setdefault(tuple(group_key), []).append(n_tokens)
    return [
        (*group_key, len(counts), sum(counts))
        for group_key, counts in counts_by_group.items()
    ]


def test_incremental_totals_match_full_recompute_after_each_batch(spark, ledger):
    rng = random.Random(10)
    latest_by_key = {}
    expected_by_batch = {}
    choices = (
        range(15),
        ["web", "books", None],
        ["en", None],
        ["v1", None],
        [None, 0, 5, 8],
    )
    for batch_id in ("a", "b/2", "c-3", "d"):
        rows = [tuple(map(rng.choice, choices)) for _ in range(25)]
        batch = {(row[0], row[3]): row for row in rows}
        assert ledger.commit(
            batch_id, make_df(spark, list(batch.values()), CHANGES_SCHEMA)
        )
        latest_by_key |= batch
        expected_by_batch[batch_id] = recompute_totals(latest_by_key)
    assert ledger.batches() == list(expected_by_batch)
    for batch_id, totals in expected_by_batch.items():
        assert not ledger.commit(
            batch_id, make_df(spark, [(1, "late", "en", "v1", 99)], CHANGES_SCHEMA)
        )
        assert_rows(ledger.totals(after=batch_id), totals)
    assert_rows(ledger.totals(), expected_by_batch["d"])


def test_commit_handles_duplicates_conflicts_and_null_ids(spark, ledger):
    counts = [
        (1, 3),
        (1, 3),
        (2, 10),
        (2, 20),
        (3, 500),
        (3, None),
        (None, 100),
        (None, 100),
        (None, None),
    ]
    changes_df = make_df(
        spark, [(doc_id, "web", "en", "v1", n) for doc_id, n in counts], CHANGES_SCHEMA
    )
    ledger.commit("odd", changes_df.withColumns({"n_docs": lit(7), "change": lit(7)}))
    assert_rows(ledger.totals(), [("web", "en", "v1", 4, 223)])


def test_retry_after_interrupted_commit_applies_batch_exactly_once(
    spark, ledger, monkeypatch
):
    def raise_interrupted(_):
        raise InterruptedError

    changes_df = make_df(spark, [(1, "web", "en", "v1", 3)], CHANGES_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "touch", raise_interrupted)
        ledger.commit("first", changes_df)
    assert_rows(ledger.totals(), [])
    assert ledger.commit("first", changes_df) and ledger.commit(
        "empty", changes_df.limit(0)
    )
    assert_rows(ledger.totals(), [("web", "en", "v1", 1, 3)])


def test_token_counts_are_added_then_removed_by_tombstones(spark, ledger):
    texts = make_edge_case_texts()
    path = tokenizer_path(BYTE_BPE)
    docs_df = documents(spark, list(enumerate(texts))).withColumns(
        {"source": lit("web"), "lang": lit(None)}
    )
    token_counts_df = count_tokens(docs_df, HuggingFaceTokenizer(path))
    ledger.commit("load", token_counts_df)
    n_tokens = sum(
        map(len, Tokenizer.from_file(path).encode_batch([text or "" for text in texts]))
    )
    assert_rows(ledger.totals(), [("web", None, "byte_bpe_50k", len(texts), n_tokens)])
    ledger.commit("unload", build_tombstones(token_counts_df))
    assert_rows(ledger.totals(), [])
