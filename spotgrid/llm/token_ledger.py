"""Token totals by source, language and tokenizer, maintained incrementally from signed deltas.

A ledger is an append-only folder. Each batch writes a journal of deltas and the new totals, then commits
by creating an empty marker file. Commits are atomic and idempotent: a failed batch leaves the ledger
unchanged, and a committed batch is skipped on replay. Concurrent writers are not supported.
"""

import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct

from spotgrid.files import StoragePath
from spotgrid.llm.corpus import sanitised_text
from spotgrid.llm.tokenization import HuggingFaceTokenizer
from spotgrid.workspace import scratch_folder, store_measured

GROUP_KEY = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_JOURNAL_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(
    docs: DataFrame, tokenizer: HuggingFaceTokenizer, version: str | None = None
) -> DataFrame:
    """Return a change record per row, tagged with ``version`` or the tokenizer's name. Null text has 0 tokens."""
    n_tokens = tokenizer.count(sanitised_text()).alias("n_tokens")
    return docs.select(
        "doc_id",
        "source",
        "lang",
        lit(version or tokenizer.name).alias("tokenizer"),
        n_tokens,
    )


def build_tombstones(token_counts: DataFrame) -> DataFrame:
    """Build change records that delete each (``doc_id``, ``tokenizer``) in ``token_counts``."""
    null_columns = {"source": lit(None), "lang": lit(None), "n_tokens": lit(None)}
    return _normalise_changes(
        token_counts.select("doc_id", "tokenizer").withColumns(null_columns)
    )


class TokenLedger:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = StoragePath(spark, folder)

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return list(self._commits())

    def totals(self, after: str | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty ``GROUP_KEY`` as of batch ``after`` (default: latest)."""
        commits = self._commits()
        return self._read(
            "totals",
            _TOTALS_SCHEMA,
            list(commits.values())[-1:] if after is None else [commits[after]],
        )

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply ``changes`` unless ``batch_id`` is already committed. Return whether they were applied.

        Each change has ``doc_id``, the ``GROUP_KEY`` columns and ``n_tokens``, and is upserted by document
        and tokenizer. A null ``n_tokens`` deletes the record if it exists. For duplicate keys, a deletion
        takes precedence, then the greatest (count, source, language). Null is a valid group value.
        Counts with a null ``doc_id`` are appended and cannot be updated or deleted.
        """
        commits = self._commits()
        if batch_id in commits:
            return False
        attempt = uuid.uuid4().hex
        with scratch_folder(self._spark) as folder:
            id_range = array(F.min("doc_id"), F.max("doc_id"))
            changes, (min_id, max_id) = store_measured(
                _normalise_changes(changes), folder, id_range
            )
            journal = self._read("journal", _JOURNAL_SCHEMA, list(commits.values()))
            entries = _build_delta_entries(
                changes, journal.filter(col("doc_id").between(min_id, max_id))
            )
            entries.sortWithinPartitions("doc_id").write.parquet(
                self._location(attempt, "journal")
            )

        deltas = self._read("journal", _JOURNAL_SCHEMA, [attempt]).drop("doc_id")
        _aggregate_deltas(self.totals().unionByName(deltas), GROUP_KEY).write.parquet(
            self._location(attempt, "totals")
        )
        (
            self._root
            / "commits"
            / f"{len(commits):012}-{attempt}-{quote(batch_id, safe='')}"
        ).touch()
        return True

    def _commits(self) -> dict[str, str]:
        """Map each batch id to the id of the attempt that committed it."""
        marker_parts = (
            name.split("-", 2) for name in (self._root / "commits").child_names()
        )
        return {unquote(batch_id): attempt for _, attempt, batch_id in marker_parts}

    def _location(self, attempt: str, table: str) -> str:
        return f"{self._root.location}/batches/{attempt}/{table}"

    def _read(self, table: str, schema: str, attempts: list[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(self._location(attempt, table) for attempt in attempts)
        )


def _normalise_changes(changes: DataFrame) -> DataFrame:
    group_columns = [col(name).cast("string") for name in GROUP_KEY]
    return changes.select(
        col("doc_id").cast("long"), *group_columns, col("n_tokens").cast("long")
    )


def _build_delta_entries(changes: DataFrame, journal: DataFrame) -> DataFrame:
    """Build deltas that retract the changed documents' journal entries and add their new counts."""
    top_change = F.max(
        struct(col("n_tokens").isNull().alias("deletes"), "n_tokens", "source", "lang")
    )
    deduped = (
        changes.filter(col("doc_id").isNotNull())
        .groupBy("doc_id", "tokenizer")
        .agg(top_change.alias("change"))
    )
    counts = _normalise_changes(
        deduped.select("doc_id", "tokenizer", "change.*")
    ).union(changes.filter(col("doc_id").isNull()))
    additions = counts.filter(col("n_tokens").isNotNull()).withColumn("n_docs", lit(1))

    join_condition = expr(
        "held.doc_id = changed.doc_id AND held.tokenizer <=> changed.tokenizer"
    )
    existing_entries = journal.alias("held").join(
        deduped.alias("changed"), join_condition, "left_semi"
    )
    retractions = existing_entries.withColumns(
        {"n_docs": -col("n_docs"), "n_tokens": -col("n_tokens")}
    )
    return _aggregate_deltas(retractions.unionByName(additions), ["doc_id", *GROUP_KEY])


def _aggregate_deltas(entries: DataFrame, keys: list[str]) -> DataFrame:
    sums = entries.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter((col("n_docs") != 0) | (col("n_tokens") != 0))
