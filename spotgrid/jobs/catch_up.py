"""Incrementally update a history table from a backlog of recorded runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spotgrid.files import StoragePath
from spotgrid.operators.documents import checked_table, document_slots, zone_by_zone
from spotgrid.operators.runs import accepted_documents, run_outcomes
from spotgrid.operators.upserts import collapse_upserts
from spotgrid.plans.lookup import Lookup
from spotgrid.schemas import BLOCK_KEY
from spotgrid.sinks.history import SequencedHistory

log = logging.getLogger(__name__)

LEDGER_SCHEMA = (
    "run_id BIGINT, outcome STRING, n_documents BIGINT, bad_documents BIGINT"
)


def catch_up(
    docs: DataFrame,
    history: SequencedHistory,
    ledger_path: str,
    max_run_id: int | None = None,
) -> None:
    """Apply the runs in ``docs`` that are not yet in the ledger, as if sequentially in ascending run order.

    All pending runs are validated first, then combined into a single upsert. ``max_run_id`` is an
    inclusive upper bound for processing a large backlog in batches. The ledger is written last, giving
    at-least-once semantics: runs may be reapplied after a failure, but the upsert is idempotent.
    """
    pending_docs = _filter_unprocessed_documents(
        docs if max_run_id is None else docs.filter(col("run_id") <= max_run_id),
        ledger_path,
    )
    with checked_table(pending_docs) as checked_docs:
        affected_dates = history.apply(
            zone_by_zone(accepted_documents(checked_docs), _compute_net_upserts)
        )

        outcome = (
            when(col("status") == "failed", "rejected")
            .otherwise("applied")
            .alias("outcome")
        )
        ledger_entries = run_outcomes(checked_docs).select(
            "run_id", outcome, "n_documents", "bad_documents"
        )
        ledger_entries.write.mode("append").parquet(ledger_path)
    log.info(
        "Caught up on %d delivery dates; the runs are listed in %s",
        len(affected_dates),
        ledger_path,
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the processed runs and their outcomes (``applied`` or ``rejected``)."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def _compute_net_upserts(accepted: DataFrame) -> DataFrame:
    return collapse_upserts(
        document_slots(accepted, "run_id"), "run_id", within=BLOCK_KEY
    )


def _filter_unprocessed_documents(docs: DataFrame, ledger_path: str) -> DataFrame:
    """Return documents from runs not in the ledger. Predicate pushdown skips the document bodies of older runs."""
    spark = docs.sparkSession
    if not StoragePath(spark, ledger_path).exists():
        return docs
    pending_docs = Lookup(read_ledger(spark, ledger_path).select("run_id")).join(
        docs, ["run_id"], "left_anti"
    )
    min_run_id = pending_docs.agg(F.min("run_id")).first()[0]
    return pending_docs.filter(col("run_id") >= min_run_id)
