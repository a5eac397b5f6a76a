"""Incrementally update the price history from a stream of XML documents."""

from pyspark.sql import DataFrame

from spotgrid import schemas
from spotgrid.operators.documents import (
    checked_table,
    document_slots,
    unusable_documents,
    zone_by_zone,
)
from spotgrid.operators.upserts import collapse_upserts
from spotgrid.sinks.dated_table import DatePartitionedTable
from spotgrid.sinks.history import SequencedHistory
from spotgrid.streaming.runner import process_available

QUARANTINE_SCHEMA = f"{schemas.XML_DOCS_SCHEMA}, status STRING, detail STRING"


def ingest_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Upsert new documents from the ``docs`` stream and return the stored history.

    ``folder`` holds the ``history``, the ``quarantine`` of failed and malformed documents, and the
    stream's ``checkpoint``. Call again with the same folder to resume.
    """
    spark = docs.sparkSession
    history = SequencedHistory(spark, f"{folder}/history")
    quarantine = DatePartitionedTable(
        spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, time="fetched_at"
    )

    def process_batch(batch_df: DataFrame) -> None:
        with checked_table(batch_df) as checked:
            quarantine.append_new(unusable_documents(checked), "doc_seq")
            history.apply(zone_by_zone(checked, _build_batch_upserts))

    process_available(docs, f"{folder}/checkpoint", process_batch)
    return history.read().select(*schemas.PRICE_COLUMNS)


def _build_batch_upserts(checked: DataFrame) -> DataFrame:
    return collapse_upserts(
        document_slots(checked), "doc_seq", ["series_idx", "period_idx"]
    )
