"""Queries over the recorded responses in ``xml_docs``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, hour, lit

from spotgrid.delivery_window import DAILY_LOOKBACK_DAYS, DeliveryWindow
from spotgrid.jobs.folder_load import load_xml_folder
from spotgrid.operators import blocks, documents, revisions, runs
from spotgrid.queries.common import RUN_DAY
from spotgrid.schemas import BLOCK_KEY, PRICE, PRICE_COLUMNS, ZONE
from spotgrid.settings import small_python_batches
from spotgrid.sinks.reports import report_rows, write_table
from spotgrid.sources.service import (
    QUERY_PARAMETERS,
    REPLAY_TOKEN,
    ReplayTransport,
    fetch_documents,
)
from spotgrid.sources.tables import read_table, read_zones
from spotgrid.sources.xml_folder import land_documents
from spotgrid.workspace import make_unique_path


def market_source(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Replay the service's responses to the daily requests for all zones. Failed requests are reported."""
    transport = ReplayTransport(read_table(spark, data_dir, "xml_docs"))
    window = DeliveryWindow.before(run_day, DAILY_LOOKBACK_DAYS)
    responses = fetch_documents(
        read_zones(spark, data_dir), window, transport, REPLAY_TOKEN
    )
    columns = ["doc_seq", ZONE, *QUERY_PARAMETERS, "http_status", "failed", "xml_text"]
    folder = make_unique_path(spark, "fetch")
    fetched_df = write_table(
        responses.select(*columns).dropDuplicates(["doc_seq"]), f"{folder}/responses"
    )
    report_rows(fetched_df.filter("failed").drop("xml_text"), folder, "failed_requests")
    return fetched_df


def xml_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's blocks as raw text fields. Documents with malformed XML are reported."""
    folder = make_unique_path(spark, "documents")
    with small_python_batches(spark):
        parsed_df = write_table(
            documents.parse_documents(read_table(spark, data_dir, "xml_docs")),
            f"{folder}/parsed",
        )
    report_rows(
        parsed_df.filter(col("xml_error").isNotNull()).drop("blocks"),
        folder,
        "broken_documents",
    )
    return documents.xml_periods(parsed_df)


def document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validation status. Failed and malformed ones are quarantined with their bodies."""
    validated = _validate_and_report_documents(spark, data_dir, "quarantined_documents")
    return validated.select(
        "doc_seq", ZONE, "status", "n_blocks", "bad_blocks", "n_slots", "detail"
    )


def documents_to_hourly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's mean price by hour directly from the documents. Skipped documents are reported."""
    return (
        documents.latest_slots(
            _validate_and_report_documents(spark, data_dir, "skipped_documents")
        )
        .groupBy(ZONE, hour("period_start").alias("hour"))
        .agg(
            count("*").alias("n_slots"),
            count(PRICE).alias("n_prices"),
            avg(PRICE).alias("avg_price"),
        )
    )


def union_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all zones' filled slots from ``xml_docs`` and the older ``period_blocks``, keeping duplicates."""
    batches = {
        "xml_docs": documents.document_slots(
            _validate_and_report_documents(spark, data_dir, "skipped_documents")
        ),
        "period_blocks": blocks.forward_fill(
            blocks.decode_blocks(read_table(spark, data_dir, "period_blocks"))
        ),
    }
    return revisions.union_zones(
        *(
            df.select(lit(name).alias("source"), *BLOCK_KEY, *PRICE_COLUMNS)
            for name, df in batches.items()
        )
    )


def xml_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as XML files to a landing folder, then load it into a table of filled intervals."""
    folder = make_unique_path(spark, "folder-load")
    land_documents(read_table(spark, data_dir, "xml_docs"), f"{folder}/landing")
    return load_xml_folder(spark, f"{folder}/landing", folder)


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with each run's outcome and its parsed, removed and saved row counts."""
    with documents.checked_table(read_table(spark, data_dir, "xml_docs")) as validated:
        return write_table(runs.run_log(validated), make_unique_path(spark, "run-log"))


def ingest_zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with the row count and price coverage of the requested window per run and zone."""
    with documents.checked_table(read_table(spark, data_dir, "xml_docs")) as validated:
        return write_table(
            runs.zone_coverage(validated), make_unique_path(spark, "zone-coverage")
        )


def _validate_and_report_documents(
    spark: SparkSession, data_dir: str, report_name: str
) -> DataFrame:
    folder = make_unique_path(spark, "documents")
    with small_python_batches(spark):
        validated = write_table(
            documents.check_documents(read_table(spark, data_dir, "xml_docs")),
            f"{folder}/checked",
        )
    report_rows(documents.unusable_documents(validated), folder, report_name)
    return validated
