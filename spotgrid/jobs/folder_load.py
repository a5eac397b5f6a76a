"""Load a directory of XML documents into a table of gap-filled intervals."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.operators.documents import (
    checked_table,
    document_slots,
    unusable_documents,
)
from spotgrid.schemas import BLOCK_KEY, PRICE_COLUMNS
from spotgrid.sinks.reports import report_rows, write_table
from spotgrid.sources.xml_folder import read_documents


def load_xml_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the ``slots`` and ``quarantined_documents`` tables to ``output_dir`` and return ``slots``.

    Malformed documents produce no slots. Revisions are not deduplicated.
    """
    with checked_table(read_documents(spark, input_dir)) as checked_docs:
        report_rows(
            unusable_documents(checked_docs), output_dir, "quarantined_documents"
        )
        return write_table(
            document_slots(checked_docs).select(*BLOCK_KEY, *PRICE_COLUMNS),
            f"{output_dir}/slots",
        )
