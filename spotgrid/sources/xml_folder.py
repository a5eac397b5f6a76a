"""Read and write a folder of XML documents, one UTF-8 file each, named ``<doc_seq>_<zone>.xml``.

The zone is URL-encoded with ``~`` in place of ``%``, so any label is safe on any file system.
"""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    translate,
    url_decode,
    url_encode,
    when,
)

from spotgrid.files import StoragePath
from spotgrid.operators.documents import distinct_documents, request_failed
from spotgrid.schemas import ZONE
from spotgrid.settings import small_python_batches

_FILE_NAME = r"\A(-?\d+)_(.*)\.xml\z"
_STATUS_OK = 200


def land_documents(docs: DataFrame, folder: str, n_subfolders: int = 16) -> int:
    """Write one file per successfully fetched document with a non-null body, and return the document count.

    Tasks write the files directly: Spark's writers would create a directory per document and commit
    them serially. File names are deterministic and writes are atomic, so task retries and reruns are
    idempotent. Increase ``n_subfolders`` for very large numbers of documents.
    """
    encoded_zone = translate(url_encode(ZONE), "%", "~")
    name = format_string(
        "%d/%d_%s.xml",
        pmod(F.hash("doc_seq"), lit(n_subfolders)),
        "doc_seq",
        encoded_zone,
    )
    # Spark skips zero-length files, and an empty body must still be quarantined.
    body = when(col("xml_text") == "", "\n").otherwise(col("xml_text"))
    fetched_docs = docs.filter(~request_failed() & col("xml_text").isNotNull()).select(
        "doc_seq", ZONE, "xml_text"
    )
    files = distinct_documents(fetched_docs).select(
        name.alias("name"), body.cast("binary").alias("body")
    )
    target = StoragePath(docs.sparkSession, folder)
    target.make_folder()
    uri = re.sub(r"^s3[an]:", "s3:", target.uri())

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_name, content in zip(batch["name"].to_pylist(), batch["body"]):
                _write_atomically(
                    file_system, f"{root}/{file_name}", content.as_buffer()
                )
            yield pa.record_batch({"n_files": [batch.num_rows]})

    with small_python_batches(docs.sparkSession):
        return (
            files.mapInArrow(write_files, "n_files BIGINT")
            .agg(F.sum("n_files"))
            .first()[0]
            or 0
        )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each XML file under ``folder`` as ``doc_seq``, ``bidding_zone``, ``http_status`` and ``xml_text``."""
    files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.xml"
    )
    name = col("_metadata.file_name")
    invalid_name_error = raise_error(
        format_string("%s is not named <doc_seq>_<zone>.xml", name)
    )
    return files.select(
        coalesce(
            regexp_extract(name, _FILE_NAME, 1).try_cast("long"), invalid_name_error
        ).alias("doc_seq"),
        url_decode(translate(regexp_extract(name, _FILE_NAME, 2), "~", "%")).alias(
            ZONE
        ),
        lit(_STATUS_OK).alias("http_status"),
        col("value").alias("xml_text"),
    )


def _write_atomically(file_system: FileSystem, path: str, content: pa.Buffer) -> None:
    if file_system.get_file_info(path).is_file:
        return
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, path)
