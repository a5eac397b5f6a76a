"""Corpus pipeline: filter toxic content, deduplicate, decontaminate against the benchmark, then tokenize.

Each stage consumes the full output of the previous one. All but the last preserve the ``documents``
schema, including extra columns. Null and empty texts pass every filter and produce no tokens, long
texts are not truncated, ties are broken by the smallest id, duplicate rows are collapsed, and empty
input produces empty output.

Stages that run Python UDFs lower the session's Arrow batch size, if unset, to reduce executor memory usage.
"""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.llm.batches import use_small_batches
from spotgrid.llm.bpe import BpeCodec, encode_documents
from spotgrid.llm.corpus import read_corpus_table
from spotgrid.llm.decontamination import remove_contaminated
from spotgrid.llm.line_dedup import remove_repeated_lines
from spotgrid.llm.near_duplicates import remove_near_duplicates
from spotgrid.llm.queries import BYTE_BPE, toxicity_model
from spotgrid.llm.tokenization import tokenizer_path
from spotgrid.workspace import make_unique_path, scratch_folder, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    use_small_batches(spark)
    return toxicity_model(docs, sf_dir).remove_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents that become empty."""
    return remove_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per connected component, at a similarity threshold of 0.8 on five-word shingles."""
    use_small_batches(spark)
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the ``benchmark`` table in ``sf_dir``."""
    use_small_batches(spark)
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token ids, with checksums of the ids and the decoded text."""
    use_small_batches(spark)
    return encode_documents(docs, BpeCodec(tokenizer_path(BYTE_BPE)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materialising each result to shared storage for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    with scratch_folder(spark) as scratch_dir:
        for name, stage in STAGES[:-1]:
            docs = store(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        name, stage = STAGES[-1]
        return store(stage(spark, docs, sf_dir), make_unique_path(spark, name))
