"""Queries that run each operator with production settings on the full standard tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from spotgrid.llm.bpe import BpeCodec, encode_documents
from spotgrid.llm.corpus import read_corpus_table
from spotgrid.llm.decontamination import detect_contamination
from spotgrid.llm.line_dedup import deduplicate_lines
from spotgrid.llm.minhash import MinHashScheme
from spotgrid.llm.near_duplicates import cluster_near_duplicates
from spotgrid.llm.quality import score_quality
from spotgrid.llm.records import read_token_records, write_token_records
from spotgrid.llm.tokenization import HuggingFaceTokenizer, tokenizer_path
from spotgrid.llm.toxicity import ToxicityModel, fit_toxicity
from spotgrid.workspace import make_unique_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
# Writing records needs little other memory, so the tokenizer gets a large cache.
RECORD_CACHE_BYTES = 160 * 1024 * 1024


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: matched word count, matched items and longest matches."""
    overlap = detect_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
        _format_struct_array(
            col("matches"), "item_id", "item_start", "start", "length"
        ).alias("matches"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at a Jaccard similarity threshold of 0.8 on four-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir), MinHashScheme(shingle_words=4)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality filter result and probability of being good."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return score_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "p_good"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the ``held_out`` labels."""
    docs = read_corpus_table(spark, data_dir)
    return (
        toxicity_model(docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "score",
            col("toxic").cast("int").alias("predicted"),
            _format_struct_array(col("passages"), "start", "end").alias("passages"),
        )
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on three quarters of the labels in ``data_dir``, holding out the rest for evaluation."""
    return fit_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
            ~_is_held_out()
        ),
    )


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through binary records and return each one's token offset, length and checksum."""
    output_dir = make_unique_path(spark, "token-records")
    tokenizer = HuggingFaceTokenizer(
        tokenizer_path(WORD_BPE, tokenizer_dir), RECORD_CACHE_BYTES
    )
    write_token_records(
        read_corpus_table(spark, data_dir), output_dir, tokenizer, EOS_TOKEN_ID
    )
    return read_token_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return deduplicate_lines(read_corpus_table(spark, data_dir))


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER in_text AS last,
           [line, lead(line, 1) OVER in_text, lead(line, 2) OVER in_text] AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
), marked AS (
    SELECT *, EXISTS (FROM later WHERE later.doc_id = lines.doc_id AND number BETWEEN first AND last) AS removed
    FROM lines
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') END AS text,
       count(line) AS n_lines, count(line) FILTER (removed) AS n_removed
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    codec = BpeCodec(tokenizer_path(BYTE_BPE, tokenizer_dir))
    return encode_documents(read_corpus_table(spark, data_dir), codec).drop("ids")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _format_struct_array(items: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields with colons and items with commas."""
    return array_join(
        transform(items, lambda item: concat_ws(":", *(item[name] for name in fields))),
        ",",
    )
