"""Builders for small test corpora. All texts in these tests are synthetic."""

import random

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that collide with the operators' output and intermediate columns.
CLASHING_NAMES = [
    "row",
    "digest",
    "id_key",
    "found",
    "score",
    "kept",
    "lines",
    "words",
    "n_words",
    "_salt",
    "a.b",
]

# Generate texts from fragments that tokenizers split differently.
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "'",
    "'ll",
    "s",
    "aa",
    "=",
    "0",
    ".",
    "é",
    "<|endoftext|>",
]
mixed_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    docs_df = make_df(spark, rows, "doc_id BIGINT, text STRING").repartition(
        3, "doc_id"
    )
    return docs_df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def add_extra_columns(rows: list[tuple]) -> list[tuple]:
    """Append the extra column values added by ``documents``, which filters must preserve."""
    return [(*row, *CLASHING_NAMES) for row in rows]


def generate_words(rng: random.Random, n_words: int, n_syllables: int = 3) -> list[str]:
    syllables = [
        "an",
        "er",
        "ing",
        "lé",
        "mo",
        "on",
        "re",
        "st",
        "th",
        "ßu",
        "tion",
        "va",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, n_syllables)))
        for _ in range(n_words)
    ]


def make_edge_case_texts() -> list[str | None]:
    """Return texts covering edge cases in word, line and character splitting."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "İstanbul ΟΔΟΣ Straße ǅ K",
        "a\u00a0b\u2003c\u0085d\x1ce\x00f",
        "emoji 😀😀 語 e\u0301 \u0558x \U00011de0",
        "it's they'll  'd ''s  \n\n x,y.z!! <|endoftext|> a<|endoftext|><|endoftext|>'s <|endoftext",
        "x" * 5000,
        "ab " * 4000,
    ]
