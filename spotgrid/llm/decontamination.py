"""Detect and remove training documents that contain benchmark text.

Each task splits its documents into shards, builds a suffix array over the words of each shard, and
binary-searches it for every suffix of every benchmark item. The benchmark is sent to the executors
in blocks sized by byte count, so the corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
``window`` consecutive words of an item, or the entire item if it is shorter. Documents and items whose
text is null or has no words never match.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from spotgrid.llm.batches import list_array, struct_array, make_text_udf
from spotgrid.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    document_key_columns,
    sanitised_text,
)
from spotgrid.llm.suffix_array import SuffixArray
from spotgrid.llm.texts import Texts, WordSpans, build_byte_class_table, concat_ranges
from spotgrid.plans.lookup import Lookup
from spotgrid.workspace import materialize, make_unique_path, scratch_folder, store

NGRAM_SIZE = 10
BLOCK_BYTES = 8 * 1024 * 1024
SHARD_BYTES = 4 * 1024 * 1024

_WORD_BYTES = build_byte_class_table(WORD_PATTERN)
_MATCH_RESULT_SCHEMA = """struct<n_words: long, item_ids: array<string>,
    matches: array<struct<start: long, length: long, item_id: string, item_start: long>>>"""


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report the overlap with ``benchmark`` for each row of ``docs``, including duplicates and null ids.

    ``n_hit`` counts how many of a document's ``n_words`` are covered by a matching n-gram; any match marks it
    ``contaminated``. ``item_ids`` lists the distinct matching items as sorted strings; items with a null id
    count towards ``n_hit`` but are not listed. ``matches`` holds the longest verbatim matches, with zero-based
    word offsets into the document and the item. If items tie for a match, each block reports the first by id.

    A benchmark larger than ``block_bytes`` requires one pass over the documents per block.
    """
    n_blocks = _count_blocks(benchmark, block_bytes)
    match_cols = _iter_match_columns(benchmark, window, n_blocks)
    results = (
        _find_matches(docs, next(match_cols))
        if n_blocks == 1
        else _find_matches_across_blocks(docs, match_cols)
    )
    return results.select(
        "doc_id",
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        array_compact("item_ids").alias("item_ids"),
        (size("matches") > 0).alias("contaminated"),
        "matches",
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that contain no ``benchmark`` n-gram, unchanged. Null texts are kept."""
    n_blocks = _count_blocks(benchmark, block_bytes)
    match_cols = _iter_match_columns(benchmark, window, n_blocks)
    if n_blocks == 1:
        return docs.filter(size(next(match_cols)["matches"]) == 0)
    contaminated_keys = (
        _find_matches_across_blocks(docs, match_cols)
        .filter(size("matches") > 0)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    keyed_docs = docs.select(struct("*").alias("row"), *document_key_columns())
    lookup = Lookup.stored(
        contaminated_keys, make_unique_path(docs.sparkSession, "contaminated")
    )
    return lookup.join(keyed_docs, DOCUMENT_KEY, "left_anti").select("row.*")


def _count_blocks(benchmark: DataFrame, block_bytes: int) -> int:
    n_bytes = benchmark.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    return max(1, math.ceil((n_bytes or 0) / block_bytes))


def _iter_match_columns(
    benchmark: DataFrame, window: int, n_blocks: int
) -> Iterator[Column]:
    """Yield one column per benchmark block, holding each document's matches against that block."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitised_text().alias("text")
    )
    for block_id in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).distinct()
        searcher = _BenchmarkBlock(block.toArrow(), window)
        yield make_text_udf(searcher.search, _MATCH_RESULT_SCHEMA, SHARD_BYTES)(
            sanitised_text()
        )


def _find_matches(docs: DataFrame, match_col: Column) -> DataFrame:
    return docs.select(
        "doc_id", *document_key_columns(), match_col.alias("found")
    ).select("doc_id", *DOCUMENT_KEY, "found.*")


def _find_matches_across_blocks(
    docs: DataFrame, match_cols: Iterator[Column]
) -> DataFrame:
    def collect_arrays(name: str) -> Column:
        return flatten(collect_list(name)).alias(f"more_{name}")

    def merge_arrays(name: str) -> Column:
        return sort_array(coalesce(array_union(name, f"more_{name}"), name))

    with scratch_folder(docs.sparkSession) as folder:
        first_results = store(_find_matches(docs, next(match_cols)), folder)
        other_results = reduce(
            DataFrame.union,
            (store(_find_matches(docs, match_col), folder) for match_col in match_cols),
        )
        hits = other_results.filter(size("matches") > 0).distinct()
        lookup = Lookup.stored(
            hits.groupBy(*DOCUMENT_KEY).agg(
                collect_arrays("item_ids"), collect_arrays("matches")
            ),
            folder,
        )
        joined = lookup.join(first_results, DOCUMENT_KEY, "left")
        return materialize(
            joined.withColumns(
                {
                    "item_ids": merge_arrays("item_ids"),
                    "matches": merge_arrays("matches"),
                }
            )
        )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        return struct(
            (acc["n"] + end - greatest(acc["end"], match["start"])).alias("n"),
            end.alias("end"),
        )

    initial = struct(lit(0).cast("long").alias("n"), lit(0).cast("long").alias("end"))
    return aggregate(matches, initial, add_match, lambda acc: acc["n"])


class _BenchmarkBlock:
    """Benchmark items encoded as one sequence of word ids, with a sentinel after each item."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        texts = Texts.of(items["text"].combine_chunks()).lower()
        words = texts.words(_WORD_BYTES)
        encoded_words = texts.spell(words).dictionary_encode()
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )

        self._window = window
        self._vocabulary = encoded_words.dictionary
        self._ids = encoded_ids.dictionary
        self._symbols = np.insert(
            encoded_words.indices.to_numpy(),
            words.bounds[1:],
            len(encoded_words.dictionary),
        )
        self._item = np.repeat(encoded_ids.indices.to_numpy(), words.counts + 1)
        self._offset = concat_ranges(0, words.counts + 1)
        self._shortest_hit = np.repeat(
            np.minimum(words.counts, window), words.counts + 1
        ).astype(np.int32)

    def search(self, shard: pa.Array) -> pa.Array:
        texts = Texts.of(shard).lower()
        words = texts.words(_WORD_BYTES)
        index, word_indices = self._index(texts, words)

        lengths, source_positions = np.zeros((2, len(words.starts)), np.int64)
        doc_item_keys = [np.empty(0, np.int64)]
        for depth, *hits in index.search(self._symbols, self._window):
            suffixes, low, high = (
                values[self._shortest_hit[hits[0]] <= depth] for values in hits
            )
            distinct = np.unique(low, return_index=True)[1]
            starts = word_indices[
                index.order[concat_ranges(low[distinct], (high - low)[distinct])]
            ]
            lengths[starts], source_positions[starts] = depth, np.repeat(
                suffixes[distinct], (high - low)[distinct]
            )
            if depth <= self._window:
                distinct = np.unique(
                    low * len(self._ids) + self._item[suffixes], return_index=True
                )[1]
                docs = words.text_of(
                    word_indices[
                        index.order[
                            concat_ranges(low[distinct], (high - low)[distinct])
                        ]
                    ]
                )
                items = np.repeat(
                    self._item[suffixes[distinct]], (high - low)[distinct]
                )
                doc_item_keys.append(np.unique(docs * len(self._ids) + items))

        docs, items = np.divmod(
            np.unique(np.concatenate(doc_item_keys)), max(len(self._ids), 1)
        )
        return struct_array(
            n_words=words.counts,
            item_ids=list_array(
                np.searchsorted(docs, np.arange(len(shard) + 1)), self._ids.take(items)
            ),
            matches=self._longest_matches(words, lengths, source_positions),
        )

    def _index(self, texts: Texts, words: WordSpans) -> tuple[SuffixArray, np.ndarray]:
        """Build the shard's suffix array and a mapping from its positions to word indices.

        A match cannot span a document boundary or an out-of-vocabulary word, so each run of those
        is collapsed into a single separator.
        """
        symbols = (
            pc.index_in(texts.spell(words), self._vocabulary).fill_null(-1).to_numpy()
        )
        word_indices = np.insert(np.arange(len(symbols)), words.bounds[1:], -1)
        symbols = np.insert(symbols, words.bounds[1:], -1)
        indexed_positions = np.flatnonzero(
            (symbols >= 0) | np.r_[True, symbols[:-1] >= 0]
        )
        return SuffixArray(symbols[indexed_positions]), word_indices[indexed_positions]

    def _longest_matches(
        self, words: WordSpans, lengths: np.ndarray, source_positions: np.ndarray
    ) -> pa.Array:
        """Return the longest match starting at each word, excluding matches contained in another."""
        starts = np.flatnonzero(lengths)
        max_ends = np.maximum.accumulate(np.r_[0, starts + lengths[starts]])
        starts = starts[max_ends[1:] > max_ends[:-1]]
        matches = struct_array(
            start=starts - words.bounds[words.text_of(starts)],
            length=lengths[starts],
            item_id=self._ids.take(self._item[source_positions[starts]]),
            item_start=self._offset[source_positions[starts]],
        )
        return list_array(np.searchsorted(starts, words.bounds), matches)
