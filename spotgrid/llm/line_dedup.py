"""Remove passages of consecutive lines that occurred earlier in the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    md5,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from spotgrid.llm.corpus import (
    DOCUMENT_KEY,
    WHITESPACE_TOKEN_PATTERN,
    bind,
    document_key_columns,
)
from spotgrid.plans.lookup import Lookup
from spotgrid.plans.work_tables import work_tables
from spotgrid.workspace import make_unique_path

WINDOW_LINES = 3


def deduplicate_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_removed`` for each row.

    A window is ``window`` consecutive lines, split on line feeds and compared exactly. Blank lines do not
    count towards a window and are removed only inside a removed one. The first occurrence of each window,
    by ``doc_id`` and then position, is kept; every line covered by a later occurrence is removed.

    A null text stays null and has no lines. Null ids sort last, and texts with the same id are ordered
    by their MD5. Rows with the same id and text are treated as one document and get the same result.
    """
    return _strip_duplicate_windows(docs, window).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Deduplicate texts as in ``deduplicate_lines`` and drop rows left with no words as a result.

    Other columns are unchanged, except ``n_chars``, which is recomputed for modified texts.
    """
    is_modified = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        n_chars = when(is_modified, length("text").cast(n_chars_type)).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    # Filter by exploding an array of at most one row, to avoid computing the new text twice.
    filtered_row = explode(
        when(~is_modified | col("text").rlike(WHITESPACE_TOKEN_PATTERN), array(row))
    )
    return (
        _strip_duplicate_windows(docs, window)
        .select(filtered_row.alias("row"))
        .select("row.*")
    )


def _strip_duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each input ``row`` with its deduplicated text. Only line numbers are joined back to the documents."""
    with work_tables(_hash_line_windows(docs, window)) as tables:
        windows = tables.first
        position = struct(*DOCUMENT_KEY, "first")
        window_counts = windows.groupBy("window").agg(
            F.min(position).alias("earliest"), count("*").alias("n")
        )
        duplicate_lookup = tables.lookup(window_counts.filter(col("n") > 1).drop("n"))
        duplicates = duplicate_lookup.join(windows, ["window"]).filter(
            position > col("earliest")
        )
        # All windows are the same size, so first and last line numbers stay aligned when sorted separately.
        duplicate_ranges = duplicates.groupBy(*DOCUMENT_KEY).agg(
            sort_array(collect_set("first")).alias("firsts"),
            sort_array(collect_set("last")).alias("lasts"),
        )
        range_lookup = Lookup.stored(
            tables.compact(duplicate_ranges),
            make_unique_path(docs.sparkSession, "repeated-lines"),
        )

    rows = range_lookup.join(
        docs.select(struct("*").alias("row"), *document_key_columns()),
        DOCUMENT_KEY,
        "left",
    )
    rows = rows.withColumn("lines", split("row.text", "\n"))
    rows = rows.withColumn(
        "left",
        when(col("firsts").isNotNull(), bind(col("lines"), _get_remaining_lines)),
    )
    return rows.select(
        "row",
        coalesce(array_join("left", "\n"), "row.text").alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size("lines") - array_size("left"), lit(0))
        .cast("long")
        .alias("n_removed"),
    )


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each window's 128-bit hash, document key, and one-based ``first`` and ``last`` line numbers."""

    def number_nonblank_line(line: Column, index: Column) -> Column:
        return when(
            line.rlike(WHITESPACE_TOKEN_PATTERN),
            struct((index + 1).alias("number"), line.alias("text")),
        )

    def build_sliding_windows(lines: Column) -> Column:
        def hash_window(line: Column, index: Column) -> Column:
            window_lines = [lines[index + offset] for offset in range(window)]
            digest = unhex(
                md5(
                    concat_ws(
                        "\n", *(window_line["text"] for window_line in window_lines)
                    )
                )
            )
            return struct(
                digest.alias("window"),
                line["number"].alias("first"),
                window_lines[-1]["number"].alias("last"),
            )

        return transform(
            F.slice(lines, 1, greatest(array_size(lines) - window + 1, lit(0))),
            hash_window,
        )

    lines = array_compact(transform(split("text", "\n"), number_nonblank_line))
    return docs.select(*document_key_columns(), "text").select(
        *DOCUMENT_KEY, inline(bind(lines, build_sliding_windows))
    )


def _get_remaining_lines(lines: Column) -> Column:
    """Return the lines not covered by any duplicate window."""
    previous_ends = array_prepend("lasts", 0)
    next_starts = array_append("firsts", array_size(lines) + 1)
    return flatten(
        zip_with(
            previous_ends,
            next_starts,
            lambda last, first: F.slice(
                lines, last + 1, greatest(first - last - 1, lit(0))
            ),
        )
    )
