"""Queries that decode and expand the ``period_blocks`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spotgrid.operators import blocks
from spotgrid.sinks.reports import report_rows
from spotgrid.sources.tables import read_table
from spotgrid.workspace import materialize, make_unique_path

_DECODED_SQL = r"""
texts AS (SELECT DISTINCT * FROM period_blocks),
bounds AS (
    SELECT doc_seq, series_idx, period_idx, bidding_zone,
           CASE WHEN regexp_full_match(start_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ')
                THEN try_strptime(start_text, '%Y-%m-%dT%H:%MZ') END AS block_start,
           CASE WHEN regexp_full_match(end_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ')
                THEN try_strptime(end_text, '%Y-%m-%dT%H:%MZ') END AS block_end,
           nullif(try_cast(regexp_extract(resolution, '^\s*PT(\d+)M\s*$', 1) AS INT), 0) AS minutes,
           (date_diff('minute', block_start, block_end) // minutes) * (block_end > block_start)::INT AS n_slots
    FROM texts
),
listed AS (
    SELECT doc_seq, series_idx, period_idx, bidding_zone, place,
           try_cast(regexp_extract(point.position_text, '^\s*([+-]?\d+)\s*$', 1) AS INT) AS position,
           try_cast(regexp_extract(point.price_text, '^\s*([+-]?[\d.]+([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)
               AS price
    FROM (SELECT *, unnest(points) AS point, generate_subscripts(points, 1) AS place FROM texts)
),
unreadable AS (
    SELECT DISTINCT doc_seq, series_idx, period_idx FROM listed
    WHERE position IS NULL OR price IS NULL OR isinf(price)
),
points AS (
    SELECT * EXCLUDE (place) FROM listed ANTI JOIN unreadable USING (doc_seq, series_idx, period_idx)
    QUALIFY row_number() OVER (PARTITION BY doc_seq, series_idx, period_idx, position ORDER BY place DESC) = 1
),
grid AS (
    SELECT doc_seq, series_idx, period_idx, bidding_zone, slot::INT AS position,
           block_start + to_minutes((slot - 1) * minutes) AS period_start,
           block_start + to_minutes(slot * minutes) AS period_end
    FROM (SELECT *, unnest(range(1, n_slots + 1)) AS slot FROM bounds)
),
filled AS (
    SELECT grid.*, last_value(price IGNORE NULLS) OVER block AS price_eur_mwh,
           max(points.position) OVER block AS source_position
    FROM grid ANTI JOIN unreadable USING (doc_seq, series_idx, period_idx)
    LEFT JOIN points USING (doc_seq, series_idx, period_idx, position)
    WINDOW block AS (PARTITION BY grid.doc_seq, grid.series_idx, grid.period_idx ORDER BY grid.position)
)"""


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's start, end, resolution and number of slots."""
    return blocks.period_bounds(_read_decoded_blocks(spark, data_dir))


PERIOD_BOUNDS_SQL = f"WITH {_DECODED_SQL} SELECT * FROM bounds"


def interval_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's delivery intervals. Blocks with unparseable timestamps or resolution are reported."""
    return blocks.interval_grid(
        _decode_and_report_skipped(spark, data_dir, ~col("bounds_readable"))
    )


INTERVAL_GRID_SQL = f"WITH {_DECODED_SQL} SELECT * FROM grid"


def resolve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each block's published points as numbers. Blocks with unparseable points are reported."""
    return blocks.resolve_points(
        _decode_and_report_skipped(spark, data_dir, ~col("points_readable"))
    )


RESOLVE_POINTS_SQL = f"WITH {_DECODED_SQL} SELECT * FROM points"


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each valid block into a regular price series. Invalid blocks are reported."""
    return blocks.forward_fill(_decode_and_report_skipped(spark, data_dir, lit(True)))


FORWARD_FILL_SQL = f"WITH {_DECODED_SQL} SELECT * EXCLUDE (source_position) FROM filled"


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's slots with published, forward-filled and missing prices."""
    return blocks.fill_audit(_read_decoded_blocks(spark, data_dir))


FILL_AUDIT_SQL = f"""
WITH {_DECODED_SQL},
block_counts AS (
    SELECT bidding_zone, count(*) AS n_blocks,
           count(*) FILTER (n_slots IS NULL OR unreadable.doc_seq IS NOT NULL) AS bad_blocks
    FROM bounds LEFT JOIN unreadable USING (doc_seq, series_idx, period_idx) GROUP BY ALL
),
stretches AS (
    SELECT bidding_zone, count(*) FILTER (position = source_position) AS published,
           count(*) FILTER (position > source_position) AS carried,
           count(*) FILTER (source_position IS NULL) AS unpriced
    FROM filled GROUP BY bidding_zone, doc_seq, series_idx, period_idx, source_position
)
SELECT bidding_zone, n_blocks, bad_blocks, coalesce(sum(published), 0)::BIGINT AS published_slots,
       coalesce(sum(carried), 0)::BIGINT AS carried_slots,
       coalesce(sum(unpriced), 0)::BIGINT AS unpriced_slots, coalesce(max(carried), 0) AS longest_carry
FROM block_counts LEFT JOIN stretches USING (bidding_zone) GROUP BY ALL
"""


def _read_decoded_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.decode_blocks(read_table(spark, data_dir, "period_blocks"))


def _decode_and_report_skipped(
    spark: SparkSession, data_dir: str, is_skipped: Column
) -> DataFrame:
    decoded_df = materialize(_read_decoded_blocks(spark, data_dir))
    report_rows(
        blocks.faulty_blocks(decoded_df).filter(is_skipped),
        make_unique_path(spark, "blocks"),
        "skipped_blocks",
    )
    return decoded_df
