"""Queries that stream a table's files into new output tables and return their final state."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.queries.common import LATEST_RECORDS_SQL, ZONE_STATS_SQL
from spotgrid.sources.tables import read_history, read_pairs, stream_table
from spotgrid.streaming import documents, monitoring, prices
from spotgrid.workspace import make_unique_path


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the XML document stream and return the resulting price history."""
    return documents.ingest_documents(
        stream_table(spark, data_dir, "xml_docs"), make_unique_path(spark, "stream")
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest price for each zone and interval."""
    return prices.track_latest_prices(
        _read_feed_stream(spark, data_dir), make_unique_path(spark, "stream")
    )


STREAM_LATEST_PRICES_SQL = """
SELECT bidding_zone, period_start, first(period_end ORDER BY row_seq) AS period_end,
       last(price_eur_mwh ORDER BY row_seq) AS price_eur_mwh, max(row_seq) AS last_row_seq
FROM price_feed GROUP BY ALL
"""


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each zone's daily statistics over the latest prices."""
    return prices.track_daily_stats(
        _read_feed_stream(spark, data_dir), make_unique_path(spark, "stream")
    )


STREAM_DAILY_STATS_SQL = f"""
WITH {LATEST_RECORDS_SQL}
SELECT bidding_zone, period_start::DATE AS date, count(*) AS n_intervals, count(price_eur_mwh) AS n_prices,
       avg(price_eur_mwh) AS avg_price, min(price_eur_mwh) AS day_min, max(price_eur_mwh) AS day_max,
       day_max - day_min AS day_range
FROM latest GROUP BY 1, 2
"""


def stream_decoupling_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open alerts for major price spreads between paired zones."""
    pairs = read_pairs(spark, data_dir)
    return prices.track_decoupling_alerts(
        _read_feed_stream(spark, data_dir), pairs, make_unique_path(spark, "stream")
    )


STREAM_DECOUPLING_ALERTS_SQL = f"""
WITH {LATEST_RECORDS_SQL}
SELECT zone_a, zone_b, a.period_start, a.price_eur_mwh AS price_a, b.price_eur_mwh AS price_b,
       abs(price_a - price_b) AS price_diff
FROM zone_pairs JOIN latest a ON a.bidding_zone = zone_a
JOIN latest b ON b.bidding_zone = zone_b AND b.period_start = a.period_start
WHERE price_diff > 10
"""


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming prices that are outliers relative to their zone's stored history."""
    history = read_history(spark, data_dir)
    return monitoring.raise_outlier_alerts(
        _read_feed_stream(spark, data_dir), history, make_unique_path(spark, "stream")
    )


STREAM_OUTLIER_ALERTS_SQL = f"""
WITH {ZONE_STATS_SQL}
SELECT DISTINCT row_seq, bidding_zone, period_start, price_eur_mwh, (price_eur_mwh - mean) / deviation AS zscore
FROM price_feed JOIN norms USING (bidding_zone) WHERE round(abs(zscore), 11) > 3
"""


def stream_zone_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of more than 36 hours in which no data arrived for a zone."""
    return monitoring.track_zone_inactivity(
        _read_feed_stream(spark, data_dir), make_unique_path(spark, "stream")
    )


STREAM_ZONE_SILENCES_SQL = """
WITH fetches AS (
    SELECT *, lead(fetched_at) OVER (PARTITION BY bidding_zone ORDER BY fetched_at) AS next_fetch
    FROM (SELECT DISTINCT bidding_zone, fetched_at FROM price_feed)
)
SELECT bidding_zone, fetched_at AS silent_from, coalesce(next_fetch, max(fetched_at) OVER ()) AS silent_until,
       next_fetch IS NULL AS ongoing
FROM fetches QUALIFY silent_until > silent_from + INTERVAL 36 HOUR
"""


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "price_feed")
