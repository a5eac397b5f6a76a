"""Queries on price spreads between neighbouring zones."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.operators import decoupling
from spotgrid.queries.common import PRICED_SQL, percentage_sql
from spotgrid.sinks.reports import write_table
from spotgrid.sources.tables import read_history, read_pairs, read_table
from spotgrid.workspace import make_unique_path

_PAIR_ZONES_SQL = "sides AS (SELECT DISTINCT *, unnest([zone_a, zone_b]) AS bidding_zone FROM zone_pairs)"

SPREAD_SQL = f"""{PRICED_SQL}, {_PAIR_ZONES_SQL},
spread AS (
    SELECT zone_a, zone_b, period_start, max(price) FILTER (bidding_zone = zone_a) AS price_a,
           max(price) FILTER (bidding_zone = zone_b) AS price_b, abs(price_a - price_b) AS price_diff,
           max(period_end) AS period_end, date, hour, if(is_weekend, 'Weekend', 'Weekday') AS day_type
    FROM sides JOIN priced USING (bidding_zone) GROUP BY zone_a, zone_b, period_start, date, hour, is_weekend
)"""


def zone_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each pair's fetched prices by timestamp, averaging duplicate records."""
    return decoupling.zone_align(
        read_table(spark, data_dir, "price_feed"), read_pairs(spark, data_dir)
    )


ZONE_ALIGN_SQL = f"""
WITH {_PAIR_ZONES_SQL}
SELECT zone_a, zone_b, period_start, avg(price_eur_mwh) FILTER (bidding_zone = zone_a) AS price_a,
       avg(price_eur_mwh) FILTER (bidding_zone = zone_b) AS price_b
FROM sides JOIN price_feed USING (bidding_zone) WHERE price_eur_mwh IS NOT NULL GROUP BY 1, 2, 3
"""


def zone_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price spread for each pair and interval."""
    return decoupling.zone_spread(
        read_history(spark, data_dir), read_pairs(spark, data_dir)
    )


ZONE_SPREAD_SQL = f"""
WITH {SPREAD_SQL} SELECT zone_a, zone_b, period_start, price_a, price_b, price_diff FROM spread
"""


def decoupled_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals with minor or major decoupling."""
    return decoupling.decoupled_intervals(zone_spread(spark, data_dir))


DECOUPLED_INTERVALS_SQL = f"SELECT *, price_diff > 10 AS is_major FROM ({ZONE_SPREAD_SQL}) WHERE price_diff > 0.5"


def decoupling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of minor and major decoupling for each pair."""
    return decoupling.decoupling_summary(
        zone_spread(spark, data_dir), read_pairs(spark, data_dir)
    )


DECOUPLING_SUMMARY_SQL = f"""
WITH {SPREAD_SQL}
SELECT zone_a, zone_b, count(period_start) AS total_intervals,
       count(*) FILTER (price_diff > 0.5) AS minor_count,
       {percentage_sql("minor_count", "total_intervals")} AS minor_pct,
       count(*) FILTER (price_diff > 10) AS major_count,
       {percentage_sql("major_count", "total_intervals")} AS major_pct
FROM zone_pairs LEFT JOIN spread USING (zone_a, zone_b) GROUP BY 1, 2
"""


def decoupling_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's decoupling rate by hour of day."""
    return decoupling.decoupling_by_hour(
        zone_spread(spark, data_dir), read_pairs(spark, data_dir)
    )


DECOUPLING_BY_HOUR_SQL = f"""
WITH {SPREAD_SQL}
SELECT zone_a, zone_b, hour, count(*) FILTER (price_diff > 10) AS decoupled_intervals,
       count(period_start) AS total_intervals,
       {percentage_sql("decoupled_intervals", "total_intervals")} AS pct_decoupled
FROM (SELECT *, unnest(range(24))::INT AS hour FROM zone_pairs) LEFT JOIN spread USING (zone_a, zone_b, hour)
GROUP BY 1, 2, 3
"""


def decoupling_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's decoupling rate on weekdays and on weekends."""
    return decoupling.decoupling_by_day_type(zone_spread(spark, data_dir))


DECOUPLING_BY_DAY_TYPE_SQL = f"""
WITH {SPREAD_SQL}
SELECT zone_a, zone_b, day_type, count(*) FILTER (price_diff > 10) AS decoupled_intervals,
       count(*) AS total_intervals, {percentage_sql("decoupled_intervals", "total_intervals")} AS pct_decoupled
FROM spread GROUP BY 1, 2, 3
"""


def decoupling_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's total days and days with at least one decoupled interval."""
    daily_counts = decoupling.decoupling_by_date(zone_spread(spark, data_dir))
    return decoupling.decoupling_day_coverage(daily_counts, read_pairs(spark, data_dir))


DECOUPLING_DAY_COVERAGE_SQL = f"""
WITH {SPREAD_SQL}
SELECT zone_a, zone_b, count(DISTINCT date) FILTER (price_diff > 10) AS days_affected,
       count(DISTINCT date) AS total_days
FROM zone_pairs LEFT JOIN spread USING (zone_a, zone_b) GROUP BY 1, 2
"""


def top_decoupling_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's top ten major decoupling events by price spread."""
    return decoupling.top_decoupling_events(zone_spread(spark, data_dir))


TOP_DECOUPLING_EVENTS_SQL = f"""
WITH {SPREAD_SQL},
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY zone_a, zone_b ORDER BY price_diff DESC, period_start))::INT AS rank
    FROM spread WHERE price_diff > 10
)
SELECT zone_a, zone_b, rank, period_start, round_even(round(COLUMNS('price_.*') * 100, 8), 0) / 100
FROM ranked WHERE rank <= 10
"""


def top_decoupling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's top ten days by number of intervals with major decoupling."""
    major_intervals = decoupled_intervals(spark, data_dir).filter("is_major")
    return decoupling.top_decoupling_days(
        decoupling.decoupling_by_date(major_intervals)
    )


TOP_DECOUPLING_DAYS_SQL = f"""
WITH {SPREAD_SQL}
SELECT zone_a, zone_b, (row_number() OVER (PARTITION BY zone_a, zone_b ORDER BY count(*) DESC, date))::INT AS rank,
       date, count(*) AS decoupled_intervals
FROM spread WHERE price_diff > 10 GROUP BY zone_a, zone_b, date QUALIFY rank <= 10
"""


def decoupling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full decoupling analysis to a single table and return it."""
    report = decoupling.decoupling_report(zone_spread(spark, data_dir))
    return write_table(report, make_unique_path(spark, "decoupling-report"))


DECOUPLING_REPORT_SQL = f"""
WITH {SPREAD_SQL},
bucketed AS (
    SELECT *, unnest(['all', 'hour', 'date', 'day_type']) AS breakdown,
           unnest(['all', strftime(period_start, '%H'), date::VARCHAR, day_type]) AS bucket
    FROM spread
)
SELECT zone_a, zone_b, breakdown, bucket, count(*) AS total_intervals,
       count(*) FILTER (price_diff > 0.5) AS minor_count, count(*) FILTER (price_diff > 10) AS major_count,
       max(price_diff) AS max_gap
FROM bucketed GROUP BY 1, 2, 3, 4
"""


def decoupling_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's contiguous congestion episodes, with their length and price spread."""
    return decoupling.decoupling_episodes(
        read_history(spark, data_dir), read_pairs(spark, data_dir)
    )


DECOUPLING_EPISODES_SQL = f"""
WITH {SPREAD_SQL},
marked AS (
    SELECT *, lag(price_diff) OVER by_time > 10 AND period_start <= lag(period_end) OVER by_time AS continues
    FROM spread WHERE price_diff IS NOT NULL WINDOW by_time AS (PARTITION BY zone_a, zone_b ORDER BY period_start)
),
started AS (
    SELECT *, max(if(continues, NULL, period_start)) OVER (PARTITION BY zone_a, zone_b ORDER BY period_start)
                  AS episode_start
    FROM marked WHERE price_diff > 10
)
SELECT zone_a, zone_b, episode_start, arg_max(period_end, period_start) AS episode_end, count(*) AS n_intervals,
       max(price_diff) AS max_gap, avg(price_diff) AS avg_gap
FROM started GROUP BY ALL
"""


def pair_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's price correlation and how often each zone has the higher price when decoupled."""
    return decoupling.pair_price_correlation(
        zone_spread(spark, data_dir), read_pairs(spark, data_dir)
    )


PAIR_PRICE_CORRELATION_SQL = f"""
WITH {SPREAD_SQL}
SELECT zone_a, zone_b, count(price_diff) AS n_intervals,
       CASE WHEN count(DISTINCT price_a) > 1 AND count(DISTINCT price_b) > 1
            THEN corr(price_a, price_b) END AS correlation,
       avg(price_a - price_b) AS mean_premium, count(*) FILTER (price_a - price_b > 10) AS a_dearer,
       count(*) FILTER (price_a - price_b < -10) AS b_dearer
FROM zone_pairs LEFT JOIN (FROM spread WHERE price_diff IS NOT NULL) USING (zone_a, zone_b) GROUP BY 1, 2
"""


def decoupling_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each pair's decoupling depends on hour, date and day type (chi-square, Cramer's V)."""
    return decoupling.decoupling_drivers(
        decoupling.decoupling_report(zone_spread(spark, data_dir))
    )


DECOUPLING_DRIVERS_SQL = f"""
WITH {SPREAD_SQL},
factors AS (
    SELECT zone_a, zone_b, unnest(['hour', 'date', 'day_type']) AS factor,
           unnest([hour::VARCHAR, date::VARCHAR, day_type]) AS value, price_diff
    FROM spread
),
cells AS (
    SELECT zone_a, zone_b, factor, value, count(*) AS n, count(*) FILTER (price_diff > 10) AS observed
    FROM factors GROUP BY ALL
),
expectations AS (
    SELECT *, n * (sum(observed) OVER whole / sum(n) OVER whole) AS expected
    FROM cells WINDOW whole AS (PARTITION BY zone_a, zone_b, factor)
)
SELECT zone_a, zone_b, factor, sum(n)::BIGINT AS n_intervals, count(*) AS n_groups,
       if(n_groups > 1, sum((observed - expected) ^ 2 * n / nullif(expected * (n - expected), 0)), NULL) AS chi_square,
       sqrt(chi_square / n_intervals) AS cramers_v
FROM expectations GROUP BY zone_a, zone_b, factor
"""
