"""Queries that read, audit and resample the stored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spotgrid.delivery_window import BACKFILL_DAYS, DAILY_LOOKBACK_DAYS, DeliveryWindow
from spotgrid.operators import coverage, history, resampling
from spotgrid.queries.common import RUN_DAY
from spotgrid.sources.tables import read_history, read_pairs, read_zones

_EFFECTIVE_PRICES_SQL = """
in_force AS (
    SELECT bidding_zone, price_eur_mwh AS price, period_start AS since,
           least(period_end, lead(period_start) OVER (PARTITION BY bidding_zone ORDER BY period_start)) AS until
    FROM price_history QUALIFY price IS NOT NULL AND until > since
)"""


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone, start time and price of every history row, sorted by time."""
    return history.sort_by_time(read_history(spark, data_dir))


HISTORY_SCAN_SQL = "SELECT bidding_zone, period_start, price_eur_mwh FROM price_history ORDER BY period_start"


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of the history."""
    return history.history_summary(read_history(spark, data_dir))


HISTORY_SUMMARY_SQL = """
SELECT count(*) AS n_rows, min(period_start) AS first_period, max(period_start) AS last_period
FROM price_history
"""


def lookback_window(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the stored prices within the daily load's lookback window."""
    window = DeliveryWindow.before(run_day, DAILY_LOOKBACK_DAYS)
    return history.lookback_window(read_history(spark, data_dir), window)


LOOKBACK_WINDOW_SQL = """
SELECT * FROM price_history WHERE period_start::DATE BETWEEN DATE '2025-10-27' AND DATE '2025-11-02'
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price with its hour, day name and weekend flag."""
    return history.calendar_features(read_history(spark, data_dir))


CALENDAR_FEATURES_SQL = """
SELECT bidding_zone, period_start, price_eur_mwh, hour(period_start)::INT AS hour,
       dayname(period_start) AS weekday, isodow(period_start) >= 6 AS is_weekend
FROM price_history
"""


def history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null prices, gaps and overlaps per zone, including unknown zones and zones with no data."""
    return coverage.history_validation(
        read_history(spark, data_dir), read_zones(spark, data_dir)
    )


HISTORY_VALIDATION_SQL = """
WITH reached AS (
    SELECT *, max(period_end) OVER (
        PARTITION BY bidding_zone ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM price_history
)
SELECT bidding_zone, count(eic_code) > 0 AS listed, count(period_start) AS n_rows,
       count(period_start) - count(price_eur_mwh) AS null_prices,
       count(DISTINCT period_end - period_start) AS slot_lengths,
       count(*) FILTER (period_start < reach) AS overlapping_rows,
       count(*) FILTER (period_start > reach) AS holes,
       coalesce(sum(epoch(period_start - reach) / 60) FILTER (period_start > reach), 0) AS hole_minutes
FROM zones FULL JOIN reached USING (bidding_zone) GROUP BY 1
"""


def backfill_plan(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the requests needed to backfill incomplete days in the last three weeks."""
    window = DeliveryWindow.before(run_day, BACKFILL_DAYS)
    return coverage.backfill_plan(
        read_history(spark, data_dir), read_zones(spark, data_dir), window
    )


# A gap in a day's coverage can only start at midnight or at the end of a row with a non-null price.
BACKFILL_PLAN_SQL = """
WITH priced AS (SELECT * FROM price_history WHERE price_eur_mwh IS NOT NULL),
instants AS (
    SELECT bidding_zone,
           unnest(range(TIMESTAMP '2025-10-13', TIMESTAMP '2025-11-03', INTERVAL 1 DAY)) AS instant
    FROM zones
    UNION
    SELECT bidding_zone, period_end FROM priced
    WHERE period_end::DATE BETWEEN DATE '2025-10-13' AND DATE '2025-11-02'
),
reached AS (
    SELECT bidding_zone, period_start,
           max(period_end) OVER (PARTITION BY bidding_zone ORDER BY period_start) AS reach
    FROM priced
),
incomplete AS (
    SELECT DISTINCT i.bidding_zone, instant::DATE AS date
    FROM instants i ASOF LEFT JOIN reached r ON i.bidding_zone = r.bidding_zone AND instant >= period_start
    WHERE reach IS NULL OR reach <= instant
),
runs AS (
    SELECT *, date - (row_number() OVER (PARTITION BY bidding_zone ORDER BY date))::INT AS run FROM incomplete
)
SELECT bidding_zone, eic_code, min(date) AS request_start, max(date) + 1 AS request_end,
       count(*)::INT AS n_days
FROM runs JOIN zones USING (bidding_zone) GROUP BY bidding_zone, eic_code, run
"""


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to hourly resolution using a time-weighted average."""
    return resampling.hourly_resample(read_history(spark, data_dir))


HOURLY_RESAMPLE_SQL = f"""
WITH {_EFFECTIVE_PRICES_SQL},
pieces AS (
    SELECT *, epoch(least(until, hour_start + INTERVAL 1 HOUR) - greatest(since, hour_start)) / 60 AS minutes
    FROM (SELECT *, unnest(range(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS hour_start FROM in_force)
)
SELECT bidding_zone, hour_start, sum(minutes) AS priced_minutes,
       sum(minutes * price) / sum(minutes) AS avg_price
FROM pieces GROUP BY ALL
"""


def mixed_resolution_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decoupled minutes per zone pair and day, even if the zones have different resolutions."""
    return resampling.mixed_resolution_spread(
        read_history(spark, data_dir), read_pairs(spark, data_dir)
    )


MIXED_RESOLUTION_SPREAD_SQL = f"""
WITH {_EFFECTIVE_PRICES_SQL},
by_day AS (SELECT *, unnest(range(since::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight FROM in_force),
shared AS (
    SELECT zone_a, zone_b, a.midnight::DATE AS date, abs(a.price - b.price) AS gap,
           epoch(least(a.until, b.until, a.midnight + INTERVAL 1 DAY) - greatest(a.since, b.since, a.midnight))
               / 60 AS minutes
    FROM zone_pairs JOIN by_day a ON a.bidding_zone = zone_a
    JOIN by_day b ON b.bidding_zone = zone_b AND a.midnight = b.midnight
    WHERE a.since < b.until AND b.since < a.until
)
SELECT zone_a, zone_b, date, sum(minutes) AS compared_minutes,
       sum(if(gap > 10, minutes, 0)) AS decoupled_minutes, sum(minutes * gap) / sum(minutes) AS avg_gap
FROM shared WHERE minutes > 0 GROUP BY ALL
"""
