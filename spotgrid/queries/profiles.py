"""Queries on how prices vary by hour of day and by day type."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.operators import profiles, storage
from spotgrid.queries.common import PRICED_SQL, half_even_sql, percentage_sql
from spotgrid.sinks.reports import write_table
from spotgrid.sources.tables import read_history, read_pairs, read_zones
from spotgrid.workspace import make_unique_path

_HOURLY_SQL = """
hourly AS (
    SELECT bidding_zone, hour(period_start)::INT AS hour, avg(price_eur_mwh) AS avg_price
    FROM price_history GROUP BY ALL
)"""

# Scale prices to integer units of 1e-12 EUR/MWh so that means can be rounded exactly.
_DAY_TYPES_SQL = f"""
exact AS (
    SELECT bidding_zone, isodow(period_start) >= 6 AS is_weekend, price_eur_mwh AS price,
           (price::VARCHAR::DECIMAL(24, 12) * 1000000000000::DECIMAL(14, 0))::HUGEINT AS units
    FROM price_history
),
totals AS (
    SELECT bidding_zone, is_weekend, sum(units) AS total, count(units) AS n, stddev_samp(price) AS deviation,
           list(units ORDER BY units NULLS LAST) AS ordered
    FROM exact GROUP BY ALL
),
day_types AS (
    SELECT bidding_zone, is_weekend, deviation, {half_even_sql("total", "n * 10000000000")} AS mean_cents,
           {half_even_sql("ordered[(n + 1) // 2] + ordered[n // 2 + 1]", "20000000000")} AS median_cents
    FROM totals
)"""


def hourly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's mean price by hour of day."""
    return profiles.hourly_avg(_compute_hourly_stats(spark, data_dir))


HOURLY_AVG_SQL = f"WITH {_HOURLY_SQL} SELECT * FROM hourly"


def hourly_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly price curves of each pair of neighbouring zones, with one column per zone."""
    return profiles.hourly_curve(
        _compute_hourly_stats(spark, data_dir), read_pairs(spark, data_dir)
    )


HOURLY_CURVE_SQL = f"""
WITH {_HOURLY_SQL}
SELECT zone_a, zone_b, hour, max(avg_price) FILTER (bidding_zone = zone_a) AS avg_a,
       max(avg_price) FILTER (bidding_zone = zone_b) AS avg_b
FROM (SELECT *, unnest([zone_a, zone_b]) AS bidding_zone FROM zone_pairs) JOIN hourly USING (bidding_zone)
GROUP BY zone_a, zone_b, hour
"""


def hourly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's cheapest and most expensive hour of day."""
    return profiles.hourly_extremes(_compute_hourly_stats(spark, data_dir))


HOURLY_EXTREMES_SQL = f"""
WITH {_HOURLY_SQL},
ranges AS (SELECT bidding_zone, min(avg_price) AS low, max(avg_price) AS high FROM hourly GROUP BY ALL)
SELECT bidding_zone, min(hour) FILTER (avg_price <= low + 1e-9) AS cheapest_hour, low AS cheapest_price,
       min(hour) FILTER (avg_price >= high - 1e-9) AS priciest_hour, high AS priciest_price
FROM hourly JOIN ranges USING (bidding_zone) WHERE low IS NOT NULL GROUP BY bidding_zone, low, high
"""


def day_type_hourly_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's weekday and weekend hourly price curves as separate columns."""
    return profiles.day_type_hourly_curve(_compute_hourly_stats(spark, data_dir))


DAY_TYPE_HOURLY_CURVE_SQL = """
SELECT bidding_zone, hour(period_start)::INT AS hour,
       avg(price_eur_mwh) FILTER (isodow(period_start) < 6) AS weekday_avg,
       avg(price_eur_mwh) FILTER (isodow(period_start) >= 6) AS weekend_avg
FROM price_history GROUP BY 1, 2
"""


def day_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and standard deviation of each zone's weekday and weekend prices."""
    return profiles.day_type_stats(read_history(spark, data_dir))


DAY_TYPE_STATS_SQL = f"""
WITH {_DAY_TYPES_SQL}
SELECT bidding_zone, is_weekend, mean_cents::DOUBLE / 100 AS mean_price,
       median_cents::DOUBLE / 100 AS median_price, round_even(round(deviation * 100, 8), 0) / 100 AS std_price
FROM day_types
"""


def weekend_pct_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage difference of each zone's mean weekend price from its weekday mean."""
    return profiles.weekend_pct_diff(
        profiles.day_type_moments(read_history(spark, data_dir))
    )


WEEKEND_PCT_DIFF_SQL = f"""
WITH {_DAY_TYPES_SQL},
cents AS (
    SELECT bidding_zone, max(mean_cents) FILTER (NOT is_weekend) AS weekday,
           max(mean_cents) FILTER (is_weekend) AS weekend
    FROM day_types GROUP BY 1
)
SELECT bidding_zone, weekday::DOUBLE / 100 AS weekday_mean, weekend::DOUBLE / 100 AS weekend_mean,
       {percentage_sql("weekend - weekday", "weekday")} AS pct_diff
FROM cents
"""


def local_time_hourly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday and weekend hourly mean prices in each zone's local time."""
    return profiles.local_time_hourly_avg(
        read_history(spark, data_dir), read_zones(spark, data_dir)
    )


LOCAL_TIME_HOURLY_AVG_SQL = f"""
WITH {PRICED_SQL},
clocks AS MATERIALIZED (SELECT * FROM zones WHERE time_zone IN (SELECT name FROM pg_timezone_names())),
converted AS (
    SELECT bidding_zone, price, timezone(time_zone, timezone('UTC', period_start)) AS local_time
    FROM priced JOIN clocks USING (bidding_zone)
)
SELECT bidding_zone, isodow(local_time) >= 6 AS is_weekend, hour(local_time)::INT AS local_hour,
       count(*) AS n_prices, avg(price) AS avg_price
FROM converted GROUP BY ALL
"""


def cheapest_daily_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest three-hour window per zone and day, for load shifting."""
    return profiles.cheapest_daily_window(read_history(spark, data_dir))


CHEAPEST_DAILY_WINDOW_SQL = f"""
WITH {PRICED_SQL},
cells AS (SELECT bidding_zone, date, hour, avg(price) AS price FROM priced GROUP BY ALL),
windows AS (
    SELECT bidding_zone, date, hour AS start_hour, avg(price) OVER three_hours AS window_price,
           avg(price) OVER (PARTITION BY bidding_zone, date) AS day_price
    FROM cells
    WINDOW three_hours AS (PARTITION BY bidding_zone, date ORDER BY hour RANGE BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER three_hours = 3
),
cheapest AS (
    SELECT * FROM windows QUALIFY window_price <= min(window_price) OVER (PARTITION BY bidding_zone, date) + 1e-9
)
SELECT * FROM cheapest QUALIFY row_number() OVER (PARTITION BY bidding_zone, date ORDER BY start_hour) = 1
"""


def price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price met or exceeded by each percentage of a zone's intervals, in 5% steps."""
    return profiles.price_duration_curve(read_history(spark, data_dir))


PRICE_DURATION_CURVE_SQL = f"""
WITH {PRICED_SQL},
curves AS (
    SELECT bidding_zone, quantile_cont(price, {[percentile / 100 for percentile in range(100, -1, -5)]}) AS prices
    FROM priced GROUP BY ALL
)
SELECT bidding_zone, unnest(range(0, 101, 5))::INT AS share_pct, unnest(prices) AS price FROM curves
"""


def _compute_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hourly_stats(read_history(spark, data_dir))


def storage_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the optimal hourly schedule for a 4 MWh battery and return its profit per zone and day."""
    schedule = storage.battery_schedule(read_history(spark, data_dir))
    return storage.daily_profit(
        write_table(schedule, make_unique_path(spark, "battery-schedule"))
    )
