"""Queries on daily price levels, trends and volatility."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.operators import daily
from spotgrid.sources.tables import read_history, read_pairs

_DAILY_STATS_SQL = """
days AS (
    SELECT period_start::DATE AS date, bidding_zone, avg(price_eur_mwh) AS avg_price,
           min(price_eur_mwh) AS day_min, max(price_eur_mwh) AS day_max,
           stddev_samp(price_eur_mwh) AS day_std, day_max - day_min AS day_range
    FROM price_history GROUP BY 1, 2
),
means AS (SELECT bidding_zone, date, avg_price FROM days WHERE avg_price IS NOT NULL)"""


def daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's mean price per day."""
    return daily.daily_avg(_compute_daily_stats(spark, data_dir))


DAILY_AVG_SQL = (
    f"WITH {_DAILY_STATS_SQL} SELECT date, bidding_zone, avg_price FROM days"
)


def daily_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean prices for each pair of neighbouring zones, one column per zone."""
    return daily.daily_curve(
        _compute_daily_stats(spark, data_dir), read_pairs(spark, data_dir)
    )


DAILY_CURVE_SQL = f"""
WITH {_DAILY_STATS_SQL}
SELECT zone_a, zone_b, date, max(avg_price) FILTER (bidding_zone = zone_a) AS avg_a,
       max(avg_price) FILTER (bidding_zone = zone_b) AS avg_b
FROM (SELECT *, unnest([zone_a, zone_b]) AS bidding_zone FROM zone_pairs) JOIN days USING (bidding_zone)
GROUP BY zone_a, zone_b, date
"""


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum, standard deviation and range of each zone's prices per day."""
    return daily.daily_volatility(_compute_daily_stats(spark, data_dir))


DAILY_VOLATILITY_SQL = f"WITH {_DAILY_STATS_SQL} SELECT * EXCLUDE (avg_price) FROM days"


def top_volatile_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten days with the widest price range for each zone."""
    return daily.top_volatile_days(_compute_daily_stats(spark, data_dir))


TOP_VOLATILE_DAYS_SQL = f"""
WITH {_DAILY_STATS_SQL}
SELECT bidding_zone, (row_number() OVER (PARTITION BY bidding_zone ORDER BY day_range DESC, date))::INT AS rank,
       date, day_min, day_max, day_range
FROM days WHERE day_range IS NOT NULL QUALIFY rank <= 10
"""


def trend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's mean daily price between its first and last seven days."""
    return daily.trend_change(_compute_daily_stats(spark, data_dir))


TREND_CHANGE_SQL = f"""
WITH {_DAILY_STATS_SQL}
SELECT bidding_zone, list_avg(list(avg_price ORDER BY date)[:7]) AS first_avg,
       list_avg(list(avg_price ORDER BY date DESC)[:7]) AS last_avg,
       CASE WHEN abs(first_avg) > 1e-12 THEN 100 * (last_avg - first_avg) / first_avg END AS pct_change
FROM means GROUP BY bidding_zone
"""


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's monthly mean price and its month-over-month change."""
    return daily.monthly_price_trend(_compute_daily_stats(spark, data_dir))


MONTHLY_PRICE_TREND_SQL = f"""
WITH {_DAILY_STATS_SQL},
months AS (
    SELECT bidding_zone, date_trunc('month', date)::DATE AS month_start, count(*) AS n_days,
           avg(avg_price) AS avg_price
    FROM means GROUP BY ALL
)
SELECT m.*, CASE WHEN abs(p.avg_price) > 1e-12 THEN 100 * (m.avg_price - p.avg_price) / p.avg_price END
           AS pct_change
FROM months m LEFT JOIN months p
    ON p.bidding_zone = m.bidding_zone AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day moving average and standard deviation of each zone's daily price."""
    return daily.rolling_price_stats(_compute_daily_stats(spark, data_dir))


ROLLING_PRICE_STATS_SQL = f"""
WITH {_DAILY_STATS_SQL}
SELECT d.bidding_zone, d.date, d.avg_price, count(*) AS n_days, avg(w.avg_price) AS moving_avg,
       stddev_samp(w.avg_price) AS moving_std,
       d.avg_price - max(w.avg_price) FILTER (w.date = d.date - 1) AS day_change
FROM means d JOIN means w ON w.bidding_zone = d.bidding_zone AND w.date BETWEEN d.date - 6 AND d.date
GROUP BY 1, 2, 3
"""


def zone_trend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each zone's linear price trend per day, controlling for the weekend effect."""
    return daily.zone_trend_regression(_compute_daily_stats(spark, data_dir))


# The normal equations of a regression on two variables, solved by Cramer's rule.
ZONE_TREND_REGRESSION_SQL = f"""
WITH {_DAILY_STATS_SQL},
points AS (
    SELECT bidding_zone, avg_price AS y, date - min(date) OVER (PARTITION BY bidding_zone) AS x,
           (isodow(date) >= 6)::INT AS w
    FROM means
),
solved AS (
    SELECT bidding_zone, count(*) AS n_days, avg(x) AS mean_x, avg(w) AS mean_w, avg(y) AS mean_y,
           CASE WHEN n_days >= 3 AND min(w) < max(w)
                THEN var_pop(x) * var_pop(w) - covar_pop(x, w) ** 2 END AS determinant,
           (covar_pop(x, y) * var_pop(w) - covar_pop(w, y) * covar_pop(x, w)) / determinant AS slope_per_day,
           (covar_pop(w, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, w)) / determinant AS weekend_effect
    FROM points GROUP BY bidding_zone
)
SELECT bidding_zone, n_days, mean_y - slope_per_day * mean_x - weekend_effect * mean_w AS base_price,
       slope_per_day, weekend_effect
FROM solved
"""


def _compute_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_stats(read_history(spark, data_dir))
