"""The query that runs the full market analysis."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.jobs.analysis import run_analysis
from spotgrid.queries.daily import DAILY_VOLATILITY_SQL, TREND_CHANGE_SQL
from spotgrid.queries.decoupling import ZONE_SPREAD_SQL
from spotgrid.queries.extremes import PRICE_OUTLIERS_SQL
from spotgrid.queries.profiles import HOURLY_EXTREMES_SQL
from spotgrid.sources.tables import read_pairs, table_path
from spotgrid.workspace import make_unique_path


def market_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all analysis tables and return summary metrics for each zone."""
    history_path = table_path(data_dir, "price_history")
    summary_df = run_analysis(
        spark,
        history_path,
        read_pairs(spark, data_dir),
        make_unique_path(spark, "analysis"),
    )
    return summary_df.drop("first_period", "last_period")


MARKET_ANALYSIS_REPORT_SQL = f"""
WITH overview AS (
    SELECT bidding_zone, count(*) AS n_rows,
           avg(price_eur_mwh) FILTER (isodow(period_start) < 6) AS weekday_mean,
           avg(price_eur_mwh) FILTER (isodow(period_start) >= 6) AS weekend_mean
    FROM price_history GROUP BY 1
),
ranges AS (SELECT bidding_zone, max(day_range) AS widest_range FROM ({DAILY_VOLATILITY_SQL}) GROUP BY 1),
spikes AS (SELECT bidding_zone, count(*) AS n FROM ({PRICE_OUTLIERS_SQL}) GROUP BY 1),
gaps AS (
    SELECT bidding_zone, count(*) AS n
    FROM (SELECT unnest([zone_a, zone_b]) AS bidding_zone FROM ({ZONE_SPREAD_SQL}) WHERE price_diff > 10)
    GROUP BY 1
)
SELECT bidding_zone, n_rows, cheapest_hour, priciest_hour, weekday_mean, weekend_mean, pct_change AS trend_pct,
       widest_range, coalesce(spikes.n, 0) AS outliers, coalesce(gaps.n, 0) AS major_gaps
FROM overview
LEFT JOIN ({HOURLY_EXTREMES_SQL}) USING (bidding_zone) LEFT JOIN ({TREND_CHANGE_SQL}) USING (bidding_zone)
LEFT JOIN ranges USING (bidding_zone) LEFT JOIN spikes USING (bidding_zone) LEFT JOIN gaps USING (bidding_zone)
"""
