"""Queries on groups of zones that clear at the same price."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.operators import markets
from spotgrid.queries.common import PRICED_SQL
from spotgrid.queries.decoupling import SPREAD_SQL
from spotgrid.sources.tables import read_history, read_pairs, read_zones


def market_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the intervals per day in which all zones of a coupled market clear at the same price."""
    return markets.market_convergence(
        read_history(spark, data_dir), read_zones(spark, data_dir)
    )


MARKET_CONVERGENCE_SQL = f"""
WITH {PRICED_SQL},
intervals AS (
    SELECT market, date, max(price) - min(price) AS spread FROM priced JOIN zones USING (bidding_zone)
    WHERE market IS NOT NULL GROUP BY market, date, period_start HAVING count(*) >= 2
)
SELECT market, date, count(*) AS total_intervals, count(*) FILTER (spread <= 0.5) AS converged_intervals,
       count(*) FILTER (spread > 10) AS split_intervals, avg(spread) AS avg_spread, max(spread) AS max_spread
FROM intervals GROUP BY 1, 2
"""


def price_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of zones that clear at the same price in each interval."""
    return markets.price_areas(
        read_history(spark, data_dir), read_pairs(spark, data_dir)
    )


PRICE_AREAS_SQL = f"""
WITH RECURSIVE {SPREAD_SQL},
links AS MATERIALIZED (
    SELECT period_start, unnest([zone_a, zone_b]) AS member, unnest([zone_b, zone_a]) AS other
    FROM spread WHERE price_diff <= 0.5
),
reached(bidding_zone, period_start, member) AS (
    SELECT bidding_zone, period_start, bidding_zone FROM priced
    UNION
    SELECT bidding_zone, period_start, other FROM reached JOIN links USING (period_start, member)
)
SELECT bidding_zone, period_start, min(member) AS area, count(*) AS area_size FROM reached GROUP BY ALL
"""


def coupled_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into regions that stay coupled for most of the history."""
    return markets.coupled_regions(
        read_history(spark, data_dir),
        read_zones(spark, data_dir),
        read_pairs(spark, data_dir),
    )


COUPLED_REGIONS_SQL = f"""
WITH RECURSIVE {SPREAD_SQL},
coupled AS (
    SELECT zone_a, zone_b FROM spread
    WHERE price_diff IS NOT NULL
      AND zone_a IN (SELECT bidding_zone FROM zones) AND zone_b IN (SELECT bidding_zone FROM zones)
    GROUP BY 1, 2 HAVING 5 * count(*) FILTER (price_diff > 10) <= count(*)
),
links AS MATERIALIZED (
    SELECT unnest([zone_a, zone_b]) AS member, unnest([zone_b, zone_a]) AS other FROM coupled
),
reached(bidding_zone, member) AS (
    SELECT bidding_zone, bidding_zone FROM zones
    UNION
    SELECT bidding_zone, other FROM reached JOIN links USING (member)
)
SELECT bidding_zone, min(member) AS region_label, count(*) AS region_size FROM reached GROUP BY ALL
"""
