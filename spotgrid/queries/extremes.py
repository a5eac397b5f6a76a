"""Queries on outliers and negative prices."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.operators import extremes
from spotgrid.queries.common import ZONE_STATS_SQL
from spotgrid.sources.tables import read_history, read_pairs

_SCORED_SQL = f"""{ZONE_STATS_SQL},
scored AS (
    SELECT bidding_zone, period_start, price_eur_mwh, (price_eur_mwh - mean) / deviation AS zscore
    FROM price_history LEFT JOIN norms USING (bidding_zone)
)"""


def zone_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each price relative to its zone's history."""
    return extremes.zone_zscore(read_history(spark, data_dir))


ZONE_ZSCORE_SQL = f"WITH {_SCORED_SQL} SELECT * FROM scored"


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices more than three standard deviations from their zone's mean, by ascending z-score."""
    return extremes.price_outliers(read_history(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH {_SCORED_SQL}
SELECT * REPLACE (round_even(zscore, 2) AS zscore) FROM scored
WHERE round(abs(scored.zscore), 11) > 3 ORDER BY scored.zscore
"""


def outlier_decoupling_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each outlier with neighbouring zones to distinguish local spikes from regional ones."""
    return extremes.outlier_decoupling_link(
        read_history(spark, data_dir), read_pairs(spark, data_dir)
    )


OUTLIER_DECOUPLING_LINK_SQL = f"""
WITH {_SCORED_SQL},
links(own, other) AS (SELECT zone_a, zone_b FROM zone_pairs UNION SELECT zone_b, zone_a FROM zone_pairs)
SELECT o.bidding_zone, o.period_start, o.price_eur_mwh, count(n.price_eur_mwh) AS priced_neighbours,
       count(*) FILTER (round(abs(n.zscore), 11) > 3) AS outlier_neighbours,
       count(*) FILTER (abs(n.price_eur_mwh - o.price_eur_mwh) > 10) AS decoupled_neighbours
FROM scored o LEFT JOIN links ON own = o.bidding_zone AND own <> other
LEFT JOIN scored n ON n.bidding_zone = other AND n.period_start = o.period_start
WHERE round(abs(o.zscore), 11) > 3 GROUP BY 1, 2, 3
"""


def negative_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive negative prices with its length and its minimum and mean price."""
    return extremes.negative_price_episodes(read_history(spark, data_dir))


NEGATIVE_PRICE_EPISODES_SQL = """
WITH marked AS (
    SELECT *, lag(price_eur_mwh) OVER by_time < 0 AND period_start <= lag(period_end) OVER by_time AS continues
    FROM price_history WINDOW by_time AS (PARTITION BY bidding_zone ORDER BY period_start)
),
started AS (
    SELECT *, max(if(continues, NULL, period_start)) OVER (PARTITION BY bidding_zone ORDER BY period_start)
                  AS episode_start
    FROM marked WHERE price_eur_mwh < 0
)
SELECT bidding_zone, episode_start, arg_max(period_end, period_start) AS episode_end, count(*) AS n_intervals,
       min(price_eur_mwh) AS min_price, avg(price_eur_mwh) AS avg_price
FROM started GROUP BY ALL
"""
