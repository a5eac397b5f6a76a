"""Queries that fit a model to the history."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spotgrid.models import forecasts, imputation, regimes, robust, shapes, similar_days
from spotgrid.queries.common import PRICED_SQL
from spotgrid.sinks.reports import write_table
from spotgrid.sources.tables import read_history, read_pairs
from spotgrid.workspace import make_unique_path

log = logging.getLogger(__name__)

# Holds out the last week of the standard history as the forecast test set.
FORECAST_CUTOFF = date(2025, 10, 25)


def sigma_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's mean and standard deviation after sigma clipping.

    Clipping repeats until no outliers remain, because large outliers can mask smaller ones.
    """
    return robust.sigma_clipped_stats(read_history(spark, data_dir))


SIGMA_CLIPPED_STATS_SQL = f"""
WITH RECURSIVE {PRICED_SQL},
steps(bidding_zone, n_rounds, n_prices, kept) AS (
    SELECT bidding_zone, 0, count(*), list(price) FROM priced GROUP BY bidding_zone
    UNION ALL
    SELECT bidding_zone, n_rounds + 1, n_prices,
           [price FOR price IN kept IF round(abs(price - mean) / deviation, 11) <= 3] AS still_kept
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM steps)
    WHERE list_min(kept) < list_max(kept) AND len(still_kept) < len(kept)
)
SELECT bidding_zone, n_rounds, len(kept) AS n_kept, n_prices - len(kept) AS n_removed,
       list_avg(kept) AS mean_price, list_stddev_samp(kept) AS std_price
FROM steps QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY bidding_zone)
"""


def median_polish_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each zone's hourly profile by median polish, which is robust to spikes, partial days and level shifts."""
    return robust.median_polish_profile(read_history(spark, data_dir))


_SWEEP_SQL = """
levels_{sweep} AS (
    SELECT bidding_zone, date, median(price - effect) AS level
    FROM cells JOIN effects_{previous} USING (bidding_zone, hour) GROUP BY ALL
),
effects_{sweep} AS (
    SELECT bidding_zone, hour, median(price - level) AS effect, count(*) AS n_days
    FROM cells JOIN levels_{sweep} USING (bidding_zone, date) GROUP BY ALL
)"""

MEDIAN_POLISH_PROFILE_SQL = f"""
WITH {PRICED_SQL},
cells AS MATERIALIZED (SELECT bidding_zone, date, hour, avg(price) AS price FROM priced GROUP BY ALL),
effects_0 AS (SELECT DISTINCT bidding_zone, hour, 0 AS effect FROM cells),
{",".join(_SWEEP_SQL.format(sweep=i + 1, previous=i) for i in range(4))}
SELECT bidding_zone, hour, n_days, effect + level AS typical_price
FROM effects_4 JOIN (SELECT bidding_zone, median(level) AS level FROM levels_4 GROUP BY ALL) USING (bidding_zone)
"""


def similar_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar earlier days per zone and day using exact nearest-neighbour search."""
    return similar_days.similar_price_days(read_history(spark, data_dir))


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each zone's daily price shapes to six clusters and write the centroids to a table."""
    clusters = shapes.cluster_daily_shapes(read_history(spark, data_dir))
    path = make_unique_path(spark, "shape-centres")
    write_table(clusters.centres, path)
    log.info("The typical daily shapes are in %s", path)
    return clusters.days


def price_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast next-day prices from ``cutoff`` onwards and report the model and baseline MAE."""
    return _report_forecast_errors(
        forecasts.forecast_prices(read_history(spark, data_dir), cutoff),
        "mean absolute error",
    )


def decoupling_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast next-day decoupling probabilities from ``cutoff`` onwards and report model and baseline Brier scores."""
    forecast = forecasts.forecast_decoupling(
        read_history(spark, data_dir), read_pairs(spark, data_dir), cutoff
    )
    return _report_forecast_errors(forecast, "Brier score")


def missing_price_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute every null price and missing interval in the history."""
    return imputation.impute_missing_prices(
        read_history(spark, data_dir), read_pairs(spark, data_dir)
    )


def price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of stable price level and volatility in each zone."""
    return regimes.detect_price_regimes(read_history(spark, data_dir))


def _report_forecast_errors(
    forecast: forecasts.Forecast, metric_name: str
) -> DataFrame:
    path = make_unique_path(forecast.errors.sparkSession, "forecast-errors")
    model_error, baseline_error = write_table(forecast.errors, path).first()
    log.info(
        "Forecast %s: model %s, baseline %s, stored in %s",
        metric_name,
        model_error,
        baseline_error,
        path,
    )
    return forecast.predictions
