"""Approximate aggregations using bounded-size sketches that are built and merged before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from spotgrid.functions.times import date_of, is_weekend
from spotgrid.operators.history import priced
from spotgrid.operators.markets import market_prices
from spotgrid.schemas import PRICE, PRICE_KEY

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Rank error of at most 0.1%.
_PERCENTILE_ACCURACY = 1000
# Rank error of about 0.35% at 99% confidence, in at most about 20 kB.
_KLL_SIZE = 800
# Standard error of about 0.6%, in at most 32 kB.
_HLL_LOG_SIZE = 15


def approx_day_type_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles across all zones, by day type and hour."""
    estimates = percentile_approx(PRICE, list(QUANTILES.values()), _PERCENTILE_ACCURACY)
    return (
        priced(prices)
        .groupBy(is_weekend().alias("is_weekend"), hour("period_start").alias("hour"))
        .agg(count("*").alias("n_prices"), *_alias_quantiles(estimates))
    )


def daily_market_summaries(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Build one mergeable KLL quantile ``sketch`` per market and date."""
    return (
        market_prices(prices, zones)
        .groupBy("market", date_of().alias("date"))
        .agg(
            count("*").alias("n_prices"),
            kll_sketch_agg_double(PRICE, _KLL_SIZE).alias("sketch"),
        )
    )


def monthly_market_quantiles(daily_sketches: DataFrame) -> DataFrame:
    """Merge ``daily_market_summaries`` sketches to estimate each market's monthly 5th, 50th and 95th percentiles."""
    monthly_sketches = daily_sketches.groupBy(
        "market", trunc("date", "month").alias("month_start")
    ).agg(
        F.sum("n_prices").alias("n_prices"),
        kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    estimates = kll_sketch_get_quantile_double("sketch", lit(list(QUANTILES.values())))
    return monthly_sketches.select(
        "market", "month_start", "n_prices", *_alias_quantiles(estimates)
    )


def approx_distinct_intervals(feed: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct (zone, interval) keys by fetch date.

    The cumulative union processes one small sketch per calendar day, regardless of feed size.
    """
    daily_sketches = feed.groupBy(date_of("fetched_at").alias("fetch_date")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64(*PRICE_KEY), _HLL_LOG_SIZE).alias("sketch"),
    )
    running_window = Window.orderBy("fetch_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "fetch_date",
        "n_rows",
        hll_sketch_estimate("sketch").alias("approx_keys"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "approx_keys_to_date"
        ),
    )


def _alias_quantiles(estimates: Column) -> list[Column]:
    return [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
