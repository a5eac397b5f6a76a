"""Approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.operators import sketches
from spotgrid.sinks.reports import write_table
from spotgrid.sources.tables import read_history, read_table, read_zones
from spotgrid.workspace import make_unique_path


def approx_day_type_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median price and quantile band across all zones, by day type and hour."""
    return sketches.approx_day_type_quantiles(read_history(spark, data_dir))


def approx_market_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a quantile sketch per market and day, then estimate monthly quantiles from the sketches alone."""
    summaries = sketches.daily_market_summaries(
        read_history(spark, data_dir), read_zones(spark, data_dir)
    )
    return sketches.monthly_market_quantiles(
        write_table(summaries, make_unique_path(spark, "market-summaries"))
    )


def approx_distinct_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct interval counts by fetch date."""
    return sketches.approx_distinct_intervals(read_table(spark, data_dir, "price_feed"))
