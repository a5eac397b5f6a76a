"""Basic filters, projections and summaries of a stored price history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, hour, lit, nanvl

from spotgrid.delivery_window import DeliveryWindow
from spotgrid.functions.times import date_of, day_name, is_weekend
from spotgrid.schemas import OVERHANG_DAYS, PRICE, PRICE_KEY, TIME_FIRST_KEY, UTC_DATE


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN prices with null, because Spark orders NaN above every number."""
    if PRICE not in df.columns:
        return df
    return df.withColumn(PRICE, nanvl(PRICE, lit(None).cast("double")))


def priced(prices: DataFrame) -> DataFrame:
    """Return the rows with a non-null price."""
    return prices.filter(col(PRICE).isNotNull())


def sort_by_time(prices: DataFrame) -> DataFrame:
    """Return zone, start and price sorted by start. Zone breaks ties, so a skewed timestamp can span partitions."""
    return prices.select(*PRICE_KEY, PRICE).orderBy(*TIME_FIRST_KEY)


def history_summary(prices: DataFrame) -> DataFrame:
    """Return one row with the history's row count and its first and last ``period_start``."""
    return prices.agg(
        count("*").alias("n_rows"),
        F.min("period_start").alias("first_period"),
        F.max("period_start").alias("last_period"),
    )


def start_date(prices: DataFrame) -> Column:
    """Return the start date, using the partition column if present and deriving it otherwise.

    Only the partition column enables pruning. Spark's Parquet reader cannot push down predicates on
    ``TIMESTAMP_NTZ`` columns, so other inputs require a full scan.
    """
    return col(UTC_DATE) if UTC_DATE in prices.columns else date_of()


def lookback_window(prices: DataFrame, window: DeliveryWindow) -> DataFrame:
    """Return the rows that start within ``window``."""
    return prices.filter(
        (start_date(prices) >= window.start) & (start_date(prices) < window.end)
    )


def filter_overlapping(prices: DataFrame, window: DeliveryWindow) -> DataFrame:
    """Return the rows that overlap ``window``, regardless of how early they start."""
    overlapping = prices.filter(
        (start_date(prices) < window.end) & (col("period_end") > window.start_time)
    )
    lookback_days = (
        prices.schema[UTC_DATE].metadata.get(OVERHANG_DAYS)
        if UTC_DATE in prices.columns
        else None
    )
    return (
        overlapping
        if lookback_days is None
        else overlapping.filter(
            col(UTC_DATE) >= date_sub(lit(window.start), lookback_days)
        )
    )


def collect_distinct_dates(prices: DataFrame) -> list[date]:
    """Collect the sorted distinct start dates. The driver receives at most one row per calendar day."""
    return sorted(
        row[0] for row in prices.select(start_date(prices)).distinct().collect()
    )


def filter_by_dates(prices: DataFrame, dates: list[date]) -> DataFrame:
    """Return the rows that start on one of ``dates``."""
    return prices.filter(start_date(prices).isin(dates))


def calendar_features(prices: DataFrame) -> DataFrame:
    """Return each price with its UTC hour, day name and weekend flag."""
    return prices.select(
        *PRICE_KEY,
        PRICE,
        hour("period_start").alias("hour"),
        day_name().alias("weekday"),
        is_weekend().alias("is_weekend"),
    )
