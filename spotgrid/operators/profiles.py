"""Price profiles by hour of day and by day type (weekday or weekend).

Hours and dates are derived from ``period_start`` in UTC unless stated otherwise. Means ignore null
prices and are not weighted by slot length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    avg,
    col,
    count,
    forall,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from spotgrid.functions.rounding import (
    deviation_to_cents,
    mean_to_cents,
    midpoint_to_cents,
    percentage,
)
from spotgrid.functions.statistics import (
    TIE_TOLERANCE,
    sample_stddev,
    has_multiple_values,
)
from spotgrid.functions.times import HOURS_PER_DAY, date_of, is_weekend
from spotgrid.operators.clocks import with_local_time
from spotgrid.operators.history import priced
from spotgrid.operators.pairs import align_pairs
from spotgrid.plans.quantiles import quantile_brackets
from spotgrid.schemas import PRICE, ZONE


def hourly_stats(prices: DataFrame) -> DataFrame:
    """Return the overall, weekday and weekend mean price per zone and hour of day."""
    by_zone_hour = prices.groupBy(ZONE, F.hour("period_start").alias("hour"))
    return by_zone_hour.agg(avg(PRICE).alias("avg_price"), *day_type_means())


def day_type_means() -> list[Column]:
    """Return aggregate expressions for the weekday and weekend mean prices."""
    return [
        avg(when(~is_weekend(), col(PRICE))).alias("weekday_avg"),
        avg(when(is_weekend(), col(PRICE))).alias("weekend_avg"),
    ]


def hourly_avg(stats: DataFrame) -> DataFrame:
    """Select each zone's hourly price curve from ``hourly_stats`` output."""
    return stats.select(ZONE, "hour", "avg_price")


def day_type_hourly_curve(stats: DataFrame) -> DataFrame:
    """Select each zone's weekday and weekend price curves from ``hourly_stats`` output."""
    return stats.select(ZONE, "hour", "weekday_avg", "weekend_avg")


def hourly_curve(stats: DataFrame, pairs: DataFrame) -> DataFrame:
    """Align the price curves of both zones in each pair, from ``hourly_stats`` output."""
    return align_pairs(stats, pairs, "hour", {"avg_price": "avg"}, "full")


def hourly_extremes(stats: DataFrame) -> DataFrame:
    """Return each zone's cheapest and most expensive hour from ``hourly_stats`` output, taking the earliest on ties."""
    avg_price = col("avg_price")
    zone_window = Window.partitionBy(ZONE)
    candidates = stats.filter(avg_price.isNotNull()).withColumns(
        {
            "cheap_hour": when(
                avg_price - F.min(avg_price).over(zone_window) <= TIE_TOLERANCE,
                col("hour"),
            ),
            "pricey_hour": when(
                F.max(avg_price).over(zone_window) - avg_price <= TIE_TOLERANCE,
                col("hour"),
            ),
        }
    )
    return candidates.groupBy(ZONE).agg(
        F.min("cheap_hour").alias("cheapest_hour"),
        min_by(avg_price, "cheap_hour").alias("cheapest_price"),
        F.min("pricey_hour").alias("priciest_hour"),
        min_by(avg_price, "pricey_hour").alias("priciest_price"),
    )


def day_type_moments(prices: DataFrame) -> DataFrame:
    """Return the mean price and sample standard deviation per zone and day type, rounded to the cent."""
    return prices.groupBy(ZONE, is_weekend().alias("is_weekend")).agg(
        mean_to_cents(col(PRICE)).alias("mean_price"),
        deviation_to_cents(sample_stddev(PRICE)).alias("std_price"),
    )


def day_type_stats(prices: DataFrame) -> DataFrame:
    """Compute the ``day_type_moments`` statistics and the exact median in a single scan.

    Rows are pre-aggregated by price, so each window partition holds only one row per distinct price.
    """
    keys = [ZONE, "is_weekend"]
    price = col(PRICE)
    frequency = col("copies")
    counts = prices.groupBy(ZONE, is_weekend().alias("is_weekend"), PRICE).agg(
        count(PRICE).alias("copies")
    )
    price_window = Window.partitionBy(*keys).orderBy(PRICE)
    full_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = counts.withColumns(
        {
            "rank": F.sum(frequency).over(
                price_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "n": F.sum(frequency).over(full_window),
            "total": F.sum(price * frequency).over(full_window),
        }
    )
    n = col("n")
    median_candidate = when(
        n.between(2 * (col("rank") - frequency), 2 * col("rank")), price
    )
    sum_of_squares = F.sum(frequency * (price - try_divide("total", n)) ** 2)
    stddev = when(
        has_multiple_values(price), sqrt(sum_of_squares / (F.sum(frequency) - 1))
    ).when(F.sum(frequency) > 1, 0.0)
    return ranked.groupBy(*keys).agg(
        mean_to_cents(price, frequency).alias("mean_price"),
        midpoint_to_cents(F.min(median_candidate), F.max(median_candidate)).alias(
            "median_price"
        ),
        deviation_to_cents(stddev).alias("std_price"),
    )


def weekend_pct_diff(moments: DataFrame) -> DataFrame:
    """Return each zone's rounded weekday and weekend means and their percentage difference, from ``day_type_moments``."""
    means = moments.groupBy(ZONE).agg(
        F.max(when(~col("is_weekend"), col("mean_price"))).alias("weekday_mean"),
        F.max(when(col("is_weekend"), col("mean_price"))).alias("weekend_mean"),
    )
    weekday_mean, weekend_mean = (
        col(name).try_cast("decimal(30,2)") for name in ("weekday_mean", "weekend_mean")
    )
    return means.withColumn(
        "pct_diff", percentage(weekend_mean - weekday_mean, weekday_mean)
    )


def local_time_hourly_avg(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Return weekday and weekend price curves in local time, excluding zones without a known time zone."""
    return (
        with_local_time(priced(prices), zones)
        .groupBy(
            ZONE,
            is_weekend("local_time").alias("is_weekend"),
            F.hour("local_time").alias("local_hour"),
        )
        .agg(count("*").alias("n_prices"), avg(PRICE).alias("avg_price"))
    )


def day_profiles(prices: DataFrame) -> DataFrame:
    """Build a ``profile`` array of 24 hourly means per zone and date with prices. Hours without prices are null.

    Using one aggregate per hour lets map-side aggregation reduce each zone and date to one row before the shuffle.
    """
    hourly_means = [
        avg(when(col("hour") == hour, col(PRICE))) for hour in range(HOURS_PER_DAY)
    ]
    prices_with_hour = priced(prices).withColumn("hour", F.hour("period_start"))
    return prices_with_hour.groupBy(ZONE, date_of().alias("date")).agg(
        array(*hourly_means).alias("profile")
    )


def complete_day_profiles(prices: DataFrame) -> DataFrame:
    """Return the ``day_profiles`` rows that have a price for all 24 hours."""
    return day_profiles(prices).filter(forall("profile", isnotnull))


def cheapest_daily_window(prices: DataFrame, n_hours: int = 3) -> DataFrame:
    """Find the cheapest ``n_hours`` consecutive priced hours per zone and day, taking the earliest on ties."""
    start_hours = sequence(lit(0), lit(HOURS_PER_DAY - n_hours))
    window_means = transform(
        start_hours,
        lambda start: sum(get("profile", start + i) for i in range(n_hours)) / n_hours,
    )
    non_null_prices = array_compact("profile")
    daily_mean = aggregate(
        non_null_prices, lit(0.0), lambda total, price: total + price
    ) / size(non_null_prices)
    return (
        day_profiles(prices)
        .withColumns({"windows": window_means, "day_price": daily_mean})
        .withColumn("lowest", array_min("windows"))
        .select("*", posexplode("windows").alias("start_hour", "window_price"))
        .filter(col("window_price") - col("lowest") <= TIE_TOLERANCE)
        .groupBy(ZONE, "date")
        .agg(
            *(
                min_by(name, "start_hour").alias(name)
                for name in ("start_hour", "window_price", "day_price")
            )
        )
    )


def price_duration_curve(prices: DataFrame, step_pct: int = 5) -> DataFrame:
    """Return the exact price that ``share_pct`` percent of each zone's intervals reach or exceed."""
    brackets = quantile_brackets(prices, [ZONE], list(range(100, -1, -step_pct)))
    price = col("lower") + (col("upper") - col("lower")) * col("fraction")
    return brackets.select(
        ZONE, (100 - col("percent")).alias("share_pct"), price.alias("price")
    )
