"""Market analysis job that builds all report tables and one row of headline metrics per zone."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, explode, hour

from spotgrid import schemas
from spotgrid.functions.times import date_of
from spotgrid.operators import daily, decoupling, extremes, profiles
from spotgrid.plans.lookup import Lookup
from spotgrid.plans.skew import compute_partitioned_by_key, build_hot_key_condition
from spotgrid.schemas import PAIR_KEY, ZONE
from spotgrid.sinks.reports import write_tables
from spotgrid.sources.tables import read_parquet
from spotgrid.workspace import scratch_folder


def run_analysis(
    spark: SparkSession, history_path: str, zone_pairs: DataFrame, output_dir: str
) -> DataFrame:
    """Run ``analyse`` on the Parquet history table at ``history_path``."""
    return analyse(
        read_parquet(spark, history_path, schemas.PRICES_SCHEMA), zone_pairs, output_dir
    )


def analyse(prices: DataFrame, zone_pairs: DataFrame, output_dir: str) -> DataFrame:
    """Write all report tables to the new directory ``output_dir`` and return the ``headlines`` table.

    The history is scanned four times: for aggregates by zone, hour and date, for price spreads between
    neighbouring zones, for medians and for outliers. All other tables are derived from those results.
    """
    with scratch_folder(prices.sparkSession) as scratch_dir:
        intermediate_tables = {
            "summaries": _summarise_prices(prices),
            "spread": decoupling.pre_aggregate_spread(
                decoupling.zone_spread(prices, zone_pairs, one_scan=True)
            ),
        }
        summaries, spread = write_tables(intermediate_tables, scratch_dir).values()
        hourly_stats, daily_stats = (
            summaries.filter(col(name).isNotNull()) for name in ("hour", "date")
        )
        zone_stats = summaries.filter(col("hour").isNull() & col("date").isNull())
        baselines = zone_stats.select(
            ZONE, col("avg_price").alias("mean"), col("day_std").alias("deviation")
        )
        is_hot_key = build_hot_key_condition(zone_stats, [ZONE], weight="n_intervals")
        reports = {
            "zone_overview": _build_zone_overview(zone_stats),
            "hourly_avg": profiles.hourly_avg(hourly_stats),
            "hourly_extremes": profiles.hourly_extremes(hourly_stats),
            "day_type_stats": compute_partitioned_by_key(
                prices, [ZONE], is_hot_key, profiles.day_type_stats
            ),
            "day_type_hourly_curve": profiles.day_type_hourly_curve(hourly_stats),
            "daily_avg": daily.daily_avg(daily_stats),
            "trend_change": daily.trend_change(daily_stats),
            "daily_volatility": daily.daily_volatility(daily_stats),
            "top_volatile_days": daily.top_volatile_days(daily_stats),
            "price_outliers": extremes.price_outliers(
                prices, norms=Lookup(baselines.filter(col("deviation") > 0))
            ),
            "decoupling_summary": decoupling.decoupling_summary(spread, zone_pairs),
            "decoupling_by_hour": decoupling.decoupling_by_hour(spread, zone_pairs),
            "decoupling_by_date": decoupling.decoupling_by_date(spread),
            "decoupling_by_day_type": decoupling.decoupling_by_day_type(spread),
            "top_decoupling_events": decoupling.top_decoupling_events(spread),
        }
        saved_reports = write_tables(reports, output_dir)

    derived_reports = {
        "hourly_curve": profiles.hourly_curve(saved_reports["hourly_avg"], zone_pairs),
        "daily_curve": daily.daily_curve(saved_reports["daily_avg"], zone_pairs),
        "weekend_pct_diff": profiles.weekend_pct_diff(saved_reports["day_type_stats"]),
        "decoupling_day_coverage": decoupling.decoupling_day_coverage(
            saved_reports["decoupling_by_date"], zone_pairs
        ),
        "top_decoupling_days": decoupling.top_decoupling_days(
            saved_reports["decoupling_by_date"]
        ),
        "headlines": _build_headline_metrics(saved_reports),
    }
    return write_tables(derived_reports, output_dir)["headlines"]


def _summarise_prices(prices: DataFrame) -> DataFrame:
    """Compute the same aggregates over three grouping sets: zone, zone and ``hour``, and zone and ``date``."""
    enriched_prices = prices.withColumns(
        {"hour": hour("period_start"), "date": date_of()}
    )
    return enriched_prices.groupingSets(
        [[ZONE], [ZONE, "hour"], [ZONE, "date"]], ZONE, "hour", "date"
    ).agg(
        *daily.daily_measures(),
        *profiles.day_type_means(),
        F.min("period_start").alias("first_period"),
        F.max("period_start").alias("last_period"),
    )


def _build_zone_overview(zone_stats: DataFrame) -> DataFrame:
    column_mapping = {
        "n_intervals": "n_rows",
        "weekday_avg": "weekday_mean",
        "weekend_avg": "weekend_mean",
    }
    columns = [
        ZONE,
        "n_rows",
        "first_period",
        "last_period",
        "weekday_mean",
        "weekend_mean",
    ]
    return zone_stats.withColumnsRenamed(column_mapping).select(*columns)


def _build_headline_metrics(reports: dict[str, DataFrame]) -> DataFrame:
    exploded_zone = explode(array_distinct(array(*PAIR_KEY))).alias(ZONE)
    decoupling_counts = reports["decoupling_summary"].select(
        exploded_zone, "major_count"
    )
    zone_metrics = [
        reports["zone_overview"],
        reports["hourly_extremes"],
        reports["trend_change"].withColumnRenamed("pct_change", "trend_pct"),
        reports["top_volatile_days"]
        .filter(col("rank") == 1)
        .withColumnRenamed("day_range", "widest_range"),
        reports["price_outliers"].groupBy(ZONE).agg(count("*").alias("outliers")),
        decoupling_counts.groupBy(ZONE).agg(F.sum("major_count").alias("major_gaps")),
    ]
    joined_metrics = reduce(
        lambda left, right: left.join(right, ZONE, "left"), zone_metrics
    )
    return joined_metrics.select(
        ZONE,
        "n_rows",
        "first_period",
        "last_period",
        "cheapest_hour",
        "priciest_hour",
        "weekday_mean",
        "weekend_mean",
        "trend_pct",
        "widest_range",
        "outliers",
        "major_gaps",
    ).fillna(0, ["outliers", "major_gaps"])
