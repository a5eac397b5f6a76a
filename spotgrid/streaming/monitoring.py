"""Monitor a stream of parsed price records for outliers and inactive zones.

Each job stores its table and its ``checkpoint`` in ``folder``. Call it again with the same folder to
resume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit

from spotgrid.functions.times import date_of, from_micros, to_micros
from spotgrid.operators.extremes import (
    OUTLIER_DEVIATIONS,
    is_outlier,
    with_zscore,
    zone_norms,
)
from spotgrid.schemas import PRICE, PRICE_KEY, UTC_DATE, ZONE
from spotgrid.sinks.dated_table import DatePartitionedTable
from spotgrid.streaming.runner import process_available
from spotgrid.workspace import scratch_table

OUTLIER_ALERTS_SCHEMA = "row_seq BIGINT, bidding_zone STRING, period_start TIMESTAMP_NTZ, price_eur_mwh DOUBLE, zscore DOUBLE"
ZONE_ACTIVITY_SCHEMA = (
    "bidding_zone STRING, first_fetch TIMESTAMP_NTZ, last_fetch TIMESTAMP_NTZ"
)

# A daily load may run half a day late without counting as missed.
MAX_INACTIVITY = timedelta(hours=36)


def raise_outlier_alerts(
    feed: DataFrame,
    history: DataFrame,
    folder: str,
    zscore_threshold: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Append outliers relative to each zone's ``history`` to ``alerts``, skipping duplicates, and return all alerts."""
    zone_stats = zone_norms(history)
    alerts = DatePartitionedTable(
        feed.sparkSession, f"{folder}/alerts", OUTLIER_ALERTS_SCHEMA
    )

    def process_batch(batch_df: DataFrame) -> None:
        alerts.append_new(
            with_zscore(batch_df, zone_stats).filter(is_outlier(zscore_threshold)),
            "row_seq",
        )

    process_available(
        feed.select("row_seq", *PRICE_KEY, PRICE), f"{folder}/checkpoint", process_batch
    )
    return alerts.read().drop(UTC_DATE)


def track_zone_inactivity(
    feed: DataFrame, folder: str, max_inactivity: timedelta = MAX_INACTIVITY
) -> DataFrame:
    """Return each period longer than ``max_inactivity`` in which a zone delivered no data.

    Such a period cannot fit within one day, so ``activity`` stores only each zone's first and last fetch
    per day, regardless of polling frequency. A period is ``ongoing`` if it extends to the feed's latest fetch.
    """
    if max_inactivity < timedelta(days=1):
        raise ValueError("Silences shorter than a day are not tracked.")
    activity = DatePartitionedTable(
        feed.sparkSession,
        f"{folder}/activity",
        ZONE_ACTIVITY_SCHEMA,
        time="first_fetch",
    )

    def process_batch(batch_df: DataFrame) -> None:
        with scratch_table(_aggregate_daily_activity(batch_df)) as staged_df:
            activity.merge(
                staged_df,
                lambda existing, new: _aggregate_daily_activity(
                    existing.unionByName(new)
                ),
            )

    fetches = feed.select(
        ZONE,
        col("fetched_at").alias("first_fetch"),
        col("fetched_at").alias("last_fetch"),
    )
    process_available(fetches, f"{folder}/checkpoint", process_batch)
    return _find_inactive_periods(activity.read(), max_inactivity)


def _aggregate_daily_activity(fetches: DataFrame) -> DataFrame:
    grouped = fetches.groupBy(ZONE, date_of("first_fetch").alias("date"))
    return grouped.agg(
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    ).drop("date")


def _find_inactive_periods(activity: DataFrame, max_inactivity: timedelta) -> DataFrame:
    latest_fetch_micros = activity.agg(to_micros(F.max("last_fetch"))).first()[0]
    next_fetch = lead("first_fetch").over(
        Window.partitionBy(ZONE).orderBy("first_fetch")
    )
    return activity.select(
        ZONE,
        col("last_fetch").alias("silent_from"),
        coalesce(next_fetch, from_micros(lit(latest_fetch_micros).cast("long"))).alias(
            "silent_until"
        ),
        next_fetch.isNull().alias("ongoing"),
    ).filter(col("silent_until") - col("silent_from") > lit(max_inactivity))
