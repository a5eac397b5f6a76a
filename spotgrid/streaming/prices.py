"""Maintain the latest prices and their derived tables from a stream of parsed price records.

Each job stores its tables and its ``checkpoint`` in ``folder``. Call it again with the same folder to
resume.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode

from spotgrid.operators.daily import daily_stats
from spotgrid.operators.decoupling import MAJOR_GAP, zone_spread
from spotgrid.operators.pairs import with_pairs
from spotgrid.operators.upserts import collapse_upserts
from spotgrid.plans.lookup import Lookup
from spotgrid.plans.skew import compute_partitioned_by_key, build_hot_key_condition
from spotgrid.schemas import PAIR_KEY, PRICE_COLUMNS, UTC_DATE, ZONE
from spotgrid.sinks.dated_table import DatePartitionedTable
from spotgrid.sinks.history import SequencedHistory
from spotgrid.streaming.runner import process_available

DAILY_STATS_SCHEMA = (
    "bidding_zone STRING, date DATE, n_intervals BIGINT, n_prices BIGINT, avg_price DOUBLE, "
    "day_min DOUBLE, day_max DOUBLE, day_range DOUBLE"
)
DECOUPLING_ALERTS_SCHEMA = (
    "zone_a STRING, zone_b STRING, period_start TIMESTAMP_NTZ, price_a DOUBLE, price_b DOUBLE, "
    "price_diff DOUBLE, is_open BOOLEAN"
)


def track_latest_prices(
    feed: DataFrame,
    folder: str,
    on_change: Callable[[Lookup, SequencedHistory], None] | None = None,
) -> DataFrame:
    """Maintain and return ``prices``, the latest price for every zone and interval.

    After each micro-batch, ``on_change`` is called with the affected (zone, date) keys and the prices table.
    """
    prices = SequencedHistory(feed.sparkSession, f"{folder}/prices")

    def process_batch(batch_df: DataFrame) -> None:
        is_hot_key = build_hot_key_condition(batch_df, [ZONE])
        prices.apply(
            compute_partitioned_by_key(
                batch_df, [ZONE], is_hot_key, lambda df: collapse_upserts(df, "row_seq")
            )
        )
        if on_change:
            on_change(prices.days_of(batch_df), prices)

    process_available(feed, f"{folder}/checkpoint", process_batch)
    return prices.read().select(*PRICE_COLUMNS, col("last_seq").alias("last_row_seq"))


def track_daily_stats(feed: DataFrame, folder: str) -> DataFrame:
    """Maintain and return ``daily_stats`` for the latest prices.

    A revision can retract a day's min or max, so each affected zone and day is recomputed in full.
    """
    stats = DatePartitionedTable(
        feed.sparkSession, f"{folder}/daily_stats", DAILY_STATS_SCHEMA, time="date"
    )

    def refresh_stats(zone_days: Lookup, prices: SequencedHistory) -> None:
        stats.replace(zone_days, lambda _: daily_stats(prices.read_days(zone_days)))

    track_latest_prices(feed, folder, refresh_stats)
    return stats.read().drop(UTC_DATE)


def track_decoupling_alerts(
    feed: DataFrame, pairs: DataFrame, folder: str, threshold: float = MAJOR_GAP
) -> DataFrame:
    """Maintain ``alerts`` for spreads above ``threshold`` between the latest prices, and return the open ones.

    An alert retracted by a revision stays in the table, with its last prices and ``is_open`` set to false.
    """
    alerts = DatePartitionedTable(
        feed.sparkSession, f"{folder}/alerts", DECOUPLING_ALERTS_SCHEMA
    )

    def refresh_alerts(zone_days: Lookup, prices: SequencedHistory) -> None:
        pair_days = Lookup.computed(
            with_pairs(zone_days.table, pairs).select(*PAIR_KEY, UTC_DATE).distinct()
        )
        keys_to_read = pair_days.table.select(
            explode(array(*PAIR_KEY)).alias(ZONE), UTC_DATE
        ).distinct()
        affected_pairs = pair_days.table.select(*PAIR_KEY).distinct()
        spread = zone_spread(
            prices.read_days(Lookup.computed(keys_to_read)),
            affected_pairs,
            "inner",
            one_scan=True,
        )
        breaches = spread.filter(col("price_diff") > threshold).withColumnRenamed(
            "date", UTC_DATE
        )
        breaches = pair_days.join(breaches, [*PAIR_KEY, UTC_DATE], "left_semi")
        alerts.replace(
            pair_days, lambda existing_alerts: _merge_alerts(existing_alerts, breaches)
        )

    track_latest_prices(feed, folder, refresh_alerts)
    return alerts.read().filter("is_open").drop("is_open", UTC_DATE)


def _merge_alerts(existing_alerts: DataFrame, breaches: DataFrame) -> DataFrame:
    join_keys = ["period_start", *PAIR_KEY]
    prices = (
        coalesce(f"gap.{name}", f"stored.{name}").alias(name)
        for name in ("price_a", "price_b", "price_diff")
    )
    joined_df = existing_alerts.alias("stored").join(
        breaches.alias("gap"), join_keys, "full"
    )
    return joined_df.select(
        *join_keys, *prices, col("gap.price_diff").isNotNull().alias("is_open")
    )
