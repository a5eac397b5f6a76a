"""Materialised daily statistics, refreshed incrementally from upserts to the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spotgrid.functions.times import date_of
from spotgrid.operators.daily import daily_stats
from spotgrid.operators.history import collect_distinct_dates, filter_by_dates
from spotgrid.operators.upserts import merge_by_key
from spotgrid.plans.lookup import Lookup
from spotgrid.schemas import UTC_DATE, ZONE
from spotgrid.sinks.dated_table import DatePartitionedTable

_SCHEMA = (
    "bidding_zone STRING, date DATE, n_prices BIGINT, avg_price DOUBLE, day_min DOUBLE, day_max DOUBLE, "
    "refreshed BOOLEAN"
)


class DailyStatsTable(DatePartitionedTable):
    """Price statistics with one row per zone and date. ``refreshed`` flags rows recomputed since the initial build."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA, time="date")

    def build(self, history: DataFrame) -> None:
        self.create(daily_stats(history).withColumn("refreshed", lit(False)))

    def refresh(self, history: DataFrame, batch: DataFrame) -> None:
        """Recompute statistics only for the (zone, date) keys present in ``batch``.

        ``history`` may be read before or after the batch is upserted into it.
        """
        affected_keys = Lookup.computed(
            batch.select(ZONE, date_of().alias(UTC_DATE)).distinct()
        )
        pruned_history = filter_by_dates(
            history, collect_distinct_dates(affected_keys.table)
        ).withColumn(UTC_DATE, date_of())
        merged_prices = merge_by_key(
            affected_keys.join(pruned_history, [ZONE, UTC_DATE], "left_semi"), batch
        )
        self.replace(
            affected_keys,
            lambda _: daily_stats(merged_prices).withColumn("refreshed", lit(True)),
        )
