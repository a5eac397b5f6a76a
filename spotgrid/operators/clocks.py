"""Convert price timestamps to each zone's local time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    convert_timezone,
    date_add,
    explode,
    lit,
    split,
    when,
)

from spotgrid.functions.times import date_of
from spotgrid.plans.lookup import Lookup
from spotgrid.schemas import ZONE

# IANA names that Spark accepts although the JVM does not list them.
_UNLISTED_TIME_ZONES = ["EST", "MST", "HST", "GMT+0", "GMT-0"]


def with_local_time(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``local_time``, the period start in the zone's time zone. Zones without a supported one are dropped.

    Spark re-parses the time zone name for every row it converts, so the UTC offset is computed once per
    time zone and date. Per-row conversion is used only on days when the offset changes, such as DST transitions.
    """
    is_supported = array_contains(
        _supported_time_zones(zones.sparkSession), col("time_zone")
    )
    tz_lookup = Lookup(zones.filter(is_supported).select(ZONE, "time_zone"))
    # Cardinality is bounded: time zones by the IANA list, and dates by the calendar.
    time_zones = [
        row.time_zone
        for row in tz_lookup.table.select("time_zone").distinct().collect()
    ]
    dated_prices = prices.withColumn("utc_date", date_of())

    start_offset, end_offset = (
        _offset(date_add("utc_date", days).cast("timestamp_ntz")) for days in (0, 1)
    )
    offsets = Lookup.computed(
        dated_prices.select("utc_date")
        .distinct()
        .withColumn("time_zone", explode(lit(time_zones).cast("array<string>")))
        .withColumn("offset", when(start_offset == end_offset, start_offset))
    )

    start = col("period_start")
    joined = offsets.join(
        tz_lookup.join(dated_prices, [ZONE]), ["utc_date", "time_zone"]
    )
    return joined.select(
        *prices.columns,
        (start + coalesce("offset", _offset(start))).alias("local_time")
    )


def _offset(utc_time: Column) -> Column:
    return convert_timezone(lit("UTC"), col("time_zone"), utc_time) - utc_time


def _supported_time_zones(spark: SparkSession) -> Column:
    """Return the IANA time zone names that the JVM supports. Any other name would fail the whole query."""
    java = spark._jvm.java
    available_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())
    return split(lit(",".join([available_ids, *_UNLISTED_TIME_ZONES])), ",")
