"""Resample prices with time weighting, so that slots of different lengths are comparable.

A span is a row with ``start`` and ``end`` in microseconds since the Unix epoch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    last,
    least,
    lit,
    sequence,
    when,
)

from spotgrid.functions.times import (
    DAY_MICROS,
    HOUR_MICROS,
    MINUTE_MICROS,
    date_of,
    floor_to,
    from_micros,
    to_micros,
)
from spotgrid.operators.decoupling import MAJOR_GAP
from spotgrid.operators.history import priced
from spotgrid.operators.pairs import SIDES, with_pairs
from spotgrid.plans.ordering import KeyOrder
from spotgrid.schemas import PAIR_KEY, PRICE, ZONE
from spotgrid.settings import get_shuffle_partitions


def to_effective_spans(prices: DataFrame) -> DataFrame:
    """Convert prices to non-overlapping spans, truncating each slot at the start of the zone's next row."""
    time_order = KeyOrder([ZONE], "period_start", chunk=date_of())
    with_next_start = time_order.following(prices, "next_start", col("period_start"))
    start = col("period_start")
    end = least("period_end", "next_start")
    return priced(with_next_start).select(
        ZONE, to_micros(start).alias("start"), to_micros(end).alias("end"), PRICE
    )


def split_spans(spans: DataFrame, bin_size: int) -> DataFrame:
    """Split spans at multiples of ``bin_size``. Each segment's ``bin`` is its start rounded down to a multiple."""
    start, end = col("start"), col("end")
    bins = when(
        start < end, sequence(floor_to(start, bin_size), end - 1, lit(bin_size))
    )
    segments = spans.withColumn("bin", explode(bins))
    return segments.withColumns(
        {"start": greatest(start, "bin"), "end": least(end, col("bin") + bin_size)}
    )


def split_into_hours(spans: DataFrame, zone_column: str = ZONE) -> DataFrame:
    """Split spans into hourly segments, partitioned by ``zone_column`` and ``day``.

    Spans are split by day first, a fan-out bounded by the calendar, so long spans explode into hours across many tasks.
    """
    daily_spans = split_spans(spans, DAY_MICROS).withColumnRenamed("bin", "day")
    return split_spans(
        daily_spans.repartition(
            get_shuffle_partitions(spans.sparkSession), "day", zone_column
        ),
        HOUR_MICROS,
    )


def hourly_resample(prices: DataFrame) -> DataFrame:
    """Return the priced minutes and time-weighted mean price per zone and clock hour."""
    duration = col("end") - col("start")
    return (
        split_into_hours(to_effective_spans(prices))
        .groupBy(ZONE, "day", "bin")
        .agg(
            (F.sum(duration) / MINUTE_MICROS).alias("priced_minutes"),
            (F.sum(duration * col(PRICE)) / F.sum(duration)).alias("avg_price"),
        )
        .select(
            ZONE,
            from_micros(col("bin")).alias("hour_start"),
            "priced_minutes",
            "avg_price",
        )
    )


def mixed_resolution_spread(
    prices: DataFrame, pairs: DataFrame, threshold: float = MAJOR_GAP
) -> DataFrame:
    """Return the minutes priced in both zones, decoupled minutes and time-weighted mean gap per pair and day.

    A sweep line over both zones' spans avoids a range join. Spans within a zone never overlap, so each
    span only needs to be compared with the other zone's most recent span.
    """
    spans = with_pairs(split_spans(to_effective_spans(prices), DAY_MICROS), pairs)

    running_window = (
        Window.partitionBy("bin", *PAIR_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_a, end_b, price_a, price_b = (
        last(when(col("side") == side, col(name)), ignorenulls=True).over(
            running_window
        )
        for name in ("end", PRICE)
        for side in SIDES
    )
    overlaps = spans.withColumns(
        {"length": least(end_a, end_b) - col("start"), "gap": F.abs(price_a - price_b)}
    )

    duration, gap = col("length"), col("gap")
    return (
        overlaps.filter(gap.isNotNull() & (duration > 0))
        .groupBy(*PAIR_KEY, "bin")
        .agg(
            (F.sum(duration) / MINUTE_MICROS).alias("compared_minutes"),
            (F.sum(when(gap > threshold, duration).otherwise(0)) / MINUTE_MICROS).alias(
                "decoupled_minutes"
            ),
            (F.sum(duration * gap) / F.sum(duration)).alias("avg_gap"),
        )
        .withColumn("bin", from_micros(col("bin")).cast("date"))
        .withColumnRenamed("bin", "date")
    )
