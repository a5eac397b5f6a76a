"""Check the time coverage of a price history and plan backfill requests for missing data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from spotgrid.delivery_window import DeliveryWindow
from spotgrid.functions.times import (
    DAY_MICROS,
    MINUTE_MICROS,
    add_minutes,
    date_of,
    from_micros,
    to_micros,
)
from spotgrid.operators.history import filter_overlapping, priced
from spotgrid.operators.resampling import split_spans
from spotgrid.plans.ordering import KeyOrder
from spotgrid.plans.pieces import in_pieces, spread_pieces
from spotgrid.schemas import PRICE, ZONE


def with_max_previous_end(prices: DataFrame) -> DataFrame:
    """Add ``reach``, the maximum ``period_end`` of the zone's preceding rows. A later start indicates a gap."""
    return KeyOrder([ZONE], "period_start", chunk=date_of()).max_before(
        prices, "reach", col("period_end")
    )


def history_validation(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Count null prices, distinct slot lengths, overlaps and gaps for each zone that is configured or has rows."""
    start = col("period_start")
    max_prev_end = col("reach")
    aggregations = {
        "n_rows": count("*"),
        "null_prices": count_if(col(PRICE).isNull()),
        "slot_lengths": lit(1),
        "overlapping_rows": count_if(start < max_prev_end),
        "holes": count_if(start > max_prev_end),
        "hole_minutes": F.sum(
            when(start > max_prev_end, to_micros(start) - to_micros(max_prev_end))
        )
        / MINUTE_MICROS,
    }
    zone_metrics = (
        with_max_previous_end(prices)
        .groupBy(ZONE, col("period_end") - start)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy(ZONE)
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )
    configured_zones = zones.select(ZONE, lit(True).alias("listed"))
    return configured_zones.join(zone_metrics, ZONE, "full").fillna(0).fillna(False)


def find_missing_slots(prices: DataFrame) -> DataFrame:
    """Return the slots that have a null price or fall in a gap between a zone's rows.

    ``missing_as`` is ``null_price`` or ``hole``. Each gap is split using the slot length of the next row.
    Long gaps are chunked and repartitioned first, so an outlier timestamp does not cause a straggler task.
    """
    null_prices = prices.filter(col(PRICE).isNull()).withColumn(
        "missing_as", lit("null_price")
    )

    gap_start = to_micros(col("reach"))
    gap_end = to_micros(col("period_start"))
    slot_length = to_micros(col("period_end")) - gap_end
    # Treat every row as at least a minute long, so generated slots cannot collide with an existing key.
    effective_end = greatest("period_end", add_minutes(col("period_start"), lit(1)))
    rows_after_gap = with_max_previous_end(
        prices.withColumn("period_end", effective_end)
    ).filter(gap_start < gap_end)
    gap_slots = (
        spread_pieces(
            in_pieces(rows_after_gap, gap_start, gap_end - 1, slot_length), ZONE
        )
        .withColumn("slot", explode(sequence("first", "last", slot_length)))
        .select(
            ZONE,
            from_micros(col("slot")).alias("period_start"),
            from_micros(least(col("slot") + slot_length, gap_end)).alias("period_end"),
            lit("hole").alias("missing_as"),
        )
    )
    return gap_slots.unionByName(null_prices.select(*gap_slots.columns))


def incremental_coverage(keys: list[str], condition: Column | None = None) -> Column:
    """Return the duration of each ``split_spans`` row not already covered by earlier rows in its bin.

    If ``condition`` is given, only matching rows contribute coverage.
    """
    end = col("end") if condition is None else when(condition, col("end"))
    preceding_window = (
        Window.partitionBy("bin", *keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return greatest(end - greatest("start", F.max(end).over(preceding_window)), lit(0))


def find_complete_days(prices: DataFrame, window: DeliveryWindow) -> DataFrame:
    """Return the zones and dates in ``window`` that are fully covered by non-null prices."""
    start = to_micros(greatest("period_start", window.start_time))
    end = to_micros(least("period_end", window.end_time))
    spans = priced(filter_overlapping(prices, window)).select(
        ZONE, start.alias("start"), end.alias("end")
    )
    return (
        split_spans(spans, DAY_MICROS)
        .withColumn("covered", incremental_coverage([ZONE]))
        .groupBy("bin", ZONE)
        .agg(F.sum("covered").alias("covered"))
        .filter(col("covered") == DAY_MICROS)
        .select(ZONE, from_micros(col("bin")).cast("date").alias("date"))
    )


def backfill_plan(
    prices: DataFrame, zones: DataFrame, window: DeliveryWindow
) -> DataFrame:
    """Return one backfill request per zone and run of consecutive incomplete days in ``window``."""
    dates = sequence(lit(window.start), date_sub(lit(window.end), 1))
    expected_days = zones.select(ZONE, "eic_code", explode(dates).alias("date"))
    incomplete_days = expected_days.join(
        find_complete_days(prices, window), [ZONE, "date"], "left_anti"
    )
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    run_key = date_sub(
        "date", row_number().over(Window.partitionBy(ZONE).orderBy("date"))
    )
    return (
        incomplete_days.withColumn("run", run_key)
        .groupBy(ZONE, "eic_code", "run")
        .agg(
            F.min("date").alias("request_start"),
            date_add(F.max("date"), 1).alias("request_end"),
            count("*").cast("int").alias("n_days"),
        )
        .drop("run")
    )
