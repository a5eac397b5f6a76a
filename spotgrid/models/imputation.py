"""Impute missing prices from neighbouring zones and each zone's hourly profile."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    max_by,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from spotgrid.functions.times import (
    DAY_MICROS,
    HOUR_MICROS,
    HOURS_PER_DAY,
    date_of,
    floor_to,
    is_weekend,
    to_micros,
)
from spotgrid.operators.coverage import find_missing_slots
from spotgrid.operators.decoupling import MINOR_GAP, zone_spread
from spotgrid.operators.history import priced
from spotgrid.operators.pairs import to_undirected_pairs
from spotgrid.operators.profiles import hourly_stats
from spotgrid.operators.resampling import split_into_hours, split_spans
from spotgrid.plans.lookup import FanOutLookup, Lookup
from spotgrid.schemas import PAIR_KEY, PRICE, PRICE_COLUMNS, PRICE_KEY, ZONE
from spotgrid.workspace import materialize

_SLOT_COLUMNS = [*PRICE_KEY, "period_end", "missing_as"]

# Prior error of a source, in EUR/MWh. It has the weight of one observation, so a neighbour with
# few overlapping intervals keeps a high error.
_PRIOR_ERROR = 100.0
# Added to the error of same-zone estimates, because they never observe the missing interval itself.
_MIN_OWN_ZONE_ERROR = 2.0
# Sources are weighted by error ** -exponent, so a well coupled neighbour dominates.
_WEIGHT_EXPONENT = 4
# Maps a window radius in days to the weight of its prices when estimating a date's price level.
_WEIGHT_WITHIN_DAYS = {0: 100, 1: 10, 7: 1}


def impute_missing_prices(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return an ``estimated_price`` for each row of ``find_missing_slots``. Stored prices are never changed.

    Estimates come from each ``neighbour`` with a price at that time, the zone's ``usual_curve`` and, for a
    single-slot gap, the ``adjacent`` prices. They are averaged with weights that fall steeply with each
    source's expected error. ``method`` is the highest-weighted source, or ``none`` if there is no estimate.
    """
    slots = materialize(find_missing_slots(prices))
    start = col("period_start")
    end = col("period_end")
    neighbour_slots = materialize(
        FanOutLookup(
            materialize(_compute_neighbour_premiums(prices, pairs)), [ZONE]
        ).join(slots)
    )
    adjacent_slots = slots.withColumn(
        "beside", explode(array(start - (end - start), end))
    )
    lookup_times = (
        neighbour_slots.select("neighbour", start)
        .union(adjacent_slots.select(ZONE, "beside"))
        .toDF(*PRICE_KEY)
    )
    nearby_prices = materialize(_filter_prices_near_times(lookup_times, prices))
    estimates = (
        _estimate_from_neighbours(neighbour_slots, nearby_prices)
        .unionByName(_estimate_from_hourly_profile(slots, prices))
        .unionByName(_estimate_from_adjacent_prices(adjacent_slots, nearby_prices))
    )
    weight = when(col("estimate").isNotNull(), F.pow("error", -_WEIGHT_EXPONENT))
    return estimates.groupBy(*_SLOT_COLUMNS).agg(
        try_divide(F.sum(weight * col("estimate")), F.sum(weight)).alias(
            "estimated_price"
        ),
        coalesce(max_by("source", weight), lit("none")).alias("method"),
        count_if(col("source") == "neighbour").alias("n_neighbours"),
    )


def _filter_prices_near_times(lookup_times: DataFrame, prices: DataFrame) -> DataFrame:
    """Keep prices that overlap the clock hour of one of their zone's ``lookup_times``, or that cross midnight.

    The required hours are encoded as one bitmask per zone and date, so the history joins a single small table.
    """
    start_bit = expr("shiftleft(1, hour(period_start))")
    masks = Lookup.computed(
        lookup_times.groupBy(ZONE, date_of().alias("date")).agg(
            bit_or(start_bit).alias("hours")
        )
    )
    inclusive_end = greatest(
        "period_start", col("period_end") - expr("INTERVAL 1 MICROSECOND")
    )
    dated_prices = priced(prices).withColumn("date", date_of())
    joined = masks.join(dated_prices, ["date", ZONE], "left").withColumn(
        "last_moment", inclusive_end
    )
    interval_mask = expr("shiftleft(2, hour(last_moment))") - start_bit
    is_required = (interval_mask.bitwiseAND(col("hours")) != 0) | (
        date_of("last_moment") > col("date")
    )
    return joined.filter(is_required).select(*PRICE_COLUMNS)


def _estimate_from_neighbours(
    neighbour_slots: DataFrame, prices: DataFrame
) -> DataFrame:
    """Estimate each slot per neighbour as the neighbour's price at the slot start plus the zone's premium.

    The join is binned by clock hour, so the two zones need not have the same resolution.
    """
    slot_start = to_micros(col("period_start"))
    spans = prices.select(
        col(ZONE).alias("neighbour"),
        to_micros(col("period_start")).alias("start"),
        to_micros(col("period_end")).alias("end"),
        col("period_start").alias("since"),
        PRICE,
    )
    is_long = col("end") - col("start") > DAY_MICROS
    long_span_hours = split_into_hours(spans.filter(is_long), "neighbour").drop("day")
    return (
        FanOutLookup(
            neighbour_slots.withColumn("bin", floor_to(slot_start, HOUR_MICROS)),
            ["bin", "neighbour"],
        )
        .join(
            split_spans(spans.filter(~is_long), HOUR_MICROS).unionByName(
                long_span_hours
            )
        )
        .filter(slot_start.between(col("start"), col("end") - 1))
        .groupBy(*_SLOT_COLUMNS, "neighbour", "error")
        .agg(max_by(col(PRICE) + col("premium"), "since").alias("estimate"))
        .select(*_SLOT_COLUMNS, "estimate", "error", lit("neighbour").alias("source"))
    )


def _compute_neighbour_premiums(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each zone's mean ``premium`` over each neighbour, and the residual ``error``.

    Zones that clear at the same price most of the time get a zero premium, regardless of their mean difference.
    """
    zone_pairs = materialize(to_undirected_pairs(pairs))
    difference = col("price_a") - col("price_b")
    mostly_coupled = count_if(col("price_diff") <= MINOR_GAP) * 2 >= count("*")
    error = when(mostly_coupled, avg("price_diff")).otherwise(stddev_pop(difference))
    pair_stats = (
        zone_spread(prices, zone_pairs, "inner")
        .groupBy(*PAIR_KEY)
        .agg(
            when(mostly_coupled, 0.0).otherwise(avg(difference)).alias("premium"),
            _shrink_error_to_prior(error, count("*")).alias("error"),
        )
    )
    directions = [
        struct(
            col(zone).alias(ZONE),
            col(other).alias("neighbour"),
            (sign * col("premium")).alias("premium"),
        )
        for zone, other, sign in (("zone_a", "zone_b", 1), ("zone_b", "zone_a", -1))
    ]
    premiums = zone_pairs.join(pair_stats, PAIR_KEY, "left").fillna(
        {"premium": 0.0, "error": _PRIOR_ERROR}
    )
    return premiums.select(inline(array(*directions)), "error")


def _estimate_from_hourly_profile(slots: DataFrame, prices: DataFrame) -> DataFrame:
    """Estimate each slot as the zone's mean for that hour and day type, shifted by the residuals of nearby days."""
    # One row per zone (weekday hours, then weekend hours), so that a join keeps the zone's days together.
    hourly_means = [
        F.max(when(col("hour") == hour, coalesce(day_type_avg, "avg_price")))
        for day_type_avg in ("weekday_avg", "weekend_avg")
        for hour in range(HOURS_PER_DAY)
    ]
    curves = Lookup.computed(
        hourly_stats(prices).groupBy(ZONE).agg(array(*hourly_means).alias("curve"))
    )
    baseline = get(
        "curve", is_weekend().cast("int") * HOURS_PER_DAY + F.hour("period_start")
    )

    def with_baseline(df: DataFrame) -> DataFrame:
        return curves.join(df, [ZONE], "left").withColumns(
            {"date": date_of(), "usual": baseline}
        )

    # Union in the slots with null prices, so that a date with no price rows still gets a shift.
    shifts = _compute_daily_shifts(
        with_baseline(prices.unionByName(slots, allowMissingColumns=True))
    )
    estimate = coalesce("usual", "zone_mean") + col("shift")
    shifted = with_baseline(slots).join(shifts, ["date", ZONE])
    return shifted.select(
        *_SLOT_COLUMNS,
        estimate.alias("estimate"),
        "error",
        lit("usual_curve").alias("source")
    )


def _compute_daily_shifts(prices: DataFrame) -> DataFrame:
    """Compute the ``shift`` from the ``usual`` price per zone and date, with the zone's mean and residual ``error``."""
    residual = col(PRICE) - col("usual")
    daily_totals = prices.groupBy(ZONE, "date").agg(
        count(PRICE).alias("n"),
        F.sum(PRICE).alias("total"),
        coalesce(F.sum(residual), lit(0.0)).alias("excess"),
        (stddev_pop(residual) * count(PRICE)).alias("scatter"),
    )
    zone_window = Window.partitionBy(ZONE)
    date_window = zone_window.orderBy(unix_date("date"))
    weighted_residual, weighted_count = (
        sum(
            F.sum(name).over(date_window.rangeBetween(-n, n)) * weight
            for n, weight in _WEIGHT_WITHIN_DAYS.items()
        )
        for name in ("excess", "n")
    )
    n, total, weighted_std_sum = (
        F.sum(name).over(zone_window) for name in ("n", "total", "scatter")
    )
    return daily_totals.select(
        ZONE,
        "date",
        coalesce(try_divide(weighted_residual, weighted_count), lit(0.0)).alias(
            "shift"
        ),
        try_divide(total, n).alias("zone_mean"),
        (
            _shrink_error_to_prior(try_divide(weighted_std_sum, n), n)
            + _MIN_OWN_ZONE_ERROR
        ).alias("error"),
    )


def _estimate_from_adjacent_prices(
    adjacent_slots: DataFrame, prices: DataFrame
) -> DataFrame:
    """Average each slot's previous and next prices if both exist. The error grows with their difference."""
    error = (F.max(PRICE) - F.min(PRICE)) / 4 + _MIN_OWN_ZONE_ERROR
    return (
        Lookup(adjacent_slots)
        .join(
            prices.select(ZONE, col("period_start").alias("beside"), PRICE),
            ["beside", ZONE],
        )
        .groupBy(*_SLOT_COLUMNS)
        .agg(when(count("*") == 2, avg(PRICE)).alias("estimate"), error.alias("error"))
        .withColumn("source", lit("adjacent"))
    )


def _shrink_error_to_prior(error: Column, n_observations: Column) -> Column:
    return (error * n_observations + _PRIOR_ERROR) / (n_observations + 1)
