"""Analyse price gaps between neighbouring zones, which occur when their interconnector is congested.

Most functions take the result of ``zone_spread``. An interval priced on one side only has a null gap:
it is included in totals but never counted as decoupled. Thresholds are exclusive and apply to unrounded gaps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bround,
    col,
    count,
    count_if,
    covar_pop,
    create_map,
    desc,
    explode,
    greatest,
    hour,
    least,
    lit,
    lpad,
    map_from_arrays,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from spotgrid.functions.rounding import percentage
from spotgrid.functions.statistics import has_multiple_values
from spotgrid.functions.times import HOURS_PER_DAY, date_of, day_type
from spotgrid.operators.history import priced
from spotgrid.operators.pairs import align_pairs, align_pairs_in_one_scan
from spotgrid.plans.episodes import find_episodes
from spotgrid.plans.ordering import top_per_group
from spotgrid.schemas import PAIR_KEY, PRICE, PRICE_KEY

# In EUR/MWh. A minor gap may be auction rounding; a major one indicates congestion.
MINOR_GAP = 0.5
MAJOR_GAP = 10.0


def zone_align(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Align the two prices of each pair by interval, averaging rows with duplicate keys."""
    avg_prices = priced(prices).groupBy(*PRICE_KEY).agg(avg(PRICE).alias(PRICE))
    return align_pairs(avg_prices, pairs, "period_start", {PRICE: "price"}, "full")


def zone_spread(
    prices: DataFrame, pairs: DataFrame, how: str = "full", one_scan: bool = False
) -> DataFrame:
    """Return both prices and their absolute difference for each interval priced in either zone of a pair.

    ``how="inner"`` keeps only intervals priced in both zones. ``one_scan`` avoids a second scan of
    ``prices``, adds a ``date`` column and partitions the result by pair and date.
    """
    align = align_pairs_in_one_scan if one_scan else align_pairs
    aligned = align(priced(prices), pairs, "period_start", {PRICE: "price"}, how)
    return aligned.withColumn("price_diff", F.abs(col("price_a") - col("price_b")))


def pre_aggregate_spread(
    spread: DataFrame,
    minor_threshold: float = MINOR_GAP,
    major_threshold: float = MAJOR_GAP,
) -> DataFrame:
    """Pre-aggregate ``spread``, preserving the counts and top events for the given thresholds.

    Major gaps remain individual rows. Other rows are grouped by pair, date, hour and tier and counted in ``n_intervals``.
    """
    group_columns = {
        "date": col("date") if "date" in spread.columns else date_of(),
        "hour": hour("period_start"),
        "is_minor": _gap_above(minor_threshold),
        "major_start": when(_gap_above(major_threshold), col("period_start")),
    }
    value_columns = ["period_start", "price_a", "price_b", "price_diff"]
    aggregated = (
        spread.withColumns(group_columns)
        .groupBy(*PAIR_KEY, *group_columns)
        .agg(
            *(F.max(name).alias(name) for name in value_columns),
            count("*").alias("n_intervals"),
        )
    )
    return aggregated.select(*PAIR_KEY, *value_columns, "n_intervals")


def decoupled_intervals(
    spread: DataFrame,
    minor_threshold: float = MINOR_GAP,
    major_threshold: float = MAJOR_GAP,
) -> DataFrame:
    """Return the intervals with a gap above ``minor_threshold``, adding an ``is_major`` flag."""
    return spread.filter(_gap_above(minor_threshold)).withColumn(
        "is_major", _gap_above(major_threshold)
    )


def decoupling_summary(
    spread: DataFrame,
    pairs: DataFrame,
    minor_threshold: float = MINOR_GAP,
    major_threshold: float = MAJOR_GAP,
) -> DataFrame:
    """Return the count and percentage of minor and major gaps for every pair. Minor counts include major gaps."""
    counts = spread.groupBy(*PAIR_KEY).agg(
        *_tier_counts(spread, minor_threshold, major_threshold)
    )
    total = col("total_intervals")
    return _fill_missing_counts(pairs, counts).select(
        *PAIR_KEY,
        total,
        "minor_count",
        percentage(col("minor_count"), total).alias("minor_pct"),
        "major_count",
        percentage(col("major_count"), total).alias("major_pct"),
    )


def decoupling_by_hour(
    spread: DataFrame, pairs: DataFrame, threshold: float = MAJOR_GAP
) -> DataFrame:
    """Return the count and percentage of decoupled intervals for every pair and each of the 24 hours."""
    counts = _count_decoupled(spread, hour("period_start").alias("hour"), threshold)
    pair_hours = pairs.withColumn(
        "hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
    )
    return _with_pct_decoupled(_fill_missing_counts(pair_hours, counts))


def decoupling_by_day_type(
    spread: DataFrame, threshold: float = MAJOR_GAP
) -> DataFrame:
    """Return the count and percentage of each pair's decoupled intervals on weekdays and on weekends."""
    return _with_pct_decoupled(
        _count_decoupled(spread, day_type().alias("day_type"), threshold)
    )


def decoupling_by_date(spread: DataFrame, threshold: float = MAJOR_GAP) -> DataFrame:
    """Count decoupled and total intervals per pair and date."""
    return _count_decoupled(spread, date_of().alias("date"), threshold)


def decoupling_day_coverage(daily_counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count days with any decoupling and total days for every pair, from ``decoupling_by_date`` output."""
    counts = daily_counts.groupBy(*PAIR_KEY).agg(
        count_if(col("decoupled_intervals") > 0).alias("days_affected"),
        count("*").alias("total_days"),
    )
    return _fill_missing_counts(pairs, counts)


def top_decoupling_days(daily_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each pair's ``k`` most decoupled dates from ``decoupling_by_date`` output, earliest first on ties."""
    decoupled_days = daily_counts.filter(col("decoupled_intervals") > 0).drop(
        "total_intervals"
    )
    return top_per_group(
        decoupled_days, PAIR_KEY, [desc("decoupled_intervals"), asc("date")], k
    )


def top_decoupling_events(
    spread: DataFrame, threshold: float = MAJOR_GAP, k: int = 10
) -> DataFrame:
    """Return each pair's ``k`` largest gaps above ``threshold``, rounded to the cent only after ranking."""
    sort_order = [desc("price_diff"), asc("period_start")]
    ranked = top_per_group(
        spread.filter(_gap_above(threshold)).drop("n_intervals"),
        PAIR_KEY,
        sort_order,
        k,
    )
    return ranked.withColumns(
        {name: bround(name, 2) for name in ("price_a", "price_b", "price_diff")}
    )


def decoupling_report(
    spread: DataFrame,
    minor_threshold: float = MINOR_GAP,
    major_threshold: float = MAJOR_GAP,
) -> DataFrame:
    """Return each pair's gap counts overall, by hour, by date and by day type, in long format.

    Hourly and daily counts are computed in one pass. The other two breakdowns roll up the daily counts.
    """
    with_time_columns = spread.withColumns(
        {"hour": hour("period_start"), "date": date_of()}
    )
    counts = with_time_columns.groupingSets(
        [[*PAIR_KEY, "hour"], [*PAIR_KEY, "date"]], *PAIR_KEY, "hour", "date"
    ).agg(
        *_tier_counts(spread, minor_threshold, major_threshold),
        F.max("price_diff").alias("max_gap"),
    )
    hour_buckets = create_map(lit("hour"), lpad(col("hour").cast("string"), 2, "0"))
    date_buckets = map_from_arrays(
        lit(["all", "date", "day_type"]),
        array(lit("all"), col("date").cast("string"), day_type("date")),
    )
    buckets = explode(when(col("date").isNull(), hour_buckets).otherwise(date_buckets))
    totals = (
        F.sum(name).alias(name)
        for name in ("total_intervals", "minor_count", "major_count")
    )
    return (
        counts.select("*", buckets.alias("breakdown", "bucket"))
        .groupBy(*PAIR_KEY, "breakdown", "bucket")
        .agg(*totals, F.max("max_gap").alias("max_gap"))
    )


def decoupling_drivers(report: DataFrame) -> DataFrame:
    """Measure how strongly each pair's major gaps depend on hour, date and day type, from ``decoupling_report`` output.

    ``chi_square`` is Pearson's test statistic for independence and ``cramers_v`` normalises it to 0..1. Both
    are null if the ``factor`` has one value, or if all or no intervals are decoupled.
    """
    group_size = col("total_intervals")
    n_decoupled = col("major_count")
    n = F.sum(group_size)
    decoupled_rate = F.sum(n_decoupled) / F.sum(group_size)
    between_group_ss = greatest(
        F.sum(n_decoupled / group_size * n_decoupled)
        - decoupled_rate * F.sum(n_decoupled),
        lit(0.0),
    )
    chi_square = when(
        count("*") > 1,
        try_divide(between_group_ss, decoupled_rate * (1 - decoupled_rate)),
    )
    by_factor = report.filter(col("breakdown") != "all").groupBy(
        *PAIR_KEY, col("breakdown").alias("factor")
    )
    return by_factor.agg(
        n.alias("n_intervals"),
        count("*").alias("n_groups"),
        chi_square.alias("chi_square"),
        sqrt(chi_square / n).alias("cramers_v"),
    )


def decoupling_episodes(
    prices: DataFrame, pairs: DataFrame, threshold: float = MAJOR_GAP
) -> DataFrame:
    """Return each contiguous period in which a pair's gap exceeds ``threshold``, with its duration and gap statistics."""
    aligned = align_pairs(
        priced(prices),
        pairs,
        "period_start",
        {PRICE: "price", "period_end": "end"},
        "inner",
    )
    intervals = aligned.withColumn("period_end", greatest("end_a", "end_b"))
    gap = F.abs(col("price_a") - col("price_b"))
    episodes = find_episodes(intervals, PAIR_KEY, gap, gap > threshold)
    return episodes.drop("low").withColumnsRenamed(
        {"high": "max_gap", "mean": "avg_gap"}
    )


def pair_price_correlation(
    spread: DataFrame, pairs: DataFrame, threshold: float = MAJOR_GAP
) -> DataFrame:
    """Return every pair's price correlation, mean premium and how often each side is higher when decoupled."""
    a, b = col("price_a"), col("price_b")
    # F.corr raises on a constant column in ANSI mode, so compute the correlation explicitly.
    correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    matched = spread.filter(a.isNotNull() & b.isNotNull())
    metrics = matched.groupBy(*PAIR_KEY).agg(
        count("*").alias("n_intervals"),
        when(
            has_multiple_values(a) & has_multiple_values(b),
            greatest(lit(-1.0), least(lit(1.0), correlation)),
        ).alias("correlation"),
        avg(a - b).alias("mean_premium"),
        count_if(a - b > threshold).alias("a_dearer"),
        count_if(b - a > threshold).alias("b_dearer"),
    )
    return pairs.join(metrics, PAIR_KEY, "left").fillna(
        0, ["n_intervals", "a_dearer", "b_dearer"]
    )


def _gap_above(threshold: float) -> Column:
    return col("price_diff") > threshold


def _count_intervals(spread: DataFrame, threshold: float | None = None) -> Column:
    """Return an aggregate counting intervals in a raw or pre-aggregated spread, optionally only gaps above ``threshold``."""
    n_intervals = col("n_intervals") if "n_intervals" in spread.columns else lit(1)
    return F.sum(
        n_intervals
        if threshold is None
        else when(_gap_above(threshold), n_intervals).otherwise(0)
    )


def _tier_counts(
    spread: DataFrame, minor_threshold: float, major_threshold: float
) -> list[Column]:
    return [
        _count_intervals(spread).alias("total_intervals"),
        _count_intervals(spread, minor_threshold).alias("minor_count"),
        _count_intervals(spread, major_threshold).alias("major_count"),
    ]


def _count_decoupled(spread: DataFrame, bucket: Column, threshold: float) -> DataFrame:
    return spread.groupBy(*PAIR_KEY, bucket).agg(
        _count_intervals(spread, threshold).alias("decoupled_intervals"),
        _count_intervals(spread).alias("total_intervals"),
    )


def _with_pct_decoupled(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "pct_decoupled", percentage(col("decoupled_intervals"), col("total_intervals"))
    )


def _fill_missing_counts(keys: DataFrame, counts: DataFrame) -> DataFrame:
    return keys.join(counts, keys.columns, "left").fillna(0)
