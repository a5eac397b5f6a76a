"""Next-day price and decoupling forecasts, each evaluated against a simple baseline.

Both aggregate to one row per series, date and hour. Window features use strictly earlier dates to
prevent target leakage, and each window holds one row per calendar day. A single linear model is
shared by all series and is trained only on dates before the cutoff.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    exp,
    greatest,
    hour,
    last,
    least,
    lit,
    max_by,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

from spotgrid.functions.times import date_of, is_weekend
from spotgrid.models.linear import fit_linear
from spotgrid.operators.decoupling import MAJOR_GAP, zone_spread
from spotgrid.schemas import PAIR_KEY, PRICE, PRICE_KEY, ZONE
from spotgrid.workspace import materialize

# Exponential decay time constant, in hours, for the effect of the previous day's closing value.
_DECAY_HOURS = 3.0
# Price moves are clipped in training to this multiple of the zone's mean intraday standard deviation.
_MAX_MOVE = 2.0
# Prior weight, in days, for shrinking an hour's decoupling rate towards the pair's overall rate.
_PRIOR_DAYS = 10.0
_MIN_PROBABILITY = 0.001


@dataclass(frozen=True)
class Forecast:
    """Holds ``predictions`` from the cutoff onwards and a single row of model and baseline ``errors``."""

    predictions: DataFrame
    errors: DataFrame


def forecast_prices(prices: DataFrame, cutoff: date) -> Forecast:
    """Predict prices from ``cutoff`` onwards for zones with earlier prices. Errors are mean absolute errors.

    The model adjusts the hour's rolling mean price using recent-day and weekend features. The baseline
    is the zone's mean for that hour before the cutoff.
    """
    intervals = prices.withColumns({"date": date_of(), "hour": hour("period_start")})
    is_training = col("date") < cutoff
    feature_table = materialize(_build_price_features(intervals, is_training))

    rolling_mean = col("usual")
    scale = col("scale")
    level = col("level_28")
    # Weekend indicators for the current and previous day, centred on their weekly mean.
    weekend, lagged_weekend = (
        is_weekend(date_sub("date", lag)).cast("int") - 2 / 7 for lag in (0, 1)
    )
    features = [
        col("same_hour_1") - rolling_mean,
        col("same_hour_7") - rolling_mean,
        col("level_1") - level,
        col("level_7") - level,
        (col("closing") - rolling_mean) * _hourly_decay(),
        weekend * level,
        weekend * (rolling_mean - level),
        lagged_weekend * level,
    ]
    clipped_move = least(
        greatest(col("price") - rolling_mean, -_MAX_MOVE * scale), _MAX_MOVE * scale
    )
    train_set = feature_table.filter(
        is_training & col("price").isNotNull() & rolling_mean.isNotNull()
    )
    predicted = rolling_mean + fit_linear(
        train_set, features, clipped_move, weight=1 / scale
    )

    predictions = feature_table.filter(
        ~is_training & col("baseline").isNotNull()
    ).withColumn("predicted_price", predicted)
    test_set = intervals.filter(
        col("period_start") >= lit(cutoff).cast("timestamp_ntz")
    )
    scored = test_set.join(predictions, ["date", ZONE, "hour"]).select(
        *PRICE_KEY, col(PRICE).alias("actual_price"), "predicted_price", "baseline"
    )
    return _evaluate(
        scored,
        *(
            F.abs(col("actual_price") - col(name))
            for name in ("predicted_price", "baseline")
        ),
    )


def forecast_decoupling(
    prices: DataFrame, pairs: DataFrame, cutoff: date, threshold: float = MAJOR_GAP
) -> Forecast:
    """Predict the probability of a major price gap in each shared interval from ``cutoff`` onwards.

    The model adjusts the pair's historical decoupling rate using hour-of-day, recent-day and weekend
    features. The baseline is the pair's rate before the cutoff; pairs without one are excluded.
    Errors are Brier scores.
    """
    intervals = zone_spread(prices, pairs, "inner", one_scan=True).select(
        *PAIR_KEY,
        "period_start",
        "date",
        (col("price_diff") > threshold).alias("is_decoupled"),
    )
    intervals = intervals.withColumn("hour", hour("period_start"))
    is_training = col("date") < cutoff
    feature_table = materialize(_build_decoupling_features(intervals, is_training))

    overall_rate = col("share_so_far")
    hourly_rate = col("share_at_hour")
    features = [
        overall_rate,
        hourly_rate - overall_rate,
        col("same_hour_7") - overall_rate,
        col("same_hour_1") - overall_rate,
        col("share_7") - overall_rate,
        col("share_1") - overall_rate,
        col("share_of_day_type") - overall_rate,
        (col("closing") - overall_rate) * _hourly_decay(),
        (is_weekend("date").cast("int") - 2 / 7) * hourly_rate,
    ]
    train_set = feature_table.filter(is_training & overall_rate.isNotNull())
    estimate = overall_rate + fit_linear(
        train_set, features, col("share") - overall_rate, weight=col("n")
    )
    probability = least(
        greatest(estimate, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )

    predictions = feature_table.filter(
        ~is_training & col("baseline").isNotNull()
    ).withColumn("probability", probability)
    test_set = intervals.filter(
        col("period_start") >= lit(cutoff).cast("timestamp_ntz")
    )
    scored = test_set.join(predictions, ["date", *PAIR_KEY, "hour"]).select(
        *PAIR_KEY, "period_start", "is_decoupled", "probability", "baseline"
    )
    outcome = col("is_decoupled").cast("int")
    return _evaluate(
        scored, *((col(name) - outcome) ** 2 for name in ("probability", "baseline"))
    )


def _build_price_features(intervals: DataFrame, is_training: Column) -> DataFrame:
    """Compute the mean ``price`` and lagged features per zone, date and hour.

    ``level_<n>`` and ``same_hour_<n>`` are whole-day and same-hour means over the previous n days.
    ``closing`` is the previous day's last price and ``scale`` is the mean intraday standard deviation.
    """
    aggregates = [
        F.sum(PRICE).alias("total"),
        count(PRICE).alias("n"),
        avg(PRICE).alias("price"),
    ]
    daily_stats = intervals.groupBy(ZONE, "date").agg(
        *aggregates,
        stddev_pop(PRICE).alias("deviation"),
        max_by(PRICE, when(col(PRICE).isNotNull(), col("period_start"))).alias(
            "closing"
        ),
    )
    zone_key = [ZONE]
    daily_features = daily_stats.select(
        ZONE,
        "date",
        *(
            avg("price").over(_lookback_window(zone_key, n)).alias(f"level_{n}")
            for n in (1, 7, 28)
        ),
        last("price", ignorenulls=True)
        .over(_lookback_window(zone_key))
        .alias("last_level"),
        greatest(avg("deviation").over(_lookback_window(zone_key, 28)), lit(1.0)).alias(
            "scale"
        ),
        F.max("closing").over(_lookback_window(zone_key, 1)).alias("closing"),
        _training_mean(zone_key, is_training).alias("zone_baseline"),
    )
    zone_hour_key = [ZONE, "hour"]
    hourly_features = intervals.groupBy(*zone_hour_key, "date").agg(*aggregates)
    hourly_features = hourly_features.select(
        *zone_hour_key,
        "date",
        "price",
        *(
            avg("price")
            .over(_lookback_window(zone_hour_key, n))
            .alias(f"same_hour_{n}")
            for n in (1, 7, 28)
        ),
        _training_mean(zone_hour_key, is_training).alias("hour_baseline"),
    )
    return hourly_features.join(daily_features, ["date", ZONE]).withColumns(
        {
            "usual": coalesce("same_hour_28", "level_28", "last_level"),
            "baseline": coalesce("hour_baseline", "zone_baseline"),
        }
    )


def _build_decoupling_features(intervals: DataFrame, is_training: Column) -> DataFrame:
    """Compute the decoupling rate (``share`` of ``n`` intervals) and lagged features per pair, date and hour.

    ``share_<n>`` and ``same_hour_<n>`` are whole-day and same-hour rates over the previous n days.
    ``closing`` is the rate in the previous day's last hour.
    """
    pair_hour_key = [*PAIR_KEY, "hour"]
    hourly_stats = materialize(
        intervals.groupBy(*pair_hour_key, "date").agg(
            count_if("is_decoupled").alias("total"), count("*").alias("n")
        )
    ).withColumn("share", col("total") / col("n"))
    daily_stats = hourly_stats.groupBy(*PAIR_KEY, "date").agg(
        F.sum("total").alias("total"),
        F.sum("n").alias("n"),
        avg("share").alias("share"),
        max_by("share", "hour").alias("closing"),
    )
    daily_features = daily_stats.select(
        *PAIR_KEY,
        "date",
        avg("share").over(_lookback_window(PAIR_KEY)).alias("share_so_far"),
        *(
            avg("share").over(_lookback_window(PAIR_KEY, n)).alias(f"share_{n}")
            for n in (1, 7)
        ),
        avg("share")
        .over(_lookback_window([*PAIR_KEY, is_weekend("date")]))
        .alias("share_of_day_type"),
        F.max("closing").over(_lookback_window(PAIR_KEY, 1)).alias("closing"),
        _training_mean(PAIR_KEY, is_training).alias("baseline"),
    )
    hourly_features = hourly_stats.select(
        "*",
        *(
            avg("share")
            .over(_lookback_window(pair_hour_key, n))
            .alias(f"same_hour_{n}")
            for n in (1, 7)
        ),
        F.sum("share").over(_lookback_window(pair_hour_key)).alias("hits"),
        count("share").over(_lookback_window(pair_hour_key)).alias("seen"),
    )
    hourly_rate = (coalesce("hits", lit(0)) + _PRIOR_DAYS * col("share_so_far")) / (
        col("seen") + _PRIOR_DAYS
    )
    return hourly_features.join(daily_features, ["date", *PAIR_KEY]).withColumn(
        "share_at_hour", hourly_rate
    )


def _lookback_window(keys: list, n_days: int | None = None) -> WindowSpec:
    """Return a window over the ``n_days`` calendar days before a row's ``date``, or all earlier days if None."""
    start = Window.unboundedPreceding if n_days is None else -n_days
    return Window.partitionBy(*keys).orderBy(unix_date("date")).rangeBetween(start, -1)


def _training_mean(keys: list[str], is_training: Column) -> Column:
    """Return the mean over the training period, valid for rows on or after the cutoff."""
    total, n = (
        F.sum(when(is_training, col(name))).over(_lookback_window(keys))
        for name in ("total", "n")
    )
    return try_divide(total, n)


def _hourly_decay() -> Column:
    return exp(-col("hour") / _DECAY_HOURS)


def _evaluate(scored: DataFrame, model_loss: Column, baseline_loss: Column) -> Forecast:
    scored = materialize(scored)
    errors = scored.agg(
        avg(model_loss).alias("model_error"), avg(baseline_loss).alias("baseline_error")
    )
    return Forecast(scored.drop("baseline"), errors)
