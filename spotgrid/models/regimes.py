"""Split each zone's history into periods of stable price level and volatility."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, least, lit

from spotgrid.functions.times import is_weekend
from spotgrid.operators.daily import daily_stats
from spotgrid.operators.history import priced
from spotgrid.schemas import ZONE

# Each regime has a start date, plus a mean and a variance for each of two series.
_PARAMETERS_PER_REGIME = 5
# Days with less than this fraction of the surrounding days' price count are excluded from detection.
_PARTIAL_DAY = 0.5
# Minimum noise assumed for the daily mean price, in EUR/MWh, and for log volatility.
# Without it, a run of identical days would have unbounded likelihood as a separate regime.
_NOISE_FLOOR = np.array([0.5, 0.05])


def detect_price_regimes(
    prices: DataFrame, min_days: int = 7, penalty: float = 1.5
) -> DataFrame:
    """Return one row per zone and regime, numbered chronologically.

    Each ``start_date`` after the first is a change point. The daily features are the mean price, adjusted
    for the zone's weekend effect, and the log of the intraday standard deviation. Regimes of at least
    ``min_days`` full days are chosen to maximise the likelihood under one normal distribution per regime.
    Each change point costs ``penalty`` times the Bayesian information criterion (BIC) penalty, so a higher
    value gives fewer regimes. Each task receives one row per calendar day of a zone.
    """

    def assign_regimes(days: pa.Table) -> pa.Table:
        days = days.sort_by("date")
        avg_price, day_std, weekend, is_full = (
            days[name].to_numpy()
            for name in ("avg_price", "day_std", "is_weekend", "is_full")
        )
        features = np.column_stack(
            [
                _remove_weekend_effect(avg_price[is_full], weekend[is_full]),
                np.log1p(day_std[is_full]),
            ]
        )
        change_points = is_full.nonzero()[0][
            _detect_change_points(features, min_days, penalty)
        ]
        regime_no = (
            np.searchsorted(change_points, np.arange(len(days)), side="right") + 1
        )
        return days.append_column("regime_no", pa.array(regime_no, pa.int32()))

    date_window = Window.partitionBy(ZONE).orderBy("date")
    expected_count = least(
        *(
            F.max("n_prices").over(date_window.rowsBetween(*frame))
            for frame in ((-3, -1), (1, 3))
        )
    )
    days = daily_stats(priced(prices)).select(
        ZONE,
        "date",
        "n_prices",
        "avg_price",
        coalesce("day_std", lit(0.0)).alias("day_std"),
        is_weekend("date").alias("is_weekend"),
        (col("n_prices") >= _PARTIAL_DAY * coalesce(expected_count, lit(0))).alias(
            "is_full"
        ),
    )
    return _summarise_regimes(
        days.groupBy(ZONE).applyInArrow(
            assign_regimes, f"{days.schema.toDDL()}, regime_no INT"
        )
    )


def _summarise_regimes(days: DataFrame) -> DataFrame:
    n = col("n_prices")
    regimes = days.groupBy(ZONE, "regime_no").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("n_days"),
        F.sum(n).alias("n_prices"),
        (F.sum(n * col("avg_price")) / F.sum(n)).alias("mean_price"),
        (F.sum(n * col("day_std")) / F.sum(n)).alias("volatility"),
    )
    regime_window = Window.partitionBy(ZONE).orderBy("regime_no")
    return regimes.withColumns(
        {
            "level_change": col("mean_price") - lag("mean_price").over(regime_window),
            "volatility_change": col("volatility")
            - lag("volatility").over(regime_window),
        }
    )


def _remove_weekend_effect(avg_price: np.ndarray, weekend: np.ndarray) -> np.ndarray:
    """Subtract the weekend effect: the median step into or out of a weekend, which is robust to regime changes."""
    direction = np.diff(weekend.astype(int))
    steps = (np.diff(avg_price) * direction)[direction != 0]
    return avg_price - weekend * np.median(steps) if len(steps) else avg_price


def _detect_change_points(
    series: np.ndarray, min_length: int, penalty: float
) -> list[int]:
    """Return the indices where new segments start, using pruned dynamic programming (PELT; Killick et al., 2012)."""
    n = len(series)
    if n < 2 * min_length:
        return []
    centred = np.vstack([np.zeros(series.shape[1]), series - series.mean(axis=0)])
    sums = centred.cumsum(axis=0)
    square_sums = (centred**2).cumsum(axis=0)
    change_penalty = penalty * _PARAMETERS_PER_REGIME * np.log(n)

    best_cost = np.zeros(n + 1)
    last_start = np.zeros(n + 1, dtype=int)
    starts = np.array([0])
    for end in range(min_length, n + 1):
        if end >= 2 * min_length:
            starts = np.append(starts, end - min_length)
        length = (end - starts)[:, None]
        variance = (square_sums[end] - square_sums[starts]) / length - (
            (sums[end] - sums[starts]) / length
        ) ** 2
        cost = best_cost[starts] + (
            length * np.log(np.maximum(variance, 0) + _NOISE_FLOOR**2)
        ).sum(axis=1)
        best_cost[end], last_start[end] = (
            cost.min() + change_penalty,
            starts[cost.argmin()],
        )
        starts = starts[cost <= best_cost[end] + change_penalty]

    change_points = [last_start[n]]
    while change_points[-1] > 0:
        change_points.append(last_start[change_points[-1]])
    return sorted(change_points)[1:]
