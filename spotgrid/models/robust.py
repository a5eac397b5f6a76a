"""Statistics that are robust to price spikes.

Both methods are iterative. Each task receives a bounded input per zone: the raw prices of a small zone, or
one row per cent or per calendar day. Iterations run on that input instead of rescanning the history.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    lit,
    log,
    rint,
    signum,
    var_pop,
    when,
)

from spotgrid.functions.statistics import FLOAT_EPSILON
from spotgrid.models.vectors import as_matrix
from spotgrid.operators.extremes import OUTLIER_DEVIATIONS
from spotgrid.operators.history import priced
from spotgrid.operators.profiles import day_profiles
from spotgrid.plans.lookup import Lookup
from spotgrid.plans.skew import build_hot_key_condition
from spotgrid.schemas import PRICE, ZONE
from spotgrid.settings import get_shuffle_partitions
from spotgrid.workspace import materialize

_CLIPPING_SCHEMA = (
    "bidding_zone STRING, floor DOUBLE, ceiling DOUBLE, n_rounds BIGINT, n_prices BIGINT, "
    "n_kept BIGINT, mean_price DOUBLE, std_price DOUBLE, settled BOOLEAN"
)
# Initial values of the per-zone state carried between passes over the history.
_INITIAL_CLIPPING_STATE = {
    "floor": -math.inf,
    "ceiling": math.inf,
    "n_rounds": 0,
    "n_prices": 0,
}
# Bands are one cent wide within +/- _CENT_RANGE and logarithmically spaced outside it.
# Prices beyond _BAND_LIMIT fall into the outermost bands, so a zone has fewer than 700,000 bands.
_CENT_RANGE = 2000.0
_BANDS_PER_E_FOLD = 10_000
_BAND_LIMIT = 1e9


def sigma_clipped_stats(
    prices: DataFrame, deviations: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Iteratively remove each zone's outliers until none remain, and summarise the remaining prices.

    Zones that are not hot keys are shuffled once and clipped directly, since pre-aggregation would not shrink them.
    The retained prices always form a contiguous range, so hot zones are clipped on the moments of one-cent bands.
    Whole-cent prices need a single pass. If a clipping bound falls inside a band, the zone's prices within
    the bounds are re-aggregated, so the result is exact for any prices.
    """

    def clip_zone_bands(key: tuple[pa.Scalar, ...], bands: pa.Table) -> pa.Table:
        zone, *state = (value.as_py() for value in key)
        return pa.Table.from_pylist(
            [{ZONE: zone} | _clip_bands(bands, deviations, *state)]
        )

    def clip_zone_prices(key: tuple[pa.Scalar], zone_prices: pa.Table) -> pa.Table:
        values, n = np.unique(zone_prices[PRICE].to_numpy(), return_counts=True)
        bands = pa.table(
            {
                "n": n,
                "mean": values,
                "variance": np.zeros(len(n)),
                "low": values,
                "high": values,
            }
        )
        return clip_zone_bands(
            (*key, *map(pa.scalar, _INITIAL_CLIPPING_STATE.values())), bands
        )

    prices = priced(prices).select(ZONE, PRICE)
    is_hot = build_hot_key_condition(prices, [ZONE])
    non_hot, hot = (
        (prices, prices.limit(0))
        if is_hot is None
        else (prices.filter(~is_hot), prices.filter(is_hot))
    )
    by_zone = non_hot.repartition(
        get_shuffle_partitions(prices.sparkSession), ZONE
    ).groupBy(ZONE)
    results = [materialize(by_zone.applyInArrow(clip_zone_prices, _CLIPPING_SCHEMA))]
    remaining = hot.withColumns(
        {name: lit(value) for name, value in _INITIAL_CLIPPING_STATE.items()}
    )
    while is_hot is not None:
        bands = remaining.groupBy(ZONE, *_INITIAL_CLIPPING_STATE, _price_band()).agg(
            count("*").alias("n"),
            avg(PRICE).alias("mean"),
            var_pop(PRICE).alias("variance"),
            F.min(PRICE).alias("low"),
            F.max(PRICE).alias("high"),
        )
        stats = materialize(
            bands.groupBy(ZONE, *_INITIAL_CLIPPING_STATE).applyInArrow(
                clip_zone_bands, _CLIPPING_SCHEMA
            )
        )
        results.append(stats.filter("settled"))
        pending = stats.filter(~col("settled")).select(ZONE, *_INITIAL_CLIPPING_STATE)
        if pending.isEmpty():
            break
        remaining = (
            Lookup(pending)
            .join(hot, [ZONE])
            .filter(col(PRICE).between(col("floor"), col("ceiling")))
        )

    return reduce(DataFrame.unionByName, results).select(
        ZONE,
        col("n_rounds").cast("int"),
        "n_kept",
        (col("n_prices") - col("n_kept")).alias("n_removed"),
        "mean_price",
        when(col("n_kept") > 1, col("std_price")).alias("std_price"),
    )


def _price_band() -> Column:
    abs_price = least(F.abs(PRICE), lit(_BAND_LIMIT))
    log_band = _CENT_RANGE * 100 + _BANDS_PER_E_FOLD * log(abs_price / _CENT_RANGE)
    return (
        rint(
            signum(PRICE)
            * when(abs_price > _CENT_RANGE, log_band).otherwise(abs_price * 100)
        )
        .cast("int")
        .alias("band")
    )


def _clip_bands(
    bands: pa.Table,
    deviations: float,
    floor: float,
    ceiling: float,
    n_rounds: int,
    n_prices: int,
) -> dict:
    """Sigma-clip the bands until convergence (``settled``) or until a clipping bound falls inside a band."""
    band_stats = np.array(
        [bands[name].to_numpy() for name in ("n", "mean", "variance", "low", "high")]
    )
    n_prices = n_prices or int(band_stats[0].sum())
    while True:
        n, means, variances, low, high = band_stats
        mean, std = low[0], 0.0
        if low.min() < high.max():
            mean = np.average(means, weights=n)
            std = math.sqrt(
                (n * (variances + (means - mean) ** 2)).sum() / (n.sum() - 1)
            )
        threshold = (deviations + FLOAT_EPSILON) * std
        floor = max(floor, mean - threshold)
        ceiling = min(ceiling, mean + threshold)
        inside = (low >= floor) & (high <= ceiling)
        outside = (high < floor) | (low > ceiling)
        converged = bool(inside.all())
        n_rounds += not converged
        if converged or not (inside | outside).all():
            state = {
                "floor": floor,
                "ceiling": ceiling,
                "n_rounds": n_rounds,
                "n_prices": n_prices,
            }
            return state | {
                "n_kept": int(n.sum()),
                "mean_price": mean,
                "std_price": std,
                "settled": converged,
            }
        band_stats = band_stats[:, inside]


def median_polish_profile(prices: DataFrame, n_iterations: int = 4) -> DataFrame:
    """Compute each zone's typical price per hour using Tukey's median polish of its date-by-hour matrix.

    Each task receives one row of 24 hourly means per calendar day of a zone.
    """

    def fit_median_polish(key: tuple[pa.Scalar], days: pa.Table) -> pa.Table:
        profiles = as_matrix(days["profile"])
        n_days = (~np.isnan(profiles)).sum(axis=0)
        hours = n_days.nonzero()[0]
        profiles = profiles[:, hours]
        hour_effects = np.zeros(len(hours))
        for _ in range(n_iterations):
            day_effects = _row_medians(profiles - hour_effects)
            hour_effects = _row_medians(profiles.T - day_effects)
        return pa.table(
            {
                ZONE: pa.repeat(key[0], len(hours)),
                "hour": hours.astype(np.int32),
                "n_days": n_days[hours],
                "typical_price": hour_effects + np.median(day_effects),
            }
        )

    schema = "bidding_zone STRING, hour INT, n_days BIGINT, typical_price DOUBLE"
    return day_profiles(prices).groupBy(ZONE).applyInArrow(fit_median_polish, schema)


def _row_medians(values: np.ndarray) -> np.ndarray:
    """Compute row medians ignoring NaN, which sorts last. ``np.nanmedian`` is slow for many short rows."""
    sorted_values = np.sort(values, axis=1)
    n = (~np.isnan(values)).sum(axis=1)
    rows = np.arange(len(values))
    return (sorted_values[rows, (n - 1) // 2] + sorted_values[rows, n // 2]) / 2
