"""Small test cases with hand-calculated expected results."""

from datetime import date

import pytest

from spotgrid import schemas
from spotgrid.operators import decoupling, profiles
from tests.builders import parse_ts, make_df, make_price_rows
from tests.comparison import assert_rows

FRIDAY = date(2024, 1, 5)
SATURDAY = date(2024, 1, 6)
SUNDAY = date(2024, 1, 7)


@pytest.fixture
def prices(spark):
    rows = [
        *make_price_rows("PT", "2024-01-05 10:00", [50, 50.5, 60, 40, 70, None]),
        *make_price_rows("ES", "2024-01-05 10:00", [50, 50, 50, 52]),
        *make_price_rows("ES", "2024-01-05 11:15", [None]),
        *make_price_rows("PT", "2024-01-06 10:00", [-1, 30], minutes=1440),
        *make_price_rows("ES", "2024-01-06 10:00", [20, 30], minutes=1440),
    ]
    return make_df(spark, rows)


@pytest.fixture
def pairs(spark):
    return make_df(spark, [("PT", "ES")], schemas.ZONE_PAIRS_SCHEMA)


def test_thresholds_are_exclusive_and_totals_include_unmatched_intervals(prices, pairs):
    spread = decoupling.zone_spread(prices, pairs)
    assert_rows(
        decoupling.decoupling_summary(spread, pairs),
        [("PT", "ES", 7, 3, 42.9, 2, 28.6)],
    )
    assert_rows(
        decoupling.decoupling_by_day_type(spread),
        [("PT", "ES", "Weekday", 1, 5, 20.0), ("PT", "ES", "Weekend", 1, 2, 50.0)],
    )
    expected_by_hour = {10: (2, 6, 33.3), 11: (0, 1, 0.0)}
    assert_rows(
        decoupling.decoupling_by_hour(spread, pairs),
        [
            ("PT", "ES", hour, *expected_by_hour.get(hour, (0, 0, None)))
            for hour in range(24)
        ],
    )


def test_price_spreads_are_compared_as_doubles(spark, pairs):
    prices = make_df(
        spark,
        make_price_rows("PT", "2024-01-05", [16.01])
        + make_price_rows("ES", "2024-01-05", [6.01]),
    )
    assert_rows(
        decoupling.decoupled_intervals(decoupling.zone_spread(prices, pairs)).select(
            "is_major"
        ),
        [(True,)],
    )


def test_day_type_stats_and_hourly_extremes(prices):
    pt_prices = prices.filter("bidding_zone = 'PT'")
    assert_rows(
        profiles.day_type_stats(pt_prices),
        [("PT", False, 54.1, 50.5, 11.36), ("PT", True, 14.5, 14.5, 21.92)],
    )
    assert_rows(
        profiles.weekend_pct_diff(profiles.day_type_moments(pt_prices)),
        [("PT", 54.1, 14.5, -73.2)],
    )
    assert_rows(
        profiles.hourly_extremes(profiles.hourly_stats(pt_prices)),
        [("PT", 10, 38.25, 11, 70)],
    )


def test_published_stats_round_half_even_to_cents(spark):
    cases = {
        "down": ([1.02, 1.03], (1.02, 1.02, 0.01)),
        "up": ([1.01, 1.02], (1.02, 1.02, 0.01)),
        "negative": ([-1.01, -1.02], (-1.02, -1.02, 0.01)),
        "as printed": ([2.675], (2.68, 2.68, None)),
        "just above": ([0.025000000000001], (0.03, 0.03, None)),
        "deviation": ([10, 10, 10, 10.05], (10.01, 10, 0.02)),
        "huge": ([1e15, 3e15], (2e15, 2e15, 2**0.5 * 1e15)),
    }
    rows = [
        row
        for zone, (values, _) in cases.items()
        for row in make_price_rows(zone, "2024-01-05", values)
    ]
    expected = [(zone, False, *stats) for zone, (_, stats) in cases.items()]
    assert_rows(profiles.day_type_stats(make_df(spark, rows)), expected)
