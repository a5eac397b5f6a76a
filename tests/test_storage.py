import random
from itertools import accumulate, product

import pytest

from spotgrid.operators.storage import battery_schedule, daily_profit
from tests.builders import make_df, make_price_rows
from tests.comparison import assert_rows, collect_rows

BATTERY_ACTIONS = {"charge": 1, "rest": 0, "discharge": -1}


def brute_force_max_profit(prices: list[float], capacity: int) -> float:
    return max(
        sum(
            -action * price * (0.9 if action < 0 else 1)
            for action, price in zip(actions, prices)
        )
        for actions in product(BATTERY_ACTIONS.values(), repeat=len(prices))
        if sum(actions) == 0
        and all(0 <= charge_level <= capacity for charge_level in accumulate(actions))
    )


@pytest.mark.parametrize("capacity", [1, 4])
def test_battery_schedule_is_feasible_and_optimal(spark, capacity):
    rng = random.Random(1)
    prices_by_zone = {
        f"Z{i}": [5.0, *rng.choices([None, -20.0, 0.0, 10.0, 11.0, 50.0], k=7)]
        for i in range(25)
    }
    prices_by_zone["full"] = [1.0] * 5 + [100.0] * 5
    rows = [
        row
        for zone, prices in prices_by_zone.items()
        for row in make_price_rows(zone, "2025-10-01 14:00", prices, minutes=60)
    ]
    schedule = battery_schedule(make_df(spark, rows), capacity)

    non_null_prices = {
        zone: [price for price in prices if price is not None]
        for zone, prices in prices_by_zone.items()
    }
    expected = [
        (zone, len(prices), brute_force_max_profit(prices, capacity))
        for zone, prices in non_null_prices.items()
    ]
    assert_rows(daily_profit(schedule).drop("date"), expected)

    charge_levels = dict.fromkeys(prices_by_zone, 0)
    for zone, _, action, stored_mwh in sorted(
        collect_rows(schedule.select("bidding_zone", "hour", "action", "stored_mwh"))
    ):
        charge_levels[zone] += BATTERY_ACTIONS[action]
        assert 0 <= charge_levels[zone] == stored_mwh <= capacity
    assert not any(charge_levels.values())
