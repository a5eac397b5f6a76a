"""Compute daily price arbitrage for a battery that charges or discharges 1 MWh per hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    get,
    greatest,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from spotgrid.operators.profiles import day_profiles
from spotgrid.schemas import ZONE

CAPACITY_MWH = 4
BATTERY_EFFICIENCY = 0.9


def battery_schedule(
    prices: DataFrame,
    capacity_mwh: int = CAPACITY_MWH,
    efficiency: float = BATTERY_EFFICIENCY,
) -> DataFrame:
    """Return a profit-maximising ``action`` and its ``cash_eur`` for each priced hour of each zone and day.

    The battery starts and ends each day empty; ``stored_mwh`` is its charge level after the hour. Charging
    costs the hour's mean price, and discharging earns ``efficiency`` times that. Each day is solved within
    one row by dynamic programming over the charge level. Ties are broken in favour of staying idle.
    """

    def compute_cash_flow(delta: Column, price: Column) -> Column:
        return (
            when(delta > 0, -price).when(delta < 0, efficiency * price).otherwise(0.0)
        )

    def build_state(profit: Column, is_idle: bool, levels: Column) -> Column:
        fields = (
            profit.alias("profit"),
            lit(is_idle).alias("rests"),
            levels.alias("levels"),
        )
        return when(profit.isNotNull(), struct(*fields))

    def update_states(states: Column, price: Column) -> Column:
        def transition_to(level: Column, delta: int) -> Column:
            prev_state = get(states, level - delta)
            return build_state(
                prev_state["profit"] + compute_cash_flow(lit(delta), price),
                delta == 0,
                array_append(prev_state["levels"], level),
            )

        return transform(
            states,
            lambda _, level: greatest(
                *(transition_to(level, delta) for delta in (-1, 0, 1))
            ),
        )

    initial_states = array(
        build_state(lit(0.0), True, lit([0])), *[lit(None)] * capacity_mwh
    )
    initial_states = initial_states.cast(
        "array<struct<profit: double, rests: boolean, levels: array<int>>>"
    )
    daily_schedules = day_profiles(prices).withColumn(
        "levels", aggregate("profile", initial_states, update_states)[0]["levels"]
    )
    priced_hours = daily_schedules.select(
        "*", posexplode("profile").alias("hour", "price")
    ).filter(col("price").isNotNull())
    stored_mwh = get("levels", col("hour") + 1)
    delta = stored_mwh - get("levels", col("hour"))
    return priced_hours.select(
        ZONE,
        "date",
        "hour",
        "price",
        lit(["discharge", "rest", "charge"])[delta + 1].alias("action"),
        stored_mwh.alias("stored_mwh"),
        compute_cash_flow(delta, col("price")).alias("cash_eur"),
    )


def daily_profit(schedule: DataFrame) -> DataFrame:
    """Return the number of priced hours and the profit per zone and day, from ``battery_schedule`` output."""
    profit = greatest(F.sum("cash_eur"), lit(0.0))
    return schedule.groupBy(ZONE, "date").agg(
        count("*").cast("int").alias("n_hours"), profit.alias("profit_eur")
    )
