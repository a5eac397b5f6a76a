"""Default dates and SQL fragments shared by several queries."""

from datetime import date

# Date of the last recorded run in the standard tables. Queries never read the system clock.
RUN_DAY = date(2025, 11, 3)

PRICED_SQL = """
priced AS (
    SELECT bidding_zone, period_start, period_end, price_eur_mwh AS price, period_start::DATE AS date,
           hour(period_start)::INT AS hour, isodow(period_start) >= 6 AS is_weekend
    FROM price_history WHERE price_eur_mwh IS NOT NULL
)"""

ZONE_STATS_SQL = """
norms AS (
    SELECT bidding_zone, avg(price_eur_mwh) AS mean, stddev_samp(price_eur_mwh) AS deviation
    FROM price_history GROUP BY ALL HAVING min(price_eur_mwh) < max(price_eur_mwh)
)"""

LATEST_RECORDS_SQL = """
latest AS (
    SELECT * FROM price_feed
    QUALIFY row_number() OVER (PARTITION BY bidding_zone, period_start ORDER BY row_seq DESC) = 1
)"""


def half_even_sql(numerator: str, denominator: str) -> str:
    """Build SQL that rounds a ratio of integers to the nearest integer using half-even rounding."""
    dividend = f"abs(({numerator})::HUGEINT)"
    divisor = f"nullif(abs(({denominator})::HUGEINT), 0)"
    half_up = f"((2 * {dividend} + {divisor}) // (2 * {divisor}))"
    is_odd_tie = f"((2 * {dividend} + {divisor}) % (4 * {divisor}) = 2 * {divisor})"
    return (
        f"(sign({numerator}) * sign({denominator}) * ({half_up} - {is_odd_tie}::INT))"
    )


def percentage_sql(numerator: str, denominator: str) -> str:
    """Build SQL for ``100 * numerator / denominator`` on integers, rounded to one decimal place."""
    return f"({half_even_sql(f'1000 * ({numerator})', denominator)}::DOUBLE / 10)"
