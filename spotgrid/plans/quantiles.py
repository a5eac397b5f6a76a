"""Exact price quantiles for groups of any size.

Spark's ``median`` and ``percentile`` hold all distinct values of a group in one task's memory. This module
ranks prices with a sort, which can spill to disk. Hot keys are pre-aggregated by price and ranked in chunks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from spotgrid.plans.ordering import COPIES, KeyOrder, apply_in_key_order
from spotgrid.schemas import PRICE


def quantile_brackets(
    prices: DataFrame, keys: list[str], percentiles: list[int]
) -> DataFrame:
    """Return the two prices that bracket each percentile, for each group with non-null prices.

    Among a group's ``n`` prices in ascending order, the quantile is at position
    ``(n - 1) * percent / 100``. ``fraction`` is the interpolation weight from ``lower`` to ``upper``.
    """
    # Positions are scaled by 100 so that they stay integers.
    position = (col("n") - 1) * col("percent")
    first_rank = col("below") * 100
    last_rank = (col("below") + col(COPIES) - 1) * 100

    def find_brackets(df: DataFrame, key_order: KeyOrder) -> DataFrame:
        ranked_df = key_order.total(
            key_order.sum_before(df, "below", col(COPIES)), "n", col(COPIES)
        )
        candidates_df = ranked_df.withColumn("percent", explode(lit(percentiles)))
        return candidates_df.filter(
            (position > first_rank - 100) & (position < last_rank + 100)
        )

    return (
        apply_in_key_order(
            prices.filter(col(PRICE).isNotNull()).select(*keys, PRICE),
            keys,
            PRICE,
            find_brackets,
        )
        .groupBy(*keys, "percent", (position % 100 / 100).alias("fraction"))
        .agg(F.min(PRICE).alias("lower"), F.max(PRICE).alias("upper"))
    )
