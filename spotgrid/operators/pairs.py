"""Join and align the values of neighbouring zone pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from spotgrid.functions.times import date_of
from spotgrid.plans.lookup import FanOutLookup
from spotgrid.schemas import PAIR_KEY, ZONE
from spotgrid.settings import get_shuffle_partitions

SIDES = ("a", "b")


def with_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each row to every pair containing its zone, adding the pair key and the zone's ``side``."""
    a, b = (
        pairs.select(
            *PAIR_KEY, lit(side).alias("side"), col(f"zone_{side}").alias(ZONE)
        )
        for side in SIDES
    )
    return FanOutLookup(a.unionByName(b), [ZONE]).join(rows)


def align_pairs(
    rows: DataFrame, pairs: DataFrame, on: str, values: dict[str, str], how: str
) -> DataFrame:
    """Return one row per pair and ``on`` value present in both zones (``inner``) or either zone (``full``).

    ``rows`` must be unique by zone and ``on``. ``values`` maps its columns to output names, which are
    suffixed with ``_a`` and ``_b``. The join key (the pair and ``on``) is unique on both sides, so no
    zone can skew the join.
    """
    paired_rows = with_pairs(rows.select(ZONE, on, *values), pairs)

    def select_side(side: str) -> DataFrame:
        renamed = (
            col(column).alias(f"{prefix}_{side}") for column, prefix in values.items()
        )
        return paired_rows.filter(col("side") == side).select(*PAIR_KEY, on, *renamed)

    aligned = select_side("a").join(select_side("b"), [on, *PAIR_KEY], how)
    return aligned.select(
        *PAIR_KEY,
        on,
        *(f"{prefix}_{side}" for prefix in values.values() for side in SIDES),
    )


def align_pairs_in_one_scan(
    rows: DataFrame, pairs: DataFrame, on: str, values: dict[str, str], how: str
) -> DataFrame:
    """Align pairs on a timestamp like ``align_pairs``, using an aggregation to scan ``rows`` only once.

    The result includes the timestamp's ``date`` and is partitioned by pair and date, so aggregations
    within a pair and date need no further shuffle.
    """
    pivot_columns = (
        F.max(when(col("side") == side, col(column))).alias(f"{prefix}_{side}")
        for column, prefix in values.items()
        for side in SIDES
    )
    paired_rows = with_pairs(rows.select(ZONE, on, *values), pairs)
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned = paired_rows.withColumn("date", date_of(on)).repartition(
        n_partitions, "date", *PAIR_KEY
    )
    has_a, has_b = (bool_or(col("side") == side) for side in SIDES)
    aligned = partitioned.groupBy(*PAIR_KEY, on, "date").agg(
        *pivot_columns, (has_a & has_b).alias("has_both")
    )
    return (aligned.filter("has_both") if how == "inner" else aligned).drop("has_both")


def to_undirected_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs regardless of direction and drop self-pairs. ``zone_a`` holds the smaller label."""
    links = pairs.filter(col("zone_a") != col("zone_b"))
    return links.select(
        least(*PAIR_KEY).alias("zone_a"), greatest(*PAIR_KEY).alias("zone_b")
    ).distinct()


def get_zone_neighbours(pairs: DataFrame) -> DataFrame:
    """Return one row per zone and ``neighbour``, covering both directions and excluding self-pairs."""
    directions = (
        struct(col(a).alias(ZONE), col(b).alias("neighbour"))
        for a, b in (PAIR_KEY, PAIR_KEY[::-1])
    )
    return to_undirected_pairs(pairs).select(inline(array(*directions)))
