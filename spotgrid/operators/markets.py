"""Identify groups of zones that clear at the same price."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit

from spotgrid.functions.times import date_of
from spotgrid.operators.decoupling import MAJOR_GAP, MINOR_GAP, zone_spread
from spotgrid.operators.history import priced
from spotgrid.operators.pairs import to_undirected_pairs
from spotgrid.plans.components import (
    connected_components_by_joins,
    connected_components,
)
from spotgrid.plans.lookup import Lookup
from spotgrid.schemas import PAIR_KEY, PRICE, PRICE_KEY, TIME_FIRST_KEY, ZONE
from spotgrid.workspace import materialize

_EDGE_COLUMN_MAPPING = {"zone_a": "low", "zone_b": "high"}


def market_prices(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Join non-null prices to their zone's ``market``, dropping zones without one."""
    market_lookup = Lookup(
        zones.filter(col("market").isNotNull()).select(ZONE, "market")
    )
    return market_lookup.join(priced(prices), [ZONE])


def market_convergence(
    prices: DataFrame,
    zones: DataFrame,
    convergence_threshold: float = MINOR_GAP,
    split_threshold: float = MAJOR_GAP,
) -> DataFrame:
    """Summarise the spread between the highest and lowest zone prices per market and day."""
    intervals = (
        market_prices(prices, zones)
        .groupBy("market", "period_start")
        .agg(count("*").alias("n_zones"), (F.max(PRICE) - F.min(PRICE)).alias("spread"))
        .filter(col("n_zones") >= 2)
    )
    return intervals.groupBy("market", date_of().alias("date")).agg(
        count("*").alias("total_intervals"),
        count_if(col("spread") <= convergence_threshold).alias("converged_intervals"),
        count_if(col("spread") > split_threshold).alias("split_intervals"),
        avg("spread").alias("avg_spread"),
        F.max("spread").alias("max_spread"),
    )


def price_areas(
    prices: DataFrame, pairs: DataFrame, tolerance: float = MINOR_GAP
) -> DataFrame:
    """Assign each price to an area: the zones connected by gaps of at most ``tolerance`` in its interval.

    Each area is labelled with its lexicographically smallest zone.
    """
    links = materialize(to_undirected_pairs(pairs))
    edges = zone_spread(prices, links, "inner").filter(col("price_diff") <= tolerance)
    areas = connected_components(
        edges.withColumnsRenamed(_EDGE_COLUMN_MAPPING),
        "period_start",
        max_edges=links.count(),
    )
    return (
        priced(prices)
        .join(areas.withColumnRenamed("node", ZONE), TIME_FIRST_KEY, "left")
        .select(
            *PRICE_KEY,
            coalesce("component", ZONE).alias("area"),
            coalesce("size", lit(1)).alias("area_size"),
        )
    )


def coupled_regions(
    prices: DataFrame,
    zones: DataFrame,
    pairs: DataFrame,
    threshold: float = MAJOR_GAP,
    max_share: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Assign each zone to a region: the zones connected by links decoupled in at most ``max_share`` of intervals.

    Each region is labelled with its lexicographically smallest zone.
    """
    links = to_undirected_pairs(pairs)
    for zone_column in PAIR_KEY:
        links = Lookup(zones.select(col(ZONE).alias(zone_column))).join(
            links, [zone_column], "left_semi"
        )
    links = materialize(links)

    n_decoupled = count_if(col("price_diff") > threshold)
    is_coupled = n_decoupled * max_share.denominator <= count("*") * max_share.numerator
    edges = (
        zone_spread(prices, links, "inner")
        .groupBy(*PAIR_KEY)
        .agg(is_coupled.alias("coupled"))
        .filter("coupled")
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    regions = connected_components_by_joins(edges)
    return zones.join(regions.withColumnRenamed("node", ZONE), ZONE, "left").select(
        ZONE,
        coalesce("component", ZONE).alias("region_label"),
        coalesce("size", lit(1)).alias("region_size"),
    )
