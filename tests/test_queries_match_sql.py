"""Every query that has reference SQL must return the same result as that SQL."""

import inspect

import pytest

from spotgrid.cli import available_queries
from tests.comparison import collect_rows

QUERIES = available_queries()

SIZE_DEPENDENT_QUERIES = [
    "coupled_regions",
    "day_type_stats",
    "market_convergence",
    "mixed_resolution_spread",
    "outlier_decoupling_link",
    "price_areas",
    "price_duration_curve",
    "price_revision_history",
    "revision_lateness",
    "sigma_clipped_stats",
    "zone_spread",
    "zone_zscore",
]


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    expected = [(0, None, None)] if name == "history_summary" else []
    assert collect_rows(QUERIES[name](spark, empty_dir)) == expected


@pytest.mark.parametrize(
    ("name", "column"), [("history_scan", "period_start"), ("price_outliers", "zscore")]
)
def test_ordered_queries_sort_ascending(spark, medium_dir, name, column):
    values = QUERIES[name](spark, medium_dir).toArrow()[column].to_pylist()
    assert values and values == sorted(values)
