"""Check that an interval spanning decades is fully expanded and distributed across multiple tasks."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from spotgrid.operators.coverage import find_missing_slots
from spotgrid.operators.resampling import hourly_resample
from tests.builders import parse_ts, make_df, make_price_rows
from tests.comparison import assert_rows
from tests.measures import count_rows_per_partition

START = parse_ts("1995-01-01")
END = parse_ts("2025-01-01")
HOURS = (END - START).days * 24


def assert_balanced_partitions(df, n_rows: int) -> None:
    partition_sizes = count_rows_per_partition(df)
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < 0.5 * n_rows


def test_long_gap_expands_into_balanced_partitions(spark):
    slots = find_missing_slots(
        make_df(
            spark,
            make_price_rows("PT", "1994-12-31 23:45", [1])
            + make_price_rows("PT", END, [1]),
        )
    )
    assert_balanced_partitions(slots, 4 * HOURS)
    summary_df = slots.agg(
        F.min("period_start"), F.max("period_end"), count_distinct("period_start")
    )
    assert_rows(summary_df, [(START, END, 4 * HOURS)])


def test_long_slot_resamples_into_balanced_partitions(spark):
    assert_balanced_partitions(
        hourly_resample(make_df(spark, [("PT", START, END, 5.0)])).filter(
            "priced_minutes = 60"
        ),
        HOURS,
    )
