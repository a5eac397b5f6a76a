"""Check queries on small tables against hand-computed results. This also validates other tests' reference SQL."""

from datetime import date, datetime
from math import sqrt

import pytest

from spotgrid.cli import available_queries
from spotgrid.schemas import TABLE_SCHEMAS
from tests.builders import parse_ts, make_price_rows, write_tables
from tests.comparison import assert_rows

QUERIES = available_queries()
FRI, SAT, SUN, MON = (date(2025, 10, day) for day in range(24, 28))
ZONES = [
    ("PT", "EIC-PT", "Iberia", "Europe/Lisbon"),
    ("ES", "EIC-ES", "Iberia", None),
    ("FR", "EIC-FR", None, None),
]
PAIRS = [("PT", "ES")]


def friday_at(time: str) -> datetime:
    return parse_ts(f"{FRI} {time}")


def make_feed_row(
    row_seq: int,
    run_id: int,
    fetched_at: str,
    zone: str,
    start: str,
    price: float | None,
    minutes=15,
) -> tuple:
    return (
        row_seq,
        run_id,
        parse_ts(fetched_at),
        *make_price_rows(zone, friday_at(start), [price], minutes)[0],
    )


# Covers mixed slot lengths, an all-null day, a single price, equal prices and a day present in only one zone.
HISTORY_TABLES = {
    "price_history": [
        *make_price_rows("PT", friday_at("10:00"), [10, 20]),
        *make_price_rows("PT", friday_at("10:30"), [60], minutes=60),
        *make_price_rows("PT", f"{SAT} 10:00", [-6]),
        *make_price_rows("PT", f"{SUN} 23:00", [None]),
        *make_price_rows("ES", friday_at("10:15"), [30, 30]),
    ]
}
HISTORY_EXPECTED = {
    "hourly_avg": [("PT", 10, 21), ("PT", 23, None), ("ES", 10, 30)],
    "hourly_curve": [("PT", "ES", 10, 21, 30), ("PT", "ES", 23, None, None)],
    "day_type_hourly_curve": [
        ("PT", 10, 30, -6),
        ("PT", 23, None, None),
        ("ES", 10, 30, None),
    ],
    "daily_avg": [(FRI, "PT", 30), (SAT, "PT", -6), (SUN, "PT", None), (FRI, "ES", 30)],
    "daily_curve": [
        ("PT", "ES", FRI, 30, 30),
        ("PT", "ES", SAT, -6, None),
        ("PT", "ES", SUN, None, None),
    ],
    "daily_volatility": [
        (FRI, "PT", 10, 60, sqrt(700), 50),
        (SAT, "PT", -6, -6, None, 0),
        (SUN, "PT", None, None, None, None),
        (FRI, "ES", 30, 30, 0, 0),
    ],
    "rolling_price_stats": [
        ("PT", FRI, 30, 1, 30, None, None),
        ("PT", SAT, -6, 2, 12, sqrt(648), -36),
        ("ES", FRI, 30, 1, 30, None, None),
    ],
    "monthly_price_trend": [
        ("PT", date(2025, 10, 1), 2, 12, None),
        ("ES", date(2025, 10, 1), 1, 30, None),
    ],
    "calendar_features": [
        ("PT", friday_at("10:00"), 10, 10, "Friday", False),
        ("PT", friday_at("10:15"), 20, 10, "Friday", False),
        ("PT", friday_at("10:30"), 60, 10, "Friday", False),
        ("PT", parse_ts(f"{SAT} 10:00"), -6, 10, "Saturday", True),
        ("PT", parse_ts(f"{SUN} 23:00"), None, 23, "Sunday", True),
        ("ES", friday_at("10:15"), 30, 10, "Friday", False),
        ("ES", friday_at("10:30"), 30, 10, "Friday", False),
    ],
    "history_validation": [
        ("PT", True, 5, 1, 2, 0, 2, 1350 + 2205),
        ("ES", True, 2, 0, 1, 0, 0, 0),
        ("FR", True, 0, 0, 0, 0, 0, 0),
    ],
    "decoupling_day_coverage": [("PT", "ES", 1, 2)],
    "decoupling_episodes": [
        ("PT", "ES", friday_at("10:30"), friday_at("11:30"), 1, 30, 30)
    ],
    "decoupling_report": [
        ("PT", "ES", "all", "all", 4, 2, 1, 30),
        ("PT", "ES", "hour", "10", 4, 2, 1, 30),
        ("PT", "ES", "date", "2025-10-24", 3, 2, 1, 30),
        ("PT", "ES", "date", "2025-10-25", 1, 0, 0, None),
        ("PT", "ES", "day_type", "Weekday", 3, 2, 1, 30),
        ("PT", "ES", "day_type", "Weekend", 1, 0, 0, None),
    ],
    "decoupling_drivers": [
        ("PT", "ES", "hour", 4, 1, None, None),
        ("PT", "ES", "date", 4, 2, 4 / 9, 1 / 3),
        ("PT", "ES", "day_type", 4, 2, 4 / 9, 1 / 3),
    ],
    "pair_price_correlation": [("PT", "ES", 2, None, 10, 1, 0)],
    "negative_price_episodes": [
        ("PT", parse_ts(f"{SAT} 10:00"), parse_ts(f"{SAT} 10:15"), 1, -6, -6)
    ],
    "market_convergence": [("Iberia", FRI, 2, 0, 1, 20, 30)],
}

# Covers an exact duplicate, a revision to null with a different slot length, a price that reverts to its
# original value and a mistyped zone label.
FEED_TABLES = {
    "price_feed": [
        *[make_feed_row(1, 1, "2025-10-23", "PT", "10:00", 10)] * 2,
        make_feed_row(2, 1, "2025-10-26", "PT", "10:00", 50),
        make_feed_row(3, 2, "2025-10-25", "PT", "10:00", 10),
        make_feed_row(4, 2, "2025-11-01", "PT", "10:00", None, minutes=60),
        make_feed_row(5, 2, "2025-10-25", "ES", "10:15", 7),
        make_feed_row(6, 2, "2025-11-02", "es", "10:00", 99),
    ],
    "price_history": make_price_rows("PT", friday_at("10:00"), [None, 1])
    + make_price_rows("ES", friday_at("10:15"), [9]),
}
FEED_EXPECTED = {
    "zone_align": [
        ("PT", "ES", friday_at("10:00"), 20, None),
        ("PT", "ES", friday_at("10:15"), None, 7),
    ],
    "dedup_keep_last": [
        ("PT", friday_at("10:00"), friday_at("11:00"), None),
        ("ES", friday_at("10:15"), friday_at("10:30"), 7),
        ("es", friday_at("10:00"), friday_at("10:15"), 99),
    ],
    "zone_row_counts": [("PT", 4, False), ("ES", 1, False), ("FR", 0, True)],
    "revision_counts": [(1, 2, 1, 1), (2, 4, 3, 1)],
    "prices_as_of": [
        ("PT", friday_at("10:00"), 10, None, True),
        ("ES", friday_at("10:15"), 7, 7, False),
    ],
    "price_revision_history": [
        ("PT", friday_at("10:00"), 1, 10, 1, 2, parse_ts("2025-10-23"), 1),
        ("PT", friday_at("10:00"), 2, 50, 2, 3, parse_ts("2025-10-26"), 1),
        ("PT", friday_at("10:00"), 3, 10, 3, 4, parse_ts("2025-10-25"), 1),
        ("PT", friday_at("10:00"), 4, None, 4, None, parse_ts("2025-11-01"), 1),
        ("ES", friday_at("10:15"), 1, 7, 5, None, parse_ts("2025-10-25"), 1),
        ("es", friday_at("10:00"), 1, 99, 6, None, parse_ts("2025-11-02"), 1),
    ],
    "revision_lateness": [(1, 1, 1, 40, 40), (2, 1, 1, 40, 40), (8, 1, 1, None, None)],
    "feed_history_reconciliation": [
        ("PT", FRI, 1, 0, 0, 1, None),
        ("ES", FRI, 0, 1, 0, 0, 2),
        ("es", FRI, 0, 0, 1, 0, None),
    ],
}

# Covers a partial last slot with duplicate and out-of-range positions, an unparseable price, unparseable bounds
# and a period that ends before it starts.
POINTS = [("2", "1"), (" +02\n", "-1.5e1"), ("0", "3"), ("9", "4")]
BLOCK_TABLES = {
    "period_blocks": [
        *[(1, 0, 0, "PT", f"{FRI}T10:00Z", f"{FRI}T10:50Z", " PT15M ", POINTS)] * 2,
        (
            2,
            0,
            0,
            "PT",
            f"{FRI}T10:00Z",
            f"{FRI}T11:00Z",
            "PT60M",
            [("1", "5"), ("2", "1,3")],
        ),
        (3, 0, 0, "PT", f"{FRI}T10:00:00Z", f"{FRI}T11:00Z", "PT1H", [("-1", "6")]),
        (4, 0, 0, "PT", f"{FRI}T11:00Z", f"{FRI}T10:00Z", "PT30M", None),
    ]
}
BLOCK_EXPECTED = {
    "period_bounds": [
        (1, 0, 0, "PT", friday_at("10:00"), friday_at("10:50"), 15, 3),
        (2, 0, 0, "PT", friday_at("10:00"), friday_at("11:00"), 60, 1),
        (3, 0, 0, "PT", None, friday_at("11:00"), None, None),
        (4, 0, 0, "PT", friday_at("11:00"), friday_at("10:00"), 30, 0),
    ],
    "interval_grid": [
        (1, 0, 0, "PT", 1, friday_at("10:00"), friday_at("10:15")),
        (1, 0, 0, "PT", 2, friday_at("10:15"), friday_at("10:30")),
        (1, 0, 0, "PT", 3, friday_at("10:30"), friday_at("10:45")),
        (2, 0, 0, "PT", 1, friday_at("10:00"), friday_at("11:00")),
    ],
    "resolve_points": [
        (1, 0, 0, "PT", 0, 3),
        (1, 0, 0, "PT", 2, -15),
        (1, 0, 0, "PT", 9, 4),
        (3, 0, 0, "PT", -1, 6),
    ],
    "fill_audit": [("PT", 4, 2, 1, 1, 1, 1)],
}

# Covers an hourly slot that crosses midnight and is truncated by a null-price slot, paired with a two-hour slot.
OVERLAP_TABLES = {
    "price_history": [
        *make_price_rows("PT", friday_at("23:15"), [70]),
        *make_price_rows("PT", friday_at("23:30"), [40], minutes=60),
        *make_price_rows("PT", f"{SAT} 00:15", [None]),
        *make_price_rows("ES", friday_at("23:00"), [50], minutes=120),
    ]
}
OVERLAP_EXPECTED = {
    "hourly_resample": [
        ("PT", friday_at("23:00"), 45, 50),
        ("PT", parse_ts(f"{SAT}"), 15, 40),
        ("ES", friday_at("23:00"), 60, 50),
        ("ES", parse_ts(f"{SAT}"), 60, 50),
    ],
    "mixed_resolution_spread": [
        ("PT", "ES", FRI, 45, 15, 40 / 3),
        ("PT", "ES", SAT, 15, 0, 10),
    ],
}

# ES starts within 0.5 of both other zones. Over five intervals it decouples from PT once and from FR twice.
CHAIN = {
    "zone_pairs": [("PT", "ES"), ("ES", "FR"), ("FR", "ES")],
    "price_history": [
        *make_price_rows("PT", friday_at("10:00"), [0, 1, 1, 1, 20]),
        *make_price_rows("ES", friday_at("10:00"), [0.5, 2, 2, 2, 2]),
        *make_price_rows("FR", friday_at("10:00"), [1, 3, 3, 30, 30]),
    ],
}
CHAIN_EXPECTED = {
    "coupled_regions": [("PT", "ES", 2), ("ES", "ES", 2), ("FR", "FR", 1)],
    "price_areas": [
        *((zone, friday_at("10:00"), "ES", 3) for zone in ("PT", "ES", "FR")),
        *(
            (zone, friday_at(time), zone, 1)
            for zone in ("PT", "ES", "FR")
            for time in ("10:15", "10:30", "10:45", "11:00")
        ),
    ],
}

# The larger outlier masks the smaller one, so clipping takes two rounds.
SPIKE_TABLES = {
    "price_history": make_price_rows(
        "PT", friday_at("00:00"), [1000, 100, *[1, -1] * 10]
    )
    + make_price_rows("ES", friday_at("00:00"), [989])
}
SPIKE_EXPECTED = {
    "sigma_clipped_stats": [
        ("PT", 2, 20, 2, 0, sqrt(20 / 19)),
        ("ES", 0, 1, 0, 989, None),
    ],
    "outlier_decoupling_link": [("PT", friday_at("00:00"), 1000, 1, 0, 1)],
}

CUSTOM_HISTORY_CASES = {
    "lookback_window": (
        make_price_rows("PT", f"{SUN} 23:45", [1, None])
        + make_price_rows("PT", "2025-11-02 23:45", [3, 4]),
        make_price_rows("PT", f"{MON}", [None])
        + make_price_rows("PT", "2025-11-02 23:45", [3]),
    ),
    "local_time_hourly_avg": (
        make_price_rows("PT", friday_at("22:00"), [1, 2], 60)
        + make_price_rows("PT", f"{SUN}", [4, 8], 60)
        + make_price_rows("ES", f"{SUN}", [9]),
        [("PT", False, 23, 1, 1), ("PT", True, 0, 1, 2), ("PT", True, 1, 2, 6)],
    ),
    "backfill_plan": (
        [
            ("PT", parse_ts("2025-10-01"), friday_at("12:00"), 1),
            ("PT", friday_at("12:00"), friday_at("12:15"), None),
            ("PT", friday_at("12:15"), parse_ts("2025-11-01 23:59"), 1),
            ("ES", parse_ts("2025-10-13"), parse_ts("2025-11-03"), 1),
        ],
        [
            ("PT", "EIC-PT", FRI, SAT, 1),
            ("PT", "EIC-PT", date(2025, 11, 1), date(2025, 11, 3), 2),
            ("FR", "EIC-FR", date(2025, 10, 13), date(2025, 11, 3), 21),
        ],
    ),
    "median_polish_profile": (
        [
            *make_price_rows("PT", f"{FRI}", [10, 20, 30], 60),
            *make_price_rows("PT", f"{SAT}", [15, 25, 935], 60),
            *make_price_rows("PT", f"{SUN}", [50, 60, 70], 60),
        ],
        [("PT", 0, 3, 15), ("PT", 1, 3, 25), ("PT", 2, 3, 35)],
    ),
    "cheapest_daily_window": (
        make_price_rows("PT", f"{FRI}", [0, 0, None, 9, 1, 2, 3, 1], 60),
        [("PT", FRI, 4, 2, 16 / 7)],
    ),
    "price_duration_curve": (
        make_price_rows("PT", f"{FRI}", [0, None, 100]),
        [("PT", percent, 100 - percent) for percent in range(0, 101, 5)],
    ),
    "zone_trend_regression": (
        make_price_rows("PT", f"{FRI}", [50, 42, 44, 56], 1440)
        + make_price_rows("ES", f"{MON}", [1, 2, 3], 1440),
        [("PT", 4, 50, 2, -10), ("ES", 3, None, None, None)],
    ),
}

SHARED_INPUT_CASES = [
    (HISTORY_TABLES, HISTORY_EXPECTED),
    (FEED_TABLES, FEED_EXPECTED),
    (BLOCK_TABLES, BLOCK_EXPECTED),
    (OVERLAP_TABLES, OVERLAP_EXPECTED),
    (CHAIN, CHAIN_EXPECTED),
    (SPIKE_TABLES, SPIKE_EXPECTED),
]
CASES = {
    name: (tables, rows)
    for tables, results in SHARED_INPUT_CASES
    for name, rows in results.items()
} | {
    name: ({"price_history": history}, rows)
    for name, (history, rows) in CUSTOM_HISTORY_CASES.items()
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_hand_computed_results(spark, tmp_path, name):
    tables, expected = CASES[name]
    data_dir = write_tables(
        tmp_path,
        dict.fromkeys(TABLE_SCHEMAS, [])
        | {"zones": ZONES, "zone_pairs": PAIRS}
        | tables,
    )
    assert_rows(QUERIES[name](spark, data_dir), expected)
