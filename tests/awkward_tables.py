"""Small edge-case datasets for the standard tables. All data, including the malformed text, is synthetic."""

import random
import re
from datetime import timedelta

from tests.builders import parse_ts, make_price_rows

SPECIAL_CHARS_LABEL = "Ø/ü %41+~*_😀"

_START = "2025-10-27T00:00Z"
_END = "2025-10-27T01:30Z"

VALID_BLOCKS = [
    (_START, _END, "PT15M", [("2", "10"), ("4", "20"), ("4", "-1.3"), ("9", "99")]),
    ("2025-10-27T01:00Z", _END, "PT15M", [("2", "30")]),
    (_START, _END, " PT060M\n", [(" +01\t", "\n1.5E+1 ")]),
    (
        _START,
        _END,
        "PT30M",
        [("3", ".5"), ("0", "7"), ("-4", "8"), ("2", "6."), ("2147483647", "1")],
    ),
    (_START, "2025-10-27T00:50Z", "PT15M", []),
    (_START, _END, "PT15M", None),
    (_START, _START, "PT15M", [("1", "1")]),
    (_END, _START, "PT15M", [("1", "1")]),
    (_START, _END, "PT2147483647M", [("1", "1")]),
    ("2025-03-30T00:30Z", "2025-03-30T02:30Z", "PT15M", [("1", "3"), ("7", "4")]),
    ("2025-10-25T22:00Z", "2025-10-26T23:00Z", "PT15M", [("100", "2"), ("1", "1")]),
]

BAD_BLOCKS = [
    *(
        (_START, _END, text, [("1", "1")])
        for text in ("PT1H", "P1D", "PT0M", "pt15m", "PT2147483648M", "", None)
    ),
    *(
        (text, _END, "PT15M", [("1", "1")])
        for text in (
            "2025-10-27T00:00:00Z",
            "2025-02-30T00:00Z",
            "2025-10-26T24:00Z",
            "2025-10-7T00:00Z",
            None,
        )
    ),
    *(
        (_START, text, "PT15M", [])
        for text in ("2025-10-27 01:00Z", f" {_END}", f"{_END}\n", " ")
    ),
    *(
        (_START, _END, "PT15M", [("1", "1"), ("99", text)])
        for text in (
            "1,3",
            "",
            None,
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x1p3",
            ".",
            "1 2",
        )
    ),
    *(
        (_START, _END, "PT15M", [(text, "1")])
        for text in ("1.0", "1e1", "2147483648", "", None)
    ),
]


def _make_zones() -> list[tuple]:
    zone_attributes = {
        "PT": ("WEST", "Europe/Lisbon"),
        "ES": ("WEST", "Europe/Madrid"),
        "MIXED": ("WEST", "Asia/Kolkata"),
        "FINE": ("WEST ", "Australia/Sydney"),
        "FLAT": ("WEST ", "Mars/Olympus"),
        "NULLS": (None, "UTC"),
        "SILENT": ("EAST", None),
        SPECIAL_CHARS_LABEL: (None, "+02:00"),
        **{f"C{i}": ("CHAIN", "America/Chicago") for i in range(12)},
    }
    return [
        (zone, f"EIC-{i}", *attributes)
        for i, (zone, attributes) in enumerate(zone_attributes.items())
    ]


def _make_pairs() -> list[tuple]:
    chain = [f"C{i}" for i in (7, 3, 11, 0, 9, 4, 10, 1, 8, 2, 6, 5)]
    paired_zones = [
        "ES",
        "PT",
        "PT ",
        "MIXED",
        "FINE",
        "FLAT",
        "NULLS",
        "SILENT",
        SPECIAL_CHARS_LABEL,
    ]
    return [
        *(("PT", zone) for zone in paired_zones),
        ("ES", "PT"),
        ("NULLS", "SILENT"),
        *zip(chain, chain[1:]),
    ]


def _make_history(rng: random.Random) -> list[tuple]:
    def random_price(low: float, high: float) -> float:
        return round(rng.uniform(low, high), 2)

    pt_prices = [
        None if rng.random() < 0.01 else random_price(-30, 90) for _ in range(24 * 16)
    ]
    pt_prices[100], pt_prices[200], pt_prices[300] = 5000.0, 700.0, -900.0
    es_prices = [
        price if price is None or rng.random() < 0.4 else random_price(-30, 90)
        for price in pt_prices
    ]
    es_prices[100] = 4000.0

    # Intervals of varying duration that overlap, leave gaps, cross midnight or have zero length.
    mixed_rows = []
    start = parse_ts("2025-10-21 23:40")
    for _ in range(250):
        duration = timedelta(
            minutes=rng.choice([0, -15, 15, 15, 30, 60, 60, 200, 3000])
        )
        mixed_rows.append(
            (
                "MIXED",
                start,
                start + duration,
                rng.choice([None, 0.0, 20.0, *[random_price(-40, -1)] * 6]),
            )
        )
        start += timedelta(minutes=rng.choice([20] * 12 + [40, 60, 60, 1500]))

    return [
        *make_price_rows("PT", "2025-10-19", pt_prices, 60),
        *(
            row
            for row in make_price_rows("ES", "2025-10-19", es_prices, 60)
            if row[1].day != 22
        ),
        *mixed_rows,
        *make_price_rows(
            "FINE",
            "2025-10-24",
            [round(rng.gauss(50, 0.01) + 0.2 / i, 9) for i in range(1, 200)],
        ),
        *make_price_rows("FLAT", "2025-10-24", [0.1] * 72, 60),
        *make_price_rows("NULLS", "2025-10-24", [None] * 30, 60),
        *make_price_rows("PT ", "2025-10-27", [16.01, 6.01]),
        *make_price_rows("pt", "2025-10-27", [1.015]),
        *make_price_rows(
            SPECIAL_CHARS_LABEL, "2025-10-26 23:59:29.5", [-1.0, -2.0, 3.0], 0.75
        ),
        *make_price_rows("SPRING", "2025-03-30", [-1.0] * 16),
        *make_price_rows("SPRING", "2025-05-01", [4.0]),
        *make_price_rows("BELOW", "2025-10-20 12:00", [-5.0] * 16, 6 * 60),
        *make_price_rows("ZERO", "2025-09-30", [0.1, 0.2, -0.3]),
        *make_price_rows("ZERO", "2025-10-04", [0.0]),
        *make_price_rows("TIES", "2025-10-24", [10.0, 10.0, 10.0, 10.05]),
        *make_price_rows("TIES", "2025-10-25", [0.02, 0.03]),
        *make_price_rows("BORDER", "2025-10-24", [0.0] * 17 + [1.1, -1.1]),
        *(
            row
            for i in range(12)
            for row in make_price_rows(
                f"C{i}", "2025-10-24", [50.0, 50 + i / 16, 50 + 3 * i] * 2
            )
        ),
    ]


def _staging() -> list[tuple]:
    return [
        *make_price_rows(
            "PT",
            "2025-11-03 22:00",
            [1.0, None, 3.0, 4.0, None, 6.0, 7.0, 8.0, 9.0, None],
        ),
        *make_price_rows("PT ", "2025-10-27", [16.01, None, 2.0]),
        *make_price_rows("NULLS", "2025-10-24", [None, 5.0], 60),
        *make_price_rows("SPRING", "2025-03-30 01:30", [2.0] * 6, 30),
        *make_price_rows("NEW", "2025-12-01", [None]),
        *make_price_rows(SPECIAL_CHARS_LABEL, "2025-10-26 23:59:29.5", [0.1 + 0.2]),
    ]


def _make_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for row_seq in [*rng.sample(range(-200, 400), 400), -(2**63), 2**63 - 1]:
        zone = rng.choice(["PT", "ES", "FLAT", "PT ", SPECIAL_CHARS_LABEL])
        slot = rng.randrange(14)
        if rng.random() < 1 / 3:
            zone, slot = "PT", 3
        start = parse_ts("2025-10-26 20:00") + timedelta(hours=slot * 3)
        end = start + timedelta(minutes=rng.choice([15, 60]))
        fetched_at = parse_ts("2025-10-26") + timedelta(
            hours=rng.choice([0, 1, 37, 73, 144, 181])
        )
        price = rng.choice([None, 6.01, 16.01, 16.01, 6.0, 3000.0])
        rows += [
            (row_seq, rng.randrange(4), fetched_at, zone, start, end, price)
        ] * rng.choice([1, 1, 1, 3])
    return [
        *rows,
        (
            1000,
            9,
            parse_ts("2025-10-28"),
            *make_price_rows("EARLY", "2025-10-28", [None])[0],
        ),
    ]


def _make_blocks() -> list[tuple]:
    rows = [
        (i // 4, i % 4 // 2, i % 2, "PT" if i % 3 else "ES", *block)
        for i, block in enumerate(VALID_BLOCKS)
    ]
    rows += [
        (100 + i, 0, 0, "ES" if i % 2 else "BAD", *block)
        for i, block in enumerate(BAD_BLOCKS)
    ]
    null_point_block = (200, 0, 0, "BAD", _START, _END, "PT15M", [None])
    long_block = (
        201,
        0,
        0,
        "LONG",
        _START,
        "2025-11-03T01:00Z",
        "PT1M",
        [("10", "1"), ("10100", "2")],
    )
    return [*rows, *rows[:3], null_point_block, long_block]
