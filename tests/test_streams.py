"""Streaming jobs must reach the same final state regardless of row order, batching, duplicates and restarts."""

import random
from pathlib import Path

import pytest

from spotgrid import schemas
from spotgrid.sources.tables import stream_parquet
from spotgrid.streaming.documents import ingest_documents
from spotgrid.streaming.monitoring import raise_outlier_alerts, track_zone_inactivity
from spotgrid.streaming.prices import (
    track_daily_stats,
    track_decoupling_alerts,
    track_latest_prices,
)
from tests.builders import parse_ts, make_df, read_records, make_price_rows, write_file
from tests.comparison import assert_rows


class LandingArea:
    """Manages the input and working directories of a streaming job under test."""

    def __init__(self, spark, root: Path, table: str):
        self._spark = spark
        self._inbox = root / "inbox"
        self._schema = schemas.TABLE_SCHEMAS[table]
        self._table, self._n_files = table, 0
        self.folder = str(root / "job")

    def after(self, *batches: list[tuple]):
        """Write each batch as a Parquet file and return a stream that reads one file per micro-batch."""
        for rows in batches:
            self._n_files += 1
            write_file(self._inbox / f"{self._n_files}.parquet", rows, self._schema)
        return stream_parquet(
            self._spark, str(self._inbox), self._schema, bytes_per_batch=1
        )

    def run_scrambled(self, data_dir: str, job):
        """Run ``job`` on the table's rows in random order, with overlapping batches and one restart."""
        rows = [
            tuple(record.values()) for record in read_records(data_dir, self._table)
        ]
        random.Random(3).shuffle(rows)
        job(self.after(rows[0::3]), self.folder)
        return job(self.after(rows[1::3], rows[2::3] + rows[0::6]), self.folder)


@pytest.fixture
def feed(spark, tmp_path) -> LandingArea:
    return LandingArea(spark, tmp_path, "price_feed")


def make_feed_row(
    row_seq: int, zone: str, price: float | None, fetched_at: str = "2025-10-29"
) -> tuple:
    return (
        row_seq,
        1,
        parse_ts(fetched_at),
        *make_price_rows(zone, "2025-10-28", [price])[0],
    )


def test_price_revision_retracts_only_alert_of_day(spark, feed):
    pairs = make_df(spark, [("PT", "ES")], schemas.ZONE_PAIRS_SCHEMA)
    alerts = track_decoupling_alerts(
        feed.after([make_feed_row(1, "PT", 50), make_feed_row(2, "ES", 70)]),
        pairs,
        feed.folder,
    )
    assert_rows(alerts.select("price_diff"), [(20,)])
    assert_rows(
        track_decoupling_alerts(
            feed.after([make_feed_row(3, "ES", None)]), pairs, feed.folder
        ),
        [],
    )


def test_late_row_rewrites_only_its_zone_and_pair_buckets(
    spark, feed, tmp_path, tiny_limits
):
    def run_jobs(*batches: list[tuple]):
        stats = track_daily_stats(feed.after(*batches), str(tmp_path / "stats"))
        alerts = track_decoupling_alerts(feed.after(), pairs, str(tmp_path / "alerts"))
        return (
            stats,
            alerts,
            set(tmp_path.glob("*/*/utc_date=*/zone_bucket=*/*.parquet")),
        )

    pairs = make_df(
        spark,
        [(f"Z{i}", f"Z{i + 1}") for i in range(0, 60, 2)],
        schemas.ZONE_PAIRS_SCHEMA,
    )
    *_, files_before = run_jobs([make_feed_row(i, f"Z{i}", 20 * i) for i in range(60)])
    stats, alerts, files_after = run_jobs([make_feed_row(99, "Z1", 5)])

    table_dirs = [path.parents[2] for path in files_before]
    assert all(table_dirs.count(table) > 1 for table in table_dirs)
    assert sorted(path.parents[2] for path in files_before - files_after) == sorted(
        set(table_dirs)
    )
    assert_rows(
        stats.select("day_max"), [(5 if i == 1 else 20 * i,) for i in range(60)]
    )
    assert_rows(alerts.select("zone_a"), [(f"Z{i}",) for i in range(2, 60, 2)])


def test_late_row_shortens_inactivity_period(feed):
    boundary_rows = [
        make_feed_row(1, "PT", 1, "2025-10-01"),
        make_feed_row(2, "PT", 1, "2025-10-04"),
    ]
    assert_rows(
        track_zone_inactivity(feed.after(boundary_rows), feed.folder),
        [("PT", parse_ts("2025-10-01"), parse_ts("2025-10-04"), False)],
    )
    late_rows = [make_feed_row(3, "PT", 1, "2025-10-02")]
    assert_rows(
        track_zone_inactivity(feed.after(late_rows), feed.folder),
        [("PT", parse_ts("2025-10-02"), parse_ts("2025-10-04"), False)],
    )
