"""Check that jobs avoid repeated shuffles of their input and keep per-task memory low. All data is synthetic."""

import tracemalloc
import weakref
from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid import schemas
from spotgrid.jobs.analysis import analyse
from spotgrid.models import forecasts, imputation, robust, similar_days
from spotgrid.queries import documents as document_queries
from spotgrid.settings import BROADCAST_BYTES, small_python_batches
from spotgrid.sources.tables import read_table, stream_parquet
from spotgrid.sources.xml_folder import land_documents
from spotgrid.streaming.prices import track_decoupling_alerts
from tests.builders import (
    make_df,
    make_response_row,
    make_price_rows,
    session_settings,
    write_tables,
)
from tests.comparison import assert_rows, collect_rows
from tests.measures import PEAK_MB, SHUFFLED_MB, SHUFFLED_ROWS, footprint_of

N_ZONES, N_SLOTS = 200, 1920
TASK_MB = 16
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def prices(spark, many_partitions) -> DataFrame:
    """Return 20 days of 15-minute prices per zone in a single input split."""
    return spark.range(N_ZONES * N_SLOTS, numPartitions=1).selectExpr(
        f"concat('Z', id div {N_SLOTS}) AS bidding_zone",
        f"TIMESTAMP_NTZ '2025-10-01' + INTERVAL 15 MINUTE * (id % {N_SLOTS}) AS period_start",
        "period_start + INTERVAL 15 MINUTE AS period_end",
        "pmod(hash(id), 10000) / 100D AS price_eur_mwh",
    )


@pytest.fixture
def pairs(spark) -> DataFrame:
    return make_df(
        spark,
        [(f"Z{i}", f"Z{i + 1}") for i in range(0, N_ZONES, 2)],
        schemas.TABLE_SCHEMAS["zone_pairs"],
    )


def test_similar_days_are_not_shuffled_to_every_searched_cell(spark, monkeypatch):
    monkeypatch.setattr(similar_days, "_MIN_DAYS_PER_CELL", 20)
    curves = np.random.default_rng(2).normal(50, 5, (200, 10, 24))
    rows = [
        row
        for i, days in enumerate(curves)
        for row in make_price_rows(f"Z{i:03}", "2025-10-01", days.ravel().tolist(), 60)
    ]
    with footprint_of(spark) as metrics:
        matches = sorted(
            collect_rows(similar_days.similar_price_days(make_df(spark, rows)))
        )
    expected_distances = [
        np.sort(np.linalg.norm(curves[:, :day] - days[day], axis=2), axis=None)[:5]
        for days in curves
        for day in range(1, 10)
    ]
    assert np.allclose(
        [match[-1] for match in matches],
        np.ravel(expected_distances),
        rtol=0,
        atol=1e-9,
    )
    assert metrics[SHUFFLED_MB] < 14


def test_analysis_stays_within_task_memory_limit(spark, prices, pairs, tmp_path):
    with footprint_of(spark) as metrics:
        summary_df = analyse(prices, pairs, str(tmp_path / "findings"))
    assert collect_rows(summary_df.select("n_rows")) == [(N_SLOTS,)] * N_ZONES
    assert metrics[PEAK_MB] < TASK_MB


@pytest.mark.parametrize(
    ("chosen", "in_force"), [(None, "2097152"), ("9000000", "9000000")]
)
def test_land_documents_uses_small_batches_unless_configured(
    spark, tmp_path, chosen, in_force
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_settings(spark, {config_key: in_force}):
        if chosen is None:
            spark.conf.unset(config_key)
        assert (
            land_documents(
                make_df(
                    spark,
                    [make_response_row(1, 1, "PT", "<a/>")],
                    schemas.XML_DOCS_SCHEMA,
                ),
                str(tmp_path),
            )
            == 1
        )
        assert spark.conf.get(config_key) == in_force


def test_decoupling_alerts_stay_within_task_memory_limit(
    spark, prices, pairs, tmp_path
):
    prices.selectExpr("*", "monotonically_increasing_id() AS row_seq").write.parquet(
        str(tmp_path / "feed")
    )
    feed = stream_parquet(
        spark, str(tmp_path / "feed"), schemas.TABLE_SCHEMAS["price_feed"]
    )
    with footprint_of(spark) as metrics:
        alerts = track_decoupling_alerts(
            feed, pairs, str(tmp_path / "state"), threshold=90
        )
    pair_prices = prices.toArrow()[schemas.PRICE].to_numpy().reshape(-1, 2, N_SLOTS)
    assert alerts.count() == (np.ptp(pair_prices, axis=1) > 90).sum()
    assert metrics[PEAK_MB] < TASK_MB


def test_sigma_clipping_of_hot_zones_is_exact_at_sub_cent_bounds(spark, tiny_limits):
    values = np.random.default_rng(3).standard_t(3, 300) / 50
    inliers, n_rounds = values, 0
    while not (
        in_bounds := abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
    ).all():
        inliers = inliers[in_bounds]
        n_rounds = n_rounds + 1
    rows = make_price_rows("PT", "2025-10-01", values.tolist()) + make_price_rows(
        "ES", "2025-10-01", [7.0]
    )
    expected = [
        (
            "PT",
            n_rounds,
            len(inliers),
            300 - len(inliers),
            inliers.mean(),
            inliers.std(ddof=1),
        ),
        ("ES", 0, 1, 0, 7.0, None),
    ]
    assert_rows(robust.sigma_clipped_stats(make_df(spark, rows)), expected)


def test_sigma_clipping_stays_within_task_memory_limit(spark, prices):
    with footprint_of(spark) as metrics:
        inlier_counts = collect_rows(
            robust.sigma_clipped_stats(prices).select("n_kept")
        )
    assert inlier_counts == [(N_SLOTS,)] * N_ZONES
    assert metrics[PEAK_MB] < TASK_MB


def test_imputing_many_slots_does_not_reshuffle_history_per_source(
    spark, prices, pairs
):
    prices_with_gaps = prices.filter(
        "day(period_start) != 5 OR hour(period_start) >= 4"
    )
    with session_settings(spark, {BROADCAST_BYTES.key: "200000"}), footprint_of(
        spark
    ) as metrics:
        estimates = collect_rows(
            imputation.impute_missing_prices(prices_with_gaps, pairs).select(
                "estimated_price"
            )
        )
    assert len(estimates) == 16 * N_ZONES and all(
        0 < estimate < 100 for (estimate,) in estimates
    )
    assert metrics[SHUFFLED_ROWS] < 2.5 * N_ZONES * N_SLOTS


def test_decoupling_forecast_aggregates_pairs_without_reshuffling_prices(
    spark, prices, pairs
):
    with footprint_of(spark) as metrics:
        forecast = forecasts.forecast_decoupling(prices, pairs, date(2025, 10, 20))
    assert forecast.predictions.count() == N_ZONES // 2 * 96
    assert metrics[SHUFFLED_ROWS] < 1.5 * N_ZONES * N_SLOTS


@pytest.mark.parametrize(
    "query",
    [
        document_queries.documents_to_hourly_avg,
        document_queries.xml_periods,
        document_queries.union_zones,
        document_queries.ingest_run_log,
    ],
)
def test_python_memory_does_not_grow_with_documents_per_split(
    spark, tmp_path, monkeypatch, query
):
    df_class, map_funcs = type(spark.range(0)), []
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df: DataFrame, func, schema) -> DataFrame:
        map_funcs.append(func)
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    query(
        spark,
        write_tables(
            tmp_path,
            {"xml_docs": [make_response_row(1, 1, "PT", "<a/>")], "period_blocks": []},
        ),
    )
    (map_func,) = map_funcs

    def measure_peak_bytes(n_documents: int) -> int:
        batches = pa.table({"doc_seq": np.arange(n_documents)}).to_batches(5000)
        tracemalloc.start()
        try:
            assert sum(map(len, map_func(iter(batches)))) == n_documents
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(500_000) < 1.5 * measure_peak_bytes(50_000)


@pytest.fixture
def large_batches_fail(spark, monkeypatch) -> None:
    """Patch ``mapInArrow`` and Arrow UDFs to raise on input batches larger than 3 MB."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    arrow_udf = F.arrow_udf

    def check_batch_size(batch: pa.RecordBatch | pa.Array) -> pa.RecordBatch | pa.Array:
        if batch.nbytes > 3 * 2**20:
            raise MemoryError(f"Python was handed {batch.nbytes} bytes at once.")
        return batch

    def guarded_map(df: DataFrame, func, schema) -> DataFrame:
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    def guarded_udf(return_type, func):
        def wrapper(values: pa.Array) -> pa.Array:
            return func(check_batch_size(values))

        return arrow_udf(wrapper, return_type)

    monkeypatch.setattr(df_class, "mapInArrow", guarded_map)
    monkeypatch.setattr(
        F, "arrow_udf", lambda return_type: partial(guarded_udf, return_type)
    )


@pytest.mark.parametrize(
    ("chosen", "in_force"),
    [("64m", "2097152"), ("9000000", "2097152"), ("512k", "512k")],
)
def test_configured_batch_size_is_never_increased_and_is_restored_on_error(
    spark, chosen, in_force
):
    with session_settings(spark, {BATCH_BYTES_KEY: chosen}):
        with pytest.raises(OSError), small_python_batches(spark):
            assert spark.conf.get(BATCH_BYTES_KEY) == in_force
            raise OSError("The disk is full.")
        assert spark.conf.get(BATCH_BYTES_KEY) == chosen
