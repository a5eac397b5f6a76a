"""Tests for the batch jobs and their CLI. All documents, including the malformed ones, are synthetic."""

import logging
import re
from datetime import date

import pytest

from spotgrid import cli, schemas
from spotgrid.sources.service import ReplayTransport
from spotgrid.sources.tables import read_history, read_table
from tests.builders import parse_ts, make_df, make_period_xml, make_price_rows
from tests.comparison import collect_rows

RUN_DAY = date(2025, 11, 3)


def make_hour_xml(price: float, resolution: str = "PT30M") -> str:
    return make_period_xml(
        "2025-10-26T23:00Z", "2025-10-27T00:00Z", resolution, [(1, price)]
    )


def make_hour_rows(zone: str, price: float) -> list[tuple]:
    return make_price_rows(zone, "2025-10-26 23:00", [price, price], minutes=30)


@pytest.fixture
def zones(spark):
    return make_df(
        spark,
        [("PT", "EIC-PT", None, None), ("ES", "EIC-ES", None, None)],
        schemas.ZONES_SCHEMA,
    )


def replay(spark, *responses: tuple) -> ReplayTransport:
    return ReplayTransport(make_df(spark, list(responses), schemas.XML_DOCS_SCHEMA))


def test_cli_analyse_rejects_nonexistent_history_path(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        cli.main(["analyse", str(tmp_path / "nowhere"), str(tmp_path / "out")])
    assert not (tmp_path / "out").exists()


def test_cli_runs_query_by_name(spark, small_dir, tmp_path):
    assert (
        cli.main(
            ["query", "history_summary", small_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert (
        collect_rows(spark.read.parquet(str(tmp_path / "out")))[0][0]
        == read_history(spark, small_dir).count()
    )
