"""Builders for small test inputs. All prices, documents and tokens in the tests are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotgrid import schemas
from spotgrid.sources.tables import table_path


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_price_rows(
    zone: str, start: str | datetime, prices: list, minutes: float = 15
) -> list[tuple]:
    """Build price rows for consecutive intervals in one zone."""
    start_ts = parse_ts(start) if isinstance(start, str) else start
    step = timedelta(minutes=minutes)
    return [
        (zone, start_ts + i * step, start_ts + (i + 1) * step, price)
        for i, price in enumerate(prices)
    ]


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = schemas.PRICES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_file(path: Path, rows: list[tuple], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_tables(
    data_dir: Path, tables: dict[str, list[tuple]], n_files: int = 1
) -> str:
    """Write standard tables as directories of ``n_files`` Parquet files, distributing rows round-robin."""
    for name, rows in tables.items():
        for part in range(n_files):
            path = Path(table_path(str(data_dir), name), f"part-{part}.parquet")
            write_file(path, rows[part::n_files], schemas.TABLE_SCHEMAS[name])
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def make_period_xml(
    start: str | None,
    end: str | None,
    resolution: str | None,
    points: list[tuple] | None,
) -> str:
    """Build a ``Period`` XML element, omitting elements whose value is None."""

    def make_element(tag: str, text: object) -> str:
        return "" if text is None else f"<{tag}>{text}</{tag}>"

    point_bodies = (
        make_element("position", pos) + make_element("price.amount", price)
        for pos, price in points or []
    )
    interval = make_element(
        "timeInterval", make_element("start", start) + make_element("end", end)
    )
    body = (
        interval
        + make_element("resolution", resolution)
        + "".join(make_element("Point", p) for p in point_bodies)
    )
    return make_element("Period", body)


def make_response_row(
    doc_seq: int,
    run_id: int,
    zone: str,
    body: str | None,
    status: int | None = 200,
    window: tuple[str, str] = ("2025-10-27", "2025-11-03"),
) -> tuple:
    """Build a row for the ``xml_docs`` table."""
    return (
        doc_seq,
        run_id,
        zone,
        parse_ts(window[0]),
        parse_ts(window[1]),
        parse_ts("2025-11-03 08:00"),
        status,
        body,
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
