"""Compare Spark results with DuckDB results and with plain lists of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spotgrid.schemas import TABLE_SCHEMAS
from spotgrid.sources.tables import table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each standard table in ``data_dir``."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, using Arrow so that values do not depend on the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    result: DataFrame | pa.Table | list[tuple], expected: list[tuple]
) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual = result if isinstance(result, list) else collect_rows(result)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match ``sql`` run in DuckDB on the tables in ``data_dir``."""
    actual = result.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    columns = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], f"got columns {columns[0]}, expected {columns[1]}"
    assert_rows(actual, collect_rows(expected))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )
