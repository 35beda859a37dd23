"""Test SparkSession setup and helpers for comparing DataFrames with expected rows and SQL results."""

import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from shelfsearch.session import get_session

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_local_session() -> SparkSession:
    """Create a local session for small inputs. Its time zone is far from UTC to expose time zone dependencies."""
    spark = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _normalize_value(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo is not None
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as sorted tuples, converting timestamps to naive UTC."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return _sort_rows(tuple(map(_normalize_value, row)) for row in zip(*columns))


def run_sql(sql: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the Parquet tables in ``input_dir`` and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        result = connection.sql(sql)
        return list(result.columns), _sort_rows(result.fetchall())


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the ``expected`` rows in any order, comparing floats to nine digits."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(map(tuple, expected))
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row!r:.300} != {expected_row!r:.300}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    columns, expected = run_sql(sql, input_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(df, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
