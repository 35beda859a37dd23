"""Shared pytest fixtures for the Spark session and small test tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfsearch.plans import scratch
from shelfsearch.session import override_settings
from tests import samples
from tests.support import NO_BROADCASTS, get_executed_plan, create_local_session


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder with the sample tables sf0.001, sf0.01 and sf0.1."
        )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that small tables use the same query plans as large ones."""
    with override_settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture
def checkpoints(monkeypatch: pytest.MonkeyPatch) -> list[tuple[str, DataFrame]]:
    """Capture the executed plan and DataFrame of every intermediate result materialized during the test."""
    captured = []
    original_checkpoint = scratch.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        plan = get_executed_plan(df)
        checkpointed_df = original_checkpoint(df)
        captured.append((plan, checkpointed_df))
        return checkpointed_df

    monkeypatch.setattr(scratch, "checkpoint", record_checkpoint)
    return captured


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing all of the site's tables, populated with edge-case rows."""
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in samples.make_edge_case_tables().items():
        samples.write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)
