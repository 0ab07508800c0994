import logging
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_bank import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    local_session,
    settings,
    write_bank_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def log(caplog: pytest.LogCaptureFixture) -> pytest.LogCaptureFixture:
    caplog.set_level(logging.INFO, "ledgermill")
    return caplog


@pytest.fixture(scope="session")
def odd_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_bank_tables(
        tmp_path_factory.mktemp("odd_bank"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_bank_tables(tmp_path_factory.mktemp("empty_bank"))
