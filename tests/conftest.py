"""Shared SparkSession and test dataset fixtures."""

import os
from pathlib import Path

import pytest

from patentloom import build_session
from tests.samples import SMALL_REGISTER, generate_messy_extracts
from tests.support import write_parquet_extracts, write_tsv_extracts


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Fail any test whose query plan contains a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def given_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_folder(tmp_path_factory):
    return write_tsv_extracts(tmp_path_factory.mktemp("small"), SMALL_REGISTER)


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    return write_parquet_extracts(
        tmp_path_factory.mktemp("messy"), **generate_messy_extracts()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_parquet_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["given", "messy"])
def folder(request):
    """Parametrize a test over realistic extracts and small ones with data quality issues and hot keys."""
    return request.getfixturevalue(f"{request.param}_folder")
