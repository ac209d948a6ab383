"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from helpers import data_dir
from scorewise.operators.domains import DOMAINS
from scorewise.plans import model_jobs as mj
from scorewise.session import new_work_dir, read_table


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("scorewise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def saved_models(spark, small) -> str:
    """A folder with the five domains' models, fitted on the small training lines."""
    base = new_work_dir(spark, "t-saved")
    mj.train_domains(spark, read_table(spark, small, "training_csv_lines"), base, list(DOMAINS))
    return base
