from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from panelstats.session import configure


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelstats-tests-")
    builder = configure(
        SparkSession.builder.master("local[4]")
        .appName("panelstats-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # The shared folder comes from the session; only an unset one gets a
    # scratch folder of the test run.
    path = session.conf.get("spark.checkpoint.dir", None) or os.path.join(scratch, "shared")
    session.sparkContext.setCheckpointDir(path)
    yield session
    session.stop()
