import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="papergraph-test-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("papergraph-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def f1(spark):
    """Six hand-checked papers covering repeats, self-citations, empty names and odd id lists."""
    from tests.fixtures import F1_ROWS
    from papergraph.sources.schema import PAPER
    return spark.createDataFrame(F1_ROWS, PAPER)


@pytest.fixture(autouse=True, scope="module")
def _release_cached_tables(spark):
    """Operators persist their shared inputs; drop them between test modules."""
    yield
    spark.catalog.clearCache()
