import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from subscriber_analytics.schema import TABLES
from subscriber_analytics.session import configure


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("subscriber-analytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    conf = session.sparkContext.getConf()
    if not conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return configure(session)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    for path in glob.glob(f"{sf_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture
def scratch(spark):
    """A fresh folder under the shared checkpoint folder for one test's output."""
    from subscriber_analytics.session import new_run_folder

    return new_run_folder(spark, "tests")


@pytest.fixture
def make(spark):
    """Build a table with its declared schema from tuples in declared column order."""

    def build(table, rows):
        return spark.createDataFrame(rows, TABLES[table].struct())

    return build
