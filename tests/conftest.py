import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = tmp_path_factory.mktemp("checkpoint")
    session = (SparkSession.builder.master("local[8]")
               .appName("docframe-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Only when the environment names no shared checkpoint folder.
        session.sparkContext.setCheckpointDir(str(checkpoint))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root):
    return os.path.join(data_root, "sf0.001")


SALES_DDL = "_id string, ID int, Name string, Department string, SaleNo int, Date string"

# Twelve sales sitting on the bounds of the filters used below, spanning two years.
SALES_SMALL = [
    ("01", 1, "rep1", "abc", 10, "20170105"),
    ("02", 1, "rep1", "abc", 25, "20170209"),
    ("03", 2, "rep2", "abc", 20, "20170211"),
    ("04", 2, "rep2", "abc", 30, "20170301"),
    ("05", 2, "rep2", "abc", 35, "20170315"),
    ("06", 2, "rep2", "xyz", 40, "20180220"),
    ("07", 3, "rep3", "xyz", 21, "20170120"),
    ("08", 4, "rep4", "xyz", 39, "20170228"),
    ("09", 4, "rep4", "home goods", 45, "20170330"),
    ("10", 5, "rep5", "home goods", 10, "20171201"),
    ("11", 7, "rep7", "abc", 99, "20170223"),
    ("12", 7, "rep7", "abc", 5, "20180310"),
]

# Odd rows: nulls, case and blank variants, short and impossible dates, repeats.
SALES_ODD = [
    ("a1", None, "rep1", "abc", 30, "20170105"),
    ("a2", 1, None, "abc ", None, None),
    ("a3", 2, "Rep2", "ABC", -5, ""),
    ("a4", 2, " rep2", None, 0, "2017"),
    ("a5", 7, "rep7", "home goods ", 250000, "20170231"),
    ("a6", 7, "rep7", "home goods ", 250000, "20170231"),
    ("a7", None, None, None, None, "2017-03-09"),
    ("a8", 3, "rëp3", "", 21, "20171"),
]


@pytest.fixture(scope="session")
def sales_small(spark):
    return spark.createDataFrame(SALES_SMALL, SALES_DDL)


@pytest.fixture(scope="session")
def sales_odd(spark):
    return spark.createDataFrame(SALES_SMALL + SALES_ODD, SALES_DDL)
