import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import build_edge_case_tables
from tests.support import get_data_folder, write_table

# The suite's many small jobs run faster with the optimising JIT compiler off and a small young generation.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the session time zone, so the tests run in an unusual one.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in build_edge_case_tables().items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)
