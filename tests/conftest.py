import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from sightline.session import RECOMMENDED_CONF

    scratch = tempfile.mkdtemp(prefix="sightline-tests-")
    builder = SparkSession.builder.master("local[*]").appName("sightline-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", f"{scratch}/work")
        .config("spark.local.dir", f"{scratch}/local")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (no default)."""
    return os.environ["TEST_DATA_DIR"]


def write_table(spark, folder, name, rows, file_name=None):
    """Write ``rows`` of table ``name`` as one Parquet file in ``folder``."""
    import pyarrow.parquet as pq

    from sightline.sources.tables import SCHEMAS

    table = spark.createDataFrame(rows, SCHEMAS[name]).toArrow()
    pq.write_table(table, os.path.join(str(folder), file_name or f"{name}.parquet"))


@pytest.fixture()
def tables(tmp_path, spark):
    """Write small tables with their declared schemas; returns the folder."""

    def write(**rows_by_table):
        for name, rows in rows_by_table.items():
            write_table(spark, tmp_path, name, rows)
        return str(tmp_path)

    return write
