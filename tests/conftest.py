import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    """Folder of one copy of the clinic tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="carelog-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("carelog-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
