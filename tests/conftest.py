import os
import time

import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from tagwise.session import use_local_shared_dir

    s = (
        SparkSession.builder.master("local[*]")
        .appName("tagwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    use_local_shared_dir(s)
    yield s
