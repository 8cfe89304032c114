import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from eventfold.session import DEFAULT_CONF
    builder = (SparkSession.builder.master("local[*]").appName("eventfold-tests")
               .config("spark.sql.shuffle.partitions", "8"))
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    # Tests set their own checkpoint folder: a fresh one per run.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventfold-test-ckpt-"))
    yield session
    session.stop()
