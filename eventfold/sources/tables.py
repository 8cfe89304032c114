"""Named tables of a dataset folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventfold.sources.logs import read_log


# Session settings the jobs rely on: all feeds carry UTC instants and all
# calendar buckets are UTC; see eventfold.session for the codegen limit.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def prepare(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to the current session."""
    for k, v in JOB_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def log(spark: SparkSession, base_dir: str, name: str, **kwargs) -> DataFrame:
    """The topic log ``name`` of a dataset folder, see :func:`read_log`."""
    prepare(spark)
    return read_log(spark, os.path.join(base_dir, f"{name}.parquet"), **kwargs)


__all__ = ["table", "log", "prepare"]
