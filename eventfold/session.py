"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC wall clock (all feeds carry UTC
# instants), adaptive execution for runtime re-planning of joins and skewed
# partitions, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # The JVM does not JIT-compile methods over 8000 bytes of bytecode; a
    # larger whole-stage method would run interpreted, so split it instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None, app_name: str = "eventfold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir`` as the cluster names it.
    Only a local-mode session with no such setting gets a fresh private
    folder, since there the executors share the driver's disk.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="eventfold-ckpt-")
    sc.setCheckpointDir(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written under the shared checkpoint folder, with its lineage cut.

    Spark computes a frame once to count it and again to write it, so the rows are
    kept by the executors for the duration of the write.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist()
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's own output, below the shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), name, uuid.uuid4().hex)


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """A per-query checkpoint location under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "streams", name)
