"""Scratch directories on storage shared by the whole cluster."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from motecast import filesystem
from motecast.session import is_local_mode


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Without the setting, it is a new folder on Spark's default file system that lasts as long as
    the application. A cluster whose default file system is each machine's own disk gets an error.
    """
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir.rstrip("/")
    temp_dir = filesystem.qualified(spark, f"/tmp/motecast-{uuid.uuid4().hex}")
    if temp_dir.startswith("file:") and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    filesystem.create_temporary_folder(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` on shared storage, where it survives executor loss, and truncate its lineage."""
    spark = df.sparkSession
    scratch_root = get_scratch_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_root)
    return df.checkpoint()
