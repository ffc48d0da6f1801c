"""Scratch locations for jobs that write intermediate or output folders.

Jobs that need somewhere to write take the location from the session's
``spark.checkpoint.dir``, which on a cluster names a folder every executor can
reach. Each application keeps its own, uniquely named folder there, and each call
gets a fresh sub-folder of it, so concurrent runs never overwrite each other.
:func:`drop_scratch` removes that folder in one step once the results are saved.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors "
            "or pass an explicit output path"
        )
    # Local mode: the machine-local folder is the whole cluster.
    root = tempfile.mkdtemp(prefix="patrolstat-")
    spark.sparkContext.setCheckpointDir(root)
    return root


# The scratch folder of each application that this process has run.
_folders: dict[str, str] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path ``<checkpoint dir>/patrolstat-<unique id>/<name>-<unique id>`` that does not exist yet."""
    application = spark.sparkContext.applicationId
    if application not in _folders:
        _folders[application] = f"{_checkpoint_root(spark).rstrip('/')}/patrolstat-{uuid.uuid4().hex}"
    return f"{_folders[application]}/{name}-{uuid.uuid4().hex}"


def drop_scratch(spark: SparkSession) -> None:
    """Delete everything written to the scratch folder since the application began.

    DataFrames that still read from it, such as reports not yet saved, can't be used any more.
    """
    folder = _folders.pop(spark.sparkContext.applicationId, None)
    if folder is not None:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh scratch folder and read back, so that later steps don't repeat its work."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
