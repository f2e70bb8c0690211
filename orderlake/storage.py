"""Where jobs keep what they write when the caller gives no location.

Stored layers and lineage cuts go to the shared folder the cluster names in
`spark.checkpoint.dir`. Only when that setting is absent and Spark runs in local mode
(tests, a laptop) is a fresh temporary folder taken and set as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for a local session without it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="orderlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/orderlake/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to a new folder and read it back, so that what follows starts from files."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def holds_files(spark: SparkSession, path: str) -> bool:
    """Does a file with data lie anywhere below `path`? Names starting with '_' or '.' don't count."""
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    while found.hasNext():
        if found.next().getPath().getName()[0] not in "_.":
            return True
    return False


def path_exists(spark: SparkSession, path: str) -> bool:
    """Does `path` exist on its file system (local, HDFS, object store)?"""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Is `path` a folder, as a table of several files is?"""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()
