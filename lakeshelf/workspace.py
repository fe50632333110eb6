"""Where jobs keep the files they write.

Every job that writes tables gets its own folder below the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), so written tables survive executor loss and can be read
by every executor. Outside a cluster (a ``local`` master with no checkpoint folder set) a
fresh temporary folder is created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set for local runs if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="lakeshelf-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/lakeshelf/{job}-{uuid.uuid4().hex[:12]}"


def fixed_workspace(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of ``job`` that every run over the same input shares, below the shared root.

    A job that writes here replaces the tables of its earlier runs.
    """
    return f"{shared_root(spark)}/lakeshelf/{job}-{zlib.crc32(data_dir.encode()):08x}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in a folder of its own and read back.

    Later stages then know its size, can split its hot keys in a join, and do not compute it
    again when an executor is lost.
    """
    spark = df.sparkSession
    path = new_workspace(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never a folder supplied by a caller)."""
    fs, hpath = _filesystem(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))
