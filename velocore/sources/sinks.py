"""Where jobs put the files they write, and how results are written.

Jobs never pick a machine-local temporary folder: intermediate tables and
stream checkpoints go under the shared folder the cluster names in
``spark.checkpoint.dir``, the same place ``DataFrame.checkpoint`` uses, so they
survive the loss of an executor.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session on one machine gets a new temporary folder when none is set; on a
    cluster that is an error, as executors would not see such a folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="velocore-run-")
        context.setCheckpointDir(root)
    return context.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return os.path.join(shared_root(spark), "velocore", f"{name}-{uuid.uuid4().hex[:12]}")


def write_result(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write a job's result as a table folder, replacing what was there."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_verdicts(judged: DataFrame, path: str) -> None:
    """Write rows to the folders ``verdict=clean`` and ``verdict=quarantined``, replacing what was there.

    By default, Spark sorts all rows of a task by folder, to have one file open at a
    time.  With two folders, a task can keep a file of each open and needs no sort.
    """
    conf, setting = judged.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting, None)
    conf.set(setting, "2")
    try:
        judged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("verdict").parquet(path)
    finally:
        conf.unset(setting) if before is None else conf.set(setting, before)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _file_system(spark, path)
    fs.mkdirs(hadoop_path)


def add_part(df: DataFrame, table_dir: str, part: str) -> None:
    """Add ``df`` to a table folder as the new partition ``part`` (such as ``batch=3``), or not at all.

    The rows are written aside and moved into place last, so a reader never
    sees half of them.  Nothing happens if the partition is there already.
    """
    spark = df.sparkSession
    in_place, aside = f"{table_dir}/{part}", f"{table_dir}/_new/{part}"
    if exists(spark, in_place):
        return
    df.write.mode("overwrite").parquet(aside)
    fs, path = _file_system(spark, aside)
    if not fs.rename(path, _file_system(spark, in_place)[1]):
        raise OSError(f"could not move {aside} to {in_place}")


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    if not exists(spark, table_dir):
        return []
    fs, path = _file_system(spark, table_dir)
    names = [f.getPath().getName() for f in fs.listStatus(path)]
    return sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest version of a table written by ``write_version``; None if there is none."""
    versions = _versions(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/version={versions[-1]}") if versions else None


def write_version(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as the table's new version and return it.

    Readers keep the version before until the new one is complete.  ``df`` may
    itself be made from that version.
    """
    spark = df.sparkSession
    add_part(df, table_dir, f"version={max(_versions(spark, table_dir), default=0) + 1}")
    return read_latest(spark, table_dir)
