"""Helpers for partitioned file writes."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter, SparkSession


def _store(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _store(spark, path)
    return fs.exists(hpath)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a job has written the folder to its end."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below a path; none when it does not exist."""
    fs, hpath = _store(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def finished_runs(spark: SparkSession, store: str) -> list[str]:
    """Folders ``run-*`` of a store whose run recorded its work in ``finished``, its last step.

    Only these count, for readers and for later runs. So a run that stopped anywhere
    before is done again and leaves no second copy.
    """
    runs = [f"{store}/{name}" for name in sorted(folder_names(spark, store)) if name.startswith("run-")]
    return [run for run in runs if is_complete(spark, f"{run}/finished")]


def replace_partitions(writer: DataFrameWriter, spark: SparkSession, path: str) -> DataFrameWriter:
    """Overwrite only the partitions present in the written data.

    A folder that does not exist yet has nothing to replace, so the first write appends:
    that saves moving each partition folder, and deletes nothing that another run writes
    there meanwhile.
    """
    if not path_exists(spark, path):
        return writer.mode("append")
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
