"""Files and folders on whatever file system Hadoop finds behind a path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run made; nothing happens if it made none."""
    fs, p = file_system(spark, path)
    fs.delete(p, True)
