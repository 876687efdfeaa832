"""Look at folders through Spark's own file systems, so that any store it reads will do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True if there is a folder at ``path``."""
    files, place = _at(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders in ``parent`` that a Spark write has completed, in alphabetical order."""
    files, place = _at(spark, f"{parent}/*/_SUCCESS")
    return sorted(status.getPath().getParent().getName() for status in files.globStatus(place) or [])


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    files, place = _at(spark, path)
    files.delete(place, True)


def input_paths(df: DataFrame) -> DataFrame:
    """The column ``path``: every file that a scan was given, those without a byte included.

    Spark's driver lists the files for any scan; the list does not go through Python.
    """
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    made = spark._jsparkSession.createDataset(paths, spark._jvm.org.apache.spark.sql.Encoders.STRING())
    return type(df)(made.toDF(), spark).withColumnRenamed("value", "path")
