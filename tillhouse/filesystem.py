"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible storage."""

import re

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    """Look up a class in the session's JVM."""
    return getattr(spark._jvm, class_name)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_subdirectories(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of all subdirectories of ``parent``."""
    return re.findall(r"/([^/,}]+)[,}](?=\w+:/|$)", _glob_paths(spark, f"{parent}/*"))


def finished_folders(spark: SparkSession, parent: str) -> dict[str, list[str]]:
    """Map each folder in ``parent`` that has a ``_SUCCESS`` marker to its partition folders."""
    entries = re.findall(
        r"([^/]+)/(_SUCCESS|\w+=[\w-]+)[,}]",
        _glob_paths(spark, f"{parent}/*/{{_SUCCESS,*=*}}"),
    )
    partitions_by_folder = {
        folder: [] for folder, entry in entries if entry == "_SUCCESS"
    }
    for folder, entry in entries:
        if folder in partitions_by_folder and entry != "_SUCCESS":
            partitions_by_folder[folder].append(entry)
    return partitions_by_folder


def _glob_paths(spark: SparkSession, pattern: str) -> str:
    """Return the matching paths as a single string, to avoid one Py4J call per Java array element."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    paths = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    return get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)
