"""File system helpers built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing file."""
    file_system, path = get_fs_and_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = get_fs_and_path(spark, location)
    file_system.mkdirs(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names in a directory, or an empty list if it does not exist."""
    file_system, path = get_fs_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def copy_dir(spark: SparkSession, source: str, target: str) -> None:
    """Copy a directory within or across file systems. The target must not exist yet."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *get_fs_and_path(spark, source),
        *get_fs_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def move_dir(spark: SparkSession, source: str, target: str) -> None:
    """Atomically move a directory within the same file system."""
    file_system, path = get_fs_and_path(spark, target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(get_fs_and_path(spark, source)[1], path):
        raise OSError(f"Could not move {source} to {target}")
