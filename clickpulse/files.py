"""Files and folders on any storage that Spark reaches, local or shared."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _on_storage(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    storage, at = _on_storage(spark, path)
    return storage.exists(at)


def is_folder(spark: SparkSession, path: str) -> bool:
    storage, at = _on_storage(spark, path)
    return storage.exists(at) and storage.getFileStatus(at).isDirectory()


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it does not exist."""
    storage, at = _on_storage(spark, path)
    return sorted(s.getPath().getName() for s in storage.listStatus(at) if s.isDirectory()) if storage.exists(at) else []


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of all data files under a folder, in order; those whose names begin with ``_`` or ``.`` are none."""
    storage, at = _on_storage(spark, path)
    found, listed = [], storage.listFiles(at, True)
    while listed.hasNext():
        file = listed.next().getPath()
        if file.getName()[0] not in "_.":
            found.append(file.toString())
    return sorted(found)


def make_folder(spark: SparkSession, path: str) -> None:
    storage, at = _on_storage(spark, path)
    storage.mkdirs(at)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder a new path on the same storage."""
    storage, at = _on_storage(spark, source)
    if not storage.rename(at, spark._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    storage, at = _on_storage(spark, source)
    to = spark._jvm.org.apache.hadoop.fs.Path(target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(storage, at, storage, to, False, spark._jsc.hadoopConfiguration())


def set_time(spark: SparkSession, path: str, seconds: int) -> None:
    """Set when a file was last changed, on storage that allows it."""
    storage, at = _on_storage(spark, path)
    storage.setTimes(at, seconds * 1000, -1)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made."""
    storage, at = _on_storage(spark, path)
    storage.delete(at, True)
