"""Directory utilities for the cluster's shared file system."""

import tempfile
import uuid

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sessionlens-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared root directory."""
    return f"{get_shared_root(spark)}/sessionlens/{prefix}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary directory for intermediate data, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession):
        self.location = new_shared_path(spark, "scratch")
        self._file_system, self._path = _get_fs_and_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def _get_fs_and_path(spark: SparkSession, location: str):
    """Get a location's Hadoop ``FileSystem`` and ``Path`` from the JVM, as PySpark has no wrapper for them."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
