"""Hadoop FileSystem helpers for accessing small files on any storage that Spark supports."""

import re
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in `folder`, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        path.rpartition("/")[2]
        for path in _extract_status_paths(spark, file_system.listStatus(hadoop_path))
    ]


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the paths under `folder` that Spark skips because their names start with `_` or `.`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", hadoop_path.toString())
    hidden = []
    while paths := _extract_status_paths(
        spark,
        file_system.globStatus(
            _resolve_hadoop_path(spark, pattern := f"{pattern}/*")[1]
        ),
    ):
        hidden += [
            path for path in paths if path.rpartition("/")[2].startswith(("_", "."))
        ]
    return hidden


def _extract_status_paths(spark: SparkSession, statuses) -> list[str]:
    """Extract the paths from a Java `FileStatus` array in bulk, avoiding a Py4J call per element."""
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file. An existing file is never overwritten."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{target_path.getParent().toString()}/.{uuid.uuid4().hex}.partial"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(f"{path} was written by another job in the meantime")


class TemporaryFolder:
    """A uniquely named temporary folder under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/shelfcast-{uuid.uuid4().hex}"
        self._file_system, self._hadoop_path = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
