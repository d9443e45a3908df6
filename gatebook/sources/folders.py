"""Directory access via the Hadoop FileSystem API, for local paths, HDFS and object stores."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class Folder:
    """A directory at ``path``, which may not exist. Paths passed to methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm, self._path = spark._jvm, path
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def has(self, path: str = "") -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._file_system.exists(self._below(path))

    def matching(self, pattern: str, path: str = "") -> list[re.Match]:
        """Return full matches of ``pattern`` against the names in ``path``, using one listing."""
        if not self.has(path):
            return []
        statuses = self._file_system.listStatus(self._below(path))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        names = [entry.rpartition("/")[2] for entry in listing.strip("{}").split(",")]
        return [match for name in names if (match := re.fullmatch(pattern, name))]

    def remove(self) -> None:
        """Recursively delete the directory. Use only for temporary directories from this run."""
        self._file_system.delete(self._below(""), True)

    def _below(self, path: str):
        return self._hadoop_path(f"{self._path}/{path}")
