"""Utilities for storage shared by all executors: scratch directories, checkpoints and file listings."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import is_local_mode

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quotemill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/quotemill-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Folder:
    """A path on any Hadoop-compatible file system. File names are relative to this path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._own_subfolders: set[str] = set()
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_file(self) -> bool:
        return self._files.isFile(self._at(""))

    def matching(self, pattern: str) -> list[str]:
        """List the relative paths that match a glob pattern."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        statuses = self._files.globStatus(
            self._hadoop_path(f"{escaped_path}/{pattern}")
        )
        if not statuses:
            return []
        paths = self._jvm.scala.Predef.genericWrapArray(
            self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        return [
            "/".join(path.split("/")[-1 - pattern.count("/") :])
            for path in paths.mkString("\0").split("\0")
        ]

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically by renaming a temporary file."""
        with closing(self._files.create(self._at(f"{name}.draft"))) as stream:
            stream.write(text.encode())
        self.rename(f"{name}.draft", name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Could not create {self.path}/{new_name}.")

    def new_subfolder(self, name: str) -> str:
        """Register a subdirectory that does not exist yet and return its path. This instance may later delete it."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name} already exists.")
        self._own_subfolders.add(name)
        return f"{self.path}/{name}"

    def owns(self, name: str) -> bool:
        """Return whether ``name`` is a subdirectory registered by :meth:`new_subfolder` or a path inside one."""
        return name.split("/")[0] in self._own_subfolders

    def remove_own(self, name: str) -> None:
        if not self.owns(name):
            raise PermissionError(f"{self.path}/{name} was not created by this run.")
        self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
