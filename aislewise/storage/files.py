"""Small-file operations on any Hadoop file system accessible to the session."""

from __future__ import annotations

import copy
import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class SharedPath:
    """A path on shared storage, with an interface similar to ``pathlib.Path``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._new_path = self._hadoop("fs.Path")
        self._path = self._new_path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        # Reuse the parent's file system, since resolving it takes several JVM calls.
        child = copy.copy(self)
        child._location = f"{self._location}/{name}"
        child._path = self._new_path(child._location)
        return child

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the same path as :meth:`absolute`, percent-encoded."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names of this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._hadoop("fs.FileUtil").stat2Paths(self._fs.listStatus(self._path))
        # Join the paths in the JVM; fetching them one by one would take minutes for a large folder.
        array_seq = getattr(self._spark._jvm, "scala.collection.immutable.ArraySeq")
        joined_paths = array_seq.unsafeWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def length_and_time(self) -> tuple[int, datetime]:
        """Return the file's size in bytes and its modification time."""
        status = self._fs.getFileStatus(self._path)
        return status.getLen(), datetime.fromtimestamp(
            status.getModificationTime() / 1000, UTC
        )

    def copy_to(self, target: SharedPath) -> None:
        hadoop_conf = self._fs.getConf()
        copy_file = self._hadoop("fs.FileUtil").copy
        copy_file(
            self._fs, self._path, target._fs, target._path, False, False, hadoop_conf
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically by renaming a temporary file. It must not already exist."""
        temp_file = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or folder, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def _hadoop(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.{name}")
