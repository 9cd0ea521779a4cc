"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import os
from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def matches_descending(self) -> Iterator[str]:
        """Expand this path as a glob pattern and yield the matches in descending order."""
        statuses = self._system.globStatus(self._path) or []
        for index in reversed(range(len(statuses))):
            yield statuses[index].getPath().toString()

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, text: str) -> bool:
        """Atomically create a small file if it is absent. Return whether this call created it."""
        temp_file = StoragePath(
            self._spark, f"{self._path.getParent()}/_draft-{uuid4().hex}"
        )
        try:
            with closing(self._system.create(temp_file._path, False)) as stream:
                stream.write(text.encode())
            if self._system.getUri().getScheme() != "file":
                return not self.exists() and self._system.rename(
                    temp_file._path, self._path
                )
            # Use a hard link because a local rename would overwrite an existing file.
            os.link(temp_file._local_path(), self._local_path())
            return True
        except FileExistsError:
            return False
        finally:
            temp_file.remove()

    def remove(self) -> None:
        """Delete the path recursively. The library only deletes paths it has just created."""
        self._system.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the Spark application exits."""
        if self.exists():
            raise FileExistsError(str(self._path))
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def _local_path(self) -> str:
        return self._system.makeQualified(self._path).toUri().getPath()
