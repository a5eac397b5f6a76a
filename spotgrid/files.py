"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import copy
import re

from pyspark.sql import SparkSession


class StoragePath:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = location.rstrip("/")

    def __truediv__(self, name: str) -> "StoragePath":
        child = copy.copy(self)
        child._path, child.location = (
            self._path.suffix(f"/{name}"),
            f"{self.location}/{name}",
        )
        return child

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def child_names(self) -> list[str]:
        """The names in this folder, sorted; none if it does not exist."""
        return (
            self._relative(self._files.listStatus(self._path), 1)
            if self.exists()
            else []
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match the glob ``pattern``."""
        escaped_location = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.location)
        statuses = self._files.globStatus(
            StoragePath(self._spark, f"{escaped_location}/{pattern}")._path
        )
        return self._relative(statuses, pattern.count("/") + 1)

    def _relative(self, statuses, depth: int) -> list[str]:
        # Fetch the listing as one string to avoid several Py4J calls for each of thousands of partitions.
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.splitlines()
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.create(self._path, False).close()

    def rename(self, target: "StoragePath") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.location} to {target.location}")

    def delete(self) -> None:
        """Delete the path recursively. Use only on directories the caller has just created."""
        self._files.delete(self._path, True)
