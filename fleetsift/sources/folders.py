"""Folder operations on any Hadoop-compatible file system."""

import re

from pyspark.sql import DataFrame, SparkSession

_SEPARATOR = "\0"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def input_files(df: DataFrame) -> list[str]:
    """Return the same paths as `DataFrame.inputFiles`, without a Py4J round trip per file."""
    listing = df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).mkString(_SEPARATOR)
    return listing.split(_SEPARATOR) if listing else []


class Folder:
    """A path on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._location = self._hadoop("fs.Path")(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def create_new(self) -> str:
        """Create the folder, which must not exist yet, and return its fully qualified path."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        return self._system.makeQualified(self._location).toString()

    def absolute_path(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._system.makeQualified(self._location).toUri().getPath()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._location).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a relative glob pattern, fetched from the JVM in bulk."""
        statuses = self._system.globStatus(
            self._hadoop("fs.Path")(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString(_SEPARATOR)
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split(_SEPARATOR)
        )

    def filled_files(self, name_pattern: str) -> list[str]:
        """List non-empty files matching `name_pattern` at or directly under this path, which is treated as a glob."""
        name_filter = self._hadoop("fs.GlobFilter")(name_pattern)
        glob_results = (
            self._system.globStatus(self._hadoop("fs.Path")(glob), name_filter)
            for glob in (self.path, f"{self.path}/*")
        )
        statuses = (status for matches in glob_results for status in matches or ())
        return [
            status.getPath().toString()
            for status in statuses
            if status.isFile() and status.getLen()
        ]

    def read_text(self) -> str:
        """Read the entire file at this path as text. Intended for small files."""
        stream = self._system.open(self._location)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")


class TemporaryFolder(Folder):
    """A folder created by this application and deleted on exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.create_new()
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def remove_inside(self, relative_path: str) -> None:
        self._system.delete(
            self._hadoop("fs.Path")(f"{self.path}/{relative_path}"), True
        )
