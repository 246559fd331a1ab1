"""Folders of plain Parquet files, such as a stream's archive, that support atomic file replacement.

Each replacement is one commit under `_revisions`, holding the new files and a manifest of the files they supersede.
A stream may keep appending files concurrently, but only one job at a time may replace files.
"""

import json
import posixpath
import re
from collections.abc import Collection, Sequence
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetsift.plans.scratch import create_scoped_folder
from fleetsift.sources.folders import Folder, escape_glob, input_files
from fleetsift.sources.tables import AppendTable, Commit

FILE_COLUMN = "_file"

_REVISIONS_DIR = "_revisions"
_REVISION_FOLDER = re.compile(rf"^{_REVISIONS_DIR}/commit=[^/]+/attempt=[^/]+/")
_REPLACED_MANIFEST = "_replaced.json"


def get_partition_path(file: str) -> str:
    """Return a store file's partition path, such as `msg_date=2025-03-04`, or an empty string if unpartitioned."""
    return posixpath.dirname(_REVISION_FOLDER.sub("", file))


class FileStore:
    """A store of Parquet files under `path`, identified by relative path. `schema` includes the partition columns.

    The store never deletes anything. Superseded files remain until their owner removes the `superseded_paths`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self._revisions = AppendTable(spark, f"{path}/{_REVISIONS_DIR}", schema)
        self.schema = self._revisions.schema

    def is_revised(self) -> bool:
        return Folder(self.spark, self._revisions.path).exists()

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        df = self.read_files(self.files()) if self.is_revised() else self._originals()
        return df.select(*self.schema.names)

    def files(self) -> list[str]:
        """List the files in the current snapshot."""
        commits = self._revisions.commits()
        return sorted(self._written(commits) - self._replaced(commits))

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read `files`. `FILE_COLUMN` holds each row's file URI, which `file_at` converts to a relative path."""
        revision_files = {file for file in files if _REVISION_FOLDER.match(file)}
        return self._scan(self.path, set(files) - revision_files).union(
            self._scan(self._revisions.path, revision_files)
        )

    def file_at(self, uri: str) -> str:
        return unquote(urlsplit(uri).path).removeprefix(f"{self._root}/")

    def partition_columns(self, file: str) -> list[str]:
        columns = re.findall(r"([^/=]+)=", get_partition_path(file))
        if unknown_columns := set(columns) - set(self.schema.names):
            raise ValueError(
                f"{self.path} is partitioned by columns that its schema lacks: {sorted(unknown_columns)}"
            )
        return columns

    def replace(self, files: Sequence[str], rows: DataFrame, max_rows: int = 0) -> None:
        """Atomically replace `files` with `rows`. A positive `max_rows` caps the row count of each new file."""

        def write_revision(commit: Commit) -> None:
            commit_path = f"{self._revisions.path}/{commit.folder}"
            writer = rows.select(*self.schema.names).write.option(
                "maxRecordsPerFile", max_rows
            )
            writer.partitionBy(*self.partition_columns(files[0])).parquet(commit_path)
            Folder(self.spark, f"{commit_path}/{_REPLACED_MANIFEST}").write_text(
                json.dumps(list(files))
            )

        self._revisions.commit(write_revision)

    def superseded_paths(self) -> list[str]:
        """List replaced files and aborted attempts. A retention job may delete them while no replacement is running."""
        root = Folder(self.spark, self.path)
        replaced_files = self._replaced(self._revisions.commits())
        patterns = {
            posixpath.join(escape_glob(posixpath.dirname(file)), "*")
            for file in replaced_files
        }
        stale_files = sorted(
            file
            for pattern in patterns
            for file in root.find(pattern)
            if file in replaced_files
        )
        return [
            f"{self.path}/{file}" for file in stale_files
        ] + self._revisions.superseded_paths()

    @cached_property
    def _root(self) -> str:
        return Folder(self.spark, self.path).absolute_path()

    def _originals(self) -> DataFrame:
        """Read the original files. Spark does the listing because it knows which files a stream has committed."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _written(self, commits: Sequence[Commit]) -> set[str]:
        revisions_df = self._scan(
            self._revisions.path,
            {f"{_REVISIONS_DIR}/{commit.folder}" for commit in commits},
        )
        return {
            self.file_at(uri)
            for df in (self._originals(), revisions_df)
            for uri in input_files(df)
        }

    def _replaced(self, commits: Sequence[Commit]) -> set[str]:
        manifests = (
            Folder(
                self.spark,
                f"{self._revisions.path}/{commit.folder}/{_REPLACED_MANIFEST}",
            )
            for commit in commits
        )
        return {
            file for manifest in manifests for file in json.loads(manifest.read_text())
        }

    def _scan(self, base_path: str, relative_paths: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if relative_paths:
            reader = reader.option("basePath", base_path)
        df = reader.parquet(
            *(
                escape_glob(f"{self.path}/{relative_path}")
                for relative_path in sorted(relative_paths)
            )
        )
        return df.select(
            *self.schema.names, col("_metadata.file_path").alias(FILE_COLUMN)
        )


class WorkingCopy(FileStore):
    """A store of `rows` in a new scratch folder. It owns all its files, so it deletes superseded ones immediately."""

    def __init__(self, rows: DataFrame, partition_by: Sequence[str] = ()):
        self._folder = create_scoped_folder(rows.sparkSession)
        super().__init__(rows.sparkSession, self._folder.path, rows.schema.toDDL())
        rows.write.partitionBy(*partition_by).parquet(self.path, mode="append")

    def replace(self, files: Sequence[str], rows: DataFrame, max_rows: int = 0) -> None:
        super().replace(files, rows, max_rows)
        for path in self.superseded_paths():
            self._folder.remove_inside(path.removeprefix(f"{self.path}/"))
