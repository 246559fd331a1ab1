"""Parquet tables with exactly-once appends and merges.

Each write is a *commit*: Parquet files written directly to a dedicated directory, followed by an empty marker that
makes them visible. The protocol never relies on renames, so it also works on object stores. Commits are named, and an
existing name is skipped, which makes micro-batch replays idempotent. Data files are never modified or deleted, so a
DataFrame that was read earlier stays valid.

    commit=NAME/attempt=NUMBER-ID/              data files of one write attempt
    commit=NAME/attempt=NUMBER-ID/_committed/   commit marker of the successful attempt
    _latest                                     pointer to the latest attempt and the previous commit
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, struct, when
from pyspark.sql.types import StructType

from fleetsift.plans.scratch import WIDE_ROW_OPTIONS
from fleetsift.sources.folders import Folder, escape_glob
from fleetsift.sources.layouts import BucketLayout, Ranges, by_hash

# If a table has this column, it holds the number of the commit that wrote the row.
COMMIT_NUMBER_COLUMN = "_number"
POSITION_COLUMN = "_position"
_BUCKET_COLUMN = "_bucket"
_COMMIT_MARKER = "_committed"

# Change types. An insert adds a row, a delete supersedes earlier rows with the same key, and an upsert does both.
_INSERT = "insert"
_DELETE = "delete"
_UPSERT = "upsert"


@dataclass(frozen=True, order=True)
class Commit:
    number: int
    attempt: str
    name: str

    @property
    def folder(self) -> str:
        return f"commit={self.name}/attempt={self.number}-{self.attempt}"


class AppendTable:
    """An append-only table. An append takes a constant number of file operations, regardless of the commit count.

    Concurrent appends are supported, but their commits may share a commit number.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return self._marked("commit=*")

    def last_commit(self) -> Commit | None:
        pointer = self._at("_latest")
        try:
            candidates = [
                Commit(*entry)
                for entry in json.loads(pointer.read_text() if pointer.exists() else "")
            ]
        except (Py4JJavaError, ValueError):
            # The table is new, or a writer is overwriting the pointer or crashed while doing so.
            return max(self.commits(), default=None)
        return next(
            (
                commit
                for commit in candidates
                if self._at(f"{commit.folder}/{_COMMIT_MARKER}").exists()
            ),
            None,
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.last_commit() is not None

    @property
    def committed_pattern(self) -> str:
        """A glob that matches only committed directories, for any Spark batch or streaming reader.

        It matches each commit marker and then resolves to its parent. The backslash stops path normalization from
        collapsing the `..`.
        """
        return f"{escape_glob(self.path)}/commit=*/attempt=*/{_COMMIT_MARKER}*/.\\."

    def append(self, rows: DataFrame, name: str | None = None) -> Commit:
        """Append the rows atomically, unless a commit with this name exists. Return the new or existing commit.

        Columns are matched to the schema by name; missing ones are stored as null.
        """
        if name and (existing_commits := self._marked(escape_glob(f"commit={name}"))):
            # A stateful stream only saves its state when the micro-batch is evaluated, so force that on replay too.
            rows.write.save(format="noop", mode="append")
            return existing_commits[0]
        return self.commit(
            lambda c: self._write(
                rows.withColumn(COMMIT_NUMBER_COLUMN, lit(c.number)), c
            ),
            name,
        )

    def commit(
        self, write_fn: Callable[[Commit], None], name: str | None = None
    ) -> Commit:
        """Call `write_fn` to populate a new commit's directory, then mark it as committed."""
        previous = self.last_commit()
        commit = Commit(
            previous.number + 1 if previous else 1,
            uuid.uuid4().hex[:16],
            name or uuid.uuid4().hex,
        )
        write_fn(commit)
        self._at("_latest").write_text(
            json.dumps([astuple(entry) for entry in (commit, previous) if entry])
        )
        self._at(f"{commit.folder}/{_COMMIT_MARKER}").create()
        return commit

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the rows of the given commits, or of all commits by default."""
        return self._read_folders(
            [
                commit.folder
                for commit in (self.commits() if commits is None else commits)
            ]
        )

    def superseded_paths(self) -> list[str]:
        """Return uncommitted attempt directories, which a retention job may delete while no writer is active."""
        committed = {commit.folder for commit in self.commits()}
        return [
            f"{self.path}/{path}"
            for path in self._at("").find("commit=*/attempt=*")
            if path not in committed
        ]

    def _at(self, relative_path: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{relative_path}")

    def _marked(self, pattern: str) -> list[Commit]:
        commits = []
        for marker in self._at("").find(f"{pattern}/attempt=*/{_COMMIT_MARKER}"):
            name, attempt = (
                component.partition("=")[2] for component in marker.split("/")[:2]
            )
            number, attempt = attempt.split("-")
            commits.append(Commit(int(number), attempt, name))
        return sorted(commits)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if self.partition_by and folders:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            *self.schema.names
        )

    def _write(self, rows: DataFrame, commit: Commit) -> None:
        rows = rows.to(self.schema)
        if self.partition_by:
            # Rebalance to avoid small files; otherwise each task writes one to every partition it has rows for.
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.partitionBy(*self.partition_by).parquet(
            f"{self.path}/{commit.folder}"
        )


class BucketSegment(NamedTuple):
    """A directory of rows from one bucket, written by commit `number` or earlier. `tier` is its size tier."""

    bucket: int
    tier: int
    number: int
    folder: str


class BucketedTable(AppendTable):
    """A single-writer append table optimized for frequent, selective reads.

    The `layout` maps each row to a position, and each bucket covers a contiguous range of positions. A commit writes
    one segment per affected bucket, sorted by position, and a manifest of all live segments. Reads scan only the
    requested buckets. Compaction is size-tiered: when an affected bucket has several segments of similar size, only
    those are merged into one.
    """

    PARTS_PER_FOLD = 8
    _FIRST_TIER_BYTES = 2**20

    def __init__(
        self, spark: SparkSession, path: str, schema: str, layout: BucketLayout
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, {COMMIT_NUMBER_COLUMN} BIGINT, {POSITION_COLUMN} BIGINT",
        )
        self.columns = StructType.fromDDL(schema).names
        self.layout = layout

    def parts(self, ranges: Ranges | None = None) -> list[BucketSegment]:
        """Return the live segments, pruned to the buckets that overlap `ranges` if given."""
        span, segments = self._listing()
        return [
            segment
            for segment in segments
            if ranges is None or ranges.meets(segment.bucket * span, span)
        ]

    def read_parts(
        self, segments: Sequence[BucketSegment], ranges: Ranges | None = None
    ) -> DataFrame:
        df = self._read_folders([segment.folder for segment in segments])
        return (
            df
            if ranges is None
            else df.filter(ranges.overlap(col(POSITION_COLUMN), col(POSITION_COLUMN)))
        )

    def superseded_paths(self) -> list[str]:
        """Return uncommitted attempt directories and segments replaced by compaction.

        Segments of the latest commit are retained because replaying that commit reads them.
        """
        live, uncommitted = {
            segment.folder for segment in self.parts()
        }, super().superseded_paths()
        older_dirs = {commit.folder for commit in self.commits()[:-1]}
        paths = (
            path
            for subdir in ("", "_folded/")
            for path in self._at("").find(f"*/*/{subdir}{_BUCKET_COLUMN}=*")
        )
        superseded = (
            path
            for path in paths
            if path not in live and "/".join(path.split("/")[:2]) in older_dirs
        )
        return uncommitted + [f"{self.path}/{path}" for path in superseded]

    def _listing(self) -> tuple[int, list[BucketSegment]]:
        """Read the manifest and return the positions per bucket (fixed by the first commit) and the live segments."""
        if not (last_commit := self.last_commit()):
            return self.layout.span(self.spark), []
        manifest = json.loads(self._at(f"{last_commit.folder}/_parts.json").read_text())
        return manifest["span"], [BucketSegment(*entry) for entry in manifest["parts"]]

    def _write(self, rows: DataFrame, commit: Commit) -> None:
        span, segments = self._listing()
        added = self._write_parts(
            rows.withColumn(POSITION_COLUMN, self.layout.position),
            commit.number,
            commit.folder,
            span,
        )
        affected_buckets = {segment.bucket for segment in added}
        by_tier = defaultdict(list)
        for segment in (segments := segments + added):
            if segment.bucket in affected_buckets:
                by_tier[segment.bucket, segment.tier].append(segment)
        # Stagger the threshold by bucket so that they aren't all compacted in the same commit.
        eligible = (
            group
            for (bucket, _), group in by_tier.items()
            if len(group) >= self.PARTS_PER_FOLD + bucket % 4
        )
        if to_compact := {segment for group in eligible for segment in group}:
            merged = self._write_parts(
                self._fold(sorted(to_compact)),
                commit.number,
                f"{commit.folder}/_folded",
                span,
            )
            segments = [
                segment for segment in segments if segment not in to_compact
            ] + merged
        self._at(f"{commit.folder}/_parts.json").write_text(
            json.dumps({"span": span, "parts": segments})
        )

    def _fold(self, segments: Sequence[BucketSegment]) -> DataFrame:
        return self.read_parts(segments)

    def _write_parts(
        self, rows: DataFrame, commit_number: int, folder: str, span: int
    ) -> list[BucketSegment]:
        bucketed = rows.to(self.schema).withColumn(
            _BUCKET_COLUMN, floor(col(POSITION_COLUMN) / span)
        )
        writer = (
            bucketed.hint("rebalance", _BUCKET_COLUMN)
            .sortWithinPartitions(_BUCKET_COLUMN, POSITION_COLUMN)
            .write
        )
        writer.options(**WIDE_ROW_OPTIONS).partitionBy(_BUCKET_COLUMN).parquet(
            f"{self.path}/{folder}"
        )
        segments = []
        for bucket_dir in self._at(folder).find(f"{_BUCKET_COLUMN}=*"):
            size_ratio = max(
                self._at(f"{folder}/{bucket_dir}").size() / self._FIRST_TIER_BYTES, 1
            )
            tier = int(math.log(size_ratio, self.PARTS_PER_FOLD))
            segments.append(
                BucketSegment(
                    int(bucket_dir.partition("=")[2]),
                    tier,
                    commit_number,
                    f"{folder}/{bucket_dir}",
                )
            )
        return segments


class _ChangeTable(BucketedTable):
    """The changelog of a keyed table. A key always maps to the same position, so its changes share one bucket."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        layout: BucketLayout,
        version: Sequence[str],
    ):
        super().__init__(spark, path, f"{schema}, _change STRING", layout)
        self._key = key
        self._order = [*version, COMMIT_NUMBER_COLUMN]

    def undisplaced(
        self,
        rows: DataFrame,
        segments: Sequence[BucketSegment],
        ranges: Ranges | None = None,
    ) -> DataFrame:
        """Given `rows` read from `segments`, drop those superseded by a later delete or upsert in the same segments."""
        by_bucket = defaultdict(list)
        for segment in segments:
            by_bucket[segment.bucket].append(segment)
        if not (
            overlapping := [
                segment
                for group in by_bucket.values()
                if len(group) > 1
                for segment in group
            ]
        ):
            return rows
        changes = self.read_parts(overlapping, ranges).filter(col("_change") != _INSERT)
        # Neither side of the join is an aggregate, so adaptive query execution can split skewed keys.
        key_conditions = [rows[name] == changes[name] for name in self._key]
        row_version, change_version = (
            struct(*(df[name] for name in self._order)) for df in (rows, changes)
        )
        return rows.join(
            changes, [*key_conditions, change_version > row_version], "left_anti"
        )

    def _fold(self, segments: Sequence[BucketSegment]) -> DataFrame:
        return self.undisplaced(self.read_parts(segments), segments)


class KeyedTable:
    """A merge-on-read table with upserts and deletes by key. Keys need not be unique, but must not be null.

    Writes store only the changes; reads filter out rows superseded by a later change. The `layout` must depend on
    key columns only, and defaults to a hash of all of them. Changes are ordered by the `version` columns, if any,
    and then by commit number.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        layout: BucketLayout | None = None,
        version: Sequence[str] = (),
    ):
        self.key = list(key)
        self.layout = layout or by_hash(*key)
        self.changes = _ChangeTable(spark, path, schema, key, self.layout, version)
        self.columns = StructType.fromDDL(schema).names

    def exists(self) -> bool:
        return self.changes.exists()

    def insert(self, rows: DataFrame, name: str | None = None) -> None:
        """Insert rows, keeping existing ones. Like every write, this is a single commit, skipped if `name` exists."""
        self.changes.append(self._marked(rows, lit(_INSERT)), name)

    def replace(
        self, keys: DataFrame, rows: DataFrame, name: str | None = None
    ) -> None:
        """Delete the existing rows for `keys`, which must be distinct, then insert `rows`."""
        tombstones = self._marked(keys.select(*self.key), lit(_DELETE))
        self.changes.append(self._marked(rows, lit(_INSERT)).union(tombstones), name)

    def upsert(
        self,
        rows: DataFrame,
        name: str | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert `rows`, which must have distinct keys. Rows matching `delete_where` delete their key instead."""
        change_type = (
            lit(_UPSERT)
            if delete_where is None
            else when(delete_where, _DELETE).otherwise(_UPSERT)
        )
        self.changes.append(self._marked(rows, change_type), name)

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        ranges: Ranges | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally restricted to the positions in `ranges` and filtered by `prefilter`.

        `prefilter` runs before superseded rows are removed, so only the rows it keeps need to be shuffled.
        """
        segments = self.changes.parts(ranges)
        df = prefilter(
            self.changes.read_parts(segments, ranges).filter(col("_change") != _DELETE)
        )
        return self.changes.undisplaced(df, segments, ranges).select(*self.columns)

    def _marked(self, rows: DataFrame, change_type: Column) -> DataFrame:
        return rows.withColumn("_change", change_type).to(self.changes.schema)
