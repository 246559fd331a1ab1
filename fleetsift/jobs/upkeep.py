"""Maintenance jobs for stored telemetry: small-file compaction and purging rows of decommissioned hosts.

Both jobs rewrite only the affected files in a single commit, so they are idempotent and atomic. They collect one
row per file to the driver, which is no more than Spark's own file listing already holds.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, substring_index

from fleetsift.plans.scratch import materialize, scratch_scope
from fleetsift.plans.skew import join_dimension
from fleetsift.schemas import HOST, MESSAGE_ID
from fleetsift.sources.stores import FILE_COLUMN, FileStore, get_partition_path

ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class CompactionReport:
    """Number of files and rows rewritten by a compaction."""

    files: int
    rows: int


@scratch_scope()
def compact(
    store: FileStore, max_rows: int = ROWS_PER_FILE, row_id: Sequence[str] = MESSAGE_ID
) -> CompactionReport:
    """Compact to at most `max_rows` rows per file and ceil(2n / `max_rows`) files per partition of n rows.

    Partitions within both limits are skipped, as are files elsewhere that are between half full and full. Each output
    file is written by its own task, regardless of partition size, and is sorted by the `row_id` columns.
    """
    if max_rows < 1:
        raise ValueError("A file must be allowed at least one row")
    files = store.files()
    counts = store.read_files(files).groupBy(FILE_COLUMN).count().collect()
    file_uris = {store.file_at(uri): uri for uri, _ in counts}
    row_counts = Counter({store.file_at(uri): count for uri, count in counts})

    files_to_rewrite, assignments, num_tasks = [], [], 0
    for file_group in _find_files_to_compact(files, row_counts, max_rows):
        # Rows are distributed by hash, so a task may overflow into a second file. Even if all but one do, the
        # partition stays within its file limit.
        group_tasks = math.ceil(sum(row_counts[file] for file in file_group) / max_rows)
        assignments += [
            (file_uris[file], num_tasks, group_tasks)
            for file in file_group
            if row_counts[file]
        ]
        files_to_rewrite += file_group
        num_tasks += group_tasks
    if files_to_rewrite:
        plan = store.spark.createDataFrame(
            assignments, f"{FILE_COLUMN} STRING, _first_task INT, _tasks INT"
        )
        task_id = col("_first_task") + pmod(F.hash(*row_id), col("_tasks"))
        assigned = join_dimension(
            store.read_files(files_to_rewrite), plan, [FILE_COLUMN]
        ).select(*store.schema.names, task_id.alias("_task"))
        repartitioned = assigned.repartitionById(max(num_tasks, 1), "_task")
        store.replace(
            files_to_rewrite,
            repartitioned.sortWithinPartitions(
                *store.partition_columns(files_to_rewrite[0]), *row_id
            ),
            max_rows,
        )
    return CompactionReport(
        len(files_to_rewrite), sum(row_counts[file] for file in files_to_rewrite)
    )


def _find_files_to_compact(
    files: Sequence[str], row_counts: Counter, max_rows: int
) -> Iterator[list[str]]:
    """For each partition that exceeds a limit, yield its files that are oversized or less than half full."""
    files_by_partition = defaultdict(list)
    for file in files:
        files_by_partition[get_partition_path(file)].append(file)
    for partition_files in files_by_partition.values():
        sizes = [row_counts[file] for file in partition_files]
        if max(sizes) > max_rows or len(partition_files) > math.ceil(
            2 * sum(sizes) / max_rows
        ):
            yield [
                file
                for file in partition_files
                if not max_rows / 2 <= row_counts[file] <= max_rows
            ]


def with_file_numbers(store: FileStore) -> DataFrame:
    """Return the store's rows with `file_no`, the 1-based index of each row's file within its partition."""
    files = store.files()
    rows = store.read_files(files)
    partition_columns = store.partition_columns(files[0]) if files else []
    file_no = (
        row_number()
        .over(Window.partitionBy(*partition_columns).orderBy(FILE_COLUMN))
        .cast("bigint")
        .alias("file_no")
    )
    return join_dimension(
        rows,
        rows.select(*partition_columns, FILE_COLUMN)
        .distinct()
        .select(FILE_COLUMN, file_no),
        [FILE_COLUMN],
    ).drop(FILE_COLUMN)


def get_host_column(store: FileStore) -> Column:
    """Return the host column for messages, uploaded events or scan lines (the text before the first comma)."""
    host_exprs = {
        "msg_key": col("msg_key"),
        HOST: col(HOST),
        "line_text": substring_index("line_text", ",", 1),
    }
    for column, host in host_exprs.items():
        if column in store.schema.names:
            return host
    raise ValueError(
        f"{store.path} has none of the columns that name a host: {', '.join(host_exprs)}"
    )


def purge_hosts(store: FileStore, hosts: DataFrame) -> DataFrame:
    """Delete all rows of the given hosts (`host_name`) and return `erased` and `kept` counts per host in the store.

    Hosts are matched exactly, and rows with a null host are never deleted. `kept` is counted by re-reading the store.
    Deleted rows are hidden from readers immediately, and gone from disk once the store has no `superseded_paths` left.
    """
    hosts_to_purge = materialize(hosts.select(col(HOST).alias("_host")).distinct())
    host = get_host_column(store).alias("_host")
    file_host_counts = (
        store.read_files(store.files()).groupBy(FILE_COLUMN, host).count()
    )
    matched = materialize(
        join_dimension(file_host_counts, hosts_to_purge, ["_host"], "left_semi")
    ).frame
    if affected_files := [
        store.file_at(uri)
        for (uri,) in matched.select(FILE_COLUMN).distinct().collect()
    ]:
        rows = store.read_files(affected_files).select("*", host)
        store.replace(
            affected_files, join_dimension(rows, hosts_to_purge, ["_host"], "left_anti")
        )
    deleted_counts = matched.groupBy("_host").agg(
        F.sum("count").alias("erased"), lit(0).cast("bigint").alias("kept")
    )
    retained_counts = (
        store.read()
        .groupBy(host)
        .agg(lit(0).cast("bigint").alias("erased"), F.count("*").alias("kept"))
    )
    return deleted_counts.union(retained_counts).withColumnRenamed("_host", HOST)
