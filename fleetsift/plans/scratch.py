"""Intermediate tables stored in the cluster's shared folder, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from fleetsift.plans.limits import MAX_BROADCAST_BYTES
from fleetsift.sources.folders import TemporaryFolder

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8

# By default Parquet checks page size only every 100 rows or more, so a few very large rows could overflow a page.
WIDE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    fallback_dir = tempfile.mkdtemp(prefix="fleetsift-")
    atexit.register(shutil.rmtree, fallback_dir, ignore_errors=True)
    sc.setCheckpointDir(fallback_dir)
    return sc.getCheckpointDir()


def create_scoped_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder that lasts until the enclosing `scratch_scope` exits or, without one, the application ends."""
    folder = TemporaryFolder(
        spark, f"{get_scratch_root(spark)}/fleetsift-{uuid.uuid4().hex}"
    )
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder with `create_scoped_folder` and return its path."""
    return create_scoped_folder(spark).path


class ScratchSpace:
    """A group of scratch folders that are removed together when the owner calls `clear`."""

    def __init__(self):
        self._made: list[TemporaryFolder] = []

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Register folders created inside the block with this space instead of an enclosing one."""
        token = _scope.set(self._made)
        try:
            yield
        finally:
            _scope.reset(token)

    def clear(self) -> None:
        while self._made:
            self._made.pop().remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch folders on exit, so they don't accumulate in a long-running job."""
    space = ScratchSpace()
    try:
        with space.in_use():
            yield
    finally:
        space.clear()


@dataclass(frozen=True)
class MeasuredTable:
    """A materialized table with its row count and estimated uncompressed size."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= MAX_BROADCAST_BYTES.of(self.frame)


def materialize(df: DataFrame, path: str | None = None) -> MeasuredTable:
    """Write a DataFrame to a scratch table, truncating its lineage and collecting size metrics in the same pass."""
    spark = df.sparkSession
    path = path or f"{scratch_folder(spark)}/rows"
    observation = Observation()
    df.observe(observation, *_size_metrics(df)).write.parquet(path)
    return MeasuredTable(spark.read.schema(df.schema).parquet(path), **observation.get)


def measure(table: DataFrame) -> MeasuredTable:
    """Compute size metrics for a table that is already materialized."""
    return MeasuredTable(table, *table.agg(*_size_metrics(table)).first())


def _size_metrics(df: DataFrame) -> tuple[Column, Column]:
    row_bytes = sum(
        map(_estimate_field_bytes, df.schema), lit(_ROW_OVERHEAD_BYTES).cast("bigint")
    )
    return count("*").alias("rows"), coalesce(F.sum(row_bytes), lit(0)).alias("bytes")


def _estimate_field_bytes(field: StructField) -> Column | int:
    """Estimate a value's in-memory size. Nested values other than numeric arrays use their length as a string."""
    data_type = field.dataType
    value = col(field.name)
    if isinstance(data_type, AtomicType) and not isinstance(
        data_type, (StringType, BinaryType)
    ):
        return _FIELD_BYTES
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        content_bytes = array_size(value) * _FIELD_BYTES
    else:
        content_bytes = octet_length(value.cast("string"))
    return _FIELD_BYTES + coalesce(content_bytes, lit(0))
