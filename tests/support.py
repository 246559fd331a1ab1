"""Helpers for building small test inputs and comparing results."""

import contextlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetsift.plans import limits
from fleetsift.queries.dataset import TABLE_SCHEMAS
from fleetsift.schemas import LINE_SCHEMA

# Force small inputs through the large-data code paths: broadcasts are disabled and hot keys are split.
TIGHT_LIMITS = {
    limits.MAX_BROADCAST_BYTES.setting: -1,
    limits.MAX_GROUP_ROWS.setting: 12,
    limits.MAX_GROUP_BYTES.setting: 1500,
    limits.MAX_KEY_VERSIONS.setting: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    db = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        db.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return db


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_values, expected_values = (
        Counter(zip(*(table[name].to_pylist() for name in exact_cols)))
        for table in (actual, expected)
    )
    assert (
        actual_values == expected_values
    ), f"surplus {list(actual_values - expected_values)[:3]}, missing {list(expected_values - actual_values)[:3]}"
    for name in float_cols:
        actual_values, expected_values = (
            table.sort_by([(key, "ascending") for key in exact_cols])[name]
            for table in (actual, expected)
        )
        assert actual_values.to_pylist() == pytest.approx(
            expected_values.to_pylist(), rel=1e-9, abs=1e-12
        )


def collect_rows(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def collect_values(df: DataFrame, column: str) -> Counter:
    return Counter(value for (value,) in df.select(column).collect())


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition in the final stage."""
    return max(
        collect_values(df.select(spark_partition_id().alias("task")), "task").values()
    )


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def create_lines_df(
    spark: SparkSession, files: Mapping[str, Iterable[str]]
) -> DataFrame:
    lines = [
        (name, line_number, text)
        for name, texts in files.items()
        for line_number, text in enumerate(texts, 1)
    ]
    return create_dataframe(spark, lines, LINE_SCHEMA)


def append_parquet_file(output_dir: Path, table: pa.Table) -> Path:
    """Add a Parquet file to the directory atomically, since a streaming query may be reading from it."""
    output_dir.mkdir(exist_ok=True)
    staging_path = output_dir / ".incoming"
    pq.write_table(table, staging_path)
    return staging_path.rename(
        output_dir / f"part-{len(list(output_dir.iterdir()))}.parquet"
    )


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode(*fields: str | bytes) -> bytes:
    """Serialize the fields to the wire format, padding to five fields with empty values."""
    data = [field.encode() if isinstance(field, str) else field for field in fields] + [
        b""
    ] * (5 - len(fields))
    return b"".join(encode_varint(2 * len(field)) + field for field in data)


def make_timestamp(seconds: float) -> datetime:
    """Return a timestamp `seconds` from the start of a DST gap in the test session's time zone."""
    return datetime(2025, 3, 9, 2) + timedelta(seconds=seconds)


def make_message_rows(
    values: Iterable[bytes | None], first_offset: int = 0, partition: int = 0
) -> list[tuple]:
    return [
        (partition, offset, make_timestamp(offset), "ws-1", value)
        for offset, value in enumerate(values, first_offset)
    ]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the `explain` output as a string. Capturing stdout would interleave output from concurrent tests."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily set session configs. They are unset on exit, so previous values are not restored."""
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@contextlib.contextmanager
def run_ahead(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run `check` concurrently for the `name` parameter of each selected test that uses the calling fixture.

    Concurrency helps because jobs this small are dominated by single-threaded query planning.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            name: pool.submit(check, name)
            for name in (test.callspec.params["name"] for test in tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)
