"""Queries for the steps and variants of enriching scan files with the inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetsift.jobs.enrichment import read_rows, write_rows
from fleetsift.jobs.ingest import ScanTable
from fleetsift.jobs.patching import EnrichedTable, LookupTable
from fleetsift.operators import enrich, inventory
from fleetsift.operators.records import drop_headers, drop_short_lines
from fleetsift.plans.scratch import scratch_folder
from fleetsift.queries.dataset import Dataset
from fleetsift.schemas import LINE_ID


def header_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop main lines that start with a header prefix."""
    return drop_headers(Dataset(spark, data_dir).read("main_lines"))


def malformed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop main lines with too few tokens for a key and a payload."""
    return drop_short_lines(Dataset(spark, data_dir).read("main_lines"))


def key_value_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key and payload of every main record."""
    return Dataset(spark, data_dir).records("main_lines")


def collect_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload count and sorted payload list for each main key."""
    return enrich.collect_by_key(Dataset(spark, data_dir).records("main_lines"))


def cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main and lookup payload lists for each key in either input."""
    return enrich.cogroup(*Dataset(spark, data_dir).main_and_lookup())


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup record to the list of main payloads for its key, as separate columns."""
    return enrich.lookup_join(*Dataset(spark, data_dir).main_and_lookup())


def join_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted enriched row for each lookup record."""
    return lookup_join(spark, data_dir).select(*LINE_ID, enrich.enriched_row())


def record_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap the enriched rows as output records with one required column."""
    return enrich.wrap_rows(join_format(spark, data_dir), col("row"))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched rows as Parquet and read them back."""
    return _write_and_read_back(record_wrap(spark, data_dir), "parquet")


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched rows as text shards and read them back."""
    return _write_and_read_back(record_wrap(spark, data_dir), "text")


def enrich_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each main record to every lookup record with the same key."""
    return enrich.pair_join(*Dataset(spark, data_dir).main_and_lookup())


def enrich_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup record to the main payloads for its key, in numbered chunks of 50."""
    chunks_df = enrich.chunked_join(*Dataset(spark, data_dir).main_and_lookup())
    return chunks_df.select(
        *LINE_ID, "chunk_no", "line_key", "main_payloads", "lookup_payload"
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each main record with its host's site, OS and team as of the record's timestamp."""
    return inventory.enrich_as_of(*Dataset(spark, data_dir).main_and_lookup())


def lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory as a history table with validity intervals."""
    return inventory.inventory_history(Dataset(spark, data_dir).records("lookup_lines"))


def site_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scan records, hosts and bytes per site and day."""
    return inventory.site_daily_rollup(*Dataset(spark, data_dir).main_and_lookup())


def main_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main records into a typed table partitioned by day and read them back."""
    table = ScanTable(spark, scratch_folder(spark))
    table.load(Dataset(spark, data_dir).read("main_lines"))
    return table.read().drop("seen_date")


def lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all patches into the stored lookup table and return the result."""
    dataset = Dataset(spark, data_dir)
    table = LookupTable(spark, scratch_folder(spark))
    table.create(dataset.records("lookup_lines"))
    table.apply(dataset.records("lookup_patches"))
    return table.read()


def enrich_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the patches into a stored enriched table and return the added and removed rows."""
    dataset = Dataset(spark, data_dir)
    main_df, lookup_df = dataset.main_and_lookup()
    table = EnrichedTable(spark, scratch_folder(spark))
    table.create(main_df, lookup_df)
    return table.refresh(main_df, dataset.records("lookup_patches"))


def _write_and_read_back(rows: DataFrame, output_format: str) -> DataFrame:
    path = f"{scratch_folder(rows.sparkSession)}/enriched"
    write_rows(rows, path, output_format)
    return read_rows(rows.sparkSession, path, output_format)
