"""Reading the listing warehouse tables.

Every table is one Parquet dataset named ``<table>.parquet`` below a warehouse folder. The
folder is always an argument: jobs never assume where the data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a listing warehouse holds.
LISTING_TABLES = (
    "feed_listings", "drive_files", "load_registry", "batch_log", "master_feed",
    "product_feed", "product_pages", "item_listings", "state_lookup", "category_master",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the Parquet reader."""
    return spark.read.parquet(table_path(base_dir, name))


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one Parquet table of the warehouse, schema declared from the table.

    A pattern that only the table's own name matches lets the table be one file or a folder.
    """
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")


def read_states(spark: SparkSession, base_dir: str):
    """The state spellings of the fixed state_lookup dimension."""
    from ..functions.normalize import StateNames
    return StateNames.from_table(read_table(spark, base_dir, "state_lookup"))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row-wise work at least one partition per core.

    A large warehouse scan already yields many more partitions than cores and is returned
    unchanged; a small table stored as one row group would otherwise be normalised by a
    single task, so it is spread round-robin first.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
