"""Readers for a data directory with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlog.schema import Table
from orderlog.session import repartition_small_scan
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import Store


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_for_parsing(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table, partitioned so that JSON parsing uses all cores even for a single file."""
    return repartition_small_scan(read_table(spark, data_dir, table), *table.key)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a scratch store seeded with ``tables``. Writes to it do not modify ``data_dir``."""
    store = Store(spark, ScratchSpace(spark).new_path("store"))
    if tables:
        store.adopt({table: table_path(data_dir, table) for table in tables})
    return store
