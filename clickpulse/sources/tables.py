"""Readers for the stored click tables (one Parquet dataset per table).

Tables are read with fixed schemas, so no file footer is sampled for inference,
and only the columns a query selects are decoded (Parquet column pruning); filters
on plain columns are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``tables_dir`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
