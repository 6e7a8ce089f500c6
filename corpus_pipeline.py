"""From raw documents to packed training sequences, in five stages.

Each stage takes the rows that the one before kept, written as Parquet in between, and all
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickpulse.files import remove_folder
from llm import benchmark_winnowing, bm25_packing, quality_lines, secret_ownership, simhash_segments
from llm.components import scratch, shared_folder, stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of too few words, too many repeats or too little content."""
    return quality_lines.keep_good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return simhash_segments.keep_one_of_each(docs, shared_folder(spark))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return benchmark_winnowing.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), shared_folder(spark))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials inside the texts."""
    return secret_ownership.mask_secrets(docs, shared_folder(spark))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the texts into sequences of related documents."""
    return bm25_packing.packed(docs, shared_folder(spark), bm25_packing.default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result of each but the last is stored first.

    Tables that no later stage needs are deleted on the way.
    """
    docs, before = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for _, stage in STAGES[:-1]:
        kept = shared_folder(spark)
        with scratch(spark):
            docs = stored(stage(spark, docs, tables_dir), kept, "documents")
        if before:
            remove_folder(spark, before)
        before = kept
    return STAGES[-1][1](spark, docs, tables_dir)
