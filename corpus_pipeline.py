"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema,
regardless of column names, and every stage accepts an empty DataFrame.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from kerbflow.llm.cli import add_report, run_selected_report
from kerbflow.llm.decontamination import Benchmark
from kerbflow.llm.exact_dedup import drop_exact_duplicates
from kerbflow.llm.near_dedup import NearDuplicates
from kerbflow.llm.quality import drop_low_quality
from kerbflow.llm.reports import pack_documents
from kerbflow.llm.tables import read_documents, read_table, training_labels
from kerbflow.sources.storage import write_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, dropping texts without words. Duplicate rows are kept or dropped together."""
    return drop_low_quality(
        docs, training_labels(read_table(spark, sf_dir, "labels"), "quality")
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, including null and empty ones, keeping the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with no words or no id are always kept."""
    return NearDuplicates().drop(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows contaminated with benchmark text. Null and empty texts are kept."""
    return Benchmark(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position. A null text yields only the EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality", select_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing each result as Parquet in the shared working folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_selected_report(add_report(ArgumentParser(), run))
