"""Corpus table readers and the train/test split of documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.sources.tables import repartition_for_parsing

FOLDS = 5
MAX_LABELLED = 50_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(
        read_table(spark, data_dir, "documents"), f"{data_dir}/documents.parquet"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(
        read_table(spark, data_dir, "pages"), f"{data_dir}/pages.parquet"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from all training. It is false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Select ``doc_id`` and ``label_column`` as ``label``, excluding held-out documents."""
    return labels.filter(~held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def sample_labels(labels: DataFrame, max_labelled: int) -> DataFrame:
    """Sample up to ``max_labelled`` documents, returning ``doc_id`` and a boolean ``label`` with a broadcast hint.

    Sampling is deterministic. Rows with a null id or label are dropped, and conflicting labels resolve to true.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("label").cast("boolean")
    ).dropna()
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return F.broadcast(
        deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
