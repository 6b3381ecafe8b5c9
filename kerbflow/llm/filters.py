"""Filter documents by an operator's keep/drop decisions, preserving all columns.

Decisions are joined on ``doc_id`` and ``text_hash``, so rows with null or duplicate ids also match.
The lookup holds only keys with rows to drop, so the texts are not shuffled as long as it stays small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.tables import text_or_empty
from kerbflow.operators.joins import LookupTable


def text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def decision_join_key() -> Column:
    """Build the key that joins decisions to documents. Struct fields are compared null-safely."""
    return F.struct("doc_id", "text_hash").alias("identity")


def with_decision_key(docs: DataFrame) -> DataFrame:
    """Return the ``identity`` join key and a ``row`` struct containing all document columns."""
    join_key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash())
    return docs.select(join_key.alias("identity"), F.struct("*").alias("row"))


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents that have no match in ``rejected``."""
    rejected_keys = LookupTable(rejected.select(decision_join_key()).distinct())
    return rejected_keys.join_to(with_decision_key(docs), ["identity"], "anti").select(
        "row.*"
    )


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, deduplicated by id and text."""
    decisions_by_key = decisions.groupBy(decision_join_key()).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = LookupTable(
        decisions_by_key.filter(~F.col("kept") | (F.col("rows") > 1)),
        repeated=F.count_if("kept"),
    )
    keyed_docs = with_decision_key(docs)
    kept_docs = affected_keys.join_to(keyed_docs, ["identity"], "anti")
    if affected_keys.measured["repeated"]:
        duplicate_docs = LookupTable(affected_keys.rows.filter("kept")).join_to(
            keyed_docs, ["identity"], "semi"
        )
        kept_docs = kept_docs.unionByName(duplicate_docs.dropDuplicates(["identity"]))
    return kept_docs.select("row.*")
