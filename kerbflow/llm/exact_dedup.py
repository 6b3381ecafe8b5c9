"""Sort-based exact deduplication using only DataFrame operations.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort makes duplicates adjacent,
and each text is compared in full with the previous one, so equality never depends on a hash.

A boundary can fall inside a duplicate group, so even a group holding a third of all rows is distributed evenly.
A split group has one representative per range, and these few rows are sorted and compared in a second pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.filters import select_kept_documents, text_hash
from kerbflow.llm.tables import select_texts
from kerbflow.operators.ranges import range_index, sample_range_boundaries
from kerbflow.operators.sequences import CUMULATIVE_FRAME
from kerbflow.sources.storage import checkpoint

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_PREFIX_BYTES = 8
_AFTER_ALL_HEX_DIGITS = "~"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text_hash, keep_id, group_size, kept, text_sha256`` for every input row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
    Null text is treated as empty. Exactly one row per group is marked ``kept``: the one with the smallest
    ``doc_id``, even if that id is duplicated. Null ids sort last.
    """
    texts = select_texts(docs)
    content = F.regexp_replace("text", _IRREGULAR_SPACE, " ").cast("binary")
    salt = F.hex(F.xxhash64("doc_id", F.spark_partition_id()))
    boundaries = sample_range_boundaries(
        texts, F.concat(_place(content, F.sha2(content, 256)), salt)
    )

    range_key = _place(F.col("content"), F.col("text_sha256"))
    first_range, assigned_range, last_range = (
        range_index(F.concat(range_key, suffix), boundaries)
        for suffix in (F.lit(""), salt, F.lit(_AFTER_ALL_HEX_DIGITS))
    )
    with_ranges = (
        texts.select("doc_id", text_hash(), content.alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumns(
            {
                "range": assigned_range,
                "is_split": first_range != last_range,
                "group_size": F.lit(1),
            }
        )
    )
    local_groups = checkpoint(
        _group_adjacent_duplicates(with_ranges, "range").withColumn(
            "leader", F.struct("range", "run")
        )
    )

    # There are at most two of these representatives per range boundary.
    representatives = _group_adjacent_duplicates(
        local_groups.filter(F.col("kept") & F.col("is_split")), "text_sha256"
    )
    merged_groups = representatives.select(
        "leader", F.struct("keep_id", "group_size", "kept").alias("whole")
    )
    global_group = F.coalesce("whole", F.struct("keep_id", "group_size", "kept"))
    return local_groups.join(F.broadcast(merged_groups), "leader", "left").select(
        "doc_id",
        "text_hash",
        global_group["keep_id"].alias("keep_id"),
        global_group["group_size"].alias("group_size"),
        (F.col("kept") & global_group["kept"]).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns and the original text."""
    return select_kept_documents(docs, find_exact_duplicates(docs))


def _place(content: Column, digest: Column) -> Column:
    """Build a text's range partitioning key. The digest avoids skew when different texts share a prefix."""
    return F.concat_ws("-", F.hex(F.substring(content, 1, _PREFIX_BYTES)), digest)


def _group_adjacent_duplicates(rows: DataFrame, partition: str) -> DataFrame:
    """Sort each partition by content and compute ``keep_id`` and total ``group_size`` per ``run`` of duplicates."""
    content_window = Window.partitionBy(partition).orderBy(
        "content", F.asc_nulls_last("doc_id"), "text_hash"
    )
    cumulative_window = (
        Window.partitionBy(partition).orderBy("position").rowsBetween(*CUMULATIVE_FRAME)
    )
    run_window = Window.partitionBy(partition, "run")
    is_run_start = ~F.col("content").eqNullSafe(F.lag("content").over(content_window))
    return (
        rows.withColumns(
            {"kept": is_run_start, "position": F.row_number().over(content_window)}
        )
        .withColumn(
            "content", F.when(F.col("kept") & F.col("is_split"), F.col("content"))
        )
        .withColumn("run", F.count_if("kept").over(cumulative_window))
        .withColumns(
            {
                "keep_id": F.min("doc_id").over(run_window),
                "group_size": F.sum("group_size").over(run_window),
            }
        )
    )
