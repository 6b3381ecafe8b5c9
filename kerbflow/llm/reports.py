"""Reports that run each corpus operator on a full table in a data directory, using production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.decontamination import Benchmark, word_count
from kerbflow.llm.exact_dedup import find_exact_duplicates
from kerbflow.llm.extraction import extract_main_text
from kerbflow.llm.language import LanguageModel
from kerbflow.llm.near_dedup import NearDuplicates
from kerbflow.llm.packing import tokenize_and_chunk, pack_chunks, choose_stream_count
from kerbflow.llm.quality import select_by_quality
from kerbflow.llm.sharding import HashRing, assign_shards
from kerbflow.llm.tables import (
    held_out,
    read_documents,
    read_pages,
    read_table,
    select_texts,
    training_labels,
)
from kerbflow.llm.token_store import TokenStore
from kerbflow.llm.tokens import ID_TYPE, resolve_tokenizer_path
from kerbflow.llm.toxicity import ToxicityModel
from kerbflow.sources.storage import create_scratch_folder

STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 4096
SHARDS = 24


def stored_tokens(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and return each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = store or create_scratch_folder(spark, "tokens")
    stored = TokenStore.write(
        docs, path, resolve_tokenizer_path(STORE_TOKENIZER), STORE_END_ID
    ).documents()
    n_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("bigint")
    return stored.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list its toxic passages, training on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    scores = ToxicityModel.fit(
        docs, training_labels(read_table(spark, data_dir, "labels"), "toxic")
    ).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "p_value",
        "passages",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document a shard and a slot, so that shard row counts differ by at most one."""
    records = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        # Record size is the text plus its eight-byte id.
        (F.octet_length("text").cast("bigint") + 8).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    # With bounded loads, a row's shard in a larger ring depends on the other rows, so grown_shard is left null.
    return assign_shards(records, HashRing(SHARDS)).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_pages(spark, data_dir))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_lines", "n_shared_lines")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on the language labels of 80% of the documents."""
    docs = read_documents(spark, data_dir)
    predictions = LanguageModel.fit(docs.filter(~held_out())).predict(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and flag the document to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the documents labelled high quality, and flag the rows resampling keeps."""
    labels = training_labels(read_table(spark, data_dir, "labels"), "quality")
    selection = select_by_quality(read_documents(spark, data_dir), labels)
    return selection.select(
        "doc_id", held_out().alias("held_out"), "log_weight", "sample_key", "kept"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage, and the benchmark items they match."""
    marked = Benchmark(read_table(spark, data_dir, "benchmark")).mark(
        select_texts(read_documents(spark, data_dir))
    )
    n_hit = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return marked.select(
        "doc_id",
        word_count(F.col("text")).alias("n_words"),
        n_hit.cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.75 on five-word shingles) and flag the document to keep."""
    return NearDuplicates().find(read_documents(spark, data_dir)).drop("text_hash")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return each chunk's position and checksum."""
    return pack_documents(read_documents(spark, data_dir), with_ids=False)


def pack_documents(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Return one row per chunk with its checksum and position. Omitting ``ids`` keeps the shuffle small."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
    )
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids"))
    return pack_chunks(
        checksummed if with_ids else checksummed.drop("ids"),
        SEQUENCE_TOKENS,
        choose_stream_count(docs),
    )


REPORTS = (
    stored_tokens,
    toxicity_scores,
    shard_assignment,
    main_texts,
    languages,
    exact_copies,
    quality_selection,
    benchmark_overlap,
    near_copies,
    packed_pieces,
)
