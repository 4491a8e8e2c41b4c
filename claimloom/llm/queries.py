"""Predefined queries over the `documents`, `labels` and `benchmark` tables in a data directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log2,
    octet_length,
    sha2,
    size,
)

from claimloom.llm.decontamination import mark_contaminated
from claimloom.llm.minhash import MinHash, find_near_duplicate_groups
from claimloom.llm.packing import pack_documents
from claimloom.llm.quality_classifier import QualityTrainingConfig, train_quality
from claimloom.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    with_statistics,
)
from claimloom.llm.repeats import mark_repeats, remaining_bytes
from claimloom.llm.scratch import materialize
from claimloom.llm.sharding import assign_shards, stored_size
from claimloom.llm.tokenizing import default_tokenizer_path
from claimloom.llm.toxicity import train_toxicity
from claimloom.sources.datasets import read_table


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, using its size bucket as metadata and holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    config = QualityTrainingConfig(metadata=(floor(log2("n_chars")),))
    return _score_documents(
        docs,
        data_dir,
        _fold(3) == 1,
        lambda labels: train_quality(docs, labels, training=config).score(),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return _score_documents(
        docs,
        data_dir,
        _fold(5) == 0,
        lambda labels: train_toxicity(docs, labels).score(),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and count the benchmark items each one matches."""
    docs = read_table(spark, data_dir, "documents")
    return mark_contaminated(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "contaminated", "n_items"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer_path()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    statistics = materialize(with_statistics(docs).drop("text"), "statistics")
    rules = learn_quality_rules(statistics, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(statistics, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes of each document fall in duplicated 200-byte passages, and a digest of the remainder."""
    marked = mark_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = aggregate(
        "repeats",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return marked.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(remaining_bytes(col("text"), col("repeats")), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=3, threshold=0.85),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to 16 shards of roughly equal byte size."""
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", stored_size().alias("size"), checksum
    )
    return assign_shards(doc_sizes, 16, "size").select(
        *doc_sizes.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard")
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _score_documents(
    docs: DataFrame,
    data_dir: str,
    held_out: Column,
    train_fn: Callable[[DataFrame], Column],
) -> DataFrame:
    score = train_fn(read_table(docs.sparkSession, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
