"""Build packed training sequences from raw documents: `spark-submit corpus_pipeline.py <data dir> <output dir>`.

The data directory contains the `documents`, `labels` and `benchmark` tables. Each stage reads the previous stage's
full output and is materialized to shared storage before the next starts. Null and empty texts pass every filter and
are packed as a single EOS token. Duplicate rows are deduplicated, extra columns are passed through, and empty input
produces no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from claimloom.llm.decontamination import drop_contaminated
from claimloom.llm.minhash import drop_near_duplicates
from claimloom.llm.packing import pack_documents
from claimloom.llm.repeats import remove_repeats
from claimloom.llm.scratch import ScratchDir, materialize
from claimloom.llm.tokenizing import default_tokenizer_path
from claimloom.llm.toxicity import drop_toxic, train_toxicity
from claimloom.session import build_session
from claimloom.sources.datasets import read_table


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop the documents it flags."""
    return drop_toxic(
        docs,
        train_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (5-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated substrings of at least 200 bytes and drop any documents left empty as a result."""
    return remove_repeats(docs).withColumn(
        "n_chars", coalesce(length("text"), "n_chars")
    )


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents that overlap an item in the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_packed_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning token ID chunks with their positions in 2,048-token sequences."""
    return pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("minhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_passages),
    ("best_fit_packing", as_packed_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    *filter_stages, (final_stage_name, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchDir(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    folders = parser.parse_args()
    run(build_session("corpus pipeline"), folders.data).write.parquet(folders.output)
