"""End-to-end pipeline tests on a corpus with one case per stage. The insults are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from claimloom.llm.scratch import ScratchDir
from claimloom.llm.tokenizing import default_tokenizer_path
from claimloom.session import create_small_dataframe
from claimloom.sources import hadoop
from claimloom.sources.datasets import read_table
from tests.llm.corpora import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_words_replaced,
)
from tests.support import collect_sorted_rows

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)} | {
    60: None,
    61: "",
    62: generate_text("long", 30_000),
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 80)} you blockhead" for doc_id in range(100, 115)
}
CASES = {
    200: CLEAN_DOCS[0],
    201: with_words_replaced(CLEAN_DOCS[1], [70]),
    202: f"{generate_text(202, 90)}.{PASSAGE}!",
    203: f"{generate_text(203, 90)}:{PASSAGE}?",
    204: f"{generate_text(204, 90)} {with_words_replaced(ITEM, [5, 15, 25])}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark,
        [*CLEAN_DOCS.items(), *TOXIC_DOCS.items(), *CASES.items(), (2, CLEAN_DOCS[2])],
    )
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in [*range(45), *range(100, 112)]
    ]
    tables = {
        "documents": with_conflicting_columns(
            docs_df.withColumn("n_chars", length("text").cast("long"))
        ),
        "labels": create_small_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_dataframe(
            spark, [(1, ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents_despite_shuffle_output_loss(
    spark, corpus_dir
):
    docs_df = source_df = read_table(spark, corpus_dir, "documents")
    spark_env = spark.sparkContext._jsc.sc().env()
    dropped_ids = []
    with ScratchDir(spark, "test") as scratch:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            output_df = stage(spark, docs_df, corpus_dir)
            # Simulate executor loss by unregistering its map outputs, as the scheduler does.
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            output_df = scratch.table(output_df)
            dropped_ids.append(
                sorted(
                    dict(collect_sorted_rows(docs_df, "doc_id", "text")).keys()
                    - dict(collect_sorted_rows(output_df, "doc_id", "text"))
                )
            )
            assert output_df.dtypes == source_df.dtypes
            docs_df = output_df
        assert docs_df.where("n_chars <> length(text)").isEmpty()
        scratch_file = docs_df.inputFiles()[0]
    assert dropped_ids == [list(TOXIC_DOCS), [200, 201], [], [204]]
    assert not hadoop.exists(spark, scratch_file)


def test_packed_sequences_decode_to_cleaned_documents(spark, corpus_dir):
    tokens_by_doc = {}
    for doc_id, _, piece in collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "piece", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(piece, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = {doc_id: text or "" for doc_id, text in CLEAN_DOCS.items()}
    expected |= {202: f"{generate_text(202, 90)}.!", 203: f"{generate_text(203, 90)}:?"}
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


def test_every_stage_handles_empty_input(spark, corpus_dir):
    empty_df = read_table(spark, corpus_dir, "documents").limit(0)
    assert all(
        stage(spark, empty_df, corpus_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
