"""Tests that each corpus pipeline stage filters or transforms only the data it targets."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from stridemill.frames import create_local_dataframe
from stridemill.llm.corpus import BENCHMARK_SCHEMA
from stridemill.llm.queries import PIECE_MODEL
from stridemill.llm.tokens.encoding import vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, replace_words, generate_text
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_text(500, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    create_local_dataframe(
        spark, [(0, BENCHMARK_ITEM)], BENCHMARK_SCHEMA
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_filters_or_redacts_its_target_documents(spark, folder, tmp_path):
    clean_texts = [generate_text(seed, 120) for seed in range(20)]
    dirty_texts = [
        None,
        "spam " * 99,
        clean_texts[0],
        replace_words(clean_texts[1], 60),
        f"{generate_text(21, 60)} {BENCHMARK_ITEM}",
    ]
    # The password is synthetic test data.
    dirty_texts += [f"{generate_text(22, 99)} passwd=tr0ub4dor"]
    docs_df = make_corpus(spark, clean_texts + dirty_texts)
    docs_df.write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder, str(tmp_path))

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    remaining_dirty_ids = [
        [doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")[20:]]
        for stage_df in stage_dfs
    ]
    assert remaining_dirty_ids == [[22, 23, 24, 25], [24, 25], [25], [25], [25]]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs[:-1])
    processor = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))
    decoded_texts = [
        processor.decode(ids)
        for _, ids in collect_sorted_rows(result_df, "doc_id", "ids")
    ]
    assert decoded_texts == [*clean_texts, f"{generate_text(22, 99)} passwd=[SECRET]"]


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [6, 12, 13, 13, 13])),
)
def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, folder, stage, n_kept
):
    extra_columns = (
        "kept",
        "contaminated",
        "similarity",
        "row",
        "secrets",
        "others",
        "_rest",
        "_found",
        "_redacted",
    )
    docs_df = make_corpus(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )
    assert (
        collect_sorted_rows(stage(spark, docs_df, folder), *extra_columns)
        == [extra_columns] * n_kept
    )


def test_empty_corpus_returns_no_rows_with_expected_columns(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_dataframe(spark, [], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "lang", "source", "n_chars", "ids", "n_pieces"],
        0,
    )
