"""Test the corpus pipeline on known dirty documents, edge cases and empty input. The insult is synthetic."""

from __future__ import annotations

import corpus_pipeline
from duelrank.session import create_inline_table
from duelrank.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_DOCS, make_documents_df, random_text

SHARED = random_text(100, 60)
QUESTION = random_text(101, 12)
CLEAN_DOCS = {doc_id: random_text(doc_id, 100) for doc_id in range(20)}
DIRTY_DOCS = {
    20: f"{random_text(20, 50)}. You are an idiot.",
    21: CLEAN_DOCS[3].replace(" ", "\n"),
    22: f"{random_text(22, 200)}<{SHARED}>",
    23: f"[{SHARED}]{random_text(23, 200)}",
    24: f"{random_text(24, 50)} {QUESTION}",
}


def write_data_folder(spark, data_dir, rows) -> str:
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "string(doc_id % 2) AS source", "bigint(length(text)) AS n_chars"
    )
    benchmark_df = create_inline_table(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    )
    labels_df = create_inline_table(
        spark, [(20, 1), (1, 0), (2, 0)], "doc_id bigint, toxic int"
    )
    for name, df in {
        "documents": docs_df,
        "benchmark": benchmark_df,
        "labels": labels_df,
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    data_dir = write_data_folder(
        spark, tmp_path, [*CLEAN_DOCS.items(), *DIRTY_DOCS.items(), *EDGE_CASE_DOCS]
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    texts = [{row.doc_id: row.text for row in df.collect()} for df in stage_dfs]
    removed_ids = [texts[stage].keys() - texts[stage + 1].keys() for stage in range(4)]
    assert removed_ids == [{20}, {21, 901, 902}, set(), {24}]
    assert (
        texts[4].items()
        >= (CLEAN_DOCS | {22: DIRTY_DOCS[22], 23: f"[]{random_text(23, 200)}"}).items()
    )
    words_before, words_after = (
        sum(len((row.text or "").split()) for row in df.collect())
        for df in stage_dfs[-2:]
    )
    assert abs(words_after - 1.5 * words_before) < 260
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()


def test_empty_input_returns_no_documents(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
