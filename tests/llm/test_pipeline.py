"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from sampleblocks.llm.queries import read_table
from sampleblocks.llm.scratch import keep
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    add_conflicting_columns,
)


def test_each_stage_produces_expected_rows(spark, data_dir):
    high_quality_df = read_table(spark, data_dir).join(
        read_table(spark, data_dir, "labels").filter("quality = 1"), "doc_id"
    )
    text_by_lang_df = (
        high_quality_df.filter("n_chars > 3000").groupBy("lang").agg({"text": "min"})
    )
    texts = [text for _, text in sorted(text_by_lang_df.collect())]
    clean_rows = [(i, text, "en", f"source {i % 2}") for i, text in enumerate(texts)]
    # Synthetic spam, an exact duplicate listed twice, and a near duplicate.
    injected_rows = [
        (10, "buy!! " * 300),
        (11, texts[0]),
        (11, texts[0]),
        (12, make_near_duplicate(texts[1], 0, 2)),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, clean_rows + injected_rows),
        "score",
        "copy_no",
        "kept",
        "n_links",
        "decoded",
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = keep(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes and set(
            collect_rows(result_df)
        ) <= set(collect_rows(docs_df))
        ids_by_stage.append(sorted(row.doc_id for row in result_df.collect()))
        docs_df = result_df
    assert ids_by_stage[:3] == [
        [0, 1, 2, 3, 11, 11, 12],
        [1, 2, 3, 11, 12],
        [1, 2, 3, 11],
    ]
    tokenized_rows = corpus_pipeline.tokenise(spark, docs_df, data_dir).collect()
    assert sorted(row.doc_id for row in tokenized_rows) == ids_by_stage[3]
    assert all(
        row.decodes_exactly and row.n_tokens == len(row.token_ids) > 0
        for row in tokenized_rows
    )


def test_each_stage_handles_edge_case_rows_and_empty_tables(spark, data_dir):
    edge_case_df = documents(spark, EDGE_CASE_TEXTS)
    for _, stage in corpus_pipeline.STAGES:
        assert {
            row.doc_id for row in stage(spark, edge_case_df, data_dir).collect()
        } <= {row[0] for row in EDGE_CASE_TEXTS}
        assert stage(spark, documents(spark, []), data_dir).count() == 0


def test_run_returns_quality_filtered_tokenized_mix(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).drop("token_ids").collect()
    copy_counts = Counter(row.doc_id for row in rows)
    low_quality_ids = {
        row.doc_id
        for row in read_table(spark, data_dir, "labels").filter("quality = 0").collect()
    }
    assert all(row.decodes_exactly for row in rows)
    assert 0.6 < len(rows) / read_table(spark, data_dir).count() < 0.95
    assert (
        max(copy_counts.values()) > 1 and len(low_quality_ids & copy_counts.keys()) <= 1
    )
