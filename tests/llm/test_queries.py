"""Integration tests for the corpus queries and pipeline, run against table directories."""

import hashlib

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from staffloom.llm import queries, sql
from staffloom.llm.__main__ import main
from staffloom.llm.runtime import settle
from staffloom.llm.tables import read_table
from tests.builders import to_multiset
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.line_dedup, sql.LINE_DEDUP),
        (queries.substring_dedup, sql.SUBSTRING_DEDUP),
    ],
    ids=["lines", "substrings"],
)
def test_query_matches_sql(spark, folders, query, statement):
    assert_matches_sql(query(spark, folders["sample"]), folders["sample"], statement)


@pytest.mark.parametrize(
    "query, table, agrees",
    [
        (
            queries.quality_classifier,
            "labels",
            "if(held_out, predicted = quality, null)",
        ),
        (queries.quality_rules, "labels", "if(base_failed, null, int(kept) = quality)"),
        (queries.language_id, "documents", "if(held_out, lang_pred = lang, null)"),
        (
            queries.language_model_scores,
            "documents",
            "if(held_out, score > base_score, null)",
        ),
    ],
)
def test_models_meet_accuracy_threshold_on_sample(spark, folders, query, table, agrees):
    ground_truth_df = read_table(spark, folders["sample"], table)
    joined_df = query(spark, folders["sample"]).join(ground_truth_df, "doc_id")
    assert joined_df.agg(expr(f"avg(int({agrees}))")).first()[0] > 0.8


def test_tokenizer_round_trip_preserves_sample_texts(spark, folders):
    texts = to_multiset(
        read_table(spark, folders["sample"], "documents"), "doc_id", "text"
    )
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]
    result_df = queries.byte_bpe_round_trip(spark, folders["sample"])
    assert to_multiset(result_df, "doc_id", "decoded_sha256") == to_multiset(digests)


def test_query_runs_from_cli(spark, folders, tmp_path):
    main(
        [
            "approximate_neighbours",
            folders["sample"],
            "--output",
            str(tmp_path / "found"),
        ]
    )
    vectors_df = read_table(spark, folders["sample"], "embeddings")
    query_ids = to_multiset(vectors_df.filter("vec_id % 50 = 0"), "vec_id")
    result_df = spark.read.parquet(str(tmp_path / "found"))
    assert to_multiset(result_df, "query_id") == dict.fromkeys(query_ids, 5)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    clean_texts = {n: generate_text(n, 200) for n in range(20)}
    boilerplate_texts = {
        n: f"Accept our cookies\n{generate_text(n, 80)}" for n in range(20, 27)
    }
    duplicate_texts = {
        30: clean_texts[1].upper(),
        31: f"{generate_text(31, 300)} {clean_texts[2]}",
        32: "Accept our cookies",
    }
    rows = [
        (n, text, "aa", f"s{n}")
        for n, text in (clean_texts | boilerplate_texts | duplicate_texts).items()
    ] + EDGE_CASE_ROWS
    extra_columns = ("bigint(length(text)) as n_chars", "7 as n_removed")
    docs = documents(spark, rows).selectExpr("*", *extra_columns)
    docs = input_df = with_conflicting_columns(docs)

    texts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = settle(stage(spark, docs, ""))
        output_rows = docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert all(
            row.n_chars == len(row.text) and row.n_removed == 7 for row in output_rows
        )
        assert_conflicting_columns_preserved(output_rows)
        texts_by_stage.append({row.doc_id: row.text for row in output_rows})
        assert clean_texts.items() <= texts_by_stage[-1].items()

    filtered, line_deduped, near_deduped, substring_deduped = texts_by_stage
    assert not filtered.keys() & {901, 902, 903, 904}
    assert (
        line_deduped[20] == boilerplate_texts[20]
        and line_deduped[21] == generate_text(21, 80)
        and 32 not in line_deduped
    )
    assert line_deduped.keys() - near_deduped.keys() == {30}
    assert substring_deduped[31] == generate_text(31, 300)
    packed_df = corpus_pipeline.packing(spark, docs, "")
    assert to_multiset(packed_df.filter("start = 0"), "doc_id") == to_multiset(
        docs, "doc_id"
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
