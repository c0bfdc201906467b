"""Tests for the predefined corpus queries and the pipeline, on sample data and edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, length

import corpus_pipeline
from riskloom.llm import queries
from riskloom.llm.shuffles import store
from riskloom.queries.inputs import location
from tests.llm.samples import replace_word, make_edge_case_rows, generate_text
from tests.support import assert_same_table, run_sql


def test_passage_dedup_matches_reference_sql(spark, small):
    expected = run_sql(queries.REPEATED_PASSAGES_SQL, small)
    assert_same_table(queries.remove_repeated_passages(spark, small), expected)


def test_quality_filter_agrees_with_held_out_labels(spark, medium):
    labels_df = spark.read.parquet(location(medium, "labels"))
    evaluated_df = queries.evaluate_quality(spark, medium).filter(~col("base_failed"))
    rates_df = (
        evaluated_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = dict(rates_df.collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_all_pages_are_archived_intact(spark, small):
    records = queries.archive_pages(spark, small)
    assert (
        records.filter("intact").count()
        == spark.read.parquet(location(small, "pages")).count()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.mix_sources,
        queries.group_near_duplicates,
        queries.shard_documents,
        queries.encode_pieces,
        queries.remove_repeated_lines,
    ],
)
def test_query_returns_one_row_per_document(spark, small, query):
    doc_ids = queries.documents(spark, small).select("doc_id")
    assert_same_table(query(spark, small).toArrow().select(["doc_id"]), doc_ids)


def collect_stage_results(spark, docs) -> list[list]:
    results, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, ""))
        results.append(docs.collect())
    return results


def test_each_pipeline_stage_produces_expected_output(spark, corpus):
    text = generate_text(3000, 1)
    footer = generate_text(8, 2)
    rows = [
        (1, f"{text}\n{footer}"),
        (2, f"{generate_text(40, 3)}\n{footer}"),
        (3, replace_word(text, 5, "changed").replace("ba ", "ba\n")),
        (4, "too short"),
        *make_edge_case_rows(),
    ]
    docs = corpus(rows).withColumn("n_chars", length("text").cast("long"))
    results = collect_stage_results(spark, docs)
    filtered, trimmed, deduped, mixed, encoded = (
        [row.doc_id for row in stage_rows] for stage_rows in results
    )

    assert (
        Counter(filtered)
        == Counter(trimmed)
        == Counter([1, 2, 3, None, -9008, 9005, 9005, 9005])
    )
    assert [row.text for row in results[1] if row.doc_id == 2] == [generate_text(40, 3)]
    assert all(row.n_chars == len(row.text) for row in results[1])
    assert Counter(deduped) == Counter([1, 2, None, -9008, 9005, 9005])
    assert Counter(mixed) == Counter(encoded) and Counter(mixed)[1] == 3
    assert Counter(row.decoded for row in results[4]) == Counter(
        row.text for row in results[3]
    )


def test_all_stages_handle_empty_input(spark, corpus):
    assert collect_stage_results(spark, corpus([])) == [[]] * 5


def test_pipeline_returns_token_ids_of_mixed_documents(spark, small):
    encoded = corpus_pipeline.run_pipeline(spark, small).collect()
    assert encoded and all(
        row.n_tokens == len(row.ids) > 1 and row.ids[-1] == 2 for row in encoded
    )
    assert max(Counter(row.doc_id for row in encoded).values()) <= 3
